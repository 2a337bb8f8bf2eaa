"""Cleaning jobs: raw extracts to typed clean tables.

Every rule is a column expression evaluated row by row, so cleaning is a
chain of narrow projections and filters that fuses into one codegen stage.
The only shuffle numbers the surviving rows (admission and wait-time ids).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.categories import age_group, benchmark_met, wait_category
from wardline.functions.dates import parse_date, parse_datetime_ntz
from wardline.functions.exact import round_half_even
from wardline.functions.text import canonical_label, clean_label, title_case, trim_space
from wardline.operators.keys import number_by_integer_key
from wardline.plans import sql_text as _q
from wardline.session import compile_wide_stages
from wardline.sources.schemas import RAW_ADMISSIONS, RAW_ER_VISITS, WAIT_TIMES_REQUIRED
from wardline.sources.tables import read_csv_export, read_raw, write_parquet
from wardline.sources.workbooks import parse_workbooks, read_workbooks

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- admissions

ADMISSION_LABELS = [
    "gender",
    "blood_type",
    "medical_condition",
    "insurance_provider",
    "admission_type",
    "medication",
    "test_results",
]

CLEAN_ADMISSION_COLUMNS = [
    "admission_id",
    "source_row",
    "name",
    "age",
    "gender",
    "blood_type",
    "medical_condition",
    "date_of_admission",
    "doctor",
    "hospital",
    "insurance_provider",
    "billing_amount",
    "room_number",
    "admission_type",
    "discharge_date",
    "medication",
    "test_results",
    "length_of_stay_days",
    "age_group",
]


def admission_row_rules(raw: DataFrame) -> DataFrame:
    """Per-row cleaning of admissions, before any row is dropped.

    Title-cases the name and seven categories (blood type ``Ab`` becomes
    ``AB``), parses both dates strictly, derives the stay and age group, and
    rounds billing half-even to cents. ``doctor`` and ``hospital`` stay raw.
    """
    cols = {c: clean_label(c) for c in ["name", *ADMISSION_LABELS]}
    cols["blood_type"] = F.replace(cols["blood_type"], F.lit("Ab"), F.lit("AB"))
    cols["date_of_admission"] = parse_date("date_of_admission")
    cols["discharge_date"] = parse_date("discharge_date")
    cols["billing_amount"] = round_half_even(F.col("billing_amount"), 2)
    out = raw.withColumns(cols)
    return out.withColumns(
        {
            "length_of_stay_days": F.datediff("discharge_date", "date_of_admission").cast("int"),
            "age_group": age_group("age"),
        }
    )


def keep_non_negative(col: str):
    """Keep zero, positive and null values; a plain ``col >= 0`` would drop nulls."""
    return F.col(col).isNull() | (F.col(col) >= 0)


def admission_survivors(raw: DataFrame) -> DataFrame:
    """Cleaned admission rows without ids: negative stays, then negative bills, are dropped."""
    rows = admission_row_rules(raw)
    return rows.filter(keep_non_negative("length_of_stay_days")).filter(keep_non_negative("billing_amount"))


def clean_admissions(raw: DataFrame) -> DataFrame:
    """Clean admissions with ``admission_id`` numbering survivors 1..N by ``source_row``."""
    numbered = number_by_integer_key(admission_survivors(raw), "source_row", "admission_id")
    return numbered.select(*CLEAN_ADMISSION_COLUMNS)


def admissions_drop_counts(raw: DataFrame) -> DataFrame:
    """One row: rows in, rows dropped for a negative stay, then for negative billing, rows out."""
    rows = admission_row_rules(raw)
    neg_stay = F.col("length_of_stay_days") < 0
    neg_bill = ~neg_stay.eqNullSafe(True) & (F.col("billing_amount") < 0)
    return rows.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(neg_stay).alias("negative_stay"),
        F.count_if(neg_bill).alias("negative_billing"),
    ).withColumn("rows_out", F.col("rows_in") - F.col("negative_stay") - F.col("negative_billing"))


# ----------------------------------------------------------------- ER visits

ER_RENAMES = {
    "nurse_to_patient_ratio": "nurse_patient_ratio",
    "specialist_availability": "specialist_count",
    "facility_size_beds": "facility_beds",
    "time_to_medical_professional_min": "time_to_doctor_min",
}

ER_WAIT_COLUMNS = ["time_to_registration_min", "time_to_triage_min", "time_to_doctor_min", "total_wait_time_min"]
ER_LABELS = ["region", "day_of_week", "season", "time_of_day", "urgency_level", "patient_outcome"]

CLEAN_ER_COLUMNS = [
    "source_row",
    "visit_id",
    "patient_id",
    "hospital_id",
    "hospital_name",
    "region",
    "visit_datetime",
    "day_of_week",
    "season",
    "time_of_day",
    "urgency_level",
    "nurse_patient_ratio",
    "specialist_count",
    "facility_beds",
    "time_to_registration_min",
    "time_to_triage_min",
    "time_to_doctor_min",
    "total_wait_time_min",
    "patient_outcome",
    "patient_satisfaction",
    "visit_date",
    "visit_year",
    "visit_month",
    "visit_hour",
    "wait_time_category",
    "benchmark_met",
]


def clean_er_visits(raw: DataFrame) -> DataFrame:
    """Clean ER visits; each output row depends on its raw row alone (streaming-safe).

    Renames four headers, parses the visit time strictly (rows that fail are
    dropped), derives date parts, nulls negative waits without recomputing the
    total, title-cases six categories, and adds the wait band and triage flag.
    """
    renamed = raw.withColumnsRenamed(ER_RENAMES)
    parsed = renamed.withColumn("visit_datetime", parse_datetime_ntz("visit_date")).filter(
        F.col("visit_datetime").isNotNull()
    )
    ts = F.col("visit_datetime")
    cols = {c: F.when(F.col(c) >= 0, F.col(c)) for c in ER_WAIT_COLUMNS}
    cols.update({c: clean_label(c) for c in ER_LABELS})
    cols.update(
        {
            "visit_date": F.to_date(ts),
            "visit_year": F.year(ts).cast("int"),
            "visit_month": F.month(ts).cast("int"),
            "visit_hour": F.hour(ts).cast("int"),
        }
    )
    out = parsed.withColumns(cols)
    out = out.withColumns(
        {
            "wait_time_category": wait_category("total_wait_time_min"),
            "benchmark_met": benchmark_met("urgency_level", "time_to_doctor_min"),
        }
    )
    return out.select(*CLEAN_ER_COLUMNS)


def er_drop_counts(raw: DataFrame) -> DataFrame:
    """One row: rows in, rows dropped for an unparseable or null visit time, rows out."""
    bad = parse_datetime_ntz("visit_date").isNull()
    return raw.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(bad).alias("bad_visit_time")).withColumn(
        "rows_out", F.col("rows_in") - F.col("bad_visit_time")
    )


# -------------------------------------------------------- provincial waits

# Canonical spellings of the metric, keyed by the lower-cased trimmed text.
METRIC_SPELLINGS = {
    "50th percentile": "50th Percentile",
    "90th percentile": "90th Percentile",
    "volume": "Volume",
    "% meeting benchmark": "% Meeting Benchmark",
}

# Canonical spellings of the unit of measurement, keyed the same way.
UNIT_SPELLINGS = {
    "days": "Days",
    "number of cases": "Number of cases",
    "percent": "Percent",
    "%": "Percent",
}

# Procedure names whose acronyms title-casing would break.
INDICATOR_FIXES = {"Cabg": "CABG", "Ct Scan": "CT Scan", "Mri Scan": "MRI Scan"}

_YEAR_TEXT = r"^\d{4}$"
_NUMBER_TEXT = r"^[+-]?\d+(\.\d+)?$"

CLEAN_WAIT_COLUMNS = [
    "wait_time_id",
    "source_row",
    "reporting_level",
    "province",
    "region",
    "indicator",
    "metric",
    "data_year",
    "unit_of_measurement",
    "indicator_result",
]


def calendar_year(col: str):
    """A trimmed value of exactly four digits as an int, else null (drops ``2019FY``, ``2019Q3Q4``)."""
    t = trim_space(col)
    return F.when(t.rlike(_YEAR_TEXT), t.try_cast("int"))


def numeric_result(col: str):
    """Trimmed text of an optional sign, digits and optional fraction as a double; markers and junk are null."""
    t = trim_space(col)
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast("double"))


def wait_row_rules(raw: DataFrame, keys: tuple[str, ...] = ("source_row",)) -> DataFrame:
    """Per-row cleaning of the sheet rows that ``keys`` name, keeping note rows and odd years (filtered later)."""
    fixes = F.create_map(*[F.lit(x) for kv in INDICATOR_FIXES.items() for x in kv])
    indicator = clean_label("indicator")
    region = title_case(F.coalesce(trim_space("region"), F.lit("Provincial")))
    return raw.select(
        *keys,
        clean_label("reporting_level").alias("reporting_level"),
        clean_label("province").alias("province"),
        region.alias("region"),
        F.coalesce(F.try_element_at(fixes, indicator), indicator).alias("indicator"),
        canonical_label("metric", METRIC_SPELLINGS).alias("metric"),
        calendar_year("data_year").alias("data_year"),
        canonical_label("unit_of_measurement", UNIT_SPELLINGS).alias("unit_of_measurement"),
        numeric_result("indicator_result").alias("indicator_result"),
    )


def clean_wait_times(raw: DataFrame) -> DataFrame:
    """Clean provincial wait rows: calendar years only, numeric results, canonical labels, ids by source_row."""
    kept = wait_row_rules(raw).filter(F.col("data_year").isNotNull())
    numbered = number_by_integer_key(kept, "source_row", "wait_time_id")
    return numbered.select(*CLEAN_WAIT_COLUMNS)


def wait_drop_counts(raw: DataFrame, keys: tuple[str, ...] = ("source_row",)) -> DataFrame:
    """One row: rows in, rows dropped for a non-calendar year, kept rows with a suppressed result, rows out."""
    return wait_row_rules(raw, keys).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("data_year").isNull()).alias("non_calendar_year"),
        F.count_if(F.col("data_year").isNotNull() & F.col("indicator_result").isNull()).alias("suppressed_result"),
    ).withColumn("rows_out", F.col("rows_in") - F.col("non_calendar_year"))


# ------------------------------------------------------------- ingest jobs


@dataclass
class IngestResult:
    """A written clean table and the written row accounting of its cleaning."""

    dataset: str
    path: str
    table: DataFrame
    report: DataFrame


def _ingest(spark: SparkSession, dataset: str, clean: DataFrame, report: DataFrame, out: str) -> IngestResult:
    compile_wide_stages(spark)
    write_parquet(clean, out)
    write_parquet(report, f"{out}_report")
    written = spark.read.parquet(f"{out}_report")
    log.info("%s ingest: %s", dataset, written.first().asDict())
    return IngestResult(dataset, out, spark.read.parquet(out), written)


def ingest_admissions(spark: SparkSession, input_dir: str, out_path: str) -> IngestResult:
    """Read raw admissions with the declared schema, clean, write Parquet, and account for dropped rows."""
    raw = read_raw(spark, input_dir, "admissions")
    return _ingest(spark, "admissions", clean_admissions(raw), admissions_drop_counts(raw), out_path)


def ingest_er_visits(spark: SparkSession, input_dir: str, out_path: str) -> IngestResult:
    """Read raw ER visits with the declared schema, clean, write Parquet, and count unparseable times."""
    raw = read_raw(spark, input_dir, "er_visits")
    return _ingest(spark, "er_visits", clean_er_visits(raw), er_drop_counts(raw), out_path)


def ingest_wait_times(spark: SparkSession, input_dir: str, out_path: str) -> IngestResult:
    """Read the sheet rows (failing with the list of missing columns), clean, write Parquet, count drops."""
    raw = read_raw(spark, input_dir, "wait_times", required=WAIT_TIMES_REQUIRED)
    return _ingest(spark, "wait_times", clean_wait_times(raw), wait_drop_counts(raw), out_path)


def ingest_wait_time_workbooks(spark: SparkSession, folder: str, out_path: str) -> IngestResult:
    """Read sheet ``Table 1`` (header on its second row) of every workbook in ``folder``, clean and write it."""
    text_columns = [c for c in WAIT_TIMES_REQUIRED if c != "source_row"]
    raw = read_workbooks(spark, folder, text_columns, required=text_columns).drop("source_file")
    return _ingest(spark, "wait_times", clean_wait_times(raw), wait_drop_counts(raw), out_path)


def ingest_delivered_workbooks(spark: SparkSession, input_dir: str, out_path: str) -> IngestResult:
    """Clean sheet ``Table 1`` of every workbook in the table ``wait_workbooks``, keyed by workbook and sheet row.

    Workbooks that can't be used are written to ``<out_path>_rejected`` with the
    reason and the columns that they lack; the others are not held up. Each
    workbook is opened once: its rows are written as text, then cleaned.
    """
    columns = [c for c in WAIT_TIMES_REQUIRED if c != "source_row"]
    books = read_raw(spark, input_dir, "wait_workbooks")
    write_parquet(parse_workbooks(books, "workbook_id", columns, required=columns), f"{out_path}_sheets")
    parsed = spark.read.parquet(f"{out_path}_sheets")
    rejected = parsed.where("rejected is not null").select("workbook_id", F.col("rejected").alias("reason"), "missing_columns")
    write_parquet(rejected.join(books.select("workbook_id", "file_name"), "workbook_id"), f"{out_path}_rejected")
    rows, keys = parsed.where("rejected is null"), ("workbook_id", "sheet_row")
    clean = wait_row_rules(rows, keys).where("data_year is not null")
    return _ingest(spark, "wait_workbooks", clean, wait_drop_counts(rows, keys), out_path)


def ingest_csv_exports(spark: SparkSession, admissions_csv: str, er_visits_csv: str, out_dir: str) -> tuple[IngestResult, IngestResult]:
    """Clean the admissions and ER visit exports delivered as headed CSV files; writes both clean tables.

    Both exports are checked before anything is written. A text field may hold
    line breaks, so one CSV file is read by one task; each export is parsed once,
    into ``<out_dir>/raw``, and cleaned from there.
    """
    exports = {"admissions": (admissions_csv, RAW_ADMISSIONS), "er_visits": (er_visits_csv, RAW_ER_VISITS)}
    read = {name: read_csv_export(spark, path, schema) for name, (path, schema) in exports.items()}
    for name, df in read.items():
        write_parquet(df, f"{out_dir}/raw/{name}")
    admissions, visits = (spark.read.parquet(f"{out_dir}/raw/{name}") for name in read)
    return (
        _ingest(spark, "admissions", clean_admissions(admissions), admissions_drop_counts(admissions), f"{out_dir}/admissions"),
        _ingest(spark, "er_visits", clean_er_visits(visits), er_drop_counts(visits), f"{out_dir}/er_visits"),
    )


def ingest_admission_exports(spark: SparkSession, exports: str, out_dir: str) -> IngestResult:
    """Clean a delivery of admissions exports, headed as the source system heads them, into one table.

    Every file's header is checked before anything is written.
    """
    write_parquet(read_csv_export(spark, exports, RAW_ADMISSIONS), f"{out_dir}/raw")
    raw = spark.read.parquet(f"{out_dir}/raw")
    return _ingest(spark, "admissions", clean_admissions(raw), admissions_drop_counts(raw), f"{out_dir}/admissions")


# ------------------------------------------------- check SQL (DuckDB)


_ADM_LABELS = ",\n    ".join(f"{_q.label(c)} AS {c}" for c in ["name", *ADMISSION_LABELS] if c != "blood_type")

# Clean admissions over the raw ``admissions`` view.
CLEAN_ADMISSIONS_SQL = f"""
WITH typed AS (
  SELECT source_row, age, doctor, hospital, room_number,
    {_ADM_LABELS},
    replace({_q.label('blood_type')}, 'Ab', 'AB') AS blood_type,
    {_q.strict_date('date_of_admission')} AS date_of_admission,
    {_q.strict_date('discharge_date')} AS discharge_date,
    {_q.half_even('billing_amount', 2)} AS billing_amount
  FROM admissions
), derived AS (
  SELECT *, CAST(date_diff('day', date_of_admission, discharge_date) AS INTEGER) AS length_of_stay_days,
    CASE WHEN age IS NULL OR age < 0 THEN 'Unknown' WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34'
         WHEN age < 55 THEN '35-54' WHEN age < 75 THEN '55-74' ELSE '75+' END AS age_group
  FROM typed
), kept AS (
  SELECT * FROM derived
  WHERE (length_of_stay_days IS NULL OR length_of_stay_days >= 0) AND (billing_amount IS NULL OR billing_amount >= 0)
)
SELECT CAST(row_number() OVER (ORDER BY source_row) AS BIGINT) AS admission_id, source_row, name, age, gender,
  blood_type, medical_condition, date_of_admission, doctor, hospital, insurance_provider, billing_amount,
  room_number, admission_type, discharge_date, medication, test_results, length_of_stay_days, age_group
FROM kept
"""

_ER_LABELS = ",\n    ".join(f"{_q.label(c)} AS {c}" for c in ER_LABELS)

# Clean ER visits over the raw ``er_visits`` view.
CLEAN_ER_VISITS_SQL = f"""
WITH parsed AS (
  SELECT *, {_q.strict_datetime('visit_date')} AS visit_datetime FROM er_visits
), typed AS (
  SELECT source_row, visit_id, patient_id, hospital_id, hospital_name,
    {_ER_LABELS},
    visit_datetime,
    nurse_to_patient_ratio AS nurse_patient_ratio, specialist_availability AS specialist_count,
    facility_size_beds AS facility_beds,
    CASE WHEN time_to_registration_min >= 0 THEN time_to_registration_min END AS time_to_registration_min,
    CASE WHEN time_to_triage_min >= 0 THEN time_to_triage_min END AS time_to_triage_min,
    CASE WHEN time_to_medical_professional_min >= 0 THEN time_to_medical_professional_min END AS time_to_doctor_min,
    CASE WHEN total_wait_time_min >= 0 THEN total_wait_time_min END AS total_wait_time_min,
    patient_satisfaction
  FROM parsed WHERE visit_datetime IS NOT NULL
)
SELECT source_row, visit_id, patient_id, hospital_id, hospital_name, region, visit_datetime, day_of_week, season,
  time_of_day, urgency_level, nurse_patient_ratio, specialist_count, facility_beds, time_to_registration_min,
  time_to_triage_min, time_to_doctor_min, total_wait_time_min, patient_outcome, patient_satisfaction,
  CAST(visit_datetime AS DATE) AS visit_date, CAST(year(visit_datetime) AS INTEGER) AS visit_year,
  CAST(month(visit_datetime) AS INTEGER) AS visit_month, CAST(hour(visit_datetime) AS INTEGER) AS visit_hour,
  CASE WHEN total_wait_time_min IS NULL THEN 'Unknown' WHEN total_wait_time_min <= 30 THEN 'Fast (<=30 min)'
       WHEN total_wait_time_min <= 120 THEN 'Moderate (31-120 min)' WHEN total_wait_time_min <= 240 THEN 'Slow (121-240 min)'
       ELSE 'Critical (>240 min)' END AS wait_time_category,
  COALESCE(time_to_doctor_min <= CASE urgency_level WHEN 'Critical' THEN 0 WHEN 'High' THEN 15
       WHEN 'Medium' THEN 30 WHEN 'Low' THEN 60 END, false) AS benchmark_met
FROM typed
"""

# Clean provincial wait rows over the raw ``wait_times`` view.
CLEAN_WAIT_TIMES_SQL = f"""
WITH typed AS (
  SELECT source_row,
    {_q.label('reporting_level')} AS reporting_level,
    {_q.label('province')} AS province,
    {_q.title(f"COALESCE({_q.trim('region')}, 'Provincial')")} AS region,
    {_q.label('indicator')} AS indicator0,
    {_q.trim('metric')} AS metric0,
    CASE WHEN regexp_full_match({_q.trim('data_year')}, '\\d{{4}}') THEN TRY_CAST({_q.trim('data_year')} AS INTEGER) END AS data_year,
    {_q.trim('unit_of_measurement')} AS unit0,
    CASE WHEN regexp_full_match({_q.trim('indicator_result')}, '[+-]?\\d+(\\.\\d+)?')
         THEN TRY_CAST({_q.trim('indicator_result')} AS DOUBLE) END AS indicator_result
  FROM wait_times
), kept AS (
  SELECT source_row, reporting_level, province, region,
    CASE indicator0 WHEN 'Cabg' THEN 'CABG' WHEN 'Ct Scan' THEN 'CT Scan' WHEN 'Mri Scan' THEN 'MRI Scan' ELSE indicator0 END AS indicator,
    CASE lower(metric0) WHEN '50th percentile' THEN '50th Percentile' WHEN '90th percentile' THEN '90th Percentile'
         WHEN 'volume' THEN 'Volume' WHEN '% meeting benchmark' THEN '% Meeting Benchmark' ELSE metric0 END AS metric,
    data_year,
    CASE lower(unit0) WHEN 'days' THEN 'Days' WHEN 'number of cases' THEN 'Number of cases'
         WHEN 'percent' THEN 'Percent' WHEN '%' THEN 'Percent' ELSE unit0 END AS unit_of_measurement,
    indicator_result
  FROM typed WHERE data_year IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY source_row) AS BIGINT) AS wait_time_id, source_row, reporting_level, province,
  region, indicator, metric, data_year, unit_of_measurement, indicator_result
FROM kept
"""
