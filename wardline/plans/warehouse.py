"""The nine-table star schema: six dimensions and three facts.

Dimensions get gapless surrogate keys in code-point order of their natural
key; facts resolve natural keys to those surrogates with left joins, and
rows whose keys do not resolve are set apart rather than loaded.

Join strategy: none of the dimension joins is forced to broadcast. Patient
and hospital dimensions grow with the facts, so adaptive execution picks a
broadcast only when the runtime size is under the threshold, and otherwise
keeps a sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_
from types import SimpleNamespace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardline.functions.dates import calendar_columns
from wardline.operators.keys import number_by_order
from wardline.operators.relational import keep_first, lookup_key, source_label
from wardline.plans import cleaning
from wardline.sources.tables import write_parquet

log = logging.getLogger(__name__)

UNMATCHED_SCHEMA = "fact string, key_column string, unmatched_rows long"

COUNTRY = "Canada"

# Preference among reporting levels when several rows share the fact grain;
# any other level ranks after these.
LEVEL_PRIORITY = ["Provincial", "Regional", "National"]

DIMENSIONS = ["dim_date", "dim_patient", "dim_hospital", "dim_condition", "dim_region", "dim_procedure"]
FACTS = ["fact_admissions", "fact_er_visits", "fact_provincial_wait_times"]


# ---------------------------------------------------------------- dimensions


def dim_date(admissions: DataFrame, er_visits: DataFrame | None = None) -> DataFrame:
    """Every distinct admission, discharge and visit date present, with calendar columns."""
    parts = [
        admissions.select(F.col("date_of_admission").alias("d")),
        admissions.select(F.col("discharge_date").alias("d")),
    ]
    if er_visits is not None:
        parts.append(er_visits.select(F.col("visit_date").alias("d")))
    dates = parts[0]
    for p in parts[1:]:
        dates = dates.unionByName(p)
    distinct = dates.where(F.col("d").isNotNull()).distinct()
    cal = calendar_columns(F.col("d"))
    return distinct.select(*[c.alias(n) for n, c in cal.items()])


def dim_patient(admissions: DataFrame) -> DataFrame:
    """One row per distinct clean name with the attributes of its first row by ``source_row``."""
    attrs = ["age", "age_group", "gender", "blood_type"]
    firsts = keep_first(admissions.where(F.col("name").isNotNull()), ["name"], "source_row", attrs)
    keyed = number_by_order(firsts, ["name"], "patient_id")
    return keyed.select("patient_id", F.col("name").alias("patient_name"), *attrs)


def dim_hospital(admissions: DataFrame, er_visits: DataFrame | None = None) -> DataFrame:
    """Hospital names of both sources, labelled by source, with the first ER row's region and beds."""
    adm = admissions.select(F.col("hospital").alias("hospital_name"))
    if er_visits is None:
        er = adm.limit(0)
        er_attrs = adm.limit(0).select("hospital_name", F.lit(None).cast("string").alias("region"),
                                       F.lit(None).cast("long").alias("facility_beds"))
    else:
        er = er_visits.select("hospital_name")
        er_attrs = keep_first(
            er_visits.where(F.col("hospital_name").isNotNull()), ["hospital_name"], "source_row",
            ["region", "facility_beds"],
        )
    labelled = source_label(adm, er, "hospital_name", "admissions", "er")
    joined = labelled.join(er_attrs, "hospital_name", "left")
    keyed = number_by_order(joined, ["hospital_name"], "hospital_id")
    return keyed.select("hospital_id", "hospital_name", "region", "facility_beds", "source")


def dim_condition(admissions: DataFrame) -> DataFrame:
    """One row per condition with the medication of its first row by ``source_row``."""
    firsts = keep_first(
        admissions.where(F.col("medical_condition").isNotNull()), ["medical_condition"], "source_row",
        ["medication"],
    )
    keyed = number_by_order(firsts, ["medical_condition"], "condition_id")
    return keyed.select(
        "condition_id",
        F.col("medical_condition").alias("condition_name"),
        F.col("medication").alias("typical_medication"),
    )


def common_medication(admissions: DataFrame) -> DataFrame:
    """Each condition's most common medication and how many of its admissions have it.

    A tie goes to the first in code-point order. Without any medication the
    count is 0.
    """
    counts = admissions.where(F.col("medical_condition").isNotNull()).groupBy("medical_condition", "medication").agg(F.count("medication").alias("n"))
    # Null is the greatest here, so it wins only when a condition has nothing else.
    rank = F.struct(-F.col("n"), F.col("medication").isNull(), "medication")
    best = counts.groupBy("medical_condition").agg(F.min_by(F.struct("medication", "n"), rank).alias("best"))
    return best.select(F.col("medical_condition").alias("condition_name"), F.col("best.medication").alias("typical_medication"), F.col("best.n").alias("admissions"))


def dim_region(er_visits: DataFrame, wait_times: DataFrame) -> DataFrame:
    """ER regions (province null) and provinces (province = name) in one table."""
    er = er_visits.select(F.col("region").alias("region_name")).where(F.col("region_name").isNotNull()).distinct()
    er = er.withColumn("province", F.lit(None).cast("string"))
    prov = wait_times.select(F.col("province").alias("region_name")).where(F.col("region_name").isNotNull())
    prov = prov.distinct().withColumn("province", F.col("region_name"))
    rows = er.unionByName(prov).withColumn("country", F.lit(COUNTRY))
    order = [F.col("country").asc(), F.col("province").asc_nulls_last(), F.col("region_name").asc()]
    keyed = number_by_order(rows, order, "region_id")
    return keyed.select("region_id", "region_name", "province", "country")


def dim_procedure(wait_times: DataFrame) -> DataFrame:
    """Distinct procedures (indicators); benchmark and category are not known."""
    names = wait_times.select(F.col("indicator").alias("procedure_name")).where(
        F.col("procedure_name").isNotNull()
    ).distinct()
    keyed = number_by_order(names, ["procedure_name"], "procedure_id")
    return keyed.select(
        "procedure_id",
        "procedure_name",
        F.lit(None).cast("int").alias("benchmark_days"),
        F.lit(None).cast("string").alias("procedure_category"),
    )


# --------------------------------------------------------------------- facts


@dataclass
class FactBuild:
    """Clean rows with their looked-up keys, and how the fact is made of those whose keys were all found."""

    name: str
    looked_up: DataFrame
    key_columns: list[str]
    load: Callable[[DataFrame], DataFrame]

    @property
    def _resolved(self) -> F.Column:
        return reduce(and_, [F.col(k).isNotNull() for k in self.key_columns])

    @property
    def fact(self) -> DataFrame:
        return self.load(self.looked_up.where(self._resolved))

    @property
    def unresolved(self) -> DataFrame:
        """The clean rows that lack a key."""
        return self.looked_up.where(~self._resolved)

    def stored(self, folder: str) -> tuple[FactBuild, DataFrame]:
        """Write the looked-up rows, so that fact and quarantine read them instead of looking up again.

        The job that writes them also counts, for each key column, the rows
        whose lookup found nothing. Returns the build over the written rows and
        these counts, one row per key column.
        """
        spark, path, seen = self.looked_up.sparkSession, f"{folder}/{self.name}", Observation()
        missing = [F.count_if(F.col(k).isNull()).alias(k) for k in self.key_columns]
        write_parquet(self.looked_up.observe(seen, *missing), path)
        counts = [(self.name, k, int(seen.get.get(k) or 0)) for k in self.key_columns]
        for _, key, n in counts:
            log.info("%s: %d rows without %s", self.name, n, key)
        return replace(self, looked_up=spark.read.parquet(path)), spark.createDataFrame(counts, UNMATCHED_SCHEMA)


FACT_ADMISSION_COLUMNS = [
    "admission_id",
    "patient_id",
    "hospital_id",
    "condition_id",
    "admission_date_id",
    "discharge_date_id",
    "doctor",
    "insurance_provider",
    "admission_type",
    "room_number",
    "billing_amount",
    "length_of_stay_days",
    "medication",
    "test_results",
]


def fact_admissions(
    admissions: DataFrame, patients: DataFrame, hospitals: DataFrame, conditions: DataFrame, dates: DataFrame
) -> FactBuild:
    """Admissions with patient, hospital (any source), condition and two date keys."""
    df = lookup_key(admissions, patients, "name", "patient_name", "patient_id")
    df = lookup_key(df, hospitals, "hospital", "hospital_name", "hospital_id")
    df = lookup_key(df, conditions, "medical_condition", "condition_name", "condition_id")
    df = lookup_key(df, dates, "date_of_admission", "full_date", "date_id", "admission_date_id")
    df = lookup_key(df, dates, "discharge_date", "full_date", "date_id", "discharge_date_id")
    df = df.withColumn("billing_amount", F.col("billing_amount").try_cast("decimal(10,2)"))
    keys = ["patient_id", "hospital_id", "condition_id", "admission_date_id", "discharge_date_id"]
    return FactBuild("fact_admissions", df, keys, lambda rows: rows.select(*FACT_ADMISSION_COLUMNS))


FACT_ER_COLUMNS = [
    "source_row",
    "visit_id",
    "patient_id",
    "hospital_id",
    "region_id",
    "visit_date_id",
    "visit_hour",
    "visit_year",
    "visit_month",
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
    "wait_time_category",
    "benchmark_met",
    "patient_outcome",
    "patient_satisfaction",
]


def fact_er_visits(er_visits: DataFrame, hospitals: DataFrame, regions: DataFrame, dates: DataFrame) -> FactBuild:
    """ER visits with hospital, ER-region and date keys; the source hospital code is replaced."""
    er_regions = regions.where(F.col("province").isNull())
    df = er_visits.drop("hospital_id")
    df = lookup_key(df, hospitals, "hospital_name", "hospital_name", "hospital_id")
    df = lookup_key(df, er_regions, "region", "region_name", "region_id")
    df = lookup_key(df, dates, "visit_date", "full_date", "date_id", "visit_date_id")
    return FactBuild("fact_er_visits", df, ["hospital_id", "region_id", "visit_date_id"], lambda rows: rows.select(*FACT_ER_COLUMNS))


FACT_WAIT_COLUMNS = [
    "wait_time_id",
    "procedure_id",
    "region_id",
    "reporting_level",
    "data_year",
    "metric",
    "unit_of_measurement",
    "indicator_result",
]


def level_rank(level: str = "reporting_level"):
    """Preference rank of a reporting level: Provincial 1, Regional 2, National 3, anything else 4."""
    expr = F.when(F.lit(False), F.lit(0))
    for i, name in enumerate(LEVEL_PRIORITY, start=1):
        expr = expr.when(F.col(level) == name, F.lit(i))
    return expr.otherwise(F.lit(len(LEVEL_PRIORITY) + 1))


def fact_provincial_wait_times(wait_times: DataFrame, procedures: DataFrame, regions: DataFrame) -> FactBuild:
    """One row per procedure, province, year and metric, preferring provincial rows; renumbered."""
    provinces = regions.where(F.col("province").isNotNull())
    df = lookup_key(wait_times, procedures, "indicator", "procedure_name", "procedure_id")
    df = lookup_key(df, provinces, "province", "region_name", "region_id")
    return FactBuild("fact_provincial_wait_times", df, ["procedure_id", "region_id"], _preferred_results)


def _preferred_results(rows: DataFrame) -> DataFrame:
    """One of the rows that share a procedure, province, year and metric; renumbered."""
    ranked = rows.withColumn("_rank", level_rank())
    grain = ["procedure_id", "region_id", "data_year", "metric"]
    values = ["reporting_level", "unit_of_measurement", "indicator_result", "_rank", "wait_time_id"]
    best = keep_first(ranked, grain, F.struct("_rank", "wait_time_id"), values)
    best = best.withColumnRenamed("wait_time_id", "_old_id")
    renumbered = number_by_order(best, ["_rank", "_old_id"], "wait_time_id")
    return renumbered.withColumn(
        "indicator_result", F.col("indicator_result").try_cast("decimal(10,2)")
    ).select(*FACT_WAIT_COLUMNS)


# ------------------------------------------------------------------ the star


class Star:
    """The nine tables of the star schema over three clean datasets, each built on first use.

    Building a dimension numbers its keys (one job), so a report that needs
    two dimensions builds only those two.
    """

    def __init__(self, admissions: DataFrame, er_visits: DataFrame, wait_times: DataFrame):
        self._inputs = SimpleNamespace(admissions=admissions, er_visits=er_visits, wait_times=wait_times)

    @classmethod
    def over(cls, inputs) -> Star:
        """The star over an object with the three datasets as attributes.

        Each is asked for when a table needs it, so a wait-time report never
        prepares the admissions.
        """
        star = cls.__new__(cls)
        star._inputs = inputs
        return star

    def with_dimensions(self, dimensions: dict[str, DataFrame]) -> Star:
        """The same star, whose facts look their keys up in the given dimension tables."""
        star = self.over(self._inputs)
        star.__dict__ |= dimensions
        return star

    @property
    def _adm(self) -> DataFrame:
        return self._inputs.admissions

    @property
    def _er(self) -> DataFrame:
        return self._inputs.er_visits

    @property
    def _wait(self) -> DataFrame:
        return self._inputs.wait_times

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self._adm, self._er)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return dim_patient(self._adm)

    @cached_property
    def dim_hospital(self) -> DataFrame:
        return dim_hospital(self._adm, self._er)

    @cached_property
    def dim_condition(self) -> DataFrame:
        return dim_condition(self._adm)

    @cached_property
    def dim_region(self) -> DataFrame:
        return dim_region(self._er, self._wait)

    @cached_property
    def dim_procedure(self) -> DataFrame:
        return dim_procedure(self._wait)

    @cached_property
    def admissions_build(self) -> FactBuild:
        return fact_admissions(self._adm, self.dim_patient, self.dim_hospital, self.dim_condition, self.dim_date)

    @cached_property
    def er_visits_build(self) -> FactBuild:
        return fact_er_visits(self._er, self.dim_hospital, self.dim_region, self.dim_date)

    @cached_property
    def waits_build(self) -> FactBuild:
        return fact_provincial_wait_times(self._wait, self.dim_procedure, self.dim_region)

    @property
    def fact_admissions(self) -> DataFrame:
        return self.admissions_build.fact

    @property
    def fact_er_visits(self) -> DataFrame:
        return self.er_visits_build.fact

    @property
    def fact_provincial_wait_times(self) -> DataFrame:
        return self.waits_build.fact

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSIONS}

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSIONS + FACTS}

    def fact_builds(self) -> list[FactBuild]:
        return [self.admissions_build, self.er_visits_build, self.waits_build]


def build_dimensions(admissions: DataFrame, er_visits: DataFrame, wait_times: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions."""
    return build_star(admissions, er_visits, wait_times).dimensions()


def build_star(admissions: DataFrame, er_visits: DataFrame, wait_times: DataFrame) -> Star:
    """The star schema over the three clean datasets; tables are built when first used."""
    return Star(admissions, er_visits, wait_times)


def dimension_row_counts(dims: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts of the six dimensions."""
    parts = [dims[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Per fact and key column: the clean column that is looked up, and the names it is looked up in.
LOOKUPS = {
    "fact_admissions": {
        "patient_id": ("name", "patient"),
        "hospital_id": ("hospital", "hospital"),
        "condition_id": ("medical_condition", "condition"),
        "admission_date_id": ("date_of_admission", "date"),
        "discharge_date_id": ("discharge_date", "date"),
    },
    "fact_er_visits": {"hospital_id": ("hospital_name", "hospital"), "region_id": ("region", "er_region"), "visit_date_id": ("visit_date", "date")},
    "fact_provincial_wait_times": {"procedure_id": ("indicator", "procedure"), "region_id": ("province", "province")},
}


def looked_up_names(admissions: DataFrame, er_visits: DataFrame, wait_times: DataFrame) -> DataFrame:
    """How many clean rows look each name up: (fact, key_column, dimension, name, n), with a null name of 0 rows per key column."""
    declared = [(fact, key, dimension, None, 0) for fact, keys in LOOKUPS.items() for key, (_, dimension) in keys.items()]
    found = admissions.sparkSession.createDataFrame(declared, "fact string, key_column string, dimension string, name string, n long")
    for (fact, keys), rows in zip(LOOKUPS.items(), (admissions, er_visits, wait_times)):
        pairs = [F.struct(F.lit(key).alias("key_column"), F.lit(dim).alias("dimension"), F.col(column).cast("string").alias("name")) for key, (column, dim) in keys.items()]
        names = rows.select(F.explode(F.array(*pairs)).alias("x")).select(F.lit(fact).alias("fact"), "x.*")
        found = found.unionByName(names.groupBy(*names.columns).agg(F.count(F.lit(1)).alias("n")))
    return found


def unmatched_foreign_keys(names: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per fact and key column, the clean rows whose name is null or in no dimension.

    ``names`` comes from ``looked_up_names``. ``known`` holds the dimensions'
    names (dimension, name); by default they are those of the clean rows, which
    the dimensions are built from. Only distinct names are joined, and no
    dimension is numbered.
    """
    if known is None:
        known = names.select("dimension", "name")
    known = known.where(F.col("name").isNotNull()).distinct().withColumn("known", F.lit(True))
    missing = F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).cast("long")
    return names.join(known, ["dimension", "name"], "left").groupBy("fact", "key_column").agg(missing.alias("unmatched_rows"))


def shared_hospital_names(admissions: DataFrame, er_visits: DataFrame) -> DataFrame:
    """Distinct non-null hospital names present in both sources, compared exactly."""
    a = admissions.select(F.col("hospital").alias("hospital_name")).where(F.col("hospital_name").isNotNull())
    e = er_visits.select("hospital_name").where(F.col("hospital_name").isNotNull())
    return a.intersect(e)


# ------------------------------------------------- check SQL (DuckDB)

_DIM_LEVEL_RANK = "CASE reporting_level WHEN 'Provincial' THEN 1 WHEN 'Regional' THEN 2 WHEN 'National' THEN 3 ELSE 4 END"

# The clean datasets, the six dimensions and the three facts as DuckDB CTEs
# over the raw views; each check statement below selects from them.
STAR_CTES_SQL = f"""
clean_admissions AS ({cleaning.CLEAN_ADMISSIONS_SQL}),
clean_er_visits AS ({cleaning.CLEAN_ER_VISITS_SQL}),
clean_wait_times AS ({cleaning.CLEAN_WAIT_TIMES_SQL}),
all_dates AS (
  SELECT date_of_admission AS d FROM clean_admissions UNION SELECT discharge_date FROM clean_admissions
  UNION SELECT visit_date FROM clean_er_visits
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month_num,
    strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day_of_month,
    CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
    isodow(d) >= 6 AS is_weekend, isodow(d) < 6 AS is_weekday
  FROM all_dates WHERE d IS NOT NULL
),
first_by_name AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY source_row) AS rn FROM clean_admissions WHERE name IS NOT NULL
),
dim_patient AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS patient_id, name AS patient_name, age, age_group, gender, blood_type
  FROM first_by_name WHERE rn = 1
),
er_first_hospital AS (
  SELECT hospital_name, region, facility_beds FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_name ORDER BY source_row) AS rn FROM clean_er_visits
    WHERE hospital_name IS NOT NULL) WHERE rn = 1
),
hospital_names AS (
  SELECT name, bool_or(src = 'a') AS in_a, bool_or(src = 'e') AS in_e FROM (
    SELECT hospital AS name, 'a' AS src FROM clean_admissions WHERE hospital IS NOT NULL
    UNION ALL SELECT hospital_name, 'e' FROM clean_er_visits WHERE hospital_name IS NOT NULL) GROUP BY name
),
dim_hospital AS (
  SELECT CAST(row_number() OVER (ORDER BY h.name) AS BIGINT) AS hospital_id, h.name AS hospital_name, f.region,
    f.facility_beds, CASE WHEN in_a AND in_e THEN 'both' WHEN in_a THEN 'admissions' ELSE 'er' END AS source
  FROM hospital_names h LEFT JOIN er_first_hospital f ON f.hospital_name = h.name
),
first_by_condition AS (
  SELECT *, row_number() OVER (PARTITION BY medical_condition ORDER BY source_row) AS rn FROM clean_admissions
  WHERE medical_condition IS NOT NULL
),
dim_condition AS (
  SELECT CAST(row_number() OVER (ORDER BY medical_condition) AS BIGINT) AS condition_id,
    medical_condition AS condition_name, medication AS typical_medication
  FROM first_by_condition WHERE rn = 1
),
region_rows AS (
  SELECT DISTINCT region AS region_name, CAST(NULL AS VARCHAR) AS province FROM clean_er_visits WHERE region IS NOT NULL
  UNION ALL
  SELECT DISTINCT province, province FROM clean_wait_times WHERE province IS NOT NULL
),
dim_region AS (
  SELECT CAST(row_number() OVER (ORDER BY province ASC NULLS LAST, region_name) AS BIGINT) AS region_id,
    region_name, province, 'Canada' AS country
  FROM region_rows
),
dim_procedure AS (
  SELECT CAST(row_number() OVER (ORDER BY indicator) AS BIGINT) AS procedure_id, indicator AS procedure_name,
    CAST(NULL AS INTEGER) AS benchmark_days, CAST(NULL AS VARCHAR) AS procedure_category
  FROM (SELECT DISTINCT indicator FROM clean_wait_times WHERE indicator IS NOT NULL)
),
fact_admissions AS (
  SELECT a.admission_id, p.patient_id, h.hospital_id, c.condition_id, d1.date_id AS admission_date_id,
    d2.date_id AS discharge_date_id, a.doctor, a.insurance_provider, a.admission_type, a.room_number,
    CAST(a.billing_amount AS DECIMAL(10,2)) AS billing_amount, a.length_of_stay_days, a.medication, a.test_results
  FROM clean_admissions a
  JOIN dim_patient p ON p.patient_name = a.name
  JOIN dim_hospital h ON h.hospital_name = a.hospital
  JOIN dim_condition c ON c.condition_name = a.medical_condition
  JOIN dim_date d1 ON d1.full_date = a.date_of_admission
  JOIN dim_date d2 ON d2.full_date = a.discharge_date
),
fact_er_visits AS (
  SELECT v.source_row, v.visit_id, v.patient_id, h.hospital_id, r.region_id, d.date_id AS visit_date_id, v.visit_hour,
    v.visit_year, v.visit_month, v.day_of_week, v.season, v.time_of_day, v.urgency_level, v.nurse_patient_ratio,
    v.specialist_count, v.facility_beds, v.time_to_registration_min, v.time_to_triage_min, v.time_to_doctor_min,
    v.total_wait_time_min, v.wait_time_category, v.benchmark_met, v.patient_outcome, v.patient_satisfaction
  FROM clean_er_visits v
  JOIN dim_hospital h ON h.hospital_name = v.hospital_name
  JOIN dim_region r ON r.region_name = v.region AND r.province IS NULL
  JOIN dim_date d ON d.full_date = v.visit_date
),
wait_resolved AS (
  SELECT w.*, p.procedure_id, r.region_id, {_DIM_LEVEL_RANK} AS level_rank
  FROM clean_wait_times w
  JOIN dim_procedure p ON p.procedure_name = w.indicator
  JOIN dim_region r ON r.region_name = w.province AND r.province IS NOT NULL
),
wait_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY procedure_id, region_id, data_year, metric
                                 ORDER BY level_rank, wait_time_id) AS rn FROM wait_resolved) WHERE rn = 1
),
fact_provincial_wait_times AS (
  SELECT CAST(row_number() OVER (ORDER BY level_rank, wait_time_id) AS BIGINT) AS wait_time_id, procedure_id, region_id,
    reporting_level, data_year, metric, unit_of_measurement, CAST(indicator_result AS DECIMAL(10,2)) AS indicator_result
  FROM wait_best
)
"""


def _star_sql(select: str) -> str:
    return f"WITH {STAR_CTES_SQL}\n{select}"


DIM_DATE_SQL = _star_sql("SELECT * FROM dim_date")
DIM_PATIENT_SQL = _star_sql("SELECT * FROM dim_patient")
DIM_HOSPITAL_SQL = _star_sql("SELECT * FROM dim_hospital")
DIM_CONDITION_SQL = _star_sql("SELECT * FROM dim_condition")
DIM_REGION_SQL = _star_sql("SELECT * FROM dim_region")
DIM_PROCEDURE_SQL = _star_sql("SELECT * FROM dim_procedure")
FACT_ADMISSIONS_SQL = _star_sql("SELECT * FROM fact_admissions")
FACT_ER_VISITS_SQL = _star_sql("SELECT * FROM fact_er_visits")
FACT_PROVINCIAL_WAIT_TIMES_SQL = _star_sql("SELECT * FROM fact_provincial_wait_times")

DIMENSION_ROW_COUNTS_SQL = _star_sql(
    " UNION ALL ".join(f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}" for n in DIMENSIONS)
)

UNMATCHED_FOREIGN_KEYS_SQL = _star_sql("""
SELECT 'fact_admissions' AS fact, k AS key_column, CAST(n AS BIGINT) AS unmatched_rows FROM (
  SELECT 'patient_id' AS k, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_patient p WHERE p.patient_name = a.name)) AS n FROM clean_admissions a
  UNION ALL SELECT 'hospital_id', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_hospital h WHERE h.hospital_name = a.hospital)) FROM clean_admissions a
  UNION ALL SELECT 'condition_id', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_condition c WHERE c.condition_name = a.medical_condition)) FROM clean_admissions a
  UNION ALL SELECT 'admission_date_id', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.full_date = a.date_of_admission)) FROM clean_admissions a
  UNION ALL SELECT 'discharge_date_id', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.full_date = a.discharge_date)) FROM clean_admissions a)
UNION ALL
SELECT 'fact_er_visits', k, CAST(n AS BIGINT) FROM (
  SELECT 'hospital_id' AS k, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_hospital h WHERE h.hospital_name = v.hospital_name)) AS n FROM clean_er_visits v
  UNION ALL SELECT 'region_id', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_region r WHERE r.region_name = v.region AND r.province IS NULL)) FROM clean_er_visits v
  UNION ALL SELECT 'visit_date_id', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.full_date = v.visit_date)) FROM clean_er_visits v)
UNION ALL
SELECT 'fact_provincial_wait_times', k, CAST(n AS BIGINT) FROM (
  SELECT 'procedure_id' AS k, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_procedure p WHERE p.procedure_name = w.indicator)) AS n FROM clean_wait_times w
  UNION ALL SELECT 'region_id', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_region r WHERE r.region_name = w.province AND r.province IS NOT NULL)) FROM clean_wait_times w)
""")

COMMON_MEDICATION_SQL = f"""
SELECT medical_condition AS condition_name, medication AS typical_medication, n AS admissions FROM (
  SELECT medical_condition, medication, count(medication) AS n FROM ({cleaning.CLEAN_ADMISSIONS_SQL})
  WHERE medical_condition IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY medical_condition ORDER BY n DESC, medication NULLS LAST) = 1
"""

SHARED_HOSPITAL_NAMES_SQL = _star_sql("""
SELECT hospital AS hospital_name FROM clean_admissions WHERE hospital IS NOT NULL
INTERSECT SELECT hospital_name FROM clean_er_visits WHERE hospital_name IS NOT NULL
""")
