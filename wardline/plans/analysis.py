"""Exploratory analysis of the raw and clean datasets.

Profiles of the raw tables, frequency tables, summaries, distributions,
box-plot and density data for charts, rates, a province-by-year matrix,
a Welch test, a leakage check, period trends and approximate sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.exact import round_half_even
from wardline.operators import stats
from wardline.plans import cleaning
from wardline.plans import sql_text as _q
from wardline.plans.inputs import CleanInputs
from wardline.sources.schemas import RAW_SCHEMAS
from wardline.sources.tables import read_stored

RAW_TABLES = ["admissions", "er_visits", "wait_times"]

ADMISSION_CATEGORIES = [
    "gender",
    "blood_type",
    "medical_condition",
    "insurance_provider",
    "admission_type",
    "medication",
    "test_results",
    "age_group",
]
ER_CATEGORIES = ["region", "season", "time_of_day", "urgency_level", "patient_outcome", "wait_time_category"]
ER_NUMERIC = [
    "nurse_patient_ratio",
    "specialist_count",
    "facility_beds",
    "time_to_registration_min",
    "time_to_triage_min",
    "time_to_doctor_min",
    "total_wait_time_min",
    "patient_satisfaction",
]

# Features of the ER wait model: four coded text features, then five numbers.
ER_TEXT_FEATURES = ["urgency_level", "time_of_day", "day_of_week", "season"]
ER_NUMBER_FEATURES = ["facility_beds", "nurse_patient_ratio", "specialist_count", "visit_hour", "visit_month"]
ER_FEATURES = ER_TEXT_FEATURES + ER_NUMBER_FEATURES
ER_TARGET = "total_wait_time_min"

HIP = "Hip Replacement"
KNEE = "Knee Replacement"
MEDIAN = "50th Percentile"
YEARS = list(range(2008, 2025))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------- raw profiles


def null_profile(inputs: CleanInputs) -> DataFrame:
    """Per raw table and column: stored type, rows, nulls and null share."""
    return _union([stats.null_profile(read_stored(inputs.spark, inputs.input_dir, t), t) for t in RAW_TABLES])


def distinct_profile(inputs: CleanInputs) -> DataFrame:
    """Exact distinct non-null values of every raw column, as stored."""
    return _union([stats.distinct_profile(read_stored(inputs.spark, inputs.input_dir, t), t) for t in RAW_TABLES])


def empty_columns(inputs: CleanInputs) -> DataFrame:
    """Raw columns that are null in every row."""
    return null_profile(inputs).where(F.col("nulls") == F.col("rows")).select("table_name", "column_name")


# -------------------------------------------------------- clean summaries


def category_frequencies(inputs: CleanInputs) -> DataFrame:
    """Rows per value of the categorical columns of clean admissions and visits."""
    return stats.value_counts(inputs.admissions, "admissions", ADMISSION_CATEGORIES).unionByName(
        stats.value_counts(inputs.er_visits, "er_visits", ER_CATEGORIES)
    )


def numeric_summary(inputs: CleanInputs) -> DataFrame:
    """Count, mean, std and quartiles of the numeric ER visit columns."""
    return stats.describe_columns(inputs.er_visits, ER_NUMERIC)


def billing_distribution(inputs: CleanInputs) -> DataFrame:
    """Mean, median, spread and bias-adjusted skew of clean billing."""
    return stats.distribution_shape(inputs.admissions, "billing_amount")


def stay_by_condition(inputs: CleanInputs) -> DataFrame:
    """Median, mean and std of stay per condition, one decimal."""
    return stats.grouped_center_spread(
        inputs.admissions, "medical_condition", "length_of_stay_days", ("median_days", "mean_days", "std_days")
    )


def wait_by_urgency(inputs: CleanInputs) -> DataFrame:
    """Median, mean and std of total ER wait per urgency, one decimal."""
    return stats.grouped_center_spread(
        inputs.er_visits, "urgency_level", "total_wait_time_min", ("median_min", "mean_min", "std_min")
    )


def billing_histogram(inputs: CleanInputs, bins: int = 50) -> DataFrame:
    """Equal-width bins of clean billing from minimum to maximum."""
    return stats.equal_width_histogram(inputs.admissions, "billing_amount", bins)


def stay_box_by_condition(inputs: CleanInputs) -> DataFrame:
    """Box-plot statistics of stay per condition."""
    return stats.box_stats(inputs.admissions, "medical_condition", "length_of_stay_days")


def billing_box_by_admission_type(inputs: CleanInputs) -> DataFrame:
    """Box-plot statistics of billing per admission type."""
    return stats.box_stats(inputs.admissions, "admission_type", "billing_amount")


def wait_density_by_urgency(inputs: CleanInputs) -> DataFrame:
    """Kernel density of total wait per urgency on a 100-point grid."""
    return stats.gaussian_density(inputs.er_visits, "urgency_level", "total_wait_time_min", 100)


def monthly_admissions(inputs: CleanInputs) -> DataFrame:
    """Admissions per calendar month of admission."""
    adm = inputs.admissions.where(F.col("date_of_admission").isNotNull())
    return adm.groupBy(F.date_format("date_of_admission", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("admissions")
    )


def admission_peak_trough(inputs: CleanInputs) -> DataFrame:
    """The busiest and the quietest month; the earliest month wins a tie."""
    months = monthly_admissions(inputs)
    row = F.struct("month", "admissions")
    picked = months.agg(
        F.min_by(row, F.struct((-F.col("admissions")).alias("a"), F.col("month").alias("m"))).alias("peak"),
        F.min_by(row, F.struct(F.col("admissions").alias("a"), F.col("month").alias("m"))).alias("trough"),
    )
    return picked.select(
        F.explode(
            F.array(
                F.struct(F.lit("peak").alias("kind"), F.col("peak.month").alias("month"), F.col("peak.admissions").alias("admissions")),
                F.struct(F.lit("trough").alias("kind"), F.col("trough.month").alias("month"), F.col("trough.admissions").alias("admissions")),
            )
        ).alias("r")
    ).select("r.kind", "r.month", "r.admissions").where(F.col("month").isNotNull())


def _rate(df: DataFrame, scope: F.Column) -> DataFrame:
    g = df.groupBy(scope.alias("scope")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("benchmark_met")).alias("met")
    )
    return g.select(
        "scope",
        F.col("visits").cast("long"),
        F.col("met").cast("long"),
        round_half_even(F.col("met") * 100.0 / F.col("visits"), 1).alias("pct_met"),
    )


def er_benchmark_rates(inputs: CleanInputs) -> DataFrame:
    """Share of visits meeting the triage benchmark, overall and per urgency level."""
    er = inputs.er_visits
    overall = _rate(er, F.lit("All"))
    per = _rate(er.where(F.col("urgency_level").isNotNull()), F.col("urgency_level"))
    return overall.unionByName(per)


# --------------------------------------------------------- provincial waits


def _provincial_hip(inputs: CleanInputs) -> DataFrame:
    w = inputs.wait_times
    return w.where(
        (F.col("indicator") == HIP)
        & (F.col("metric") == MEDIAN)
        & (F.col("province") != "Canada")
        & (F.col("reporting_level") == "Provincial")
        & F.col("indicator_result").isNotNull()
    )


def province_year_matrix(inputs: CleanInputs) -> DataFrame:
    """Province by year matrix (2008-2024) of mean median hip waits at provincial level."""
    pivoted = _provincial_hip(inputs).groupBy("province").pivot("data_year", YEARS).agg(F.avg("indicator_result"))
    return pivoted.select("province", *[F.col(str(y)).cast("double").alias(f"y{y}") for y in YEARS])


def province_wait_change(inputs: CleanInputs) -> DataFrame:
    """Change in median hip wait from 2008 to 2024 per province with both years."""
    m = province_year_matrix(inputs).where(F.col("y2008").isNotNull() & F.col("y2024").isNotNull())
    change = F.col("y2024") - F.col("y2008")
    pct = F.when(F.col("y2008") != 0, round_half_even(change * 100.0 / F.col("y2008"), 1))
    return m.select(
        "province",
        F.col("y2008").alias("wait_2008"),
        F.col("y2024").alias("wait_2024"),
        change.alias("change_days"),
        pct.alias("pct_change"),
    )


def national_trend_slopes(inputs: CleanInputs) -> DataFrame:
    """Least-squares yearly slope of national median hip and knee waits before and after 2020."""
    w = inputs.wait_times.where(
        (F.col("province") == "Canada")
        & (F.col("metric") == MEDIAN)
        & (F.col("reporting_level") == "National")
        & F.col("indicator").isin(HIP, KNEE)
        & F.col("indicator_result").isNotNull()
    )
    period = F.when(F.col("data_year") <= 2019, F.lit("pre")).when(F.col("data_year") >= 2021, F.lit("post"))
    w = w.withColumn("period", period).where(F.col("period").isNotNull())
    fit = stats.least_squares(w, ["indicator", "period"], "data_year", "indicator_result")
    fit = fit.where(F.col("distinct_x") >= 2)
    return fit.select(
        "indicator",
        "period",
        F.col("slope").cast("double"),
        F.when(F.col("slope") > 0, F.lit("increasing")).otherwise(F.lit("decreasing")).alias("direction"),
    )


# ------------------------------------------------------------------- ER


def urban_rural_wait_test(inputs: CleanInputs) -> DataFrame:
    """Welch t-test of mean total wait, Urban against Rural."""
    t = stats.welch_t_test(inputs.er_visits, "region", "total_wait_time_min", "Urban", "Rural")
    return t.select(
        F.col("n_a").cast("long").alias("n_urban"),
        F.col("n_b").cast("long").alias("n_rural"),
        F.col("mean_a").alias("mean_urban"),
        F.col("mean_b").alias("mean_rural"),
        "mean_diff",
        "t",
        "df",
        "p_value",
        "reject_null",
    )


def modelled_visits(er_visits: DataFrame) -> DataFrame:
    """Visits with every ER wait-model feature and the target present."""
    cond = F.lit(True)
    for c in ER_FEATURES + [ER_TARGET]:
        cond = cond & F.col(c).isNotNull()
    return er_visits.where(cond)


def er_feature_correlation(inputs: CleanInputs) -> DataFrame:
    """Pearson correlation of each coded ER feature with total wait, three decimals."""
    rows = modelled_visits(inputs.er_visits)
    codes = stats.ordinal_codes(rows, ER_TEXT_FEATURES)
    coded = stats.apply_codes(rows, codes, ER_TEXT_FEATURES)
    r = stats.pearson_with(coded, ER_FEATURES, ER_TARGET)
    return r.select("feature", round_half_even(F.col("correlation"), 3).alias("correlation"))


def er_wait_heatmap(inputs: CleanInputs) -> DataFrame:
    """Visits and mean total wait by day of week and time of day."""
    er = inputs.er_visits.where(F.col("day_of_week").isNotNull() & F.col("time_of_day").isNotNull())
    return er.groupBy("day_of_week", "time_of_day").agg(
        F.count(F.lit(1)).cast("long").alias("visits"), F.avg("total_wait_time_min").alias("mean_wait_min")
    )


def approx_wait_quantiles(inputs: CleanInputs, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of total wait per hospital and urgency (sketch-based)."""
    er = inputs.er_visits.where(
        F.col("hospital_name").isNotNull() & F.col("urgency_level").isNotNull() & F.col("total_wait_time_min").isNotNull()
    )
    g = er.groupBy("hospital_name", "urgency_level").agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.percentile_approx("total_wait_time_min", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "hospital_name",
        "urgency_level",
        "visits",
        F.col("_q")[0].cast("long").alias("p50_min"),
        F.col("_q")[1].cast("long").alias("p90_min"),
    )


def approx_distinct_patients(inputs: CleanInputs, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients (HyperLogLog++) per hospital and visit month."""
    er = inputs.er_visits.where(F.col("hospital_name").isNotNull())
    return er.groupBy("hospital_name", F.date_format("visit_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.approx_count_distinct("patient_id", rsd).cast("long").alias("patients"),
    )


# ------------------------------------------------- what cleaning leaves


def _measures(df: DataFrame, dataset: str, measured: list[tuple[str, str]]) -> DataFrame:
    """The given measures of a clean table, and the nulls of every column that has any, in one pass."""
    of = {"min": F.min, "max": F.max, "mean": F.avg, "distinct": F.count_distinct}
    types = dict(df.dtypes)
    cells = []
    for measure, column in measured:
        result = of[measure](column)
        is_day = types[column] == "date"
        cells.append((measure, column, F.lit(None) if is_day else result, result if is_day else F.lit(None)))
    cells += [("nulls", c, F.count_if(F.col(c).isNull()), F.lit(None)) for c in df.columns]
    one = df.agg(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.lit(c).alias("column_name"),
                value.cast("double").alias("value"),
                day.cast("date").alias("day"),
            ).alias(f"m{i}")
            for i, (m, c, value, day) in enumerate(cells)
        ]
    )
    rows = one.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*one.columns)))
    return rows.where("measure <> 'nulls' or value > 0")


def cleaning_report(inputs: CleanInputs) -> DataFrame:
    """What each clean table holds: date or year range, mean measures, distinct provinces and procedures, nulls left."""
    admissions = [("min", "date_of_admission"), ("max", "date_of_admission"), ("mean", "billing_amount"), ("mean", "length_of_stay_days")]
    visits = [("mean", "total_wait_time_min"), ("mean", "time_to_doctor_min")]
    waits = [("min", "data_year"), ("max", "data_year"), ("distinct", "province"), ("distinct", "indicator")]
    return _union(
        [
            _measures(inputs.admissions, "admissions", admissions),
            _measures(inputs.er_visits, "er_visits", visits),
            _measures(inputs.wait_times, "wait_times", waits),
        ]
    )


# ----------------------------------------------------------- reconciliation


def cleaning_reconciliation(inputs: CleanInputs) -> DataFrame:
    """Raw and clean row counts per dataset with the rows removed by each rule."""

    def stacked(df: DataFrame, dataset: str, measures: list[str]) -> DataFrame:
        body = ", ".join(f"'{m}', `{m}`" for m in measures)
        return df.selectExpr(f"stack({len(measures)}, {body}) as (measure, value)").select(
            F.lit(dataset).alias("dataset"), "measure", F.col("value").cast("long")
        )

    adm = stacked(
        cleaning.admissions_drop_counts(inputs.raw("admissions")),
        "admissions",
        ["rows_in", "negative_stay", "negative_billing", "rows_out"],
    )
    er = stacked(cleaning.er_drop_counts(inputs.raw("er_visits")), "er_visits", ["rows_in", "bad_visit_time", "rows_out"])
    wt = stacked(
        cleaning.wait_drop_counts(inputs.raw("wait_times")),
        "wait_times",
        ["rows_in", "non_calendar_year", "suppressed_result", "rows_out"],
    )
    return _union([adm, er, wt])


# ------------------------------------------------- check SQL (DuckDB)

_CLEAN_CTES = (
    f"clean_admissions AS ({cleaning.CLEAN_ADMISSIONS_SQL}),\n"
    f"clean_er_visits AS ({cleaning.CLEAN_ER_VISITS_SQL}),\n"
    f"clean_wait_times AS ({cleaning.CLEAN_WAIT_TIMES_SQL})"
)


def _with_clean(select: str) -> str:
    """Prefix the clean-table CTEs; a statement starting with ``, name AS (...)`` adds its own CTEs."""
    return f"WITH {_CLEAN_CTES}\n{select.lstrip()}"


def _profile_sql(expr: str) -> str:
    parts = []
    for table in RAW_TABLES:
        for field in RAW_SCHEMAS[table].fields:
            parts.append(expr.format(t=table, c=field.name, ty=field.dataType.simpleString()))
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _profile_sql(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    "CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS null_share FROM {t}"
)

DISTINCT_PROFILE_SQL = _profile_sql(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {t}"
)

EMPTY_COLUMNS_SQL = f"SELECT table_name, column_name FROM ({NULL_PROFILE_SQL}) WHERE nulls = rows"


def _frequencies(table: str, dataset: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {table} WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in columns
    )


CATEGORY_FREQUENCIES_SQL = _with_clean(
    _frequencies("clean_admissions", "admissions", ADMISSION_CATEGORIES)
    + "\nUNION ALL "
    + _frequencies("clean_er_visits", "er_visits", ER_CATEGORIES)
)

NUMERIC_SUMMARY_SQL = _with_clean("\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM clean_er_visits"
    for c in ER_NUMERIC
))

BILLING_DISTRIBUTION_SQL = _with_clean("""
, v AS (SELECT billing_amount AS x FROM clean_admissions WHERE billing_amount IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x) AS mean FROM v),
c AS (SELECT avg(power(x - m.mean, 2)) AS m2, avg(power(x - m.mean, 3)) AS m3 FROM v, m)
SELECT CAST(m.n AS BIGINT) AS n, m.mean, (SELECT quantile_cont(x, 0.5) FROM v) AS median,
  (SELECT stddev_samp(x) FROM v) AS std,
  CASE WHEN m.n > 2 THEN c.m3 / power(c.m2, 1.5) * sqrt(m.n * (m.n - 1)) / (m.n - 2) END AS skew
FROM m, c
""").replace(")\n, v AS", "), v AS")


def _center_spread(table: str, group: str, value: str, names: tuple[str, str, str]) -> str:
    return _with_clean(
        f"SELECT {group}, {_q.half_even(f'quantile_cont({value}, 0.5)', 1)} AS {names[0]}, "
        f"{_q.half_even(f'avg({value})', 1)} AS {names[1]}, {_q.half_even(f'stddev_samp({value})', 1)} AS {names[2]} "
        f"FROM {table} WHERE {group} IS NOT NULL GROUP BY {group}"
    )


STAY_BY_CONDITION_SQL = _center_spread("clean_admissions", "medical_condition", "length_of_stay_days",
                                       ("median_days", "mean_days", "std_days"))
WAIT_BY_URGENCY_SQL = _center_spread("clean_er_visits", "urgency_level", "total_wait_time_min",
                                     ("median_min", "mean_min", "std_min"))

BILLING_HISTOGRAM_SQL = _with_clean("""
, v AS (SELECT billing_amount AS x FROM clean_admissions WHERE billing_amount IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
counted AS (
  SELECT CAST(CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((x - b.lo) / ((b.hi - b.lo) / 50)), 49) END AS INTEGER) AS bin,
         count(*) AS rows
  FROM v, b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * ((b.hi - b.lo) / 50) AS bin_start,
  b.lo + (g.bin + 1) * ((b.hi - b.lo) / 50) AS bin_end, CAST(COALESCE(c.rows, 0) AS BIGINT) AS rows
FROM b, (SELECT range AS bin FROM range(50)) g LEFT JOIN counted c ON c.bin = g.bin
""")


def _box(table: str, group: str, value: str) -> str:
    return _with_clean(f"""
, v AS (SELECT {group} AS g, CAST({value} AS DOUBLE) AS x FROM {table} WHERE {group} IS NOT NULL AND {value} IS NOT NULL),
q AS (SELECT g, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g)
SELECT q.g AS {group}, q.q1, q.median, q.q3,
  min(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM v JOIN q ON q.g = v.g GROUP BY q.g, q.q1, q.median, q.q3
""")


STAY_BOX_BY_CONDITION_SQL = _box("clean_admissions", "medical_condition", "length_of_stay_days")
BILLING_BOX_BY_ADMISSION_TYPE_SQL = _box("clean_admissions", "admission_type", "billing_amount")

WAIT_DENSITY_BY_URGENCY_SQL = _with_clean("""
, v AS (SELECT urgency_level AS u, CAST(total_wait_time_min AS DOUBLE) AS x FROM clean_er_visits
        WHERE urgency_level IS NOT NULL AND total_wait_time_min IS NOT NULL),
s AS (SELECT u, count(*) AS n, stddev_samp(x) * power(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
      FROM v GROUP BY u HAVING count(*) >= 2 AND stddev_samp(x) > 0),
grid AS (SELECT s.*, CAST(p.range AS INTEGER) AS point,
         (lo - 2 * h) + p.range * ((hi + 2 * h) - (lo - 2 * h)) / 99 AS wait_min FROM s, range(100) p)
SELECT grid.u AS urgency_level, grid.point, grid.wait_min,
  sum(exp(-power((grid.wait_min - v.x) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN v ON v.u = grid.u GROUP BY grid.u, grid.point, grid.wait_min, grid.n, grid.h
""")

_MONTHLY_SELECT = (
    "SELECT strftime(date_of_admission, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS admissions "
    "FROM clean_admissions WHERE date_of_admission IS NOT NULL GROUP BY 1"
)
MONTHLY_ADMISSIONS_SQL = _with_clean(_MONTHLY_SELECT)

ADMISSION_PEAK_TROUGH_SQL = _with_clean(f"""
, m AS ({_MONTHLY_SELECT})
SELECT 'peak' AS kind, month, admissions FROM (SELECT * FROM m ORDER BY admissions DESC, month LIMIT 1)
UNION ALL
SELECT 'trough', month, admissions FROM (SELECT * FROM m ORDER BY admissions, month LIMIT 1)
""")

ER_BENCHMARK_RATES_SQL = _with_clean(f"""
SELECT 'All' AS scope, CAST(count(*) AS BIGINT) AS visits, CAST(count(*) FILTER (WHERE benchmark_met) AS BIGINT) AS met,
  {_q.half_even("count(*) FILTER (WHERE benchmark_met) * 100.0 / count(*)", 1)} AS pct_met FROM clean_er_visits
UNION ALL
SELECT urgency_level, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE benchmark_met) AS BIGINT),
  {_q.half_even("count(*) FILTER (WHERE benchmark_met) * 100.0 / count(*)", 1)}
FROM clean_er_visits WHERE urgency_level IS NOT NULL GROUP BY urgency_level
""")

_HIP_ROWS = ("FROM clean_wait_times WHERE indicator = 'Hip Replacement' AND metric = '50th Percentile' "
             "AND province <> 'Canada' AND reporting_level = 'Provincial' AND indicator_result IS NOT NULL")

PROVINCE_YEAR_MATRIX_SQL = _with_clean(
    "SELECT province, "
    + ", ".join(f"avg(indicator_result) FILTER (WHERE data_year = {y}) AS y{y}" for y in YEARS)
    + f" {_HIP_ROWS} GROUP BY province"
)

PROVINCE_WAIT_CHANGE_SQL = _with_clean(f"""
, m AS (SELECT province, avg(indicator_result) FILTER (WHERE data_year = 2008) AS w0,
               avg(indicator_result) FILTER (WHERE data_year = 2024) AS w1 {_HIP_ROWS} GROUP BY province)
SELECT province, w0 AS wait_2008, w1 AS wait_2024, w1 - w0 AS change_days,
  CASE WHEN w0 <> 0 THEN {_q.half_even("(w1 - w0) * 100.0 / w0", 1)} END AS pct_change
FROM m WHERE w0 IS NOT NULL AND w1 IS NOT NULL
""")

NATIONAL_TREND_SLOPES_SQL = _with_clean("""
, p AS (SELECT indicator, CASE WHEN data_year <= 2019 THEN 'pre' WHEN data_year >= 2021 THEN 'post' END AS period,
               CAST(data_year AS DOUBLE) AS x, indicator_result AS y
        FROM clean_wait_times WHERE province = 'Canada' AND metric = '50th Percentile' AND reporting_level = 'National'
          AND indicator IN ('Hip Replacement', 'Knee Replacement') AND indicator_result IS NOT NULL)
SELECT indicator, period, regr_slope(y, x) AS slope,
  CASE WHEN regr_slope(y, x) > 0 THEN 'increasing' ELSE 'decreasing' END AS direction
FROM p WHERE period IS NOT NULL GROUP BY indicator, period HAVING count(DISTINCT x) >= 2
""")

ER_WAIT_HEATMAP_SQL = _with_clean(
    "SELECT day_of_week, time_of_day, CAST(count(*) AS BIGINT) AS visits, avg(total_wait_time_min) AS mean_wait_min "
    "FROM clean_er_visits WHERE day_of_week IS NOT NULL AND time_of_day IS NOT NULL GROUP BY 1, 2"
)

_MODELLED = " AND ".join(f"{c} IS NOT NULL" for c in ER_FEATURES + [ER_TARGET])
ER_FEATURE_CORRELATION_SQL = _with_clean(
    f"\n, kept AS (SELECT * FROM clean_er_visits WHERE {_MODELLED}),\ncoded AS (SELECT "
    + ", ".join(f"CAST(dense_rank() OVER (ORDER BY {c}) - 1 AS DOUBLE) AS {c}" for c in ER_TEXT_FEATURES)
    + ", " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in ER_NUMBER_FEATURES)
    + f", CAST({ER_TARGET} AS DOUBLE) AS y FROM kept)\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS feature, CASE WHEN stddev_samp({c}) > 0 AND stddev_samp(y) > 0 THEN "
        f"{_q.half_even(f'covar_samp({c}, y) / (stddev_samp({c}) * stddev_samp(y))', 3)} END AS correlation FROM coded"
        for c in ER_FEATURES
    )
)

CLEANING_RECONCILIATION_SQL = f"""
WITH a AS (
  SELECT count(*) AS rows_in,
    count(*) FILTER (WHERE date_diff('day', {_q.strict_date('date_of_admission')}, {_q.strict_date('discharge_date')}) < 0) AS neg_stay,
    count(*) FILTER (WHERE COALESCE(date_diff('day', {_q.strict_date('date_of_admission')}, {_q.strict_date('discharge_date')}) >= 0, true)
                       AND {_q.half_even('billing_amount', 2)} < 0) AS neg_bill
  FROM admissions),
e AS (SELECT count(*) AS rows_in, count(*) FILTER (WHERE ({_q.strict_datetime('visit_date')}) IS NULL) AS bad FROM er_visits),
w AS (
  SELECT count(*) AS rows_in,
    count(*) FILTER (WHERE NOT COALESCE(regexp_full_match({_q.trim('data_year')}, '\\d{{4}}'), false)) AS non_year,
    count(*) FILTER (WHERE COALESCE(regexp_full_match({_q.trim('data_year')}, '\\d{{4}}'), false)
                       AND NOT COALESCE(regexp_full_match({_q.trim('indicator_result')}, '[+-]?\\d+(\\.\\d+)?'), false)) AS suppressed
  FROM wait_times)
SELECT 'admissions' AS dataset, 'rows_in' AS measure, CAST(rows_in AS BIGINT) AS value FROM a
UNION ALL SELECT 'admissions', 'negative_stay', neg_stay FROM a
UNION ALL SELECT 'admissions', 'negative_billing', neg_bill FROM a
UNION ALL SELECT 'admissions', 'rows_out', rows_in - neg_stay - neg_bill FROM a
UNION ALL SELECT 'er_visits', 'rows_in', rows_in FROM e
UNION ALL SELECT 'er_visits', 'bad_visit_time', bad FROM e
UNION ALL SELECT 'er_visits', 'rows_out', rows_in - bad FROM e
UNION ALL SELECT 'wait_times', 'rows_in', rows_in FROM w
UNION ALL SELECT 'wait_times', 'non_calendar_year', non_year FROM w
UNION ALL SELECT 'wait_times', 'suppressed_result', suppressed FROM w
UNION ALL SELECT 'wait_times', 'rows_out', rows_in - non_year FROM w
"""
