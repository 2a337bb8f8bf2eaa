"""The five warehouse reports.

Each report joins a fact to one or two dimensions and aggregates. Means and
percentages are computed from exact integer sums (cents, minutes, counts)
and rounded half away from zero, so a value exactly on a half rounds the
same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.exact import cents, percent, rounded_ratio
from wardline.plans import sql_text as _q
from wardline.plans.warehouse import _star_sql

# Performance ratings on the unrounded mean total wait: (inclusive upper bound, label).
RATING_BANDS = [(60, "Good"), (120, "Acceptable")]
RATING_ABOVE = "Needs Improvement"

# Year-over-year trend flags on the change in days.
TREND_THRESHOLD_DAYS = 30

# Risk tiers: percentage points above the overall abnormal rate.
HIGH_RISK_MARGIN = 5
MIN_GROUP_ROWS = 100


def _mean_money(col: str, precision: int = 12) -> F.Column:
    # Mean dollars to the cent = sum of cents over (100 * count), at two places.
    return rounded_ratio(F.sum(cents(F.col(col))), F.count(col) * 100, 2, precision)


def _mean_int(col: str, scale: int, precision: int) -> F.Column:
    return rounded_ratio(F.sum(F.col(col).cast("decimal(38,0)")), F.count(col), scale, precision)


def kpi_summary(fact_admissions: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per admission year: volume, mean and total billing, mean stay, and the test-result mix."""
    df = fact_admissions.join(dim_date, fact_admissions["admission_date_id"] == dim_date["date_id"])
    rows = F.count(F.lit(1))
    agg = df.groupBy(F.col("year").alias("admission_year")).agg(
        rows.alias("total_admissions"),
        _mean_money("billing_amount").alias("avg_billing_cad"),
        _mean_int("length_of_stay_days", 1, 6).alias("avg_los_days"),
        percent(F.count_if(F.col("test_results") == "Normal"), rows).alias("pct_normal"),
        percent(F.count_if(F.col("test_results") == "Abnormal"), rows).alias("pct_abnormal"),
        percent(F.count_if(F.col("test_results") == "Inconclusive"), rows).alias("pct_inconclusive"),
        F.sum("billing_amount").cast("decimal(15,2)").alias("total_billing_cad"),
    )
    return agg.select(
        F.col("admission_year").cast("int"),
        F.col("total_admissions").cast("long"),
        "avg_billing_cad",
        "avg_los_days",
        "pct_normal",
        "pct_abnormal",
        "pct_inconclusive",
        "total_billing_cad",
    ).orderBy("admission_year")


def er_performance_by_region(fact_er_visits: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Per region and urgency: visits, mean waits, benchmark attainment, extremes and a rating."""
    df = fact_er_visits.join(dim_region.select("region_id", "region_name"), "region_id")
    rows = F.count(F.lit(1))
    met = F.count_if(F.col("benchmark_met"))
    agg = df.groupBy(F.col("region_name").alias("region"), "urgency_level").agg(
        rows.alias("total_visits"),
        _mean_int("total_wait_time_min", 1, 10).alias("avg_total_wait_min"),
        _mean_int("time_to_doctor_min", 1, 10).alias("avg_time_to_doctor_min"),
        met.alias("visits_meeting_benchmark"),
        percent(met, rows).alias("pct_benchmark_met"),
        F.min("total_wait_time_min").alias("min_wait_min"),
        F.max("total_wait_time_min").alias("max_wait_min"),
        F.sum("total_wait_time_min").alias("_wait_sum"),
        F.count("total_wait_time_min").alias("_wait_n"),
    )
    rating = F.when(F.col("_wait_n") == 0, F.lit(RATING_ABOVE))
    for bound, label in RATING_BANDS:
        rating = rating.when(F.col("_wait_sum") <= F.col("_wait_n") * bound, F.lit(label))
    rating = rating.otherwise(F.lit(RATING_ABOVE))
    return agg.select(
        "region",
        "urgency_level",
        F.col("total_visits").cast("long"),
        "avg_total_wait_min",
        "avg_time_to_doctor_min",
        F.col("visits_meeting_benchmark").cast("long"),
        "pct_benchmark_met",
        "min_wait_min",
        "max_wait_min",
        rating.alias("performance_rating"),
    ).orderBy(F.asc_nulls_last("region"), F.asc_nulls_last("urgency_level"))


def billing_by_condition(fact_admissions: DataFrame, dim_condition: DataFrame) -> DataFrame:
    """Billing and stay per condition and admission type, ranked by mean billing within the type."""
    df = fact_admissions.join(dim_condition.select("condition_id", "condition_name"), "condition_id")
    agg = df.groupBy(F.col("condition_name").alias("condition"), "admission_type").agg(
        F.count(F.lit(1)).alias("total_admissions"),
        _mean_money("billing_amount").alias("avg_billing_cad"),
        F.min("billing_amount").cast("decimal(12,2)").alias("min_billing_cad"),
        F.max("billing_amount").cast("decimal(12,2)").alias("max_billing_cad"),
        F.sum("billing_amount").cast("decimal(15,2)").alias("total_billing_cad"),
        _mean_int("length_of_stay_days", 1, 6).alias("avg_los_days"),
        (F.sum(cents(F.col("billing_amount"))) / F.count("billing_amount")).alias("_mean_cents"),
    )
    # A group holds few rows per admission type, so the ranking window is small.
    w = Window.partitionBy("admission_type").orderBy(F.desc_nulls_last("_mean_cents"))
    return agg.select(
        "condition",
        "admission_type",
        F.col("total_admissions").cast("long"),
        "avg_billing_cad",
        "min_billing_cad",
        "max_billing_cad",
        "total_billing_cad",
        "avg_los_days",
        F.rank().over(w).cast("int").alias("billing_rank_within_type"),
    ).orderBy(F.asc_nulls_last("admission_type"), "billing_rank_within_type", "condition")


PROCEDURES_TRACKED = ["Hip Replacement", "Knee Replacement"]
MEDIAN_METRIC = "50th Percentile"
NATIONAL_NAME = "Canada"


def provincial_wait_trends(
    fact_waits: DataFrame, dim_region: DataFrame, dim_procedure: DataFrame
) -> DataFrame:
    """Year-over-year change of median hip and knee waits per province, with a trend flag."""
    df = fact_waits.join(dim_region.select("region_id", "region_name"), "region_id").join(
        dim_procedure.select("procedure_id", "procedure_name"), "procedure_id"
    )
    df = df.where(
        F.col("procedure_name").isin(*PROCEDURES_TRACKED)
        & (F.col("metric") == MEDIAN_METRIC)
        & (F.col("region_name") != NATIONAL_NAME)
    )
    # One series per province and procedure: at most one row per year.
    w = Window.partitionBy("region_name", "procedure_name").orderBy("data_year")
    p50 = F.col("indicator_result").cast("decimal(10,2)")
    prior = F.lag(p50).over(w)
    df = df.select(
        F.col("region_name").alias("province"),
        "procedure_name",
        F.col("data_year").cast("int"),
        p50.alias("p50_wait_days"),
        prior.alias("prior_year_p50_wait_days"),
    )
    change = (F.col("p50_wait_days") - F.col("prior_year_p50_wait_days")).cast("decimal(10,2)")
    df = df.withColumn("yoy_change_days", change)
    pct = rounded_ratio(
        cents(F.col("yoy_change_days")) * 100, cents(F.col("prior_year_p50_wait_days")), 1, 6
    )
    flag = (
        F.when(F.col("yoy_change_days").isNull(), F.lit("Baseline Year"))
        .when(F.col("yoy_change_days") > TREND_THRESHOLD_DAYS, F.lit("Significant Increase"))
        .when(F.col("yoy_change_days") < -TREND_THRESHOLD_DAYS, F.lit("Significant Decrease"))
        .otherwise(F.lit("Stable"))
    )
    return df.withColumn("yoy_pct_change", pct).withColumn("trend_flag", flag).orderBy(
        "province", "procedure_name", "data_year"
    )


def patient_risk_profile(fact_admissions: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Abnormal-test rate per age group and admission type against the overall rate, with a tier."""
    df = fact_admissions.join(dim_patient.select("patient_id", "age_group"), "patient_id")
    groups = df.groupBy("age_group", "admission_type").agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(F.col("test_results") == "Abnormal").alias("abnormal_count"),
        _mean_money("billing_amount").alias("avg_billing_cad"),
        _mean_int("length_of_stay_days", 1, 6).alias("avg_los_days"),
    )
    # The grouped table has one row per age group and admission type, so the
    # overall rate is a window over that small table (small groups included).
    everything = Window.partitionBy(F.lit(1))
    groups = groups.withColumn(
        "overall_pct_abnormal",
        percent(F.sum("abnormal_count").over(everything), F.sum("total_patients").over(everything)),
    )
    shown = groups.where(F.col("total_patients") >= MIN_GROUP_ROWS)
    pct = percent(F.col("abnormal_count"), F.col("total_patients"))
    shown = shown.withColumn("pct_abnormal", pct)
    diff = (F.col("pct_abnormal") - F.col("overall_pct_abnormal")).cast("decimal(5,1)")
    tier = (
        F.when(F.col("pct_abnormal") >= F.col("overall_pct_abnormal") + HIGH_RISK_MARGIN, F.lit("High Risk"))
        .when(F.col("pct_abnormal") >= F.col("overall_pct_abnormal"), F.lit("Above Average"))
        .otherwise(F.lit("Normal Range"))
    )
    return shown.select(
        "age_group",
        "admission_type",
        F.col("total_patients").cast("long"),
        F.col("abnormal_count").cast("long"),
        "pct_abnormal",
        "overall_pct_abnormal",
        diff.alias("pct_points_vs_average"),
        "avg_billing_cad",
        "avg_los_days",
        tier.alias("risk_tier"),
    ).orderBy(F.desc("pct_abnormal"), F.desc("total_patients"))


# ------------------------------------------------- check SQL (DuckDB)

_rr = _q.rounded_ratio


def _cents(col: str) -> str:
    return f"CAST({col} * 100 AS HUGEINT)"


YEARLY_KPI_SQL = _star_sql(f"""
SELECT CAST(d.year AS INTEGER) AS admission_year, CAST(count(*) AS BIGINT) AS total_admissions,
  {_rr(f"sum({_cents('f.billing_amount')})", "count(f.billing_amount) * 100", 2, 12)} AS avg_billing_cad,
  {_rr("sum(f.length_of_stay_days)", "count(f.length_of_stay_days)", 1, 6)} AS avg_los_days,
  {_rr("count(*) FILTER (WHERE f.test_results = 'Normal') * 100", "count(*)", 1, 5)} AS pct_normal,
  {_rr("count(*) FILTER (WHERE f.test_results = 'Abnormal') * 100", "count(*)", 1, 5)} AS pct_abnormal,
  {_rr("count(*) FILTER (WHERE f.test_results = 'Inconclusive') * 100", "count(*)", 1, 5)} AS pct_inconclusive,
  CAST(sum(f.billing_amount) AS DECIMAL(15,2)) AS total_billing_cad
FROM fact_admissions f JOIN dim_date d ON d.date_id = f.admission_date_id
GROUP BY d.year
""")

ER_REGION_PERFORMANCE_SQL = _star_sql(f"""
SELECT r.region_name AS region, f.urgency_level, CAST(count(*) AS BIGINT) AS total_visits,
  {_rr("sum(f.total_wait_time_min)", "count(f.total_wait_time_min)", 1, 10)} AS avg_total_wait_min,
  {_rr("sum(f.time_to_doctor_min)", "count(f.time_to_doctor_min)", 1, 10)} AS avg_time_to_doctor_min,
  CAST(count(*) FILTER (WHERE f.benchmark_met) AS BIGINT) AS visits_meeting_benchmark,
  {_rr("count(*) FILTER (WHERE f.benchmark_met) * 100", "count(*)", 1, 5)} AS pct_benchmark_met,
  min(f.total_wait_time_min) AS min_wait_min, max(f.total_wait_time_min) AS max_wait_min,
  CASE WHEN count(f.total_wait_time_min) = 0 THEN 'Needs Improvement'
       WHEN sum(f.total_wait_time_min) <= 60 * count(f.total_wait_time_min) THEN 'Good'
       WHEN sum(f.total_wait_time_min) <= 120 * count(f.total_wait_time_min) THEN 'Acceptable'
       ELSE 'Needs Improvement' END AS performance_rating
FROM fact_er_visits f JOIN dim_region r ON r.region_id = f.region_id
GROUP BY r.region_name, f.urgency_level
""")

BILLING_BY_CONDITION_SQL = _star_sql(f"""
SELECT c.condition_name AS condition, f.admission_type, CAST(count(*) AS BIGINT) AS total_admissions,
  {_rr(f"sum({_cents('f.billing_amount')})", "count(f.billing_amount) * 100", 2, 12)} AS avg_billing_cad,
  CAST(min(f.billing_amount) AS DECIMAL(12,2)) AS min_billing_cad,
  CAST(max(f.billing_amount) AS DECIMAL(12,2)) AS max_billing_cad,
  CAST(sum(f.billing_amount) AS DECIMAL(15,2)) AS total_billing_cad,
  {_rr("sum(f.length_of_stay_days)", "count(f.length_of_stay_days)", 1, 6)} AS avg_los_days,
  CAST(rank() OVER (PARTITION BY f.admission_type
       ORDER BY sum({_cents('f.billing_amount')}) / count(f.billing_amount) DESC NULLS LAST) AS INTEGER) AS billing_rank_within_type
FROM fact_admissions f JOIN dim_condition c ON c.condition_id = f.condition_id
GROUP BY c.condition_name, f.admission_type
""")

PROVINCIAL_WAIT_TRENDS_SQL = _star_sql(f"""
, kept AS (
  SELECT r.region_name AS province, p.procedure_name, f.data_year, f.indicator_result AS p50
  FROM fact_provincial_wait_times f JOIN dim_region r ON r.region_id = f.region_id
  JOIN dim_procedure p ON p.procedure_id = f.procedure_id
  WHERE p.procedure_name IN ('Hip Replacement', 'Knee Replacement') AND f.metric = '50th Percentile'
    AND r.region_name <> 'Canada'
), lagged AS (
  SELECT *, lag(p50) OVER (PARTITION BY province, procedure_name ORDER BY data_year) AS prior FROM kept
)
SELECT province, procedure_name, CAST(data_year AS INTEGER) AS data_year, CAST(p50 AS DECIMAL(10,2)) AS p50_wait_days,
  CAST(prior AS DECIMAL(10,2)) AS prior_year_p50_wait_days, CAST(p50 - prior AS DECIMAL(10,2)) AS yoy_change_days,
  {_rr(f"{_cents('(p50 - prior)')} * 100", _cents('prior'), 1, 6)} AS yoy_pct_change,
  CASE WHEN p50 - prior IS NULL THEN 'Baseline Year' WHEN p50 - prior > 30 THEN 'Significant Increase'
       WHEN p50 - prior < -30 THEN 'Significant Decrease' ELSE 'Stable' END AS trend_flag
FROM lagged
""").replace("\n)\n\n, kept AS", "\n), kept AS")

PATIENT_RISK_PROFILE_SQL = _star_sql(f"""
, groups AS (
  SELECT p.age_group, f.admission_type, count(*) AS n, count(*) FILTER (WHERE f.test_results = 'Abnormal') AS ab,
    sum({_cents('f.billing_amount')}) AS sc, count(f.billing_amount) AS nb,
    sum(f.length_of_stay_days) AS sl, count(f.length_of_stay_days) AS nl
  FROM fact_admissions f JOIN dim_patient p ON p.patient_id = f.patient_id
  GROUP BY p.age_group, f.admission_type
), overall AS (
  SELECT {_rr("sum(ab) * 100", "sum(n)", 1, 5)} AS overall_pct FROM groups
), shown AS (
  SELECT g.*, {_rr("g.ab * 100", "g.n", 1, 5)} AS pct, o.overall_pct FROM groups g, overall o WHERE g.n >= 100
)
SELECT age_group, admission_type, CAST(n AS BIGINT) AS total_patients, CAST(ab AS BIGINT) AS abnormal_count,
  pct AS pct_abnormal, overall_pct AS overall_pct_abnormal, CAST(pct - overall_pct AS DECIMAL(5,1)) AS pct_points_vs_average,
  {_rr("sc", "nb * 100", 2, 12)} AS avg_billing_cad, {_rr("sl", "nl", 1, 6)} AS avg_los_days,
  CASE WHEN pct >= overall_pct + 5 THEN 'High Risk' WHEN pct >= overall_pct THEN 'Above Average'
       ELSE 'Normal Range' END AS risk_tier
FROM shown
""").replace("\n)\n\n, groups AS", "\n), groups AS")
