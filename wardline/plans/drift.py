"""How far the requests that the deployed model scores have moved from the admissions behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.categories import age_group
from wardline.ml.features import READMISSION_NUMBERS, READMISSION_TEXT
from wardline.operators.keys import running_totals
from wardline.plans.inputs import CleanInputs


def _long(df: DataFrame, keys: list[str], features: list[str], kind: str) -> DataFrame:
    """One row per key, feature and value with its number of rows ``n``."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in features])
    return df.select(*keys, F.inline(cells)).groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def category_drift(recent: DataFrame, base: DataFrame, period: str, features: list[str]) -> DataFrame:
    """Per period and feature, half the summed differences between the shares of each value; null is a value.

    Values that a period lacks differ by their whole base share, which is one
    less the base share of the values that it has. So only values that occur in
    a period are joined.
    """
    now, then = _long(recent, [period], features, "string"), _long(base, [], features, "string")
    now_n = now.groupBy(period, "feature").agg(F.sum("n").alias("now_n"))
    then_n = then.groupBy("feature").agg(F.sum("n").alias("then_n"))
    old = then.join(then_n, "feature").select(F.col("feature").alias("f"), F.col("value").alias("v"), (F.col("n") / F.col("then_n")).alias("q"))
    pairs = now.join(now_n, [period, "feature"]).join(old, (F.col("feature") == F.col("f")) & F.col("value").eqNullSafe(F.col("v")), "left")
    p, q = F.col("n") / F.col("now_n"), F.coalesce("q", F.lit(0.0))
    half = (F.sum(F.abs(p - q)) + F.greatest(F.lit(0.0), 1 - F.sum(q))) / 2
    sums = pairs.groupBy(period, "feature").agg(F.least(F.lit(1.0), half).alias("drift"))
    return sums.join(then_n, "feature", "left").select(period, "feature", F.when(F.col("then_n") > 0, F.col("drift")).alias("drift"))


def number_drift(recent: DataFrame, base: DataFrame, period: str, features: list[str]) -> DataFrame:
    """Per period and feature, the largest difference between the shares of values up to any number.

    The difference is largest at a value of the period or just below one, as the
    period's share is constant in between. Running totals over the distinct
    values give both shares there without one task seeing a whole feature.
    """
    now = _long(recent, [period], features, "double").where("value is not null")
    then = _long(base, [], features, "double").where("value is not null")
    now_n = now.groupBy(period, "feature").agg(F.sum("n").alias("now_n"))
    then_n = then.groupBy("feature").agg(F.sum("n").alias("then_n"))

    asked = now.select("feature", "value").distinct().withColumn("n", F.lit(0).cast("long"))
    values = then.unionByName(asked).groupBy("feature", "value").agg(F.sum("n").alias("then_here"))
    below = running_totals(values, ["feature", "value"], ["then_here"]).withColumnRenamed("cum_then_here", "then_upto")
    own = running_totals(now, [period, "feature", "value"], ["n"]).withColumnRenamed("cum_n", "now_upto")

    # Totals run on over the features (and periods) in order; what lies before each is taken off.
    then_start = below.groupBy("feature").agg(F.min(F.col("then_upto") - F.col("then_here")).alias("then_start"))
    now_start = own.groupBy(period, "feature").agg(F.min(F.col("now_upto") - F.col("n")).alias("now_start"))
    at = own.join(below, ["feature", "value"]).join(now_n, [period, "feature"]).join(then_n, "feature")
    at = at.join(then_start, "feature").join(now_start, [period, "feature"])
    now_to, then_to = F.col("now_upto") - F.col("now_start"), F.col("then_upto") - F.col("then_start")
    here = F.abs(now_to / F.col("now_n") - then_to / F.col("then_n"))
    before = F.abs((now_to - F.col("n")) / F.col("now_n") - (then_to - F.col("then_here")) / F.col("then_n"))
    return at.groupBy(period, "feature").agg(F.max(F.greatest(here, before)).alias("drift"))


def risk_request_drift(inputs: CleanInputs) -> DataFrame:
    """Per month and model feature, the drift of the risk requests from the clean admissions (0 to 1)."""
    requests = inputs.risk_requests.withColumns({"month": F.date_format("submitted_at", "yyyy-MM"), "age_group": age_group("age")})
    drifts = category_drift(requests, inputs.admissions, "month", READMISSION_TEXT).unionByName(
        number_drift(requests, inputs.admissions, "month", READMISSION_NUMBERS)
    )
    months = requests.groupBy("month").agg(F.count(F.lit(1)).alias("requests"))
    features = F.explode(F.array(*[F.lit(f) for f in READMISSION_TEXT + READMISSION_NUMBERS])).alias("feature")
    return months.select("month", features, "requests").join(drifts, ["month", "feature"], "left").select("month", "feature", "requests", "drift")
