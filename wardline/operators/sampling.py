"""Repeatable exact-size selection by hash.

Each row gets a 64-bit hash of (seed, key). Within a group, the ``quota``
rows with the lowest (hash, key) are selected. The choice depends only on
the seed, the keys and the quotas, never on partitioning, and every row is
equally likely to be chosen.

Finding the quota-th smallest hash does not sort the group: hashes are
counted per high-bit bucket (a table of at most ``2^bits`` rows per group),
running counts place the boundary bucket, and only that bucket's rows are
ranked.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.relational import attach_row
from wardline.sources.workspace import stored

DEFAULT_BITS = 16


def test_quotas(counts: DataFrame, group_cols: list[str], fraction: float) -> DataFrame:
    """Per-group test sizes summing to ``ceil(fraction * total)``, each within one row of ``fraction * n``.

    ``counts`` has ``group_cols`` and ``n`` (one row per group). Each group gets
    the floor of its share, and the remaining rows go to the groups with the
    largest fractional parts (ties by group key). The arithmetic is on
    integers, with the fraction taken as a ratio of small integers.
    """
    ratio = Fraction(fraction).limit_denominator(10_000)
    p, q = ratio.numerator, ratio.denominator
    whole = Window.partitionBy(F.lit(1))
    base = counts.select(
        *group_cols,
        "n",
        F.floor(F.col("n") * p / q).cast("long").alias("_floor"),
        F.pmod(F.col("n") * p, F.lit(q)).alias("_rem"),
    )
    target = F.floor((F.sum("n").over(whole) * p + (q - 1)) / q).cast("long")
    base = base.withColumn("_extra", target - F.sum("_floor").over(whole))
    order = whole.orderBy(F.desc("_rem"), *[F.col(c) for c in group_cols])
    ranked = base.withColumn("_r", F.row_number().over(order))
    quota = F.col("_floor") + F.when(F.col("_r") <= F.col("_extra"), 1).otherwise(0)
    return ranked.select(*group_cols, "n", quota.cast("long").alias("quota"))


def hash_select(
    df: DataFrame,
    key: str,
    seed: int,
    quotas: DataFrame | Callable[[DataFrame], DataFrame],
    group_cols: list[str] | None = None,
    flag: str = "selected",
    bits: int = DEFAULT_BITS,
    purpose: str | None = None,
) -> DataFrame:
    """Add boolean ``flag``: the row is among its group's ``quota`` lowest-hash rows.

    ``quotas`` holds ``group_cols`` and ``quota`` (one row per group), or is a
    function from per-group counts (``group_cols`` and ``n``) to such a
    table. ``key`` must be unique within a group. The keys, groups and
    hashes are written once, since both the
    bucket counts and the selection read them. Selections with another
    ``purpose`` draw independently, even with the same seed.
    """
    groups = list(group_cols or [])
    h = F.xxhash64(F.lit(seed), *([] if purpose is None else [F.lit(purpose)]), F.col(key))
    hashed = stored(
        df.select(key, *groups).withColumn("_h", h).withColumn("_hb", F.shiftright(F.col("_h"), 64 - bits)), "hashed"
    )
    per_bucket = hashed.groupBy(*groups, "_hb").agg(F.count(F.lit(1)).alias("_c"))
    if callable(quotas):
        counts = per_bucket.groupBy(*groups).agg(F.sum("_c").alias("n")) if groups else per_bucket.agg(
            F.sum("_c").alias("n"))
        quotas = quotas(counts)
    part = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(1))
    running = part.orderBy("_hb").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_bucket.withColumn("_cum", F.sum("_c").over(running))
    q = quotas.select(*groups, "quota")
    cum = cum.join(F.broadcast(q), groups, "inner") if groups else attach_row(cum, q)
    # Bucket status: all rows in, all rows out, or the boundary bucket where
    # ``need`` more rows are taken in hash order.
    cum = cum.select(
        *groups,
        "_hb",
        F.when(F.col("_cum") <= F.col("quota"), F.lit("in"))
        .when(F.col("_cum") - F.col("_c") >= F.col("quota"), F.lit("out"))
        .otherwise(F.lit("edge"))
        .alias("_status"),
        (F.col("quota") - (F.col("_cum") - F.col("_c"))).alias("_need"),
    )
    # The bucket table has at most 2^bits rows per group.
    tagged = hashed.join(F.broadcast(cum), [*groups, "_hb"], "left")
    settled = tagged.filter(F.col("_status") != "edge").withColumn(flag, F.col("_status") == "in")
    edge = tagged.filter(F.col("_status") == "edge")
    within = Window.partitionBy(*groups, "_hb").orderBy("_h", key)
    edge = edge.withColumn(flag, F.row_number().over(within) <= F.col("_need"))
    chosen = settled.unionByName(edge).select(key, *groups, flag)
    return df.join(chosen, [key, *groups])


def sample_exact(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen uniformly by hash, the same for any partitioning.

    A sample is drawn independently of a split with the same seed: the rows of a
    split's part are equally likely too.
    """
    quota = df.sparkSession.range(1).select(F.lit(n).cast("long").alias("quota"))
    return hash_select(df, key, seed, quota, purpose="sample").filter("selected").drop("selected")
