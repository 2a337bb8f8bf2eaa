"""Keep-first deduplication, key lookups and provenance labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.sources.tables import column_name


def keep_first(df: DataFrame, keys: list[str], order: str | Column, values: list[str]) -> DataFrame:
    """One row per ``keys`` with ``values`` taken from the row with the lowest ``order``.

    Uses ``min_by`` in a grouped aggregation, so rows collapse map-side before
    the shuffle and a hot key costs one partial row per task.
    """
    o = F.col(order) if isinstance(order, str) else order
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), o).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    natural: str,
    dim_natural: str,
    key: str,
    as_name: str | None = None,
) -> DataFrame:
    """Left-join ``dim``'s surrogate ``key`` onto ``df`` by natural key; no match (or a null key) gives null.

    Rows with a null natural key all hash to one shuffle partition; when that
    partition is large, adaptive execution's skew-join handling splits it
    (supported for the streamed side of a left outer join). A small
    dimension is broadcast by adaptive execution from its measured size.
    """
    out_name = as_name or key
    lookup = dim.select(F.col(dim_natural).alias("_nk"), F.col(key).alias(out_name))
    return df.join(lookup, df[natural] == lookup["_nk"], "left").drop("_nk")


def source_label(a: DataFrame, b: DataFrame, key: str, label_a: str, label_b: str) -> DataFrame:
    """Distinct non-null ``key`` values of two frames, labelled by which frames hold them."""
    left = a.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("_a", F.lit(True))
    right = b.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("_b", F.lit(True))
    both = left.join(right, key, "full")
    label = (
        F.when(F.col("_a") & F.col("_b"), F.lit("both"))
        .when(F.col("_a"), F.lit(label_a))
        .otherwise(F.lit(label_b))
    )
    return both.select(key, F.coalesce(label, F.lit(label_b)).alias("source"))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a single-row frame (a global aggregate) beside every row of ``df``.

    The one-row side is broadcast; this is an equi-join on a constant, not a
    cross product.
    """
    right = one_row.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(right), "_one").drop("_one")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names, spaces to ``_``, drop characters outside ``[a-z0-9_]``.

    Raises if two columns would get the same name.
    """
    names = [column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null in every row (one aggregation; one count per column reaches the driver)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[f"_{i}"] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def ordered_by_category(df: DataFrame, col: str, order: list[str], keep_absent: bool = True) -> DataFrame:
    """Rows ordered by a given category order (others after, then nulls); absent categories appear as null rows.

    The order list is a small literal table joined to the data.
    """
    spark = df.sparkSession
    ranks = spark.createDataFrame([(v, i) for i, v in enumerate(order)], f"`{col}` string, _ord int")
    how = "full" if keep_absent else "left"
    joined = df.join(ranks, col, how)
    return joined.orderBy(F.col("_ord").asc_nulls_last(), F.col(col).asc_nulls_last()).drop("_ord")
