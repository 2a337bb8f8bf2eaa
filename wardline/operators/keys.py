"""Gapless keys and running totals without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row to one
task. These operators instead split the ordered rows into bounded pieces,
number or total each piece in parallel, and add per-piece offsets computed
on a table with one row per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.sources.workspace import stored

# A bucket is a contiguous range of 2^KEY_BUCKET_BITS key values, so it
# never holds more than that many rows of a unique integer key. Small ranges
# keep all cores busy; only one row per range meets in a single task.
KEY_BUCKET_BITS = 14


def number_by_integer_key(df: DataFrame, key: str, name: str, bucket_bits: int = KEY_BUCKET_BITS) -> DataFrame:
    """Add ``name`` = 1..N in ascending order of a unique integer column ``key``.

    Buckets are fixed ranges of the key, so the result does not depend on how
    the input is partitioned and needs no materialisation. Each bucket is
    numbered by its own window; the offsets come from a per-bucket count.
    """
    bucket = F.shiftright(F.col(key).cast("long"), bucket_bits)
    tagged = df.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(F.col(key))
    whole = Window.partitionBy("_bucket")
    # Row numbers and bucket sizes come from the same windowed pass, so the
    # offsets below reuse its shuffle instead of reading the input again.
    numbered = tagged.withColumn("_rn", F.row_number().over(within)).withColumn(
        "_rows", F.count(F.lit(1)).over(whole)
    )
    counts = numbered.groupBy("_bucket").agg(F.max("_rows").alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    out = numbered.join(offsets, "_bucket").withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
    return out.drop("_bucket", "_rn", "_rows", "_offset")


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order`` and write it with each row's piece and place in it.

    The written places are fixed, so counting the pieces and numbering their
    rows see exactly the same layout.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(1, n), *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    placed = ranged.withColumn("_pid", pid).withColumn(
        "_pos", F.monotonically_increasing_id() - pid.cast("long") * F.lit(1 << 33)
    )
    return stored(placed, "ordered")


def number_by_order(
    df: DataFrame, order: list[Column | str], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..N following ``order``, which must be a total order on the rows."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    staged = _ranged(df, cols, partitions)
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    out = staged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_pos") + 1).cast("long")
    )
    return out.drop("_pid", "_pos", "_offset")


def running_totals(
    df: DataFrame, order: list[Column | str], values: list[str], partitions: int | None = None
) -> DataFrame:
    """Add ``cum_<v>`` for each column in ``values``: its total over rows up to and including this one.

    ``order`` must be a total order. Pieces are totalled in parallel and the
    per-piece sums (one row per piece) are broadcast as offsets.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    staged = _ranged(df, cols, partitions)
    totals = staged.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    upto = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    out = staged.join(F.broadcast(offsets), "_pid")
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"_o_{v}") + F.sum(v).over(upto))
    return out.drop("_pid", "_pos", *[f"_o_{v}" for v in values])


def with_next_row(
    df: DataFrame, keys: list[str], order: list[Column], values: dict[str, str], partitions: int | None = None
) -> DataFrame:
    """Add columns of the row that follows within the same ``keys``: ``values`` maps each new name to its source.

    ``order`` must be a total order within the keys; no key is null. The rows are
    sorted into pieces of about equal size, which cut a very frequent key
    anywhere. Each piece finds its next rows by itself and hands its first row to
    the piece before. So no key's rows meet in one task.
    """
    cols = [F.col(k) for k in keys]
    staged = _ranged(df, [*cols, *order], partitions)
    row = F.struct(*[F.col(source).alias(name) for name, source in values.items()])
    first = staged.groupBy("_pid").agg(F.min_by(F.struct(F.struct(*cols).alias("keys"), row.alias("row")), "_pos").alias("_first"))
    # One row per piece.
    handed = first.select("_pid", F.lead("_first").over(Window.orderBy("_pid")).alias("_handed"))
    within = Window.partitionBy(*keys, "_pid").orderBy("_pos")
    out = staged.withColumn("_next", F.lead(row).over(within)).join(F.broadcast(handed), "_pid", "left")
    follows = F.when(F.col("_handed.keys") == F.struct(*cols), F.col("_handed.row"))
    out = out.withColumn("_next", F.coalesce("_next", follows))
    return out.withColumns({name: F.col(f"_next.{name}") for name in values}).drop("_pid", "_pos", "_next", "_handed")
