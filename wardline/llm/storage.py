"""Written intermediate tables and the bounded sample that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.workspace import stored

__all__ = ["labelled_sample", "small_or_not", "stored", "table"]


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def small_or_not(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``most_rows`` narrow rows; else Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= most_rows else df


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Whole texts of at most ``per_class`` documents of each label value 0 and 1.

    Documents are picked by the hash of their id, so the sample is the same on
    every run. The picked ids number at most twice ``per_class``, which bounds
    the broadcast. Rows with a null label or id are ignored.
    """
    picked = None
    for value in (0, 1):
        one = (
            labels.where((F.col(label) == value) & F.col("doc_id").isNotNull())
            .select("doc_id", F.col(label).cast("int").alias("label"))
            .dropDuplicates(["doc_id"])
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
        )
        picked = one if picked is None else picked.union(one)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
