"""Repeatable train/test assignment and explanation samples by hash of the row key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.sampling import hash_select, sample_exact, test_quotas

SEED = 42
TEST_FRACTION = 0.2


def stratified_split(df: DataFrame, key: str, label: str, seed: int = SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split`` ('train' or 'test'), keeping each label's share within one row of ``fraction``.

    The total test count is ``ceil(fraction * rows)``. The assignment depends
    only on the keys and the seed.
    """
    tagged = hash_select(df, key, seed, lambda counts: test_quotas(counts, [label], fraction), [label], flag="_test")
    return tagged.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_test")


def random_split(df: DataFrame, key: str, seed: int = SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split`` with exactly ``ceil(fraction * rows)`` test rows chosen by hash of ``key``."""
    def quotas(counts: DataFrame) -> DataFrame:
        return test_quotas(counts.withColumn("_g", F.lit(0)), ["_g"], fraction).drop("_g")

    tagged = hash_select(df, key, seed, quotas, None, flag="_test")
    return tagged.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_test")


def explanation_sample(test_rows: DataFrame, key: str, n: int = 500, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` test keys, each equally likely, the same for any partitioning."""
    return sample_exact(test_rows.select(key), key, n, seed)
