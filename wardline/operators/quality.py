"""Declarative data-quality rules compiled into one aggregation pass.

A rule set is a list of ``Rule`` objects. ``run_rules`` evaluates every
rule's violation count in a single ``agg`` over the table (one scan, partial
aggregation on every task) and returns one row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named check on one column and the aggregate that counts its violations.

    ``broken`` marks the rows that violate the check; a uniqueness check has
    none, as it depends on other rows. ``unexpected`` marks the rows whose value
    a failed check lists, and ``extreme`` is the aggregate that shows how far a
    bound was missed.
    """

    check: str
    column: str
    violations: Column
    unexpected: Column | None = None
    extreme: Column | None = None
    broken: Column | None = None


def not_null(column: str) -> Rule:
    """Violations are null cells."""
    missing = F.col(column).isNull()
    return Rule("not_null", column, F.count_if(missing), broken=missing)


def in_set(column: str, allowed: list[str]) -> Rule:
    """Violations are values outside ``allowed`` (exact match); a null is a violation."""
    inside = F.coalesce(F.col(column).isin(*allowed), F.lit(False))
    return Rule("in_set", column, F.count_if(~inside), unexpected=~inside, broken=~inside)


def at_least(column: str, bound: float) -> Rule:
    """Violations are values below ``bound``; nulls pass."""
    return Rule("min", column, F.count_if(F.col(column) < bound), extreme=F.min(column), broken=F.col(column) < bound)


def at_most(column: str, bound: float) -> Rule:
    """Violations are values above ``bound``; nulls pass."""
    return Rule("max", column, F.count_if(F.col(column) > bound), extreme=F.max(column), broken=F.col(column) > bound)


def between(column: str, low: float, high: float) -> list[Rule]:
    """A lower and an upper bound: two rules."""
    return [at_least(column, low), at_most(column, high)]


def unique(column: str) -> Rule:
    """Violations are rows after the first per value; nulls count as equal to each other."""
    return Rule("unique", column, F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(column))))


def run_rules(df: DataFrame, dataset: str, rules: list[Rule]) -> DataFrame:
    """Evaluate every rule in one pass; one row per rule with its violations and a pass flag."""
    aggs = [r.violations.cast("long").alias(f"v{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{r.check}', '{r.column}', v{i}" for i, r in enumerate(rules))
    rows = counts.selectExpr(f"stack({len(rules)}, {stack}) as (check, column, violations)")
    return rows.select(
        F.lit(dataset).alias("dataset"),
        "check",
        "column",
        F.col("violations").cast("long"),
        (F.col("violations") == 0).alias("passed"),
    )


def with_broken_rules(df: DataFrame, rules: list[Rule], order: str, name: str = "broken") -> DataFrame:
    """Add ``name``: the checks that each row violates, as an array of (check, column).

    A uniqueness check is violated by every row after the first of its value in
    the order of the unique column ``order``, nulls being equal to each other.
    Only repeated values are joined back, so unique columns cost one grouping.
    """
    cells, helpers = [], []
    for i, rule in enumerate(rules):
        broken = rule.broken
        if broken is None:
            repeats = df.groupBy(F.col(rule.column).alias(f"_v{i}")).agg(F.min(order).alias(f"_first{i}"), F.count(F.lit(1)).alias("_n"))
            df = df.join(repeats.where("_n > 1").drop("_n"), F.col(rule.column).eqNullSafe(F.col(f"_v{i}")), "left")
            broken = F.col(order) > F.col(f"_first{i}")
            helpers += [f"_v{i}", f"_first{i}"]
        cells.append(F.when(broken, F.struct(F.lit(rule.check).alias("check"), F.lit(rule.column).alias("column"))))
    return df.withColumn(name, F.array_compact(F.array(*cells))).drop(*helpers)


def failure_details(df: DataFrame, dataset: str, rules: list[Rule]) -> DataFrame:
    """What each failed rule found: every unexpected value with its rows, or one row with the extreme."""
    listed = [r for r in rules if r.unexpected is not None]
    others = [r for r in rules if r.unexpected is None]
    cells = [
        F.when(r.unexpected, F.struct(F.lit(r.check).alias("check"), F.lit(r.column).alias("column"), F.col(r.column).cast("string").alias("value")))
        for r in listed
    ]
    values = (
        df.select(F.explode(F.array_compact(F.array(*cells))).alias("_c"))
        .groupBy("_c.check", "_c.column", "_c.value")
        .agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("found", F.lit(None).cast("double"))
    )
    measured = df.agg(
        *[
            F.struct(
                F.lit(r.check).alias("check"),
                F.lit(r.column).alias("column"),
                F.lit(None).cast("string").alias("value"),
                r.violations.cast("long").alias("violations"),
                (F.lit(None) if r.extreme is None else r.extreme).cast("double").alias("found"),
            ).alias(f"r{i}")
            for i, r in enumerate(others)
        ]
    )
    rows = measured.select(F.inline(F.array(*measured.columns))).where("violations > 0")
    return values.unionByName(rows).select(F.lit(dataset).alias("dataset"), "*")
