"""Profiling and descriptive statistics as grouped aggregations.

Everything here is one or two aggregation passes with partial aggregation on
every task; no operator gathers a group's rows in one place except the
exact-quantile bracket, which is bounded (see ``exact_quantiles``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.exact import round_half_even
from wardline.functions.student_t import t_two_sided_p
from wardline.operators.relational import attach_row


def _stack(df: DataFrame, pairs: list[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    body = ", ".join(f"'{label}', `{col}`" for label, col in pairs)
    return df.selectExpr(f"stack({len(pairs)}, {body}) as ({names[0]}, {names[1]})")


# ------------------------------------------------------------------ profiles


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: stored type, row count, null count and null share, from one pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    counts = df.agg(*aggs)
    long_form = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"_n{i}").alias("n")) for i, c in enumerate(cols)])
        ).alias("_p"),
    )
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_map = F.create_map(*[F.lit(x) for kv in types.items() for x in kv])
    return long_form.select(
        F.lit(table_name).alias("table_name"),
        F.col("_p.c").alias("column_name"),
        F.element_at(type_map, F.col("_p.c")).alias("data_type"),
        F.col("_rows").cast("long").alias("rows"),
        F.col("_p.n").cast("long").alias("nulls"),
        F.try_divide(F.col("_p.n").cast("double"), F.col("_rows").cast("double")).alias("null_share"),
    )


def distinct_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Exact distinct non-null values per column, as stored."""
    cols = df.columns
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
    long_form = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"_d{i}").alias("d")) for i, c in enumerate(cols)])
        ).alias("_p")
    )
    return long_form.select(
        F.lit(table_name).alias("table_name"),
        F.col("_p.c").alias("column_name"),
        F.col("_p.d").cast("long").alias("distinct_values"),
    )


def value_counts(df: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """Rows per distinct non-null value of each column, stacked as (dataset, column_name, value, rows)."""
    pairs = [(c, c) for c in columns]
    cast = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long_form = _stack(cast, pairs, ("column_name", "value")).where(F.col("value").isNotNull())
    return long_form.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(dataset).alias("dataset"), "column_name", "value", F.col("rows").cast("long")
    )


# ----------------------------------------------------------------- quantiles

# Rank accuracy of the first, approximate pass: the bracket around each
# wanted rank holds about 8 / QUANTILE_ACCURACY of a group's rows. The pass
# holds a number of values that grows with the accuracy, per group and task.
QUANTILE_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value: str, probs: list[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)`` of the sorted values.

    ``percentile`` keeps every distinct value of a group in one task, which
    does not scale for continuous values. Instead: (1) ``percentile_approx``
    brackets each wanted rank within a rank error of ``n / accuracy``;
    (2) one pass counts the rows below each bracket and at each distinct
    value inside it, so tied values collapse before the shuffle; (3) running
    totals over the few values of a bracket give the exact order statistics.
    Returns ``group_cols``, ``n`` and ``q0``, ``q1``, ... .
    A bracket that misses its rank (not expected) falls back to the exact
    ``percentile`` aggregate for that quantile.
    """
    groups = list(group_cols)
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    margin = 4.0 / accuracy
    edges = []
    for p in probs:
        edges += [max(0.0, p - margin), min(1.0, p + margin)]
    first = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", edges, accuracy).alias("_edges"),
    )
    # Brackets are the two approximate edges, widened to the extremes at p = 0 and 1.
    bounds = []
    for i, p in enumerate(probs):
        lo = F.col("_min") if p - margin <= 0 else F.col("_edges")[2 * i]
        hi = F.col("_max") if p + margin >= 1 else F.col("_edges")[2 * i + 1]
        bounds += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}")]
    first = first.select(*groups, "n", *bounds)
    joined = vals.join(first, groups, "inner") if groups else attach_row(vals, first)
    # One entry per wanted rank: the value when inside its bracket, null when below it, none when above.
    v = F.col("_v")
    entries = [
        F.when(v <= F.col(f"_hi{i}"), F.struct(F.lit(i).alias("i"), F.when(v >= F.col(f"_lo{i}"), v).alias("at")))
        for i in range(len(probs))
    ]
    counted = (
        joined.select(*groups, "n", F.explode(F.array(*entries)).alias("_e"))
        .where(F.col("_e").isNotNull())
        .groupBy(*groups, "n", F.col("_e.i").alias("_i"), F.col("_e.at").alias("_at"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    upwards = Window.partitionBy(*groups, "_i").orderBy(F.col("_at").asc_nulls_first())
    counted = counted.withColumn("_upto", F.sum("_rows").over(upwards))
    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        mine, k_lo, k_hi = F.col("_i") == i, F.floor(pos), F.ceil(pos)
        aggs += [
            F.coalesce(F.max(F.when(mine & F.col("_at").isNull(), F.col("_rows"))), F.lit(0)).alias(f"_below{i}"),
            F.min(F.when(mine & (F.col("_upto") > k_lo), F.col("_at"))).alias(f"_vlo{i}"),
            F.min(F.when(mine & (F.col("_upto") > k_hi), F.col("_at"))).alias(f"_vhi{i}"),
        ]
    found = counted.groupBy(*groups, "n").agg(*aggs)
    outs = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.col(f"_vlo{i}"), F.col(f"_vhi{i}")
        outs.append((lo + (hi - lo) * (pos - F.floor(pos))).alias(f"q{i}"))
        outs.append(((F.col(f"_below{i}") <= F.floor(pos)) & hi.isNotNull()).alias(f"_ok{i}"))
    result = found.select(*groups, "n", *outs)
    return _fallback(result, vals, groups, probs)


def _fallback(result: DataFrame, vals: DataFrame, groups: list[str], probs: list[float]) -> DataFrame:
    checks = [F.col(f"_ok{i}") for i in range(len(probs))]
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c
    good = result.where(all_ok)
    bad = result.where(~all_ok).select(*groups, "n")
    exact = vals.join(bad, groups, "left_semi") if groups else attach_row(vals, bad.select(F.col("n").alias("_bad_n")))
    redo = exact.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile("_v", p).alias(f"q{i}") for i, p in enumerate(probs)]
    ).where(F.col("n") > 0)
    keep = [*groups, "n", *[f"q{i}" for i in range(len(probs))]]
    return good.select(*keep).unionByName(redo.select(*keep))


# --------------------------------------------------------------- summaries


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column over its non-null values."""
    long_form = _stack(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns]), [(c, c) for c in columns],
        ("column_name", "v"),
    ).where(F.col("v").isNotNull())
    moments = long_form.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    qs = exact_quantiles(long_form, ["column_name"], "v", [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75")
    )
    return moments.join(qs, "column_name").select(
        "column_name", "count", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def distribution_shape(df: DataFrame, value: str) -> DataFrame:
    """n, mean, median, sample std and bias-adjusted skewness of a column."""
    v = F.col(value).cast("double")
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull())
    m = vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.skewness("_v").alias("_g1"),
    )
    n = F.col("n").cast("double")
    adjusted = F.when(n > 2, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    med = exact_quantiles(vals, [], "_v", [0.5]).select(F.col("q0").alias("median"))
    return attach_row(m, med).select(F.col("n").cast("long"), "mean", "median", "std", adjusted.alias("skew"))


def grouped_center_spread(df: DataFrame, group: str, value: str, names: tuple[str, str, str]) -> DataFrame:
    """Per non-null group: median, mean and sample std of ``value``, each rounded to one decimal."""
    rows = df.select(group, F.col(value).cast("double").alias("_v")).where(F.col(group).isNotNull())
    moments = rows.groupBy(group).agg(F.avg("_v").alias("_mean"), F.stddev_samp("_v").alias("_std"))
    med = exact_quantiles(rows, [group], "_v", [0.5]).select(group, F.col("q0").alias("_median"))
    out = moments.join(med, group, "left")
    return out.select(
        group,
        round_half_even(F.col("_median"), 1).alias(names[0]),
        round_half_even(F.col("_mean"), 1).alias(names[1]),
        round_half_even(F.col("_std"), 1).alias(names[2]),
    )


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, Tukey whiskers (furthest values within 1.5 IQR) and the outlier count per group."""
    rows = df.select(group, F.col(value).cast("double").alias("_v")).where(
        F.col(group).isNotNull() & F.col("_v").isNotNull()
    )
    qs = exact_quantiles(rows, [group], "_v", [0.25, 0.5, 0.75]).select(
        group, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    # One row per group: joined back to compute the fences.
    fenced = rows.join(qs, group).withColumn("_iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - F.lit(1.5) * F.col("_iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("_iqr")
    agg = fenced.groupBy(group, "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < low_fence) | (F.col("_v") > high_fence)).alias("_out"),
    )
    return agg.select(group, "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("_out").cast("long").alias("outliers"))


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """``bins`` equal-width bins from min to max; the last bin also holds the maximum; empty bins kept."""
    vals = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bounds = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("lo")) / width), F.lit(bins - 1))
    )
    # Division and the returned edges can round apart, by one bin at most.
    idx = idx.cast("int")
    idx = F.when((idx > 0) & (F.col("_v") < F.col("lo") + idx * width), idx - 1).when(
        (idx < bins - 1) & (F.col("_v") >= F.col("lo") + (idx + 1) * width) & (F.col("hi") > F.col("lo")), idx + 1
    ).otherwise(idx)
    counted = attach_row(vals, bounds).select(idx.cast("int").alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows")
    )
    grid = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return grid.join(counted, "bin", "left").select(
        F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * w).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def gaussian_density(df: DataFrame, group: str, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on a grid of ``points`` from min - 2h to max + 2h (Scott's h).

    Values are first counted per distinct value, so the grid join multiplies
    distinct values, not rows, by the grid size.
    """
    rows = df.select(group, F.col(value).cast("double").alias("_x")).where(
        F.col(group).isNotNull() & F.col("_x").isNotNull()
    )
    stats = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_x").alias("_s"),
        F.min("_x").alias("_min"),
        F.max("_x").alias("_max"),
    )
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    )
    grid = stats.select(
        group, "_n", "_h", "_min", "_max", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn(
        "wait_min",
        (F.col("_min") - 2 * F.col("_h"))
        + F.col("point") * ((F.col("_max") + 2 * F.col("_h")) - (F.col("_min") - 2 * F.col("_h"))) / F.lit(points - 1),
    )
    distinct_vals = rows.groupBy(group, "_x").agg(F.count(F.lit(1)).alias("_c"))
    z = (F.col("wait_min") - F.col("_x")) / F.col("_h")
    kernel = F.col("_c") * F.exp(-(z * z) / 2)
    dens = grid.join(distinct_vals, group).groupBy(group, "point", "wait_min", "_n", "_h").agg(
        F.sum(kernel).alias("_k")
    )
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return dens.select(group, F.col("point").cast("int"), "wait_min", (F.col("_k") / norm).alias("density"))


def welch_t_test(df: DataFrame, group: str, value: str, a: str, b: str, alpha: float = 0.05) -> DataFrame:
    """Two-sided unequal-variance t-test of the mean of ``value`` between groups ``a`` and ``b``."""
    rows = df.where(F.col(group).isin(a, b) & F.col(value).isNotNull())
    v = F.col(value).cast("double")
    s = rows.agg(
        F.count_if(F.col(group) == a).alias("n_a"),
        F.count_if(F.col(group) == b).alias("n_b"),
        F.avg(F.when(F.col(group) == a, v)).alias("mean_a"),
        F.avg(F.when(F.col(group) == b, v)).alias("mean_b"),
        F.var_samp(F.when(F.col(group) == a, v)).alias("var_a"),
        F.var_samp(F.when(F.col(group) == b, v)).alias("var_b"),
    )
    se_a = F.col("var_a") / F.col("n_a")
    se_b = F.col("var_b") / F.col("n_b")
    se = F.sqrt(se_a + se_b)
    s = s.withColumn("mean_diff", F.col("mean_a") - F.col("mean_b"))
    s = s.withColumn("t", F.try_divide(F.col("mean_diff"), se))
    dof = F.try_divide(
        (se_a + se_b) * (se_a + se_b),
        se_a * se_a / (F.col("n_a") - 1) + se_b * se_b / (F.col("n_b") - 1),
    )
    s = s.withColumn("df", dof)
    s = s.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))
    return s.withColumn("reject_null", F.col("p_value") < alpha)


def pearson_with(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Pearson correlation of each feature with ``target``; null for a constant feature."""
    y = F.col(target).cast("double")
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.covar_samp(x, y).alias(f"_c{i}"), F.stddev_samp(x).alias(f"_sx{i}")]
    m = df.agg(F.stddev_samp(y).alias("_sy"), *aggs)
    parts = [
        F.struct(
            F.lit(f).alias("feature"),
            F.when((F.col(f"_sx{i}") > 0) & (F.col("_sy") > 0), F.col(f"_c{i}") / (F.col(f"_sx{i}") * F.col("_sy"))).alias("r"),
        )
        for i, f in enumerate(features)
    ]
    long_form = m.select(F.explode(F.array(*parts)).alias("_p"))
    return long_form.select(F.col("_p.feature").alias("feature"), F.col("_p.r").alias("correlation"))


def ordinal_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values of each column coded 0..k-1 in ascending code-point order.

    Returns ``(feature, value, code)``; a feature's values form one small
    window partition.
    """
    long_form = _stack(df.select(*[F.col(c).cast("string").alias(c) for c in columns]), [(c, c) for c in columns],
                       ("feature", "value")).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy("value")
    return long_form.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str], unseen: int = 0) -> DataFrame:
    """Replace each text column by its code from ``codes``; null and unseen values get ``unseen``.

    The codes belong to a model's categories, so they are broadcast and the rows
    stay where they are: a shuffle by a column of few values would gather most
    of them in a few tasks.
    """
    result = df
    for c in columns:
        m = codes.where(F.col("feature") == c).select(F.col("value").alias(f"_val_{c}"), F.col("code").alias(f"_code_{c}"))
        result = result.join(F.broadcast(m), result[c].cast("string") == m[f"_val_{c}"], "left")
        result = result.withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(unseen)).cast("double")).drop(
            f"_val_{c}", f"_code_{c}"
        )
    return result


def least_squares(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Per group: n, distinct x count, mean x, Sxx, slope, intercept and residual SS of y on x."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    m = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(x).alias("distinct_x"),
        F.avg(xs).alias("mean_x"),
        (F.var_pop(xs) * F.count(F.lit(1))).alias("sxx"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        (F.var_pop(ys) * F.count(F.lit(1))).alias("syy"),
        (F.covar_pop(xs, ys) * F.count(F.lit(1))).alias("sxy"),
    )
    sse = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return m.withColumn("sse", sse)
