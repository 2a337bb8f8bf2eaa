"""Generic operators against brute-force answers, including partition independence."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.operators import keys, relational, sampling, stats


def test_number_by_integer_key_is_gapless_and_ordered(spark):
    ids = random.Random(1).sample(range(1, 5_000_000), 3000)
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(7)
    got = {r.k: r.n for r in keys.number_by_integer_key(df, "k", "n", bucket_bits=18).collect()}
    assert [got[k] for k in sorted(ids)] == list(range(1, len(ids) + 1))


def test_number_by_order_with_nulls_last(spark):
    rows = [("b", None), ("a", "x"), ("c", None), ("d", "a")]
    df = spark.createDataFrame(rows, "name string, p string").repartition(3)
    order = [F.col("p").asc_nulls_last(), F.col("name").asc()]
    got = {r.name: r.n for r in keys.number_by_order(df, order, "n", partitions=2).collect()}
    assert got == {"d": 1, "a": 2, "b": 3, "c": 4}


def test_running_totals_match_cumsum(spark):
    vals = [(i, (i * 7) % 11) for i in range(500)]
    df = spark.createDataFrame(vals, "k long, v long").repartition(5)
    got = sorted((r.k, r.cum_v) for r in keys.running_totals(df, ["k"], ["v"], partitions=4).collect())
    expected = list(zip(range(500), np.cumsum([v for _, v in vals]).tolist()))
    assert got == expected


def test_keep_first_takes_lowest_order_row(spark):
    # One condition seen with medications A, B, B; the first row wins.
    df = spark.createDataFrame([("c", 3, "B"), ("c", 1, "A"), ("c", 2, "B"), ("d", 5, None)], "k string, o long, m string")
    got = {r.k: r.m for r in relational.keep_first(df, ["k"], "o", ["m"]).collect()}
    assert got == {"c": "A", "d": None}


def test_lookup_key_skips_null_keys(spark):
    facts = spark.createDataFrame([("x",), (None,), ("y",)], "name string")
    dim = spark.createDataFrame([("x", 1)], "name string, id long")
    got = sorted((r.name or "", r.id) for r in relational.lookup_key(facts, dim, "name", "name", "id").collect())
    assert got == [("", None), ("x", 1), ("y", None)]


def test_hash_select_exact_and_partition_independent(spark):
    df = spark.range(5000).withColumn("g", F.col("id") % 3)
    counts = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    quotas = sampling.test_quotas(counts, ["g"], 0.2)
    q = {r.g: r.quota for r in quotas.collect()}
    assert sum(q.values()) == 1000
    a = sampling.hash_select(df, "id", 42, quotas, ["g"], bits=4).where("selected")
    b = sampling.hash_select(df.repartition(11), "id", 42, quotas, ["g"], bits=4).where("selected")
    got_a = {r.id for r in a.collect()}
    assert got_a == {r.id for r in b.collect()}
    per = {g: sum(1 for i in got_a if i % 3 == g) for g in range(3)}
    assert per == q


def test_sample_exact_caps_at_available_rows(spark):
    df = spark.range(30)
    assert spark.range(0).count() == 0
    assert sampling.sample_exact(df, "id", 500, 42).count() == 30
    assert sampling.sample_exact(spark.range(2000), "id", 500, 42).count() == 500


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(100, 30, 2001), 2)
    df = spark.createDataFrame([(int(i % 2), float(v)) for i, v in enumerate(vals)], "g int, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in stats.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9], accuracy=100).collect()}
    for g in (0, 1):
        sub = vals[g::2]
        expected = np.quantile(sub, [0.25, 0.5, 0.9])
        assert np.allclose(got[g], expected, rtol=0, atol=1e-9)


def test_box_stats_whiskers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, v double")
    r = stats.box_stats(df, "g", "v").first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    assert (r.q1, r.q3) == (q1, q3)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 8.0, 1)


def test_distribution_shape_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10, 50]], "v double")
    r = stats.distribution_shape(df, "v").first()
    assert r.median == 3.5 and abs(r.skew - 2.306746) < 1e-6


def test_histogram_includes_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "v double")
    rows = stats.equal_width_histogram(df, "v", 5).orderBy("bin").collect()
    assert [r.rows for r in rows] == [2, 2, 0, 0, 1] and sum(r.rows for r in rows) == 5


def test_welch_matches_direct_formula(spark):
    a = [10.0, 12.0, 9.0, 14.0, 11.0]
    b = [20.0, 18.0, 25.0, 21.0]
    df = spark.createDataFrame([("A", v) for v in a] + [("B", v) for v in b], "g string, v double")
    r = stats.welch_t_test(df, "g", "v", "A", "B").first()
    va, vb = np.var(a, ddof=1), np.var(b, ddof=1)
    t = (np.mean(a) - np.mean(b)) / np.sqrt(va / 5 + vb / 4)
    dof = (va / 5 + vb / 4) ** 2 / ((va / 5) ** 2 / 4 + (vb / 4) ** 2 / 3)
    assert abs(r.t - t) < 1e-9 and abs(r.df - dof) < 1e-9 and r.reject_null


def test_gaussian_density_integrates_to_about_one(spark):
    vals = [float(v) for v in np.random.default_rng(5).normal(50, 10, 400).round()]
    df = spark.createDataFrame([("g", v) for v in vals], "u string, x double")
    rows = stats.gaussian_density(df, "u", "x", 100).orderBy("point").collect()
    xs = np.array([r.wait_min for r in rows])
    ys = np.array([r.density for r in rows])
    assert len(rows) == 100 and abs(np.trapezoid(ys, xs) - 1.0) < 0.05


def test_column_name_rules_and_empty_columns(spark):
    df = spark.createDataFrame([(1, None, "x")], "` Billing Amount ` long, `Wait (min)` string, keep string")
    assert relational.normalize_column_names(df).columns == ["billing_amount", "wait_min", "keep"]
    clash = spark.createDataFrame([(1, 2)], "`A b` long, `a_b` long")
    try:
        relational.normalize_column_names(clash)
        raise AssertionError("expected a collision error")
    except ValueError as err:
        assert "a_b" in str(err)
    assert relational.drop_empty_columns(df).columns == [" Billing Amount ", "keep"]


def test_category_order_shows_absent_categories(spark):
    df = spark.createDataFrame([("Low", 5), ("Critical", 1), ("Other", 2), (None, 3)], "u string, n long")
    rows = [(r.u, r.n) for r in relational.ordered_by_category(df, "u", ["Critical", "High", "Medium", "Low"]).collect()]
    assert rows == [("Critical", 1), ("High", None), ("Medium", None), ("Low", 5), ("Other", 2), (None, 3)]


def test_exact_quantiles_of_heavily_tied_values(spark):
    vals = [3.0] * 5000 + [1.0] * 40 + [7.0] * 2000 + [float(i) / 7 for i in range(300)]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.713, 1.0]
    out = stats.exact_quantiles(df, [], "v", probs)
    assert np.allclose([out.first()[f"q{i}"] for i in range(5)], np.quantile(vals, probs))
    assert "collect_list" not in out._jdf.queryExecution().toString()


def test_numbered_rows_are_spread_over_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        numbered = keys.number_by_integer_key(spark.range(5, 200_005), "id", "n")
        tasks = numbered.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.max(F.abs(F.col("n") - F.col("id") + 4)).alias("wrong")).collect()
    finally:
        spark.conf.unset(setting)
    assert len(tasks) >= 4 and max(r.rows for r in tasks) <= 100_000
    assert sum(r.rows for r in tasks) == 200_000 and all(r.wrong == 0 for r in tasks)


def test_category_codes_are_attached_without_moving_the_rows(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    codes = spark.createDataFrame([("g", "F", 0), ("g", "M", 1), ("h", "x", 2)], "feature string, value string, code int")
    spark.conf.set(setting, "-1")
    try:
        coded = stats.apply_codes(spark.createDataFrame([(1, "M", "x"), (2, None, "y")], "k int, g string, h string"), codes, ["g", "h"])
        plan = coded._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(tuple, coded.collect()))
    finally:
        spark.conf.unset(setting)
    assert rows == [(1, 1.0, 2.0), (2, 0.0, 0.0)]
    assert "hashpartitioning" not in plan


def test_quantiles_of_many_different_values_are_exact(spark):
    values = spark.range(70_000).select(F.pmod(F.xxhash64("id"), F.lit(10**9)).cast("double").alias("v"))
    found = stats.exact_quantiles(values, [], "v", [0.25, 0.5, 0.9]).first()
    expected = np.quantile([r.v for r in values.collect()], [0.25, 0.5, 0.9])
    assert [found.q0, found.q1, found.q2] == pytest.approx(list(expected), rel=1e-12)
