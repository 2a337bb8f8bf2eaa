"""Quality rules: null handling and the gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardline.operators.quality import at_least, between, failure_details, in_set, not_null, run_rules, unique
from wardline.plans import quality
from wardline.plans.inputs import CleanInputs


def test_two_nulls_count_by_rule(spark):
    df = spark.createDataFrame([(None, None), (None, None), ("Male", 3)], "g string, a long")
    rules = [in_set("g", ["Male"]), at_least("a", 0), unique("g")]
    got = {r.check: r.violations for r in run_rules(df, "t", rules).collect()}
    assert got == {"in_set": 2, "min": 0, "unique": 1}


def test_rule_counts_per_dataset():
    assert (len(quality.admission_rules()), len(quality.er_visit_rules()), len(quality.wait_time_rules())) == (21, 19, 10)


def test_gate_raises_with_failures(spark):
    df = spark.createDataFrame([(1,), (1,)], "wait_time_id long")
    results = run_rules(df, "wait_times", [unique("wait_time_id")])
    with pytest.raises(quality.QualityGateFailed) as err:
        quality.enforce(results)
    assert err.value.failures == [("wait_times", "unique", "wait_time_id", 1)]


def test_failure_details_list_values_and_extremes(spark):
    df = spark.createDataFrame([("x", -4), ("x", 2), (None, 9), ("ok", -1)], "kind string, n int")
    rules = [in_set("kind", ["ok"]), *between("n", 0, 10), not_null("kind")]
    got = {tuple(r)[1:] for r in failure_details(df, "made_up", rules).collect()}
    assert got == {
        ("in_set", "kind", "x", 2, None),
        ("in_set", "kind", None, 1, None),
        ("min", "n", None, 2, -4.0),
        ("not_null", "kind", None, 1, None),
    }


def test_failure_details_add_up_to_the_checks(spark, tiny_dir):
    i = CleanInputs(spark, tiny_dir)
    tables = i.admissions, i.er_visits, i.wait_times
    found = quality.failed_check_details(*tables).groupBy("dataset", "check", "column").agg(F.sum("violations")).collect()
    failed = quality.all_checks(*tables).where("not passed").select("dataset", "check", "column", "violations").collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in failed}
