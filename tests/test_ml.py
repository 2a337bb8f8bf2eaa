"""Model helpers: labels, metrics known answers, contributions laws and Shapley values by brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.ml import  features
from wardline.operators import keys
from wardline.operators.sampling import hash_select
from wardline.plans import modeling
from wardline.plans.inputs import CleanInputs


def _adm(spark, rows):
    return spark.createDataFrame(rows, "admission_id long, name string, date_of_admission date, discharge_date date")


def test_readmission_gaps(spark):
    d = dt.date
    # Made-up patients: one per gap of -1, 0, 30, 31 days and one with no next admission.
    rows = []
    for i, gap in enumerate([-1, 0, 30, 31]):
        rows.append((2 * i + 1, f"P{i}", d(2020, 1, 1), d(2020, 1, 10)))
        rows.append((2 * i + 2, f"P{i}", d(2020, 1, 10) + dt.timedelta(days=gap), d(2020, 3, 1)))
    rows.append((20, "Solo", d(2020, 1, 1), d(2020, 1, 2)))
    rows += [(30, None, d(2020, 1, 1), d(2020, 1, 2)), (31, None, d(2020, 1, 7), d(2020, 1, 8))]
    got = {r.admission_id: r.readmitted_30d for r in features.readmission_labels(_adm(spark, rows)).collect()}
    assert [got[1], got[3], got[5], got[7], got[20], got[30], got[31]] == [0, 1, 1, 0, 0, 0, 0]


def test_readmission_next_row_crosses_months(spark):
    d = dt.date
    rows = [(1, "A", d(2020, 1, 30), d(2020, 1, 31)), (2, "A", d(2020, 2, 3), d(2020, 2, 4)),
            (3, "A", None, None), (4, "A", d(2020, 2, 3), d(2020, 2, 9))]
    got = {r.admission_id: (r.next_admission_date, r.readmitted_30d)
           for r in features.readmission_labels(_adm(spark, rows)).collect()}
    # Row 2 is followed by row 4 on the same day, before its own discharge: an overlap.
    assert got[1] == (d(2020, 2, 3), 1) and got[2] == (d(2020, 2, 3), 0)
    assert got[4] == (None, 0) and got[3] == (None, 0)


def _brute_shapley(leaves, x):
    """Shapley values of the path-dependent coalition game, by enumerating all coalitions."""
    n_feat = leaves.n_features

    def value(coalition):
        total = 0.0
        for l in range(len(leaves.value)):
            p = 1.0
            for s in range(leaves.feature.shape[1]):
                f = leaves.feature[l, s]
                if f < 0:
                    continue
                if f in coalition:
                    p *= float(leaves.lower[l, s] < x[f] <= leaves.upper[l, s])
                else:
                    p *= leaves.cover[l, s]
            total += leaves.value[l] * p
        return total

    phi = np.zeros(n_feat)
    for j in range(n_feat):
        others = [k for k in range(n_feat) if k != j]
        for size in range(len(others) + 1):
            w = math.factorial(size) * math.factorial(n_feat - size - 1) / math.factorial(n_feat)
            for s in itertools.combinations(others, size):
                phi[j] += w * (value(set(s) | {j}) - value(set(s)))
    return phi


def test_readmission_split_quotas_and_partition_independence(spark, tiny_dir):
    import math

    from wardline.ml import splits
    from wardline.plans.inputs import CleanInputs

    labels = features.readmission_labels(CleanInputs(spark, tiny_dir).admissions).select("admission_id", "readmitted_30d")
    a = splits.stratified_split(labels, "admission_id", "readmitted_30d")
    b = splits.stratified_split(labels.repartition(7), "admission_id", "readmitted_30d")
    rows = a.collect()
    assert {(r.admission_id, r.split) for r in rows} == {(r.admission_id, r.split) for r in b.collect()}
    total = len(rows)
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * total)
    for label in (0, 1):
        n = sum(1 for r in rows if r.readmitted_30d == label)
        t = sum(1 for r in test if r.readmitted_30d == label)
        assert abs(t - 0.2 * n) < 1
    sample = splits.explanation_sample(a.where("split = 'test'"), "admission_id", 100).collect()
    assert len(sample) == 100 and {r.admission_id for r in sample} <= {r.admission_id for r in test}


def test_leaking_features_are_named(spark):
    from wardline.plans.modeling import leaking_features

    # Made-up waits: one feature is the target in other units, one only hints at it.
    rows = spark.createDataFrame([(float(i), -2.0 * i, float(i % 7)) for i in range(50)], "wait double, units double, hint double")
    assert leaking_features(rows, ["units", "hint"], "wait") == ["units"]


def test_a_very_frequent_patient_is_spread_over_tasks(spark):
    # Made-up admissions: one name holds a third of all rows, half of them undated.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=int(rng.integers(0, 900)))
        name = "Frequent" if i % 3 == 0 else f"P{rng.integers(0, 500)}"
        rows.append((i, name, None if i % 6 == 0 else day, day + dt.timedelta(days=int(rng.integers(0, 9)))))
    df = _adm(spark, rows)
    expected = {}
    for name in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == name), key=lambda r: (r[2] is None, r[2] or dt.date.min, r[0]))
        expected |= {r[0]: following[2] for r, following in zip(own, [*own[1:], (0, 0, None)])}
    assert {r.admission_id: r.next_admission_date for r in features.readmission_labels(df).collect()} == expected

    order = [F.col("date_of_admission").asc_nulls_last(), F.col("admission_id").asc()]
    pieces = keys._ranged(df, [F.col("name"), *order], 12).groupBy("_pid", "name").count().where("name = 'Frequent'").collect()
    assert len(pieces) >= 4 and max(r["count"] for r in pieces) <= 2 * 3000 / 12


def test_readmissions_by_patient_identity(spark):
    d = dt.date
    # Made-up patients: two people share the name A, and one row has no gender.
    rows = [(1, "A", "F", d(2020, 1, 1), d(2020, 1, 2)), (2, "A", "M", d(2020, 1, 5), d(2020, 1, 6)), (3, "A", "F", d(2020, 1, 9), d(2020, 1, 9)),
            (4, "B", None, d(2020, 1, 1), d(2020, 1, 2)), (5, "B", "F", d(2020, 1, 3), d(2020, 1, 4)), (6, None, "F", d(2020, 1, 3), d(2020, 1, 4))]
    df = spark.createDataFrame(rows, "admission_id long, name string, gender string, date_of_admission date, discharge_date date")
    got = [tuple(r) for r in features.identity_comparison(df, [("name",), ("name", "gender")]).collect()]
    assert got == [("name", 2, 5, 3), ("name, gender", 3, 4, 1)]


def test_samples_draw_evenly_from_what_a_split_leaves(spark):
    # 900 classes of three rows: the split takes one of each, the sample one of the other two.
    rows = spark.range(2700).selectExpr("id as k", "id div 3 as g")
    chosen = lambda df, n, **purpose: hash_select(df, "k", 42, rows.select("g").distinct().withColumn("quota", F.lit(n)), ["g"], **purpose).where("selected").select("k")
    rest = rows.join(chosen(rows, 1), "k", "left_anti")
    sample = chosen(rest, 1, purpose="sample")
    assert sample.count() == 900
    assert 400 < sample.join(chosen(rows, 2), "k").count() < 500


@pytest.fixture(scope="module")
def few_trees(spark, tiny_dir):
    """Both training jobs with three trees."""
    inputs = CleanInputs(spark, tiny_dir, reuse=True)
    return inputs, modeling.readmission_model_training(inputs, trees=3), modeling.er_wait_model_training(inputs, trees=3)


def test_readmission_models_are_compared_on_the_same_rows(few_trees):
    inputs, comparison, _ = few_trees
    rows = {r.model: r for r in comparison.collect()}
    assert list(sorted(rows)) == ["boosted_trees", "boosted_trees_smote", "boosted_trees_tuned", "logistic_regression", "random_forest"]
    assert rows["boosted_trees"].roc_auc == rows["boosted_trees_tuned"].roc_auc
    confusion = modeling._trained(inputs, "confusion", trees=3).collect()
    assert len({r.tp + r.fp + r.fn + r.tn for r in confusion}) == 1
    for r in confusion:
        assert rows[r.model].recall == pytest.approx(r.tp / max(r.tp + r.fn, 1), abs=6e-4)


def test_models_are_kept_by_their_parameters(few_trees, monkeypatch):
    inputs, _, errors = few_trees
    assert {r.model for r in errors.collect()} == {"linear_regression", "boosted_trees"}
    predicted = modeling.er_wait_test_predictions(inputs, trees=3)
    mean_error = predicted.agg(F.avg(F.abs(F.col("boosted_trees_min") - F.col("total_wait_time_min")))).first()[0]
    assert errors.where("model = 'boosted_trees'").first().mae == pytest.approx(mean_error, abs=0.06)
    trained = []
    monkeypatch.setattr(modeling, "er_wait_model_training", lambda inputs, trees: trained.append(trees))
    modeling.er_wait_test_predictions(inputs, trees=3)
    assert trained == []
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        modeling.er_wait_test_predictions(inputs, trees=4)
    assert trained == [4]


def test_wait_model_rows_need_no_admissions(spark, tiny_dir, tmp_path):
    spark.read.parquet(f"{tiny_dir}/er_visits.parquet").write.parquet(f"{tmp_path}/er_visits.parquet")
    rows = modeling._er_frame(CleanInputs(spark, str(tmp_path), reuse=True))
    assert {r.split for r in rows.select("split").distinct().collect()} == {"train", "test"}
