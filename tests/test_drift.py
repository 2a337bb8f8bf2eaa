"""Drift of risk requests against shares counted one value at a time."""

from __future__ import annotations

from collections import Counter, defaultdict

from wardline.entrypoints import risk_request_drift
from wardline.ml.features import READMISSION_NUMBERS, READMISSION_TEXT
from wardline.plans.drift import category_drift, number_drift
from wardline.plans.inputs import CleanInputs


def _share_gap(a: Counter, b: Counter) -> float:
    return sum(abs(a[v] / a.total() - b[v] / b.total()) for v in a | b) / 2


def _step_gap(a: Counter, b: Counter) -> float:
    upto = lambda c, x: sum(n for v, n in c.items() if v <= x) / c.total()
    return max(abs(upto(a, x) - upto(b, x)) for x in a | b)


def test_known_drifts(spark):
    # Made-up values: May has the base's shares, June none of its values.
    base = spark.createDataFrame([("x", 1.0), ("x", 2.0), (None, 3.0), (None, None)], "kind string, size double")
    now = spark.createDataFrame(
        [("May", "x", 1.0), ("May", None, 2.0), ("May", None, 3.0), ("May", "x", None), ("June", "z", 9.0), ("July", "x", None)],
        "month string, kind string, size double",
    )
    assert {r.month: r.drift for r in category_drift(now, base, "month", ["kind"]).collect()} == {"May": 0, "June": 1, "July": 0.5}
    assert {r.month: r.drift for r in number_drift(now, base, "month", ["size"]).collect()} == {"May": 0, "June": 1}
    assert {r.drift for r in category_drift(now, base.limit(0), "month", ["kind"]).collect()} == {None}


def test_every_month_and_feature(spark, tiny_dir):
    inputs = CleanInputs(spark, tiny_dir)
    base = [r.asDict() for r in inputs.admissions.select(*READMISSION_NUMBERS, *READMISSION_TEXT).collect()]
    months = defaultdict(list)
    for r in spark.read.parquet(f"{tiny_dir}/risk_requests.parquet").collect():
        age = r.age
        group = "Unknown" if age is None or age < 0 else "0-17" if age < 18 else "18-34" if age < 35 else "35-54" if age < 55 else "55-74" if age < 75 else "75+"
        months[r.submitted_at.strftime("%Y-%m")].append(r.asDict() | {"age_group": group})
    got = {(r.month, r.feature): (r.requests, r.drift) for r in risk_request_drift(spark, tiny_dir).collect()}
    assert len(got) == len(months) * 11
    for month, rows in months.items():
        for f in READMISSION_TEXT:
            want = _share_gap(Counter(r[f] for r in rows), Counter(r[f] for r in base))
            assert got[month, f][0] == len(rows) and abs(got[month, f][1] - want) < 1e-9, (month, f)
        for f in READMISSION_NUMBERS:
            want = _step_gap(*[Counter(r[f] for r in side if r[f] is not None) for side in (rows, base)])
            assert abs(got[month, f][1] - want) < 1e-9, (month, f)
