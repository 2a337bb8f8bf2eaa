"""Hospital volume and census against rows counted by hand."""

from __future__ import annotations

import datetime as dt

from wardline.plans import capacity

D = dt.date


def test_monthly_volume_keeps_months_of_either_side(spark):
    stays = spark.createDataFrame(
        [("A", D(2023, 1, 5)), ("A", D(2023, 1, 5)), ("A", None), (None, D(2023, 1, 5))], "hospital string, date_of_admission date"
    )
    visits = spark.createDataFrame([("A", D(2023, 2, 1)), ("a", D(2023, 1, 1))], "hospital_name string, visit_date date")
    got = {tuple(r) for r in capacity.monthly_volume(stays, visits).collect()}
    assert got == {("A", "2023-01", 2, 0), ("A", "2023-02", 0, 1), ("a", "2023-01", 0, 1)}


def test_daily_census_equals_counting_every_stay_day(spark):
    rows = [
        ("A", D(2023, 1, 1), D(2023, 1, 4)),
        ("A", D(2023, 1, 1), D(2023, 1, 4)),
        ("A", D(2023, 1, 3), D(2023, 1, 6)),
        ("A", D(2023, 1, 6), D(2023, 1, 6)),
        ("A", D(2023, 3, 1), D(2024, 5, 1)),
        ("B", D(2023, 1, 2), None),
        (None, D(2023, 1, 2), D(2023, 1, 9)),
    ]
    expected: dict = {}
    for hospital, first, last in rows:
        if hospital and last:
            for i in range((last - first).days):
                key = (hospital, first + dt.timedelta(days=i))
                expected[key] = expected.get(key, 0) + 1
    df = spark.createDataFrame(rows, "hospital string, date_of_admission date, discharge_date date")
    assert {(r[0], r[1]): r[2] for r in capacity.daily_census(df).collect()} == expected
    assert capacity.daily_census(df.limit(0)).count() == 0
