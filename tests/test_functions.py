"""Column rules on hand-written edge rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.functions import categories, dates, exact, student_t, text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_title_case_and_trim(spark):
    # Made-up names and labels with stray case, padding and punctuation.
    raw = ["o'bRIEN-smith jr.", "  ab+\t", None, "", " ÉLODIE  dü-pont ", "MARY-JANE o’neil", "42nd street"]
    got = [r[0] for r in one_col(spark, raw).select(text.clean_label("v")).collect()]
    assert got == ["O'Brien-Smith Jr.", "Ab+", None, "", "Élodie  Dü-Pont", "Mary-Jane O’Neil", "42Nd Street"]


def test_canonical_label_passes_unknown_through(spark):
    from wardline.plans.cleaning import METRIC_SPELLINGS, UNIT_SPELLINGS

    m = [r[0] for r in one_col(spark, ["90TH PERCENTILE", " volume ", "Other"]).select(
        text.canonical_label("v", METRIC_SPELLINGS)).collect()]
    assert m == ["90th Percentile", "Volume", "Other"]
    u = [r[0] for r in one_col(spark, ["%", "Hours", "DAYS"]).select(text.canonical_label("v", UNIT_SPELLINGS)).collect()]
    assert u == ["Percent", "Hours", "Days"]


def test_strict_dates(spark):
    raw = ["2024-02-30", "2023-02-03", " 2023-02-03\t", "31/12/2022", "N/A", "", None, "2023-2-03", "2024-02-29"]
    got = [r[0] for r in one_col(spark, raw).select(dates.parse_date("v")).collect()]
    assert got == [None, dt.date(2023, 2, 3), dt.date(2023, 2, 3), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_strict_datetimes(spark):
    raw = ["2024-02-30 10:00:00", "2024-02-03 10:00:00", "2024-02-03 24:00:00", "not recorded", "2024-03-10 02:30:00"]
    got = [r[0] for r in one_col(spark, raw).select(dates.parse_datetime_ntz("v")).collect()]
    assert got == [None, dt.datetime(2024, 2, 3, 10), None, None, dt.datetime(2024, 3, 10, 2, 30)]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 2),)], "d date")
    r = df.select(*[c.alias(n) for n, c in dates.calendar_columns(F.col("d")).items()]).first()
    assert (r.date_id, r.quarter, r.month_name, r.day_of_week, r.day_name, r.is_weekend) == (
        20240302, 1, "March", 5, "Saturday", True)


def test_half_even_cents(spark):
    got = [r[0] for r in one_col(spark, [0.125, 1.005, 8.345, -0.004], "double").select(
        exact.round_half_even(F.col("v"), 2)).collect()]
    assert got == [0.12, 1.0, 8.35, 0.0]


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (2, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(exact.rounded_ratio(F.col("n"), F.col("d"), 2, 10)).collect()]
    assert [None if g is None else float(g) for g in got] == [0.13, -0.13, 0.01, 0.67, None]


def test_age_wait_benchmark_and_tier_bands(spark):
    ages = [r[0] for r in one_col(spark, [-1, None, 17, 18, 74, 75], "long").select(categories.age_group("v")).collect()]
    assert ages == ["Unknown", "Unknown", "0-17", "18-34", "55-74", "75+"]
    waits = [r[0] for r in one_col(spark, [30, 31, 120, 240, 241, None], "long").select(
        categories.wait_category("v")).collect()]
    assert waits == ["Fast (<=30 min)", "Moderate (31-120 min)", "Moderate (31-120 min)", "Slow (121-240 min)",
                     "Critical (>240 min)", "Unknown"]
    df = spark.createDataFrame([("Critical", 0), ("Critical", 1), ("High", 15), ("Low", None), ("Other", 0)],
                               "u string, t long")
    assert [r[0] for r in df.select(categories.benchmark_met("u", "t")).collect()] == [True, False, True, False, False]
    tiers = [r[0] for r in one_col(spark, [0.1499, 0.15, 0.30, None], "double").select(categories.risk_tier("v")).collect()]
    assert tiers == ["Low Risk", "Medium Risk", "High Risk", None]


def test_student_t_closed_forms():
    # df = 1 is Cauchy: P(|T| > 1) = 0.5; df = 2: P(|T| > t) = 1 - t / sqrt(2 + t^2).
    assert abs(student_t.two_sided_p(1.0, 1.0) - 0.5) < 1e-12
    t = 1.7
    assert abs(student_t.two_sided_p(t, 2.0) - (1 - t / (2 + t * t) ** 0.5)) < 1e-12
    assert abs(student_t.quantile(0.975, 1.0) - 12.706204736174707) < 1e-9
    assert abs(student_t.quantile(0.975, 30.0) - 2.0422724563012373) < 1e-9


def test_t_udfs_on_columns(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, 3.0)], "t double, d double")
    got = df.select(student_t.t_two_sided_p(F.col("t"), F.col("d")).alias("p"),
                    student_t.t_quantile(F.lit(0.975), F.col("d")).alias("q")).collect()
    assert abs(got[0].p - 0.5) < 1e-12 and got[1].p is None
    assert abs(got[1].q - 3.182446305284263) < 1e-9
