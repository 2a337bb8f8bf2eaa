"""Star-schema rules on hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline.plans import reports, warehouse


def test_fact_grain_prefers_provincial_even_when_null(spark):
    # Made-up sheet rows: a null Provincial result beats a Regional 90; two Regional rows keep the lower id.
    rows = [
        (1, "Regional", "A", "Zone", "Hip Replacement", "50th Percentile", 2020, "Days", 90.0),
        (2, "Provincial", "A", "Provincial", "Hip Replacement", "50th Percentile", 2020, "Days", None),
        (3, "Regional", "A", "Zone 1", "Hip Replacement", "50th Percentile", 2021, "Days", 80.0),
        (4, "Regional", "A", "Zone 2", "Hip Replacement", "50th Percentile", 2021, "Days", 70.0),
    ]
    waits = spark.createDataFrame(rows, "wait_time_id long, reporting_level string, province string, region string, "
                                        "indicator string, metric string, data_year int, unit_of_measurement string, "
                                        "indicator_result double")
    er = spark.createDataFrame([("A",)], "region string")
    regions = warehouse.dim_region(er, waits)
    fact = warehouse.fact_provincial_wait_times(waits, warehouse.dim_procedure(waits), regions).fact
    got = sorted((r.data_year, r.reporting_level, r.indicator_result, r.wait_time_id) for r in fact.collect())
    assert got == [(2020, "Provincial", None, 1), (2021, "Regional", 80, 2)]
    # A region named like a province yields two dimension rows, and the fact row is not duplicated.
    assert regions.count() == 2 and fact.count() == 2


def test_hospital_in_both_sources(spark):
    adm = spark.createDataFrame([("H1",), ("H2",)], "hospital string")
    er = spark.createDataFrame([(5, "H2", "Urban", 300), (2, "H2", "Rural", 100), (1, "H3", None, None)],
                               "source_row long, hospital_name string, region string, facility_beds long")
    got = {r.hospital_name: (r.hospital_id, r.source, r.region, r.facility_beds)
           for r in warehouse.dim_hospital(adm, er).collect()}
    assert got == {"H1": (1, "admissions", None, None), "H2": (2, "both", "Rural", 100), "H3": (3, "er", None, None)}


def test_rank_ties_and_ratings(spark):
    fact = spark.createDataFrame(
        [(1, 1, "Urgent", 10.0), (2, 2, "Urgent", 10.0), (3, 3, "Urgent", 5.0)],
        "admission_id long, condition_id long, admission_type string, billing_amount double",
    ).withColumn("billing_amount", F.col("billing_amount").cast("decimal(10,2)")).withColumn(
        "length_of_stay_days", F.lit(1))
    dim = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "condition_id long, condition_name string")
    ranks = {r.condition: r.billing_rank_within_type for r in reports.billing_by_condition(fact, dim).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}
    visits = spark.createDataFrame([(1, "High", 60, 1, True), (1, "Low", 60, 2, False), (1, "Low", 61, 3, False),
                                    (1, "Mid", None, 4, False)],
                                   "region_id long, urgency_level string, total_wait_time_min long, time_to_doctor_min long, "
                                   "benchmark_met boolean")
    region = spark.createDataFrame([(1, "Urban")], "region_id long, region_name string")
    rating = {r.urgency_level: r.performance_rating for r in reports.er_performance_by_region(visits, region).collect()}
    assert rating == {"High": "Good", "Low": "Acceptable", "Mid": "Needs Improvement"}


def test_trend_flags(spark):
    vals = [100.0, 130.0, 161.0, None, 0.0, 50.0]
    fact = spark.createDataFrame([(i + 2000, v) for i, v in enumerate(vals)], "data_year int, indicator_result double")
    fact = fact.select(F.lit(1).cast("long").alias("region_id"), F.lit(1).cast("long").alias("procedure_id"),
                       F.lit("50th Percentile").alias("metric"), "data_year",
                       F.col("indicator_result").cast("decimal(10,2)").alias("indicator_result"))
    region = spark.createDataFrame([(1, "A")], "region_id long, region_name string")
    proc = spark.createDataFrame([(1, "Hip Replacement")], "procedure_id long, procedure_name string")
    rows = reports.provincial_wait_trends(fact, region, proc).orderBy("data_year").collect()
    assert [r.trend_flag for r in rows] == ["Baseline Year", "Stable", "Significant Increase", "Baseline Year",
                                            "Baseline Year", "Significant Increase"]
    assert rows[5].yoy_pct_change is None


def test_constraint_audit_counts_and_null_checks(spark):
    from wardline.plans import audit

    d = spark.createDataFrame
    tables = {
        "dim_date": d([(20240101, None)], "date_id int, full_date date"),
        # A made-up patient with an impossible age and one with no age (a null check passes).
        "dim_patient": d([(1, "A", 130, "75+", "Male", "O+"), (2, "B", None, "Unknown", "Male", "O+")],
                         "patient_id long, patient_name string, age long, age_group string, gender string, blood_type string"),
        "dim_hospital": d([(1, "H", None, None, "both")], "hospital_id long, hospital_name string, region string, "
                                                          "facility_beds long, source string"),
        "dim_condition": d([(1, "C", None)], "condition_id long, condition_name string, typical_medication string"),
        "dim_region": d([(1, "R", None, "Canada")], "region_id long, region_name string, province string, country string"),
        "dim_procedure": d([(1, "P", None, None)], "procedure_id long, procedure_name string, benchmark_days int, "
                                                   "procedure_category string"),
        "fact_admissions": d([(1, 1, 1, 1, 20240101, 20240101, "Urgent", 5.0, 0, "Normal"),
                              (1, 9, 1, 1, 20240101, 20240101, "Urgent", 5.0, 0, "Normal")],
                             "admission_id long, patient_id long, hospital_id long, condition_id long, admission_date_id int, "
                             "discharge_date_id int, admission_type string, billing_amount double, "
                             "length_of_stay_days int, test_results string"),
        "fact_er_visits": d([("V", 1, 1, 20240101, 3, 1)], "visit_id string, hospital_id long, region_id long, "
                                                           "visit_date_id int, visit_hour int, visit_month int"),
        "fact_provincial_wait_times": d([(1, 1, 1, 2024, "Volume")], "wait_time_id long, procedure_id long, "
                                                                      "region_id long, data_year int, metric string"),
    }
    checks = [c for c in audit.CHECKS if c[1] in ("CHK_dim_patient_age", "CHK_fact_er_visits_hour")]
    result = audit.constraint_audit(tables, checks=checks, required={"dim_patient": ["age"]}, lengths={})
    got = {r.constraint_name: r.violations for r in result.collect()}
    assert got["CHK_dim_patient_age"] == 1
    assert got["NN_dim_patient_age"] == 1
    assert got["PK_fact_admissions"] == 1
    assert got["FK_fact_admissions_patient"] == 1
    assert got["CHK_fact_er_visits_hour"] == 0


def test_most_common_medication_of_a_condition(spark):
    rows = [("Asthma", "B"), ("Asthma", "A"), ("Asthma", None), ("Asthma", None), ("Asthma", None), ("Cancer", None), (None, "A"), ("Flu", "Z"), ("Flu", "Z"), ("Flu", "A")]
    df = spark.createDataFrame(rows, "medical_condition string, medication string")
    got = sorted(tuple(r) for r in warehouse.common_medication(df).collect())
    assert got == [("Asthma", "A", 1), ("Cancer", None, 0), ("Flu", "Z", 2)]


def test_rows_without_a_dimension_row_are_counted_by_name(spark):
    adm = spark.createDataFrame([("A", "H", "C"), ("A", "H", None), ("B", None, "C")], "name string, hospital string, medical_condition string")
    adm = adm.withColumns({c: F.lit("2020-01-01").cast("date") for c in ("date_of_admission", "discharge_date")})
    visits = spark.createDataFrame([("H", "Urban"), ("I", None)], "hospital_name string, region string").withColumn("visit_date", F.lit(None).cast("date"))
    names = warehouse.looked_up_names(adm, visits, spark.createDataFrame([], "indicator string, province string"))
    counts = lambda *known: {tuple(r)[:2]: r.unmatched_rows for r in warehouse.unmatched_foreign_keys(names, *known).collect()}
    expected = {(fact, key): 0 for fact, keys in warehouse.LOOKUPS.items() for key in keys}
    expected |= {("fact_admissions", "hospital_id"): 1, ("fact_admissions", "condition_id"): 1, ("fact_er_visits", "region_id"): 1, ("fact_er_visits", "visit_date_id"): 2}
    assert counts() == expected
    # An older hospital dimension that lacks H.
    older = names.select("dimension", "name").where("not (dimension = 'hospital' and name <=> 'H')")
    assert counts(older) == expected | {("fact_admissions", "hospital_id"): 3, ("fact_er_visits", "hospital_id"): 1}
