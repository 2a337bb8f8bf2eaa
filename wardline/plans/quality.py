"""The 50 declared checks on the clean datasets and the gate that stops loading."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.quality import Rule, at_least, between, failure_details, in_set, not_null, run_rules, unique
from wardline.plans import cleaning

log = logging.getLogger(__name__)

GENDERS = ["Male", "Female", "Other"]
ADMISSION_TYPES = ["Elective", "Urgent", "Emergency"]
TEST_RESULTS = ["Normal", "Abnormal", "Inconclusive"]
CONDITIONS = ["Arthritis", "Asthma", "Cancer", "Diabetes", "Hypertension", "Obesity"]
BLOOD_TYPES = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
URGENCY_LEVELS = ["Critical", "High", "Medium", "Low"]
SEASONS = ["Spring", "Summer", "Fall", "Winter"]
METRICS = ["50th Percentile", "90th Percentile", "Volume", "% Meeting Benchmark"]


def admission_rules() -> list[Rule]:
    """21 checks on clean admissions."""
    required = [
        "admission_id",
        "name",
        "age",
        "gender",
        "medical_condition",
        "date_of_admission",
        "discharge_date",
        "billing_amount",
        "admission_type",
        "test_results",
    ]
    return [
        *[not_null(c) for c in required],
        in_set("gender", GENDERS),
        in_set("admission_type", ADMISSION_TYPES),
        in_set("test_results", TEST_RESULTS),
        in_set("medical_condition", CONDITIONS),
        in_set("blood_type", BLOOD_TYPES),
        *between("age", 0, 120),
        at_least("billing_amount", 0),
        *between("length_of_stay_days", 0, 365),
        unique("admission_id"),
    ]


def er_visit_rules() -> list[Rule]:
    """19 checks on clean ER visits."""
    required = ["visit_id", "urgency_level", "total_wait_time_min", "visit_date", "region"]
    return [
        *[not_null(c) for c in required],
        in_set("urgency_level", URGENCY_LEVELS),
        in_set("season", SEASONS),
        *between("total_wait_time_min", 0, 1440),
        *between("visit_hour", 0, 23),
        *between("visit_month", 1, 12),
        *between("patient_satisfaction", 1, 5),
        at_least("time_to_registration_min", 0),
        at_least("time_to_triage_min", 0),
        at_least("time_to_doctor_min", 0),
        unique("visit_id"),
    ]


def wait_time_rules() -> list[Rule]:
    """10 checks on clean provincial wait times."""
    required = ["wait_time_id", "province", "indicator", "metric", "data_year"]
    return [
        *[not_null(c) for c in required],
        *between("data_year", 2008, 2024),
        in_set("metric", METRICS),
        at_least("indicator_result", 0),
        unique("wait_time_id"),
    ]


def check_admissions(df: DataFrame) -> DataFrame:
    return run_rules(df, "admissions", admission_rules())


def check_er_visits(df: DataFrame) -> DataFrame:
    return run_rules(df, "er_visits", er_visit_rules())


def check_wait_times(df: DataFrame) -> DataFrame:
    return run_rules(df, "wait_times", wait_time_rules())


def all_checks(admissions: DataFrame, er_visits: DataFrame, wait_times: DataFrame) -> DataFrame:
    """All 50 check rows of the three datasets."""
    return check_admissions(admissions).unionByName(check_er_visits(er_visits)).unionByName(
        check_wait_times(wait_times)
    )


def failed_check_details(admissions: DataFrame, er_visits: DataFrame, wait_times: DataFrame) -> DataFrame:
    """The unexpected values or the extreme that every failed check found."""
    return (
        failure_details(admissions, "admissions", admission_rules())
        .unionByName(failure_details(er_visits, "er_visits", er_visit_rules()))
        .unionByName(failure_details(wait_times, "wait_times", wait_time_rules()))
    )


def gate_summary(results: DataFrame) -> DataFrame:
    """Per dataset: checks run, passed, failed, and whether all passed."""
    return results.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("int").alias("checks_total"),
        F.count_if("passed").cast("int").alias("checks_passed"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
        F.bool_and("passed").alias("all_passed"),
    )


class QualityGateFailed(RuntimeError):
    """Raised when any check fails; carries the failing checks."""

    def __init__(self, failures: list[tuple[str, str, str, int]]):
        self.failures = failures
        lines = [f"{d}.{c}({col}): {v} violations" for d, c, col, v in failures]
        super().__init__("quality gate failed:\n  " + "\n  ".join(lines))


def log_failures(results: DataFrame) -> list[tuple[str, str, str, int]]:
    """The failing checks (at most 50) with their violations, each logged as a warning."""
    failing = results.where(~F.col("passed")).select("dataset", "check", "column", "violations").collect()
    failures = [(r.dataset, r.check, r.column, int(r.violations)) for r in failing]
    for f in failures:
        log.warning("quality check failed: %s.%s(%s) with %d violations", *f)
    return failures


def enforce(results: DataFrame) -> DataFrame:
    """Raise if any check fails, after logging each; returns the per-dataset summary when all pass."""
    failures = log_failures(results)
    if failures:
        raise QualityGateFailed(failures)
    return gate_summary(results)


# ------------------------------------------------- check SQL (DuckDB)


def _rules_sql(table: str, dataset: str, rules: list[tuple[str, str, str]]) -> str:
    parts = [
        f"""SELECT '{dataset}' AS dataset, '{check}' AS "check", '{col}' AS "column", """
        f"CAST(({expr}) AS BIGINT) AS violations FROM {table}"
        for check, col, expr in rules
    ]
    return " UNION ALL ".join(parts)


def _in(col: str, values: list[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"count(*) FILTER (WHERE NOT COALESCE({col} IN ({listed}), false))"


_ADMISSION_RULES_SQL = [
    *[("not_null", c, f"count(*) FILTER (WHERE {c} IS NULL)") for c in [
        "admission_id", "name", "age", "gender", "medical_condition", "date_of_admission", "discharge_date",
        "billing_amount", "admission_type", "test_results"]],
    ("in_set", "gender", _in("gender", GENDERS)),
    ("in_set", "admission_type", _in("admission_type", ADMISSION_TYPES)),
    ("in_set", "test_results", _in("test_results", TEST_RESULTS)),
    ("in_set", "medical_condition", _in("medical_condition", CONDITIONS)),
    ("in_set", "blood_type", _in("blood_type", BLOOD_TYPES)),
    ("min", "age", "count(*) FILTER (WHERE age < 0)"),
    ("max", "age", "count(*) FILTER (WHERE age > 120)"),
    ("min", "billing_amount", "count(*) FILTER (WHERE billing_amount < 0)"),
    ("min", "length_of_stay_days", "count(*) FILTER (WHERE length_of_stay_days < 0)"),
    ("max", "length_of_stay_days", "count(*) FILTER (WHERE length_of_stay_days > 365)"),
    ("unique", "admission_id", "count(*) - count(DISTINCT COALESCE(CAST(admission_id AS VARCHAR), '<null>'))"),
]

_ER_RULES_SQL = [
    *[("not_null", c, f"count(*) FILTER (WHERE {c} IS NULL)") for c in [
        "visit_id", "urgency_level", "total_wait_time_min", "visit_date", "region"]],
    ("in_set", "urgency_level", _in("urgency_level", URGENCY_LEVELS)),
    ("in_set", "season", _in("season", SEASONS)),
    ("min", "total_wait_time_min", "count(*) FILTER (WHERE total_wait_time_min < 0)"),
    ("max", "total_wait_time_min", "count(*) FILTER (WHERE total_wait_time_min > 1440)"),
    ("min", "visit_hour", "count(*) FILTER (WHERE visit_hour < 0)"),
    ("max", "visit_hour", "count(*) FILTER (WHERE visit_hour > 23)"),
    ("min", "visit_month", "count(*) FILTER (WHERE visit_month < 1)"),
    ("max", "visit_month", "count(*) FILTER (WHERE visit_month > 12)"),
    ("min", "patient_satisfaction", "count(*) FILTER (WHERE patient_satisfaction < 1)"),
    ("max", "patient_satisfaction", "count(*) FILTER (WHERE patient_satisfaction > 5)"),
    ("min", "time_to_registration_min", "count(*) FILTER (WHERE time_to_registration_min < 0)"),
    ("min", "time_to_triage_min", "count(*) FILTER (WHERE time_to_triage_min < 0)"),
    ("min", "time_to_doctor_min", "count(*) FILTER (WHERE time_to_doctor_min < 0)"),
    ("unique", "visit_id", "count(*) - count(DISTINCT COALESCE(visit_id, chr(0) || '<null>'))"),
]

_WAIT_RULES_SQL = [
    *[("not_null", c, f"count(*) FILTER (WHERE {c} IS NULL)") for c in [
        "wait_time_id", "province", "indicator", "metric", "data_year"]],
    ("min", "data_year", "count(*) FILTER (WHERE data_year < 2008)"),
    ("max", "data_year", "count(*) FILTER (WHERE data_year > 2024)"),
    ("in_set", "metric", _in("metric", METRICS)),
    ("min", "indicator_result", "count(*) FILTER (WHERE indicator_result < 0)"),
    ("unique", "wait_time_id", "count(*) - count(DISTINCT COALESCE(CAST(wait_time_id AS VARCHAR), '<null>'))"),
]


def _checks_sql(table: str, dataset: str, rules) -> str:
    return f"SELECT *, violations = 0 AS passed FROM ({_rules_sql(table, dataset, rules)})"


ADMISSION_CHECKS_SQL = f"WITH clean_admissions AS ({cleaning.CLEAN_ADMISSIONS_SQL})\n" + _checks_sql(
    "clean_admissions", "admissions", _ADMISSION_RULES_SQL)
ER_VISIT_CHECKS_SQL = f"WITH clean_er_visits AS ({cleaning.CLEAN_ER_VISITS_SQL})\n" + _checks_sql(
    "clean_er_visits", "er_visits", _ER_RULES_SQL)
WAIT_TIME_CHECKS_SQL = f"WITH clean_wait_times AS ({cleaning.CLEAN_WAIT_TIMES_SQL})\n" + _checks_sql(
    "clean_wait_times", "wait_times", _WAIT_RULES_SQL)

QUALITY_GATE_SQL = f"""
WITH clean_admissions AS ({cleaning.CLEAN_ADMISSIONS_SQL}),
clean_er_visits AS ({cleaning.CLEAN_ER_VISITS_SQL}),
clean_wait_times AS ({cleaning.CLEAN_WAIT_TIMES_SQL}),
results AS (
  {_rules_sql("clean_admissions", "admissions", _ADMISSION_RULES_SQL)}
  UNION ALL {_rules_sql("clean_er_visits", "er_visits", _ER_RULES_SQL)}
  UNION ALL {_rules_sql("clean_wait_times", "wait_times", _WAIT_RULES_SQL)}
)
SELECT dataset, CAST(count(*) AS INTEGER) AS checks_total, CAST(count(*) FILTER (WHERE violations = 0) AS INTEGER) AS checks_passed,
  CAST(count(*) FILTER (WHERE violations <> 0) AS INTEGER) AS failed_checks, bool_and(violations = 0) AS all_passed
FROM results GROUP BY dataset
"""
