"""Declared schemas of the raw extracts; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D = StringType(), LongType(), DoubleType()

RAW_ADMISSIONS = _schema(
    ("source_row", L),
    ("name", S),
    ("age", L),
    ("gender", S),
    ("blood_type", S),
    ("medical_condition", S),
    ("date_of_admission", S),
    ("doctor", S),
    ("hospital", S),
    ("insurance_provider", S),
    ("billing_amount", D),
    ("room_number", L),
    ("admission_type", S),
    ("discharge_date", S),
    ("medication", S),
    ("test_results", S),
)

RAW_ER_VISITS = _schema(
    ("source_row", L),
    ("visit_id", S),
    ("patient_id", S),
    ("hospital_id", S),
    ("hospital_name", S),
    ("region", S),
    ("visit_date", S),
    ("day_of_week", S),
    ("season", S),
    ("time_of_day", S),
    ("urgency_level", S),
    ("nurse_to_patient_ratio", L),
    ("specialist_availability", L),
    ("facility_size_beds", L),
    ("time_to_registration_min", L),
    ("time_to_triage_min", L),
    ("time_to_medical_professional_min", L),
    ("total_wait_time_min", L),
    ("patient_outcome", S),
    ("patient_satisfaction", L),
)

RAW_WAIT_TIMES = _schema(
    ("source_row", L),
    ("reporting_level", S),
    ("province", S),
    ("region", S),
    ("indicator", S),
    ("metric", S),
    ("data_year", S),
    ("unit_of_measurement", S),
    ("indicator_result", S),
    ("unnamed_8", S),
    ("unnamed_9", S),
)

RISK_REQUESTS = _schema(
    ("request_id", L),
    ("submitted_at", TimestampNTZType()),
    ("age", L),
    ("gender", S),
    ("blood_type", S),
    ("medical_condition", S),
    ("admission_type", S),
    ("insurance_provider", S),
    ("length_of_stay_days", L),
    ("billing_amount", D),
    ("test_results", S),
    ("medication", S),
)

WAIT_WORKBOOKS = _schema(
    ("workbook_id", L),
    ("file_name", S),
    ("content", BinaryType()),
)

RAW_SCHEMAS = {
    "admissions": RAW_ADMISSIONS,
    "er_visits": RAW_ER_VISITS,
    "wait_times": RAW_WAIT_TIMES,
    "risk_requests": RISK_REQUESTS,
    "wait_workbooks": WAIT_WORKBOOKS,
}

# Columns of the provincial sheet the cleaning job needs; the trailing
# footnote columns are optional.
WAIT_TIMES_REQUIRED = [
    "source_row",
    "reporting_level",
    "province",
    "region",
    "indicator",
    "metric",
    "data_year",
    "unit_of_measurement",
    "indicator_result",
]
