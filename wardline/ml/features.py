"""Readmission labels, feature frames and category codes for both models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators import stats
from wardline.operators.keys import with_next_row

READMISSION_WINDOW_DAYS = 30
# The admissions extract has no patient number, so the name stands for the patient.
PATIENT_IDENTITY = ("name",)

# Readmission model features, in model order; the text ones are coded.
READMISSION_FEATURES = [
    "age",
    "age_group",
    "gender",
    "blood_type",
    "medical_condition",
    "admission_type",
    "insurance_provider",
    "length_of_stay_days",
    "billing_amount",
    "test_results",
    "medication",
]
READMISSION_TEXT = [
    "age_group",
    "gender",
    "blood_type",
    "medical_condition",
    "admission_type",
    "insurance_provider",
    "test_results",
    "medication",
]
READMISSION_NUMBERS = ["age", "length_of_stay_days", "billing_amount"]
LABEL = "readmitted_30d"

# ER wait model features, in model order.
ER_TEXT = ["urgency_level", "time_of_day", "day_of_week", "season"]
ER_FEATURES = ER_TEXT + ["facility_beds", "nurse_patient_ratio", "specialist_count", "visit_hour", "visit_month"]
ER_TARGET = "total_wait_time_min"


def patient_admissions(admissions: DataFrame, identity: Sequence[str] = PATIENT_IDENTITY, days: int = READMISSION_WINDOW_DAYS) -> DataFrame:
    """The admissions that belong to a patient, with the patient's next admission and the readmission label.

    Admissions that agree in all columns of ``identity`` are one patient's; with
    a null in any of them an admission belongs to nobody and is left out. A
    patient's rows are ordered by admission date (nulls last), then
    ``admission_id``.
    """
    known = reduce(and_, [F.col(c).isNotNull() for c in identity])
    columns = dict.fromkeys(["admission_id", "name", *identity, "date_of_admission", "discharge_date"])
    rows = admissions.where(known).select(*columns)
    order = [F.col("date_of_admission").asc_nulls_last(), F.col("admission_id").asc()]
    rows = with_next_row(rows, list(identity), order, {"next_admission_date": "date_of_admission"})
    gap = F.datediff("next_admission_date", "discharge_date").cast("int")
    label = F.coalesce(gap.between(0, days), F.lit(False)).cast("int")
    return rows.withColumn("days_to_readmission", gap).withColumn(LABEL, label)


def readmission_labels(admissions: DataFrame, days: int = READMISSION_WINDOW_DAYS, identity: Sequence[str] = PATIENT_IDENTITY) -> DataFrame:
    """Every admission with its patient's next one and whether that starts within ``days`` of discharge.

    An admission without a patient has no next one and the label 0.
    """
    labelled = patient_admissions(admissions, identity, days)
    unknown = admissions.where(reduce(or_, [F.col(c).isNull() for c in identity]))
    nobody = {"next_admission_date": F.lit(None).cast("date"), "days_to_readmission": F.lit(None).cast("int"), LABEL: F.lit(0)}
    columns = ["admission_id", "name", "date_of_admission", "discharge_date", *nobody]
    return labelled.select(*columns).unionByName(unknown.withColumns(nobody).select(*columns))


def identity_comparison(admissions: DataFrame, identities: list[Sequence[str]]) -> DataFrame:
    """Patients, their admissions and readmissions under each choice of identifying columns."""
    found = None
    for identity in identities:
        patients = patient_admissions(admissions, identity).groupBy(*identity).agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("again"))
        row = patients.agg(
            F.count(F.lit(1)).alias("patients"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("admissions"),
            F.coalesce(F.sum("again"), F.lit(0)).alias("readmissions"),
        ).select(F.lit(", ".join(identity)).alias("identity"), "*")
        found = row if found is None else found.unionByName(row)
    return found


def labelled_admissions(admissions: DataFrame) -> DataFrame:
    """Clean admissions with their readmission label attached."""
    labels = readmission_labels(admissions).select("admission_id", LABEL)
    return admissions.join(labels, "admission_id")


def modelled_visits(er_visits: DataFrame) -> DataFrame:
    """Visits with every ER wait-model feature and the target present."""
    cond = F.lit(True)
    for c in ER_FEATURES + [ER_TARGET]:
        cond = cond & F.col(c).isNotNull()
    return er_visits.where(cond)


def readmission_codes(admissions: DataFrame) -> DataFrame:
    """Category codes of the readmission model as (feature, value, code), alphabetical, 0-based."""
    return stats.ordinal_codes(admissions, READMISSION_TEXT).select("feature", "value", F.col("code").cast("int"))


def er_wait_codes(er_visits: DataFrame) -> DataFrame:
    """Category codes of the ER wait model as (feature, value, code), alphabetical, 0-based."""
    return stats.ordinal_codes(modelled_visits(er_visits), ER_TEXT).select("feature", "value", F.col("code").cast("int"))


def encoding_maps(admissions: DataFrame, er_visits: DataFrame) -> DataFrame:
    """Category codes of both models: (model, feature, value, code)."""
    readm = readmission_codes(admissions).select(F.lit("readmission").alias("model"), "*")
    return readm.unionByName(er_wait_codes(er_visits).select(F.lit("er_wait").alias("model"), "*"))
