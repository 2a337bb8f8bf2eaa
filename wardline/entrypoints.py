"""One function per job, each taking a session and the folder of raw extracts.

These are the entry points a scheduler or notebook calls. Jobs that write
put their output under the shared working folder (``wardline.output.dir``,
else beside ``spark.checkpoint.dir``), in a subfolder named after the input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import analysis, audit, capacity, cleaning, drift, er_flow, forecast, modeling, quality, refresh, reports, warehouse
from wardline.plans.inputs import CleanInputs
from wardline.sources.tables import write_parquet
from wardline.sources.workspace import dataset_folder

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, input_dir: str) -> CleanInputs:
    return CleanInputs(spark, input_dir)


def _star(spark: SparkSession, input_dir: str) -> warehouse.Star:
    return warehouse.Star.over(CleanInputs(spark, input_dir, reuse=True))


def _warehouse(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The stored star tables of this input, built on first use."""
    return refresh.published_warehouse(CleanInputs(spark, input_dir, reuse=True), dataset_folder(spark, input_dir, "warehouse"))


# ------------------------------------------------------------------ ingest


def admissions_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean raw admissions and write the clean table; returns the written table."""
    return cleaning.ingest_admissions(spark, input_dir, dataset_folder(spark, input_dir, "clean", "admissions")).table


def er_visits_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean raw ER visits and write the clean table; returns the written table."""
    return cleaning.ingest_er_visits(spark, input_dir, dataset_folder(spark, input_dir, "clean", "er_visits")).table


def wait_times_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the provincial sheet rows and write the clean table; returns the written table."""
    return cleaning.ingest_wait_times(spark, input_dir, dataset_folder(spark, input_dir, "clean", "wait_times")).table


def wait_workbooks_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean a whole delivery of wait-time workbooks into one table; returns the written table."""
    return cleaning.ingest_delivered_workbooks(spark, input_dir, dataset_folder(spark, input_dir, "clean", "wait_workbooks")).table


def cleaning_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    return analysis.cleaning_reconciliation(_inputs(spark, input_dir))


def clean_csv_export(spark: SparkSession, input_dir: str) -> DataFrame:
    return refresh.export_clean_csv(_inputs(spark, input_dir), dataset_folder(spark, input_dir, "csv"))


# ----------------------------------------------------------------- quality


def admissions_quality_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.check_admissions(_inputs(spark, input_dir).admissions)


def er_visits_quality_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.check_er_visits(_inputs(spark, input_dir).er_visits)


def wait_times_quality_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.check_wait_times(_inputs(spark, input_dir).wait_times)


def quality_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-dataset summary of the 50 checks, returned even when checks fail.

    Every failing check is logged; ``all_passed`` tells whether loading may go on.
    """
    i = _inputs(spark, input_dir)
    path = dataset_folder(spark, input_dir, "quality_checks")
    write_parquet(quality.all_checks(i.admissions, i.er_visits, i.wait_times), path)
    results = spark.read.parquet(path)
    quality.log_failures(results)
    return quality.gate_summary(results)


def failed_check_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """The unexpected values or the extreme behind every failed quality check."""
    i = _inputs(spark, input_dir)
    return quality.failed_check_details(i.admissions, i.er_visits, i.wait_times)


# --------------------------------------------------------------- warehouse


def dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return warehouse.dim_date(i.admissions, i.er_visits)


def dim_patient(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.dim_patient(_inputs(spark, input_dir).admissions)


def dim_hospital(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return warehouse.dim_hospital(i.admissions, i.er_visits)


def dim_condition(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.dim_condition(_inputs(spark, input_dir).admissions)


def condition_common_medication(spark: SparkSession, input_dir: str) -> DataFrame:
    """The most common medication of each medical condition."""
    return warehouse.common_medication(_inputs(spark, input_dir).admissions)


def dim_region(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return warehouse.dim_region(i.er_visits, i.wait_times)


def dim_procedure(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse.dim_procedure(_inputs(spark, input_dir).wait_times)


def _fact(spark: SparkSession, input_dir: str, build: warehouse.FactBuild) -> DataFrame:
    """A fact table. Clean rows whose keys did not resolve are written apart, with their number per key column."""
    path = dataset_folder(spark, input_dir, "facts", build.name)
    build, counts = build.stored(f"{path}/looked_up")
    write_parquet(build.unresolved, f"{path}/quarantine")
    write_parquet(counts, f"{path}/unresolved_keys")
    return build.fact


def fact_admissions(spark: SparkSession, input_dir: str) -> DataFrame:
    return _fact(spark, input_dir, _star(spark, input_dir).admissions_build)


def fact_er_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    return _fact(spark, input_dir, _star(spark, input_dir).er_visits_build)


def fact_provincial_wait_times(spark: SparkSession, input_dir: str) -> DataFrame:
    return _fact(spark, input_dir, _star(spark, input_dir).waits_build)


def warehouse_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return warehouse.dimension_row_counts(warehouse.build_dimensions(i.admissions, i.er_visits, i.wait_times))


def unmatched_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return warehouse.unmatched_foreign_keys(warehouse.looked_up_names(i.admissions, i.er_visits, i.wait_times))


def shared_hospital_names(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return warehouse.shared_hospital_names(i.admissions, i.er_visits)


def warehouse_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild and atomically replace the stored star schema; returns table row counts."""
    i = CleanInputs(spark, input_dir, reuse=True)
    return refresh.refresh_warehouse(warehouse.Star.over(i), dataset_folder(spark, input_dir, "warehouse"), refresh.input_tag(i))


def quarantine_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the warehouse from the rows that pass every quality check; returns the others with the checks they violate."""
    return refresh.quarantine_refresh(_inputs(spark, input_dir), dataset_folder(spark, input_dir, "quarantined"))


def full_refresh_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The scheduled run: ingest, gate, refresh, reports; one status row per stage."""
    return refresh.full_refresh_run(spark, input_dir, dataset_folder(spark, input_dir, "scheduled"))


# ----------------------------------------------------------------- reports


def kpi_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    t = _warehouse(spark, input_dir)
    return reports.kpi_summary(t["fact_admissions"], t["dim_date"])


def er_performance_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    t = _warehouse(spark, input_dir)
    return reports.er_performance_by_region(t["fact_er_visits"], t["dim_region"])


def billing_by_condition(spark: SparkSession, input_dir: str) -> DataFrame:
    t = _warehouse(spark, input_dir)
    return reports.billing_by_condition(t["fact_admissions"], t["dim_condition"])


def provincial_wait_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    t = _warehouse(spark, input_dir)
    return reports.provincial_wait_trends(t["fact_provincial_wait_times"], t["dim_region"], t["dim_procedure"])


def patient_risk_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    t = _warehouse(spark, input_dir)
    return reports.patient_risk_profile(t["fact_admissions"], t["dim_patient"])


# ---------------------------------------------------------------- analysis


def _analysis(fn):
    def run(spark: SparkSession, input_dir: str) -> DataFrame:
        return fn(_inputs(spark, input_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


null_profile = _analysis(analysis.null_profile)
distinct_profile = _analysis(analysis.distinct_profile)
empty_columns = _analysis(analysis.empty_columns)
category_frequencies = _analysis(analysis.category_frequencies)
numeric_summary = _analysis(analysis.numeric_summary)
billing_distribution = _analysis(analysis.billing_distribution)
stay_by_condition = _analysis(analysis.stay_by_condition)
wait_by_urgency = _analysis(analysis.wait_by_urgency)
billing_histogram = _analysis(analysis.billing_histogram)
stay_box_by_condition = _analysis(analysis.stay_box_by_condition)
billing_box_by_admission_type = _analysis(analysis.billing_box_by_admission_type)
wait_density_by_urgency = _analysis(analysis.wait_density_by_urgency)
cleaning_report = _analysis(analysis.cleaning_report)
monthly_admissions = _analysis(analysis.monthly_admissions)
admission_peak_trough = _analysis(analysis.admission_peak_trough)
er_benchmark_rates = _analysis(analysis.er_benchmark_rates)
province_year_matrix = _analysis(analysis.province_year_matrix)
province_wait_change = _analysis(analysis.province_wait_change)
urban_rural_wait_test = _analysis(analysis.urban_rural_wait_test)
er_feature_correlation = _analysis(analysis.er_feature_correlation)
national_trend_slopes = _analysis(analysis.national_trend_slopes)
er_wait_heatmap = _analysis(analysis.er_wait_heatmap)
approx_wait_quantiles = _analysis(analysis.approx_wait_quantiles)
approx_distinct_patients = _analysis(analysis.approx_distinct_patients)


def hospital_monthly_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return capacity.monthly_volume(i.admissions, i.er_visits)


def hospital_daily_census(spark: SparkSession, input_dir: str) -> DataFrame:
    return capacity.daily_census(_inputs(spark, input_dir).admissions)


def er_visits_current(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge resent ER visits into one current record per visit and write the table."""
    path = dataset_folder(spark, input_dir, "clean", "er_visits_current")
    write_parquet(er_flow.current_visits(_inputs(spark, input_dir).er_visits), path)
    return spark.read.parquet(path)


def er_return_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """ER patients who come back within 72 hours, to any hospital."""
    return er_flow.return_visits(er_flow.current_visits(_inputs(spark, input_dir).er_visits))


def er_waiting_room_peaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """The most patients waiting at the same time per hospital and day, to plan ER staff and seats."""
    return er_flow.waiting_room_peaks(er_flow.current_visits(_inputs(spark, input_dir).er_visits))


# ------------------------------------------------------------------- models


def _modeling(fn):
    def run(spark: SparkSession, input_dir: str) -> DataFrame:
        return fn(CleanInputs(spark, input_dir, reuse=True))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


readmission_labels = _analysis(modeling.readmission_labels)
readmission_identity_comparison = _analysis(modeling.readmission_identity_comparison)
readmission_rate = _analysis(modeling.readmission_rate)
label_encoding_maps = _analysis(modeling.label_encoding_maps)
readmission_split = _analysis(modeling.readmission_split)
explanation_sample = _analysis(modeling.explanation_sample)
readmission_smote_oversample = _modeling(modeling.readmission_smote_oversample)
readmission_model_training = _modeling(modeling.readmission_model_training)
readmission_calibration = _modeling(modeling.readmission_calibration)
readmission_confusion_matrix = _modeling(modeling.readmission_confusion_matrix)
readmission_classification_report = _modeling(modeling.readmission_classification_report)
readmission_fairness_audit = _modeling(modeling.readmission_fairness_audit)
er_wait_test_predictions = _modeling(modeling.er_wait_test_predictions)
readmission_threshold_sweep = _modeling(modeling.readmission_threshold_sweep)
er_wait_model_training = _modeling(modeling.er_wait_model_training)
risk_scoring = _modeling(modeling.risk_scoring)
risk_request_drift = _analysis(drift.risk_request_drift)
risk_explanations = _modeling(modeling.risk_explanations)
readmission_contributions = _modeling(modeling.readmission_contributions)
er_wait_contributions = _modeling(modeling.er_wait_contributions)
feature_importance = _modeling(modeling.feature_importance)


def wait_trend_line_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trend forecasts of every median-wait series, written for the dashboard."""
    out = forecast.trend_forecast(_inputs(spark, input_dir).wait_times)
    path = dataset_folder(spark, input_dir, "forecast", "wait_trend_line")
    write_parquet(out, path)
    return spark.read.parquet(path)


def warehouse_constraint_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit the nine star tables against their declared constraints; one row per constraint."""
    return audit.constraint_audit(_warehouse(spark, input_dir))


def wait_trend_changepoint_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Piecewise-linear (changepoint) trend forecasts of every median-wait series, written for the dashboard."""
    out = forecast.changepoint_forecast(_inputs(spark, input_dir).wait_times)
    path = dataset_folder(spark, input_dir, "forecast", "wait_trend_changepoint")
    write_parquet(out, path)
    return spark.read.parquet(path)
