"""Independent DuckDB statements stating what a job returns, by job name."""

from wardline.plans import analysis, audit, cleaning, er_flow, modeling, quality, reports, warehouse

ORACLE_SQL: dict[str, str] = {
    "admissions_ingest": cleaning.CLEAN_ADMISSIONS_SQL,
    "er_visits_ingest": cleaning.CLEAN_ER_VISITS_SQL,
    "wait_times_ingest": cleaning.CLEAN_WAIT_TIMES_SQL,
    "dim_date": warehouse.DIM_DATE_SQL,
    "dim_patient": warehouse.DIM_PATIENT_SQL,
    "dim_hospital": warehouse.DIM_HOSPITAL_SQL,
    "dim_condition": warehouse.DIM_CONDITION_SQL,
    "dim_region": warehouse.DIM_REGION_SQL,
    "dim_procedure": warehouse.DIM_PROCEDURE_SQL,
    "fact_admissions": warehouse.FACT_ADMISSIONS_SQL,
    "fact_er_visits": warehouse.FACT_ER_VISITS_SQL,
    "fact_provincial_wait_times": warehouse.FACT_PROVINCIAL_WAIT_TIMES_SQL,
    "warehouse_row_counts": warehouse.DIMENSION_ROW_COUNTS_SQL,
    "unmatched_foreign_keys": warehouse.UNMATCHED_FOREIGN_KEYS_SQL,
    "shared_hospital_names": warehouse.SHARED_HOSPITAL_NAMES_SQL,
    "warehouse_constraint_audit": audit.CONSTRAINT_AUDIT_SQL,
    "kpi_summary": reports.YEARLY_KPI_SQL,
    "er_performance_by_region": reports.ER_REGION_PERFORMANCE_SQL,
    "billing_by_condition": reports.BILLING_BY_CONDITION_SQL,
    "provincial_wait_trends": reports.PROVINCIAL_WAIT_TRENDS_SQL,
    "patient_risk_profile": reports.PATIENT_RISK_PROFILE_SQL,
    "admissions_quality_checks": quality.ADMISSION_CHECKS_SQL,
    "er_visits_quality_checks": quality.ER_VISIT_CHECKS_SQL,
    "wait_times_quality_checks": quality.WAIT_TIME_CHECKS_SQL,
    "quality_gate": quality.QUALITY_GATE_SQL,
    "cleaning_reconciliation": analysis.CLEANING_RECONCILIATION_SQL,
    "null_profile": analysis.NULL_PROFILE_SQL,
    "distinct_profile": analysis.DISTINCT_PROFILE_SQL,
    "empty_columns": analysis.EMPTY_COLUMNS_SQL,
    "category_frequencies": analysis.CATEGORY_FREQUENCIES_SQL,
    "numeric_summary": analysis.NUMERIC_SUMMARY_SQL,
    "billing_distribution": analysis.BILLING_DISTRIBUTION_SQL,
    "stay_by_condition": analysis.STAY_BY_CONDITION_SQL,
    "wait_by_urgency": analysis.WAIT_BY_URGENCY_SQL,
    "billing_histogram": analysis.BILLING_HISTOGRAM_SQL,
    "stay_box_by_condition": analysis.STAY_BOX_BY_CONDITION_SQL,
    "billing_box_by_admission_type": analysis.BILLING_BOX_BY_ADMISSION_TYPE_SQL,
    "wait_density_by_urgency": analysis.WAIT_DENSITY_BY_URGENCY_SQL,
    "monthly_admissions": analysis.MONTHLY_ADMISSIONS_SQL,
    "admission_peak_trough": analysis.ADMISSION_PEAK_TROUGH_SQL,
    "er_benchmark_rates": analysis.ER_BENCHMARK_RATES_SQL,
    "province_year_matrix": analysis.PROVINCE_YEAR_MATRIX_SQL,
    "province_wait_change": analysis.PROVINCE_WAIT_CHANGE_SQL,
    "national_trend_slopes": analysis.NATIONAL_TREND_SLOPES_SQL,
    "er_wait_heatmap": analysis.ER_WAIT_HEATMAP_SQL,
    "er_feature_correlation": analysis.ER_FEATURE_CORRELATION_SQL,
    "er_visits_current": er_flow.CURRENT_VISITS_SQL,
    "er_return_visits": er_flow.RETURN_VISITS_SQL,
    "er_waiting_room_peaks": er_flow.WAITING_ROOM_PEAKS_SQL,
    "condition_common_medication": warehouse.COMMON_MEDICATION_SQL,
    "readmission_labels": modeling.READMISSION_LABELS_SQL,
    "readmission_rate": modeling.READMISSION_RATE_SQL,
    "label_encoding_maps": modeling.LABEL_ENCODING_MAPS_SQL,
}
