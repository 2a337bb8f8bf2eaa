"""Constraint audit of the star schema.

The warehouse is Parquet, which enforces no constraints, so the declared
keys, uniqueness rules, foreign keys, value checks, required columns and
text-length limits are audited instead: one row per constraint with the
number of violating rows. Value checks, required columns and lengths of a
table are counted in a single aggregation pass; keys and uniqueness by
comparing row counts with distinct counts; foreign keys by one anti-join
each. A check that evaluates to null passes, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.plans.refresh import FOREIGN_KEYS
from wardline.plans.warehouse import DIMENSIONS, FACTS, _star_sql

# Primary and unique keys: (table, constraint, kind, columns).
KEYS = [
    ("dim_date", "PK_dim_date", "primary_key", ["date_id"]),
    ("dim_date", "UQ_dim_date_full_date", "unique", ["full_date"]),
    ("dim_patient", "PK_dim_patient", "primary_key", ["patient_id"]),
    ("dim_hospital", "PK_dim_hospital", "primary_key", ["hospital_id"]),
    ("dim_condition", "PK_dim_condition", "primary_key", ["condition_id"]),
    ("dim_condition", "UQ_dim_condition_name", "unique", ["condition_name"]),
    ("dim_region", "PK_dim_region", "primary_key", ["region_id"]),
    ("dim_region", "UQ_dim_region_location", "unique", ["region_name", "province", "country"]),
    ("dim_procedure", "PK_dim_procedure", "primary_key", ["procedure_id"]),
    ("dim_procedure", "UQ_dim_procedure_name", "unique", ["procedure_name"]),
    ("fact_admissions", "PK_fact_admissions", "primary_key", ["admission_id"]),
    ("fact_er_visits", "PK_fact_er_visits", "primary_key", ["visit_id"]),
    ("fact_provincial_wait_times", "PK_fact_provincial_wait_times", "primary_key", ["wait_time_id"]),
    ("fact_provincial_wait_times", "UQ_fact_provincial_wait_times_grain", "unique",
     ["procedure_id", "region_id", "data_year", "metric"]),
]

# Foreign-key constraint names, in the order of refresh.FOREIGN_KEYS.
FOREIGN_KEY_NAMES = [
    "FK_fact_admissions_patient",
    "FK_fact_admissions_hospital",
    "FK_fact_admissions_condition",
    "FK_fact_admissions_admission_date",
    "FK_fact_admissions_discharge_date",
    "FK_fact_er_visits_hospital",
    "FK_fact_er_visits_region",
    "FK_fact_er_visits_date",
    "FK_fact_provincial_procedure",
    "FK_fact_provincial_region",
]

# Value checks: (table, constraint, SQL predicate).
CHECKS = [
    ("dim_patient", "CHK_dim_patient_age", "age >= 0 AND age <= 120"),
    ("dim_patient", "CHK_dim_patient_gender", "gender IN ('Male', 'Female', 'Other')"),
    ("dim_patient", "CHK_dim_patient_blood_type", "blood_type IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-')"),
    ("dim_hospital", "CHK_dim_hospital_source", "source IN ('admissions', 'er', 'both')"),
    ("dim_hospital", "CHK_dim_hospital_facility_beds", "facility_beds IS NULL OR facility_beds >= 0"),
    ("dim_procedure", "CHK_dim_procedure_benchmark", "benchmark_days IS NULL OR benchmark_days > 0"),
    ("fact_admissions", "CHK_fact_admissions_billing", "billing_amount >= 0"),
    ("fact_admissions", "CHK_fact_admissions_los", "length_of_stay_days >= 0"),
    ("fact_admissions", "CHK_fact_admissions_type", "admission_type IN ('Elective', 'Urgent', 'Emergency')"),
    ("fact_admissions", "CHK_fact_admissions_test", "test_results IN ('Normal', 'Abnormal', 'Inconclusive')"),
    ("fact_er_visits", "CHK_fact_er_visits_hour", "visit_hour BETWEEN 0 AND 23"),
    ("fact_er_visits", "CHK_fact_er_visits_month", "visit_month BETWEEN 1 AND 12"),
    ("fact_er_visits", "CHK_fact_er_visits_urgency", "urgency_level IN ('Critical', 'High', 'Medium', 'Low')"),
    ("fact_er_visits", "CHK_fact_er_visits_wait_time", "total_wait_time_min IS NULL OR total_wait_time_min >= 0"),
    ("fact_er_visits", "CHK_fact_er_visits_satisfaction",
     "patient_satisfaction IS NULL OR patient_satisfaction BETWEEN 1 AND 5"),
    ("fact_er_visits", "CHK_fact_er_visits_staffing",
     "(nurse_patient_ratio IS NULL OR nurse_patient_ratio >= 0) AND (specialist_count IS NULL OR specialist_count >= 0)"
     " AND (facility_beds IS NULL OR facility_beds >= 0)"),
    ("fact_provincial_wait_times", "CHK_fact_provincial_year", "data_year BETWEEN 2008 AND 2030"),
    ("fact_provincial_wait_times", "CHK_fact_provincial_result", "indicator_result IS NULL OR indicator_result >= 0"),
]

# Required (NOT NULL) columns per table.
REQUIRED = {
    "dim_date": ["date_id", "full_date", "year", "quarter", "month_num", "month_name", "day_of_month", "day_of_week",
                 "day_name", "is_weekend", "is_weekday"],
    "dim_patient": ["patient_id", "patient_name", "age", "age_group", "gender", "blood_type"],
    "dim_hospital": ["hospital_id", "hospital_name", "source"],
    "dim_condition": ["condition_id", "condition_name"],
    "dim_region": ["region_id", "region_name", "country"],
    "dim_procedure": ["procedure_id", "procedure_name"],
    "fact_admissions": ["admission_id", "patient_id", "hospital_id", "condition_id", "admission_date_id",
                        "discharge_date_id", "admission_type", "billing_amount", "length_of_stay_days", "test_results"],
    "fact_er_visits": ["visit_id", "patient_id", "hospital_id", "region_id", "visit_date_id", "visit_hour", "visit_year",
                       "visit_month", "day_of_week", "season", "time_of_day", "urgency_level", "wait_time_category",
                       "benchmark_met"],
    "fact_provincial_wait_times": ["wait_time_id", "procedure_id", "region_id", "reporting_level", "data_year", "metric"],
}

# Declared maximum text lengths per table and column.
LENGTHS = {
    "dim_date": {"month_name": 10, "day_name": 10},
    "dim_patient": {"patient_name": 100, "age_group": 20, "gender": 10, "blood_type": 5},
    "dim_hospital": {"hospital_name": 200, "region": 100, "source": 20},
    "dim_condition": {"condition_name": 100, "typical_medication": 100},
    "dim_region": {"region_name": 100, "province": 100, "country": 50},
    "dim_procedure": {"procedure_name": 200, "procedure_category": 100},
    "fact_admissions": {"doctor": 200, "insurance_provider": 100, "admission_type": 20, "medication": 100,
                        "test_results": 20},
    "fact_er_visits": {"visit_id": 50, "patient_id": 20, "day_of_week": 10, "season": 10, "time_of_day": 20,
                       "urgency_level": 10, "wait_time_category": 30, "patient_outcome": 50},
    "fact_provincial_wait_times": {"reporting_level": 20, "metric": 50, "unit_of_measurement": 50},
}


def _row(table: str, name: str, kind: str, count) -> F.Column:
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.lit(kind).alias("kind"),
        count.cast("long").alias("violations"),
    )


def _table_pass(table: str, df: DataFrame, checks, required, lengths, keys) -> DataFrame:
    """Checks, required columns, lengths and keys of one table in one aggregation."""
    rows = []
    for t, name, pred in checks:
        if t == table:
            rows.append((name, "check", F.count_if(F.expr(pred) == F.lit(False))))
    for col in required.get(table, []):
        rows.append((f"NN_{table}_{col}", "not_null", F.count_if(F.col(col).isNull())))
    for col, n in lengths.get(table, {}).items():
        rows.append((f"LEN_{table}_{col}", "length", F.count_if(F.length(col) > n)))
    for t, name, kind, cols in keys:
        if t == table:
            dupes = F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in cols]))
            nulls = F.lit(0)
            if kind == "primary_key":
                for c in cols:
                    nulls = nulls + F.count_if(F.col(c).isNull())
            rows.append((name, kind, dupes + nulls))
    if not rows:
        return None
    counted = df.agg(*[count.alias(f"v{i}") for i, (_, _, count) in enumerate(rows)])
    structs = [_row(table, name, kind, F.col(f"v{i}")) for i, (name, kind, _) in enumerate(rows)]
    return counted.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def constraint_audit(
    tables: dict[str, DataFrame],
    checks: list[tuple[str, str, str]] = CHECKS,
    required: dict[str, list[str]] = REQUIRED,
    lengths: dict[str, dict[str, int]] = LENGTHS,
    keys: list[tuple[str, str, str, list[str]]] = KEYS,
) -> DataFrame:
    """One row per declared constraint of the nine tables: kind, violating rows and a pass flag."""
    passes = [_table_pass(t, tables[t], checks, required, lengths, keys) for t in DIMENSIONS + FACTS]
    parts = [p for p in passes if p is not None]
    for (fact, col, dim, key), name in zip(FOREIGN_KEYS, FOREIGN_KEY_NAMES):
        keys = tables[dim].select(F.col(key).alias("_k"))
        refs = tables[fact].select(F.col(col).alias("_fk")).where(F.col("_fk").isNotNull())
        orphans = refs.join(keys, refs["_fk"] == keys["_k"], "left_anti").agg(F.count(F.lit(1)).alias("v"))
        parts.append(orphans.select(_row(fact, name, "foreign_key", F.col("v")).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


# ------------------------------------------------- check SQL (DuckDB)


def _audit_sql() -> str:
    parts = []
    for table, name, pred in CHECKS:
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS constraint_name, 'check' AS kind, "
                     f"CAST(count(*) FILTER (WHERE ({pred}) = false) AS BIGINT) AS violations FROM {table}")
    for table, cols in REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{table}', 'NN_{table}_{c}', 'not_null', "
                         f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {table}")
    for table, cols in LENGTHS.items():
        for c, n in cols.items():
            parts.append(f"SELECT '{table}', 'LEN_{table}_{c}', 'length', "
                         f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM {table}")
    for table, name, kind, cols in KEYS:
        tuple_cols = ", ".join(cols)
        nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols) if kind == "primary_key" else "0"
        parts.append(f"SELECT '{table}', '{name}', '{kind}', CAST(count(*) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT {tuple_cols} FROM {table})) + {nulls} AS BIGINT) FROM {table}")
    for (fact, col, dim, key), name in zip(FOREIGN_KEYS, FOREIGN_KEY_NAMES):
        parts.append(f"SELECT '{fact}', '{name}', 'foreign_key', CAST(count(*) AS BIGINT) FROM {fact} f "
                     f"WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{col})")
    body = "\nUNION ALL ".join(parts)
    return _star_sql(f"SELECT *, violations = 0 AS passed FROM ({body})")


CONSTRAINT_AUDIT_SQL = _audit_sql()
