"""Publishing: CSV hand-off, the all-or-nothing warehouse refresh and the scheduled run.

The warehouse is stored as versions: each refresh writes all nine tables
into a fresh version folder, validates every foreign key on the written
tables, and only then points the ``CURRENT`` marker at the new version with
an atomic rename. A failure or a stop before that leaves the previous
version in place; a rerun writes a new version and completes.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.quality import with_broken_rules
from wardline.plans import cleaning, quality, reports, warehouse
from wardline.plans.inputs import CleanInputs
from wardline.sources.tables import fingerprint, path_exists, read_csv, read_text, remove_folder, table_path, write_csv, write_parquet, write_text
from wardline.sources.workspace import code_tag

log = logging.getLogger(__name__)

# Foreign keys of the star: (fact, fact column, dimension, dimension key).
FOREIGN_KEYS = [
    ("fact_admissions", "patient_id", "dim_patient", "patient_id"),
    ("fact_admissions", "hospital_id", "dim_hospital", "hospital_id"),
    ("fact_admissions", "condition_id", "dim_condition", "condition_id"),
    ("fact_admissions", "admission_date_id", "dim_date", "date_id"),
    ("fact_admissions", "discharge_date_id", "dim_date", "date_id"),
    ("fact_er_visits", "hospital_id", "dim_hospital", "hospital_id"),
    ("fact_er_visits", "region_id", "dim_region", "region_id"),
    ("fact_er_visits", "visit_date_id", "dim_date", "date_id"),
    ("fact_provincial_wait_times", "procedure_id", "dim_procedure", "procedure_id"),
    ("fact_provincial_wait_times", "region_id", "dim_region", "region_id"),
]


# How many of its own versions of a warehouse a run leaves, and the versions it has written by warehouse folder.
KEPT_VERSIONS = 3
_WRITTEN: dict[str, list[str]] = {}


class ForeignKeyViolation(RuntimeError):
    """A fact row references a key that its dimension lacks."""


def export_clean_csv(inputs: CleanInputs, target: str) -> DataFrame:
    """Write the three clean tables as headed CSV folders; one row per dataset with rows written."""
    spark = inputs.spark
    rows = []
    for name, df in [("admissions", inputs.admissions), ("er_visits", inputs.er_visits), ("wait_times", inputs.wait_times)]:
        path = f"{target}/{name}"
        write_csv(df, path)
        if not path_exists(spark, path):
            raise OSError(f"export folder missing after write: {path}")
        rows.append((name, read_csv(spark, path, df.schema).count()))
    return spark.createDataFrame(rows, "dataset string, rows_written bigint")


def orphan_counts(tables: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """Fact rows per foreign key whose key is null or absent from its dimension (one job for all keys)."""
    parts = []
    for fact, col, dim, key in FOREIGN_KEYS:
        keys = tables[dim].select(F.col(key).alias("_k"))
        f = tables[fact].select(F.col(col).alias("_fk"))
        orphans = f.join(keys, f["_fk"] == keys["_k"], "left_anti").agg(F.count(F.lit(1)).alias("n"))
        parts.append(orphans.select(F.lit(fact).alias("fact"), F.lit(col).alias("col"), "n"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    # Ten one-row counts reach the driver.
    found = {(r.fact, r.col): int(r.n) for r in union.collect()}
    return [(fact, col, found[(fact, col)]) for fact, col, _, _ in FOREIGN_KEYS]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("long"))


def _marker(target: str) -> str:
    return f"{target}/CURRENT"


def current_version(spark: SparkSession, target: str) -> str | None:
    """The version folder the warehouse currently points at, or None before the first refresh."""
    v = read_text(spark, _marker(target))
    return v.strip() if v else None


def read_warehouse(spark: SparkSession, target: str, register: bool = True) -> dict[str, DataFrame]:
    """The nine published tables of the current version, optionally registered as temp views."""
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {target}")
    tables = {n: spark.read.parquet(f"{target}/versions/{version}/{n}") for n in warehouse.DIMENSIONS + warehouse.FACTS}
    if register:
        for n, df in tables.items():
            df.createOrReplaceTempView(n)
    return tables


def _retire(spark: SparkSession, target: str, version: str) -> None:
    """Remove versions that this run wrote before its last ``KEPT_VERSIONS`` ones.

    A reader of an older version has as many refreshes' time to finish. Versions
    of other runs stay, as a reader elsewhere may have been given one.
    """
    written = _WRITTEN.setdefault(target, [])
    written.append(version)
    while len(written) > KEPT_VERSIONS:
        remove_folder(spark, f"{target}/versions/{written.pop(0)}")


def refresh_warehouse(star: warehouse.Star, target: str, built_from: str = "") -> DataFrame:
    """Write all nine tables to a new version, validate foreign keys, then publish atomically.

    Returns one row per table with its row count. Facts look their keys up in the
    written dimensions, once. Rows whose keys did not resolve are written beside
    the version's tables as ``quarantine_<fact>``, and their number per key
    column as ``unresolved_keys``. ``built_from`` names the input.
    """
    spark = star.dim_date.sparkSession
    version = uuid.uuid4().hex
    base = f"{target}/versions/{version}"
    for name, df in star.dimensions().items():
        write_parquet(df, f"{base}/{name}")
    star = star.with_dimensions({n: spark.read.parquet(f"{base}/{n}") for n in warehouse.DIMENSIONS})
    for build in star.fact_builds():
        build, counts = build.stored(f"{base}/looked_up")
        write_parquet(build.fact, f"{base}/{build.name}")
        write_parquet(build.unresolved, f"{base}/quarantine_{build.name}")
        write_parquet(counts.coalesce(1), f"{base}/unresolved_keys", mode="append")
    staged = {n: spark.read.parquet(f"{base}/{n}") for n in warehouse.DIMENSIONS + warehouse.FACTS}
    bad = [(f, c, n) for f, c, n in orphan_counts(staged) if n]
    if bad:
        raise ForeignKeyViolation("; ".join(f"{f}.{c}: {n} orphan rows" for f, c, n in bad))
    write_text(spark, f"{base}/BUILT_FROM", built_from)
    write_text(spark, _marker(target), version)
    _retire(spark, target, version)
    for n, df in staged.items():
        df.createOrReplaceTempView(n)
    counts = [(r.table_name, r.row_count) for r in row_counts(staged).collect()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def input_tag(inputs: CleanInputs) -> str:
    """Names the state of the three raw extracts and of the code that loads them."""
    paths = [table_path(inputs.input_dir, name) for name in ("admissions", "er_visits", "wait_times")]
    return f"{fingerprint(inputs.spark, paths)}-{code_tag()}"


def published_warehouse(inputs: CleanInputs, target: str) -> dict[str, DataFrame]:
    """The nine stored tables for ``inputs``, refreshing the warehouse only if it was built from something else."""
    spark, tag = inputs.spark, input_tag(inputs)
    version = current_version(spark, target)
    if version is None or read_text(spark, f"{target}/versions/{version}/BUILT_FROM") != tag:
        refresh_warehouse(warehouse.Star.over(inputs), target, tag)
    return read_warehouse(spark, target, register=False)


def quarantine_refresh(inputs: CleanInputs, out_root: str) -> DataFrame:
    """Set aside the clean rows that violate a quality check and load the warehouse from the others.

    Writes the quarantined rows with their checks and the passing rows of each
    dataset, runs all checks again on the passing rows, and refreshes the
    warehouse only if they hold. Returns one row per quarantined row and check.
    """
    spark = inputs.spark
    passing, found = {}, None
    for name, df, rules in [
        ("admissions", inputs.admissions, quality.admission_rules()),
        ("er_visits", inputs.er_visits, quality.er_visit_rules()),
        ("wait_times", inputs.wait_times, quality.wait_time_rules()),
    ]:
        # One judged copy of the rows feeds both outputs.
        write_parquet(with_broken_rules(df, rules, "source_row"), f"{out_root}/judged/{name}")
        judged = spark.read.parquet(f"{out_root}/judged/{name}")
        write_parquet(judged.where(F.size("broken") > 0), f"{out_root}/quarantine/{name}")
        write_parquet(judged.where(F.size("broken") == 0).drop("broken"), f"{out_root}/clean/{name}")
        passing[name] = spark.read.parquet(f"{out_root}/clean/{name}")
        rows = spark.read.parquet(f"{out_root}/quarantine/{name}").select(F.lit(name).alias("dataset"), "source_row", F.inline("broken"))
        found = rows if found is None else found.unionByName(rows)
    quality.enforce(quality.all_checks(**passing))
    refresh_warehouse(warehouse.build_star(**passing), f"{out_root}/warehouse")
    return found


STAGES = [
    "admissions_ingest",
    "er_visits_ingest",
    "wait_times_ingest",
    "quality_gate",
    "warehouse_refresh",
    "kpi_summary",
    "er_performance_by_region",
    "billing_by_condition",
    "provincial_wait_trends",
    "patient_risk_profile",
]


def full_refresh_run(spark: SparkSession, input_dir: str, out_root: str) -> DataFrame:
    """Ingest, gate, refresh and report, stopping at the first failed stage.

    Returns one row per stage: ``ok`` with its output rows, ``failed``, or
    ``skipped`` after a failure. A failed gate means no warehouse write; a
    failure later leaves the published warehouse as it was.
    """
    clean_dir = f"{out_root}/clean"
    wh_dir = f"{out_root}/warehouse"
    state: dict[str, object] = {}

    def ingest(fn, name) -> int:
        res = fn(spark, input_dir, f"{clean_dir}/{name}")
        state[name] = res.table
        return res.table.count()

    def gate() -> int:
        results = quality.all_checks(state["admissions"], state["er_visits"], state["wait_times"])
        summary = quality.enforce(results)
        return summary.count()

    def publish() -> int:
        star = warehouse.build_star(state["admissions"], state["er_visits"], state["wait_times"])
        counts = refresh_warehouse(star, wh_dir)
        state["tables"] = read_warehouse(spark, wh_dir)
        return counts.count()

    def report(name: str, fn: Callable[[dict[str, DataFrame]], DataFrame]) -> Callable[[], int]:
        def run() -> int:
            out = fn(state["tables"])
            write_parquet(out, f"{out_root}/reports/{name}")
            return spark.read.parquet(f"{out_root}/reports/{name}").count()

        return run

    steps: list[tuple[str, Callable[[], int]]] = [
        ("admissions_ingest", lambda: ingest(cleaning.ingest_admissions, "admissions")),
        ("er_visits_ingest", lambda: ingest(cleaning.ingest_er_visits, "er_visits")),
        ("wait_times_ingest", lambda: ingest(cleaning.ingest_wait_times, "wait_times")),
        ("quality_gate", gate),
        ("warehouse_refresh", publish),
        ("kpi_summary", report("kpi_summary", lambda t: reports.kpi_summary(t["fact_admissions"], t["dim_date"]))),
        ("er_performance_by_region", report(
            "er_performance_by_region", lambda t: reports.er_performance_by_region(t["fact_er_visits"], t["dim_region"]))),
        ("billing_by_condition", report(
            "billing_by_condition", lambda t: reports.billing_by_condition(t["fact_admissions"], t["dim_condition"]))),
        ("provincial_wait_trends", report(
            "provincial_wait_trends",
            lambda t: reports.provincial_wait_trends(t["fact_provincial_wait_times"], t["dim_region"], t["dim_procedure"]))),
        ("patient_risk_profile", report(
            "patient_risk_profile", lambda t: reports.patient_risk_profile(t["fact_admissions"], t["dim_patient"]))),
    ]
    results: list[tuple[str, str, int | None]] = []
    failed = False
    for name, step in steps:
        if failed:
            results.append((name, "skipped", None))
            continue
        try:
            results.append((name, "ok", int(step())))
        except Exception as exc:  # a failed stage stops the run; later stages are skipped
            log.error("stage %s failed: %s", name, exc)
            results.append((name, "failed", None))
            failed = True
    return spark.createDataFrame(results, "stage string, status string, rows bigint")
