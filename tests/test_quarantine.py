"""Rows that break a check are set aside, and the scheduled run succeeds on what is left."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardline.operators.quality import in_set, not_null, unique, with_broken_rules
from wardline.plans import quality, refresh
from wardline.plans.inputs import CleanInputs
from wardline.plans.warehouse import DIMENSIONS, FACTS


def test_rules_that_a_row_breaks(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "row long, v string")
    found = with_broken_rules(df, [not_null("v"), in_set("v", ["a"]), unique("v")], "row")
    got = {r.row: [b.check for b in r.broken] for r in found.collect()}
    assert got == {1: [], 2: ["unique"], 3: ["not_null", "in_set"], 4: ["not_null", "in_set", "unique"], 5: ["in_set"]}
    assert found.columns == ["row", "v", "broken"]


@pytest.fixture(scope="module")
def quarantined(spark, tiny_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("quarantined"))
    return out, refresh.quarantine_refresh(CleanInputs(spark, tiny_dir), out)


def test_quarantine_matches_the_checks(spark, tiny_dir, quarantined):
    out, rows = quarantined
    i = CleanInputs(spark, tiny_dir)
    checks = quality.all_checks(i.admissions, i.er_visits, i.wait_times).where("violations > 0").collect()
    got = {(r.dataset, r.check, r.column): r["count"] for r in rows.groupBy("dataset", "check", "column").count().collect()}
    assert got == {(r.dataset, r.check, r.column): r.violations for r in checks}
    tables = refresh.read_warehouse(spark, f"{out}/warehouse", register=False)
    assert set(tables) == set(DIMENSIONS + FACTS)
    set_aside = rows.where("dataset = 'admissions'").select("source_row").distinct().count()
    assert spark.read.parquet(f"{out}/clean/admissions").count() == i.admissions.count() - set_aside


def test_scheduled_run_succeeds_on_passing_rows(spark, tiny_dir, quarantined, tmp_path):
    out, _ = quarantined
    for name in ("admissions", "er_visits", "wait_times"):
        raw = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        raw.join(spark.read.parquet(f"{out}/clean/{name}").select("source_row"), "source_row").write.parquet(str(tmp_path / f"{name}.parquet"))

    def run():
        stages = refresh.full_refresh_run(spark, str(tmp_path), str(tmp_path / "run")).collect()
        tables = refresh.read_warehouse(spark, str(tmp_path / "run/warehouse"), register=False)
        return stages, {n: t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for n, t in tables.items()}

    stages, tables = run()
    assert [(r.stage, r.status) for r in stages] == [(s, "ok") for s in refresh.STAGES]
    assert all(r.rows > 0 for r in stages)
    assert run() == (stages, tables)
