"""Sinks: CSV hand-off round trip and the all-or-nothing warehouse refresh."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from helpers import normalise
from wardline.plans import refresh, warehouse
from wardline.plans.inputs import CleanInputs
from wardline.sources.tables import MissingInputError, read_csv, read_csv_export


def test_csv_export_round_trip(spark, tiny_dir, tmp_path):
    inputs = CleanInputs(spark, tiny_dir)
    target = str(tmp_path / "csv")
    written = {r.dataset: r.rows_written for r in refresh.export_clean_csv(inputs, target).collect()}
    for name, df in [("admissions", inputs.admissions), ("er_visits", inputs.er_visits), ("wait_times", inputs.wait_times)]:
        back = read_csv(spark, f"{target}/{name}", df.schema)
        assert written[name] == df.count()
        assert normalise(back.collect(), 9) == normalise(df.collect(), 9)


def test_refresh_publishes_all_or_nothing(spark, tiny_dir, tmp_path):
    inputs = CleanInputs(spark, tiny_dir)
    star = warehouse.build_star(inputs.admissions, inputs.er_visits, inputs.wait_times)
    target = str(tmp_path / "wh")
    counts = {r.table_name: r.row_count for r in refresh.refresh_warehouse(star, target).collect()}
    first = refresh.current_version(spark, target)
    tables = refresh.read_warehouse(spark, target)
    assert counts == {n: df.count() for n, df in tables.items()}

    class Broken(warehouse.Star):
        @property
        def er_visits_build(self):
            # A fact row pointing at a hospital key no dimension holds.
            build = warehouse.Star.er_visits_build.func(self)
            return replace(build, load=lambda rows: build.load(rows).withColumn("hospital_id", F.col("hospital_id") + 10**9))

    broken = Broken(inputs.admissions, inputs.er_visits, inputs.wait_times)
    with pytest.raises(refresh.ForeignKeyViolation):
        refresh.refresh_warehouse(broken, target)
    assert refresh.current_version(spark, target) == first
    again = refresh.refresh_warehouse(star, target)
    assert {r.table_name: r.row_count for r in again.collect()} == counts
    assert os.path.isdir(os.path.join(target, "versions"))


def test_reports_share_one_stored_warehouse(spark, tiny_dir, tmp_path, monkeypatch):
    target = str(tmp_path / "wh")
    tables = refresh.published_warehouse(CleanInputs(spark, tiny_dir, reuse=True), target)
    version = refresh.current_version(spark, target)
    missing = spark.read.parquet(f"{target}/versions/{version}/unresolved_keys")
    expected = warehouse.unmatched_foreign_keys(warehouse.looked_up_names(*[getattr(CleanInputs(spark, tiny_dir), n) for n in ("admissions", "er_visits", "wait_times")]))
    assert normalise(missing.collect()) == normalise(expected.select(*missing.columns).collect())
    quarantined = spark.read.parquet(f"{target}/versions/{version}/quarantine_fact_admissions")
    assert quarantined.count() + tables["fact_admissions"].count() == CleanInputs(spark, tiny_dir).admissions.count()

    with monkeypatch.context() as m:
        m.setattr(warehouse, "number_by_order", None)  # no dimension can be built now
        again = refresh.published_warehouse(CleanInputs(spark, tiny_dir), target)
    assert refresh.current_version(spark, target) == version
    assert again["dim_patient"].count() == tables["dim_patient"].count()

    monkeypatch.setattr(refresh, "code_tag", lambda: "other code")
    monkeypatch.setattr(refresh, "KEPT_VERSIONS", 1)
    refresh.published_warehouse(CleanInputs(spark, tiny_dir, reuse=True), target)
    assert os.listdir(f"{target}/versions") == [refresh.current_version(spark, target)] != [version]


def test_csv_export_reader_maps_null_tokens(spark, tmp_path):
    path = tmp_path / "export.csv"
    # A made-up export with suppression tokens in text and number columns.
    path.write_text("name,age,bill\nAnn,40,12.5\nn/a,nan,--\nBob,N/A,7\n")
    schema = StructType([StructField("name", StringType()), StructField("age", LongType()),
                         StructField("bill", DoubleType())])
    rows = [tuple(r) for r in read_csv_export(spark, str(path), schema).collect()]
    assert rows == [("Ann", 40, 12.5), (None, None, None), ("Bob", None, 7.0)]
    with pytest.raises(MissingInputError, match="lacks required columns: ward"):
        read_csv_export(spark, str(path), StructType(schema.fields + [StructField("ward", StringType())]))
    with pytest.raises(MissingInputError):
        read_csv_export(spark, str(tmp_path / "absent.csv"), schema)


def test_csv_exports_with_the_source_headers(spark, tmp_path):
    # Made-up exports: headers as the source writes them, in another order in each file.
    (tmp_path / "a.csv").write_text('Name,Billing Amount,Note\nAnn,12.5,"x,y"\n')
    (tmp_path / "b.csv").write_text('\ufeff BILLING amount , name\n7,"Bob\nJr"\n')
    (tmp_path / "empty.csv").write_text("")
    schema = StructType([StructField("name", StringType()), StructField("billing_amount", DoubleType())])
    assert sorted(map(tuple, read_csv_export(spark, str(tmp_path), schema).collect())) == [("Ann", 12.5), ("Bob\nJr", 7.0)]
    (tmp_path / "c.csv").write_text("Name,Bill\nCid,1\n")
    with pytest.raises(MissingInputError, match="c.csv lacks required columns: billing_amount"):
        read_csv_export(spark, str(tmp_path), schema)
    (tmp_path / "c.csv").write_text("Name,Billing Amount,billing_amount\nCid,1,2\n")
    with pytest.raises(ValueError, match="c.csv has several columns named billing_amount"):
        read_csv_export(spark, str(tmp_path), schema)
