"""Each job against its independent DuckDB statement over the same raw tables."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows
from wardline import entrypoints as ep
from wardline.oracles import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)
# The odd folder holds nulls, repeated rows and repeated keys.
ODD_SUBSET = ["admissions_ingest", "er_visits_ingest", "wait_times_ingest", "fact_provincial_wait_times",
              "kpi_summary", "patient_risk_profile", "provincial_wait_trends"]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_sql(spark, tiny_dir, name):
    assert_same_rows(getattr(ep, name)(spark, tiny_dir), tiny_dir, ORACLE_SQL[name])


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_job_matches_duckdb_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder beside the test data")
    assert_same_rows(getattr(ep, name)(spark, odd), odd, ORACLE_SQL[name])
