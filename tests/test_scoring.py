"""Risk scoring, explanations, contribution law and the scheduled run."""

from __future__ import annotations

import datetime as dt
from wardline.plans import refresh


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, submitted_at timestamp_ntz, age long, gender string, "
                                       "blood_type string, medical_condition string, admission_type string, "
                                       "insurance_provider string, length_of_stay_days long, billing_amount double, "
                                       "test_results string, medication string")


def test_scheduled_run_stops_at_failed_gate(spark, tiny_dir, tmp_path):
    rows = {r.stage: (r.status, r.rows) for r in refresh.full_refresh_run(spark, tiny_dir, str(tmp_path)).collect()}
    assert [rows[s][0] for s in refresh.STAGES[:3]] == ["ok", "ok", "ok"]
    # The extracts hold duplicate visit ids and out-of-range ages, so the gate fails and nothing loads.
    assert rows["quality_gate"] == ("failed", None)
    assert all(rows[s] == ("skipped", None) for s in refresh.STAGES[4:])
    assert not (tmp_path / "warehouse").exists()
