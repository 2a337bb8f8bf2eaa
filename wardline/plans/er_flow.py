"""How ER patients come, wait and come back: one current record per visit, return visits and waiting-room peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.keys import with_next_row
from wardline.plans import cleaning

RETURN_HOURS = 72
# A longer recorded wait is taken for an error, as in the quality checks.
LONGEST_WAIT_MIN = 1440


def current_visits(er_visits: DataFrame) -> DataFrame:
    """One row per ``visit_id``: the clean row delivered last, whole, and how many were delivered.

    Visits are resent, some with corrections. Rows without an id are one record.
    """
    columns = [c for c in er_visits.columns if c != "visit_id"]
    latest = er_visits.groupBy("visit_id").agg(F.max_by(F.struct(*columns), "source_row").alias("_last"), F.count(F.lit(1)).alias("deliveries"))
    return latest.select("visit_id", "_last.*", "deliveries").select(*er_visits.columns, "deliveries")


def return_visits(current: DataFrame, hours: float = RETURN_HOURS) -> DataFrame:
    """Each patient's visits with the next one at any hospital, and whether it came within ``hours``.

    A patient's visits are ordered by time, then ``source_row``. Visits without a
    patient are left out.
    """
    visits = current.where(F.col("patient_id").isNotNull()).select("visit_id", "patient_id", "hospital_name", "visit_datetime", "source_row")
    following = {"next_visit_id": "visit_id", "next_hospital_name": "hospital_name", "_next_time": "visit_datetime"}
    visits = with_next_row(visits, ["patient_id"], [F.col("visit_datetime"), F.col("source_row")], following)
    gap = F.timestamp_diff("MICROSECOND", F.col("visit_datetime"), F.col("_next_time")) / F.lit(3_600_000_000.0)
    return visits.select(
        "visit_id",
        "patient_id",
        "hospital_name",
        "visit_datetime",
        "next_visit_id",
        "next_hospital_name",
        gap.alias("hours_to_next"),
        F.coalesce(gap <= hours, F.lit(False)).alias("returned_72h"),
    )


def waiting_room_peaks(current: DataFrame) -> DataFrame:
    """The most patients who wait at the same time, per hospital and day, and the first moment with so many.

    A patient waits from the visit's time until the recorded wait has passed, and
    no longer at that last moment. Who still waits at midnight counts for both
    days. Arrivals and departures are totalled per moment first, so the running
    total sees at most one row for each moment of a hospital's day.
    """
    waits = current.where(F.col("hospital_name").isNotNull() & F.col("total_wait_time_min").between(1, LONGEST_WAIT_MIN))
    start = F.col("visit_datetime")
    end = F.timestamp_add("MINUTE", F.col("total_wait_time_min").cast("int"), start)
    midnight = F.timestamp_add("DAY", F.lit(1), F.date_trunc("DAY", start)).cast("timestamp_ntz")
    moves = F.array(
        F.struct(F.to_date(start).alias("wait_date"), start.alias("moment"), F.lit(1).alias("change")),
        F.struct(F.to_date(start).alias("wait_date"), F.when(end < midnight, end).alias("moment"), F.lit(-1).alias("change")),
        F.struct(F.to_date(midnight).alias("wait_date"), F.when(end > midnight, midnight).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.to_date(midnight).alias("wait_date"), F.when(end > midnight, end).alias("moment"), F.lit(-1).alias("change")),
    )
    moves = waits.select("hospital_name", F.inline(moves)).where(F.col("moment").isNotNull())
    moments = moves.groupBy("hospital_name", "wait_date", "moment").agg(F.sum("change").alias("change"))
    until = Window.partitionBy("hospital_name", "wait_date").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    waiting = moments.withColumn("waiting", F.sum("change").over(until))
    peak = F.min_by(F.struct("waiting", "moment"), F.struct(-F.col("waiting"), "moment")).alias("_peak")
    return waiting.groupBy("hospital_name", "wait_date").agg(peak).select(
        "hospital_name", "wait_date", F.col("_peak.waiting").cast("long").alias("peak_waiting"), F.col("_peak.moment").alias("peak_start")
    )


# ------------------------------------------------- check SQL (DuckDB)

CURRENT_VISITS_SQL = f"""
SELECT * EXCLUDE (place) FROM (
  SELECT *, count(*) OVER (PARTITION BY visit_id) AS deliveries, row_number() OVER (PARTITION BY visit_id ORDER BY source_row DESC) AS place
  FROM ({cleaning.CLEAN_ER_VISITS_SQL}))
WHERE place = 1
"""

RETURN_VISITS_SQL = f"""
SELECT visit_id, patient_id, hospital_name, visit_datetime, lead(visit_id) OVER w AS next_visit_id, lead(hospital_name) OVER w AS next_hospital_name,
  epoch(lead(visit_datetime) OVER w - visit_datetime) / 3600.0 AS hours_to_next,
  COALESCE(lead(visit_datetime) OVER w - visit_datetime <= INTERVAL 72 HOUR, false) AS returned_72h
FROM ({CURRENT_VISITS_SQL}) WHERE patient_id IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY visit_datetime, source_row)
"""

# The number waiting is highest when someone arrives or the day begins, so only those moments are tried.
WAITING_ROOM_PEAKS_SQL = f"""
WITH waits AS (
  SELECT hospital_name, visit_datetime AS s, visit_datetime + to_minutes(total_wait_time_min) AS e
  FROM ({CURRENT_VISITS_SQL}) WHERE hospital_name IS NOT NULL AND total_wait_time_min BETWEEN 1 AND 1440
), moments AS (
  SELECT hospital_name, s AS m FROM waits
  UNION SELECT hospital_name, CAST(CAST(s AS DATE) + 1 AS TIMESTAMP) FROM waits WHERE e > CAST(s AS DATE) + 1
), counted AS (
  SELECT hospital_name, m, count(*) AS n FROM moments JOIN waits USING (hospital_name) WHERE s <= m AND m < e GROUP BY ALL
)
SELECT hospital_name, CAST(m AS DATE) AS wait_date, n AS peak_waiting, m AS peak_start FROM counted
QUALIFY row_number() OVER (PARTITION BY hospital_name, CAST(m AS DATE) ORDER BY n DESC, m) = 1
"""
