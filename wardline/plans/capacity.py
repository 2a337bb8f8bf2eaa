"""Capacity tables: monthly volume and daily occupied beds per hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_volume(admissions: DataFrame, er_visits: DataFrame) -> DataFrame:
    """Admissions and ER visits of every hospital and month with either; rows without hospital or date don't count."""

    def counted(rows: DataFrame, hospital: str, day: str, name: str) -> DataFrame:
        kept = rows.where(F.col(hospital).isNotNull() & F.col(day).isNotNull())
        month = F.date_format(day, "yyyy-MM").alias("month")
        return kept.groupBy(F.col(hospital).alias("hospital_name"), month).agg(F.count(F.lit(1)).alias(name))

    stays = counted(admissions, "hospital", "date_of_admission", "admissions")
    visits = counted(er_visits, "hospital_name", "visit_date", "er_visits")
    return stays.join(visits, ["hospital_name", "month"], "full").fillna(0, ["admissions", "er_visits"])


def daily_census(admissions: DataFrame) -> DataFrame:
    """Occupied beds of every hospital and day, from the admission day up to the day before discharge.

    Arrivals less departures are totalled per hospital and day first, so the
    running total sees one row per day however many admissions or long stays
    a hospital has.
    """
    stays = admissions.where("hospital is not null and date_of_admission < discharge_date")
    moves = F.inline(
        F.array(
            F.struct(F.col("date_of_admission").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("discharge_date").alias("day"), F.lit(-1).alias("change")),
        )
    )
    daily = stays.select(F.col("hospital").alias("hospital_name"), moves).groupBy("hospital_name", "day").agg(
        F.sum("change").alias("change")
    )
    onwards = Window.partitionBy("hospital_name").orderBy("day")
    spans = daily.select(
        "hospital_name", "day", F.sum("change").over(onwards).alias("inpatients"), F.lead("day").over(onwards).alias("until")
    ).where("inpatients > 0")
    return spans.select(
        "hospital_name", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("census_date"), "inpatients"
    )
