"""Strict date and time parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import trim_space

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def parse_date(col: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text to a date; anything else (``2023-02-30``, ``N/A``) is null.

    The pattern check makes the layout strict; the cast then rejects
    impossible calendar dates.
    """
    t = trim_space(col)
    return F.when(t.rlike(_DATE_TEXT), t.try_cast("date"))


def parse_datetime_ntz(col: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` text to a zone-free timestamp; invalid text is null.

    The pattern check makes the layout strict; the cast to a zone-free
    timestamp rejects impossible dates and never depends on the session time
    zone (a wall-clock time inside a daylight-saving gap stays as written).
    """
    t = trim_space(col)
    return F.when(t.rlike(_DATETIME_TEXT), t.try_cast("timestamp_ntz"))


def date_key(d: Column) -> Column:
    """The yyyyMMdd integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar attributes of a date column; Monday is day 0 and names are full English names."""
    dow = F.weekday(d)
    return {
        "date_id": date_key(d),
        "full_date": d,
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month_num": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_week": dow.cast("int"),
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": dow >= 5,
        "is_weekday": dow < 5,
    }
