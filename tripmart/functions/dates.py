"""Time helpers: minute boundaries crossed, calendar days, file months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.casts import as_column


def duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minute boundaries crossed between two wall-clock timestamps (bigint).

    Counted from the calendar fields (days, hours, minutes), so 10:00:59 ->
    10:01:01 is 1 and the reverse is -1.  Field arithmetic never passes
    through the session time zone, so a wall-clock interval across a
    daylight-saving change counts its face value (01:50 -> 02:10 is 20).
    """
    start, end = as_column(pickup), as_column(dropoff)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    hours = (F.hour(end) - F.hour(start)).cast("bigint")
    minutes = (F.minute(end) - F.minute(start)).cast("bigint")
    return days * 1440 + hours * 60 + minutes


def calendar_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp; null stays null."""
    return F.to_date(as_column(ts))


def file_month(filename: Column | str) -> Column:
    """The ``yyyy-MM`` in a monthly file name such as ``yellow_tripdata_2024-03.csv``."""
    return F.regexp_extract(as_column(filename), r"(\d{4}-\d{2})", 1)


def month_text(ts: Column | str) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp, taken from its text (no time-zone conversion)."""
    return F.substring(as_column(ts).cast("timestamp_ntz").cast("string"), 1, 7)
