"""Date and time functions applied to the event log's time stamps.

``events.ts`` is a local date-time without time zone (``timestamp_ntz``), so
no session time zone shifts any of these values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_date_parts(events: DataFrame) -> DataFrame:
    """Day of month, month and year of each event's time stamp."""
    return events.select(
        "event_id",
        F.dayofmonth("ts").alias("event_day"),
        F.month("ts").alias("event_month"),
        F.year("ts").alias("event_year"),
    )


EVENT_DATE_PARTS_SQL = """
SELECT event_id, CAST(day(ts) AS INTEGER) AS event_day, CAST(month(ts) AS INTEGER) AS event_month,
       CAST(year(ts) AS INTEGER) AS event_year
FROM events
"""


def event_datetime_split(events: DataFrame) -> DataFrame:
    """Each event's calendar date and its time of day as ``HH:mm:ss`` text."""
    return events.select(
        "event_id",
        F.to_date("ts").alias("event_date"),
        F.substring(F.col("ts").cast("string"), 12, 8).alias("event_time"),
    )


EVENT_DATETIME_SPLIT_SQL = """
SELECT event_id, CAST(ts AS DATE) AS event_date, strftime(ts, '%H:%M:%S') AS event_time FROM events
"""


def event_time_shift(events: DataFrame, days: int = 7) -> DataFrame:
    """Each event's time stamp moved by ``days`` calendar days, keeping the time of
    day (``date_add`` would drop it)."""
    return events.select(
        "event_id", F.timestamp_add("DAY", F.lit(days), F.col("ts")).alias("shifted_ts")
    )


EVENT_TIME_SHIFT_SQL = "SELECT event_id, ts + INTERVAL 7 DAY AS shifted_ts FROM events"


def event_age_days(events: DataFrame, as_of: str | dt.datetime = "2024-02-01 00:00:00") -> DataFrame:
    """Signed whole 24-hour days from each event to ``as_of``, truncated toward zero.

    ``as_of`` stands in for "now" so that results repeat.
    """
    moment = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(as_of)
    return events.select(
        "event_id",
        F.date_part(F.lit("DAY"), F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz") - F.col("ts")).cast("bigint").alias("age_days"),
    )


EVENT_AGE_DAYS_SQL = """
SELECT event_id,
       CAST(trunc((epoch_us(TIMESTAMP '2024-02-01 00:00:00') - epoch_us(ts)) / 86400000000.0) AS BIGINT) AS age_days
FROM events
"""
