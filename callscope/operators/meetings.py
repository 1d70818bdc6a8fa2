"""Meeting listings: de-duplication across daily runs, report shape, range and user filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import visit_id

REPORT_CONSTANTS = (
    "uuid",
    "meeting_id",
    "host_id",
    "user_name",
    "user_email",
    "start_time",
    "end_time",
    "duration",
    "total_minutes",
    "participants_count",
    "visit_id",
)


def latest_listing(past_meetings: DataFrame) -> DataFrame:
    """One row per occurrence ``uuid``: its listing from the latest ``run_date``.

    A single grouped aggregate with map-side partial aggregation, so an occurrence listed by
    many runs never gathers its rows in one task before reduction.
    """
    cols = past_meetings.columns
    return (
        past_meetings.groupBy("uuid")
        .agg(F.max_by(F.struct(*cols), "run_date").alias("_row"))
        .select("_row.*")
    )


def latest_record(records: DataFrame) -> DataFrame:
    """One row per non-null ``uuid`` of decoded meeting records: the first one of its latest ``run_date``."""
    order = F.struct(-F.unix_date("run_date"), "request_user", "page_no", "page_pos")
    rows = records.filter("uuid IS NOT NULL").groupBy("uuid")
    return rows.agg(F.min_by(F.struct(*records.columns), order).alias("_row")).select("_row.*")


def clean_meetings(listings: DataFrame) -> DataFrame:
    """Report shape: ``id`` as ``meeting_id``, the visit number from ``custom_keys``, no extras."""
    return listings.select(
        "uuid",
        F.col("id").alias("meeting_id"),
        "host_id",
        "user_name",
        "user_email",
        "start_time",
        "end_time",
        "duration",
        "total_minutes",
        "participants_count",
        visit_id(F.col("custom_keys")).alias("visit_id"),
    )


def in_date_range(meetings: DataFrame, end: dt.date, start: dt.date | None = None) -> DataFrame:
    """Occurrences whose start date lies in [start, end]; start defaults to one day before end."""
    if start is None:
        start = end - dt.timedelta(days=1)
    day = F.to_date("start_time")
    return meetings.filter(day.between(F.lit(start), F.lit(end)))


def hosted_by(meetings: DataFrame, users: DataFrame, user_key: str = "id") -> DataFrame:
    """Occurrences whose ``host_id`` is on the user list (semi-join; repeats in the list are harmless)."""
    return meetings.join(
        users.select(F.col(user_key).alias("host_id")), "host_id", "left_semi"
    )


def next_window(past_meetings: DataFrame, span_days: int = 3) -> DataFrame:
    """Next request window after the newest meeting date: start the following day, end ``span_days`` later."""
    newest = past_meetings.agg(F.max(F.to_date("start_time")).alias("newest"))
    start = F.date_add("newest", 1)
    return newest.filter(F.col("newest").isNotNull()).select(
        start.alias("start_date"), F.date_add(start, span_days).alias("end_date")
    )
