"""Build small landed tables for tests, with the landed schemas of the real tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Row, SparkSession

from helpers import data_dir

TABLES = ("accounts", "past_meetings", "attendees", "qos_minutes", "response_pages")

DAY = dt.date(2024, 3, 2)
START = dt.datetime(2024, 3, 1, 10, 0, 0)


def schema_of(spark: SparkSession, name: str):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).schema


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write each table (missing ones empty) as ``{folder}/{name}.parquet``; missing fields are null."""
    for name in TABLES:
        schema = schema_of(spark, name)
        records = [Row(**{f.name: r.get(f.name) for f in schema.fields}) for r in rows.get(name, [])]
        df = spark.createDataFrame(records, schema) if records else spark.createDataFrame([], schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def meeting(uuid: str, host: str = "h1", meeting_id: int = 1, run_date: dt.date = DAY, **extra) -> dict:
    row = dict(
        run_date=run_date, request_user=host, page_no=1, page_pos=0, uuid=uuid, id=meeting_id,
        host_id=host, type=2, topic="t", user_name="n", user_email="e", start_time=START,
        end_time=START, duration=30, total_minutes=30, participants_count=1, source="App",
        custom_keys=None,
    )
    row.update(extra)
    return row


def signin(uuid: str, pos: int, account: str | None, reason: str | None = "left", **extra) -> dict:
    row = dict(
        run_date=DAY, meeting_uuid=uuid, meeting_id=1, page_no=1, page_pos=pos, id=account,
        user_id=pos, user_name=f"u{pos}", join_time=START, leave_reason=reason,
    )
    row.update(extra)
    return row


def minute(uuid: str, pos: int, minute_no: int, page_no: int = 1, **groups) -> dict:
    """One per-minute quality row; ``groups`` maps group names to dicts of readings."""
    row = dict(
        run_date=DAY, meeting_uuid=uuid, meeting_id=1, page_no=page_no, page_pos=pos,
        participant_id=None, minute_no=minute_no, date_time=START,
    )
    row.update(groups)
    return row


def series(uuid: str, pos: int, group: str, field: str, readings: list, page_no: int = 1) -> list[dict]:
    """Minute rows of one series reporting one metric; a reading of None leaves the field unset."""
    return [
        minute(uuid, pos, i, page_no, **{group: {field: r}}) for i, r in enumerate(readings)
    ]
