"""Sign-ins: de-duplicated, numbered by slot, with failure and host flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import connection_failure, flag_text
from callscope.operators.positions import number_by_position


def number_signins(attendees: DataFrame) -> DataFrame:
    """Attendee rows with exact repeats once and ``slot``: rank of (page_no, page_pos) per occurrence.

    Rows are first clustered by (occurrence, page): a page is bounded by the API page size, so
    de-duplication and the in-page rank run without a further shuffle and without a hot task.
    """
    rows = attendees.repartition("meeting_uuid", "page_no").distinct()
    return number_by_position(rows, "meeting_uuid", "page_no", "page_pos")


def with_connection_failure(signins: DataFrame) -> DataFrame:
    return signins.withColumn("connection_failure", connection_failure(F.col("leave_reason")))


def with_host_flag(signins: DataFrame, meetings: DataFrame) -> DataFrame:
    """``is_host``: 'Yes' when the sign-in's account id equals the occurrence's listed host id.

    ``meetings`` holds one row per ``uuid`` (the latest listing). A null id, or an occurrence
    that was never listed, gives 'No'; role and position are ignored.
    """
    hosts = meetings.select(F.col("uuid").alias("meeting_uuid"), F.col("host_id").alias("_host_id"))
    return (
        signins.join(hosts, "meeting_uuid", "left")
        .withColumn("is_host", flag_text(F.col("id") == F.col("_host_id")))
        .drop("_host_id")
    )


def disconnections_per_occurrence(signins: DataFrame) -> DataFrame:
    """Sum of connection failures per occurrence (``meeting_uuid``); nulls add nothing."""
    return signins.groupBy("meeting_uuid").agg(
        F.coalesce(F.sum("connection_failure"), F.lit(0)).cast("long").alias("disconnections")
    )


def attach_signins(meetings: DataFrame, signins: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Left join of occurrences to their sign-ins; occurrences without sign-ins keep one null row.

    ``keep`` names further columns of the occurrences to keep.
    """
    cols = ["slot", "id", "device", "version", "connection_failure", "is_host"]
    right = signins.select(F.col("meeting_uuid").alias("uuid"), *cols)
    return meetings.select("uuid", "meeting_id", "host_id", "visit_id", *(keep or [])).join(right, "uuid", "left")


def drop_slot_range(rows: DataFrame, minim: int, maxim: int | None = None) -> DataFrame:
    """Drop rows with ``minim <= slot < maxim`` (``maxim`` None: unbounded); null slots stay."""
    inside = F.col("slot") >= F.lit(minim)
    if maxim is not None:
        inside = inside & (F.col("slot") < F.lit(maxim))
    return rows.filter(~F.coalesce(inside, F.lit(False)))


def rejoins(signins: DataFrame) -> DataFrame:
    """Per occurrence and account id: sign-ins, reconnects, first join, last leave and failures."""
    return (
        signins.filter(F.col("id").isNotNull())
        .groupBy("meeting_uuid", "id")
        .agg(
            F.count(F.lit(1)).alias("signins"),
            F.min("join_time").alias("first_join"),
            F.max("leave_time").alias("last_leave"),
            F.coalesce(F.sum("connection_failure"), F.lit(0)).cast("long").alias("failures"),
        )
        .select(
            "meeting_uuid",
            "id",
            "signins",
            (F.col("signins") - F.lit(1)).alias("reconnects"),
            "first_join",
            "last_leave",
            "failures",
        )
    )
