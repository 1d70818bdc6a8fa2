"""Profiles for analysts: shares per slot and month, null shares, rankings, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import is_unknown_device, month_start


def per_slot_over_total(rows: DataFrame, counts: dict[str, F.Column]) -> DataFrame:
    """Per-slot counts of ``rows`` plus T, the number of distinct occurrences (``uuid``) in ``rows``.

    A rollup gives the per-slot groups and the grand total in one aggregation; the total is
    spread over the (small, one row per slot) result with a window.
    """
    grouped = rows.rollup("slot").agg(
        F.count_distinct("uuid").alias("_occurrences"),
        F.grouping("slot").alias("_total"),
        *[c.alias(name) for name, c in counts.items()],
    )
    total = F.max(F.when(F.col("_total") == 1, F.col("_occurrences"))).over(Window.partitionBy())
    return (
        grouped.withColumn("total", total)
        .filter((F.col("_total") == 0) & F.col("slot").isNotNull())
        .drop("_total", "_occurrences")
    )


def share_within_slot(rows: DataFrame, by: str, count_name: str = "signins") -> DataFrame:
    """Count per (slot, ``by``) and its share among all rows of the slot."""
    grouped = rows.groupBy("slot", by).agg(F.count(F.lit(1)).alias(count_name))
    slot_total = F.sum(count_name).over(Window.partitionBy("slot"))
    return grouped.withColumn("share", F.col(count_name) / slot_total)


def monthly_guests(rows: DataFrame) -> DataFrame:
    """Per month of the occurrence start: sign-ins, unknown-device sign-ins and their share."""
    return (
        rows.groupBy(month_start(F.col("start_time")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("signins"),
            F.count_if(F.coalesce(is_unknown_device(F.col("device")), F.lit(False))).alias("guests"),
        )
        .withColumn("guest_share", F.col("guests") / F.col("signins"))
    )


def null_shares(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: distinct rows of ``df``, nulls in the column and the null share."""
    rows = df.distinct()
    cols = df.columns
    agg = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
    )
    return agg.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), stacked).select(
        "table_name",
        "column_name",
        "rows",
        "nulls",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def poor_rates(series: DataFrame, by: list[str]) -> DataFrame:
    """Series, poor series and poor share per group of ``by`` (nulls form their own groups)."""
    return (
        series.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("series"),
            F.count_if(F.col("poor_meeting") == F.lit(1)).alias("poor"),
        )
        .withColumn("poor_share", F.col("poor") / F.col("series"))
    )


def top_hosts(report: DataFrame, k: int = 20) -> DataFrame:
    """Hosts ranked by occurrences with audio or video issues (ties by host id); the first ``k``.

    The ordering and limit run as a distributed top-k; only ``k`` rows reach the final rank.
    """
    issue = (F.col("audio_issues") == F.lit("Yes")) | (F.col("video_issues") == F.lit("Yes"))
    hosts = report.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("meetings"), F.count_if(issue).alias("issue_meetings")
    )
    top = hosts.orderBy(F.col("issue_meetings").desc(), F.col("host_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("issue_meetings").desc(), F.col("host_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "host_id",
        "meetings",
        "issue_meetings",
        (F.col("issue_meetings") / F.col("meetings")).alias("issue_share"),
    )


def recurring_rooms(report: DataFrame, min_occurrences: int = 2) -> DataFrame:
    """Per meeting number used by at least ``min_occurrences`` occurrences: trouble counts and span."""

    def yes(c: str) -> F.Column:
        return F.col(c) == F.lit("Yes")

    return (
        report.groupBy("meeting_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_if(yes("audio_issues") | yes("video_issues")).alias("issue_occurrences"),
            F.count_if(yes("severe_audio_issues") | yes("severe_video_issues")).alias("severe_occurrences"),
            F.sum("disconnections").cast("long").alias("disconnections"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
        .filter(F.col("occurrences") >= F.lit(min_occurrences))
    )


def weekly_host_quality(report: DataFrame) -> DataFrame:
    """Per host and week of the occurrence start (weeks begin on Monday): occurrences, those
    with audio, video or any issues, and the share with any issue.

    A plain grouped count with map-side partial aggregation, so a host holding a large share
    of all occurrences is combined within each task before the shuffle.
    """

    def yes(c: str) -> F.Column:
        return F.col(c) == F.lit("Yes")

    week = F.to_date(F.date_trunc("week", F.col("start_time")))
    return (
        report.groupBy("host_id", week.alias("week"))
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_if(yes("audio_issues")).alias("audio_issue_occurrences"),
            F.count_if(yes("video_issues")).alias("video_issue_occurrences"),
            F.count_if(yes("audio_issues") | yes("video_issues")).alias("issue_occurrences"),
        )
        .withColumn("issue_share", F.col("issue_occurrences") / F.col("occurrences"))
    )
