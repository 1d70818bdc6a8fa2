"""Jobs of the meeting report and its parts. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables as ``{name}.parquet``. Intermediate and final tables are
written below the shared checkpoint folder (see :mod:`callscope.context`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.text import flag_text
from callscope.operators import features as FT
from callscope.operators import meetings as M
from callscope.operators import quality as Q
from callscope.operators import signins as S
from callscope.plans.workspace import MeetingData
from callscope.sources import pages as P
from callscope.sources import tables as T


def meeting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per meeting occurrence: disconnections and audio/video issue flags by side.

    Stores the series statistics, the quarantine rejects and the report itself.
    """
    return MeetingData(spark, data_dir, "meeting_report").report


def connection_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-in: the leave reason and its connection-failure flag."""
    d = MeetingData(spark, data_dir, "connection_failures")
    return d.signins.select("meeting_uuid", "slot", "leave_reason", "connection_failure")


def host_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-in: account id and whether it is the occurrence's listed host."""
    d = MeetingData(spark, data_dir, "host_flags")
    return d.signins.select("meeting_uuid", "slot", "id", "is_host")


def disconnections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed occurrence: number of sign-ins that ended by a connection failure."""
    d = MeetingData(spark, data_dir, "disconnections")
    disc = S.disconnections_per_occurrence(d.signins).withColumnRenamed("meeting_uuid", "uuid")
    return d.listings.select("uuid").join(disc, "uuid", "left").select(
        "uuid", F.coalesce(F.col("disconnections"), F.lit(0)).cast("long").alias("disconnections")
    )


def _occurrence_counts(d: MeetingData) -> DataFrame:
    counts = FT.media_counts(d.scores).withColumnRenamed("meeting_uuid", "uuid")
    return d.listings.select("uuid").join(counts, "uuid", "left").select(
        "uuid",
        F.coalesce(F.col("audio_poor"), F.lit(0)).cast("long").alias("audio_poor"),
        F.coalesce(F.col("video_poor"), F.lit(0)).cast("long").alias("video_poor"),
    )


def media_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed occurrence: poor audio and video series and the two issue flags."""
    c = _occurrence_counts(MeetingData(spark, data_dir, "media_issues"))
    flags = FT.issue_flags(c)
    return c.select(
        "uuid",
        "audio_poor",
        "video_poor",
        flags["audio_issues"].alias("audio_issues"),
        flags["video_issues"].alias("video_issues"),
    )


def severe_media_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed occurrence: severe audio and video issue flags."""
    c = _occurrence_counts(MeetingData(spark, data_dir, "severe_media_issues"))
    flags = FT.issue_flags(c)
    return c.select(
        "uuid",
        flags["severe_audio_issues"].alias("severe_audio_issues"),
        flags["severe_video_issues"].alias("severe_video_issues"),
    )


def _side_flag(spark: SparkSession, data_dir: str, name: str, flag: str) -> DataFrame:
    d = MeetingData(spark, data_dir, name)
    sides = FT.side_flags(d.scores, d.signins).withColumnRenamed("meeting_uuid", "uuid")
    return d.listings.select("uuid").join(sides.select("uuid", flag), "uuid", "left").select(
        "uuid", flag_text(F.col(flag)).alias(name)
    )


def host_audio_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed occurrence: whether some host input audio series was poor."""
    return _side_flag(spark, data_dir, "host_audio_issues", "host_audio")


def host_video_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed occurrence: whether some host input video series was poor."""
    return _side_flag(spark, data_dir, "host_video_issues", "host_video")


def attendee_audio_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed occurrence: whether some attendee input audio series was poor."""
    return _side_flag(spark, data_dir, "attendee_audio_issues", "attendee_audio")


def attendee_video_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed occurrence: whether some attendee input video series was poor."""
    return _side_flag(spark, data_dir, "attendee_video_issues", "attendee_video")


def meetings_with_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences with their sign-ins; an occurrence without sign-ins keeps one null row."""
    d = MeetingData(spark, data_dir, "meetings_with_participants")
    return S.attach_signins(d.meetings, d.signins)


def report_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meeting report straight from the landed response pages.

    Each occurrence is reported from the latest landing day of its listing, of its sign-ins and of
    its quality series. Stores the decoded sign-ins and series before they are scored, the failed
    and incomplete requests, and the report.
    """
    d = MeetingData(spark, data_dir, "report_from_pages")
    pages = d.table(T.RESPONSE_PAGES)
    d.save(P.rejected_requests(pages), "rejected_requests")
    signins = d.save(P.scan_participants(pages), "decoded_signins")
    series = d.save(P.decode_qos(pages), "decoded_series")
    d.listings = d.save(M.latest_record(P.meeting_records(pages)), "meetings_latest_run")
    d.signins = S.with_host_flag(S.with_connection_failure(_latest_landing(signins)), d.listings)
    readings = P.series_readings(_latest_landing(series))
    d.series_summary = d.save(Q.summarize_decoded(readings), "series_summary")
    return d.report


def _latest_landing(rows: DataFrame) -> DataFrame:
    """The rows of each occurrence that landed on its latest day."""
    latest = rows.groupBy("meeting_uuid").agg(F.max("run_date").alias("run_date"))
    return rows.join(latest, ["meeting_uuid", "run_date"], "left_semi")
