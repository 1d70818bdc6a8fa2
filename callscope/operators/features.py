"""Occurrence-level features: media issue counts, host and attendee flags, the meeting report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import flag_text
from callscope.operators.meetings import REPORT_CONSTANTS

# Poor series of one medium needed for an issue, and for a severe issue.
ISSUE_MIN_SERIES = 2
SEVERE_MIN_SERIES = 5

FEATURES = (
    "disconnections",
    "audio_issues",
    "severe_audio_issues",
    "host_audio_issues",
    "attendee_audio_issues",
    "video_issues",
    "severe_video_issues",
    "host_video_issues",
    "attendee_video_issues",
)


def poor_per_slot(stats: DataFrame) -> DataFrame:
    """Poor audio and video series per (occurrence, slot); ``*_in`` counts input series only.

    Collapsing to slots before pairing keeps the pairing join at one row per slot.
    """
    key = F.col("metric_key")
    poor = F.col("poor_meeting") == F.lit(1)
    audio, video, inp = key.contains("audio"), key.contains("video"), key.contains("input")
    return stats.groupBy("meeting_uuid", "slot").agg(
        F.count_if(poor & audio).alias("audio_poor"),
        F.count_if(poor & video).alias("video_poor"),
        F.count_if(poor & audio & inp).alias("audio_in_poor"),
        F.count_if(poor & video & inp).alias("video_in_poor"),
    )


def media_counts(stats: DataFrame) -> DataFrame:
    """Per occurrence: number of poor audio series and poor video series."""
    return poor_per_slot(stats).groupBy("meeting_uuid").agg(
        F.sum("audio_poor").cast("long").alias("audio_poor"),
        F.sum("video_poor").cast("long").alias("video_poor"),
    )


def side_flags(stats: DataFrame, host_slots: DataFrame) -> DataFrame:
    """Per occurrence: poor counts and host/attendee flags for audio and video input series.

    ``host_slots`` holds (meeting_uuid, slot, is_host) of the sign-ins; a series whose slot has
    no sign-in counts as an attendee's.
    """
    paired = poor_per_slot(stats).join(
        host_slots.select("meeting_uuid", "slot", "is_host"), ["meeting_uuid", "slot"], "left"
    )
    host = F.coalesce(F.col("is_host") == F.lit("Yes"), F.lit(False))
    return paired.groupBy("meeting_uuid").agg(
        F.sum("audio_poor").cast("long").alias("audio_poor"),
        F.sum("video_poor").cast("long").alias("video_poor"),
        F.bool_or(host & (F.col("audio_in_poor") > 0)).alias("host_audio"),
        F.bool_or(~host & (F.col("audio_in_poor") > 0)).alias("attendee_audio"),
        F.bool_or(host & (F.col("video_in_poor") > 0)).alias("host_video"),
        F.bool_or(~host & (F.col("video_in_poor") > 0)).alias("attendee_video"),
    )


def issue_flags(
    counts: DataFrame, issue_min: int = ISSUE_MIN_SERIES, severe_min: int = SEVERE_MIN_SERIES
) -> dict[str, F.Column]:
    """Issue and severe-issue flag texts from the poor counts (missing counts are 0)."""
    a = F.coalesce(F.col("audio_poor"), F.lit(0))
    v = F.coalesce(F.col("video_poor"), F.lit(0))
    return {
        "audio_issues": flag_text(a >= issue_min),
        "severe_audio_issues": flag_text(a >= severe_min),
        "video_issues": flag_text(v >= issue_min),
        "severe_video_issues": flag_text(v >= severe_min),
    }


def build_report(
    meetings: DataFrame,
    disconnections: DataFrame,
    flags: DataFrame,
    issue_min: int = ISSUE_MIN_SERIES,
    severe_min: int = SEVERE_MIN_SERIES,
) -> DataFrame:
    """One row per occurrence: report constants, disconnections and the eight Yes/No features.

    ``meetings`` is the cleaned latest listing; occurrences without sign-ins or statistics
    get 0 disconnections and 'No' everywhere. ``issue_min`` and ``severe_min`` are the poor
    series of one medium needed for an issue and a severe issue.
    """
    disc = disconnections.withColumnRenamed("meeting_uuid", "uuid")
    fl = flags.withColumnRenamed("meeting_uuid", "uuid")
    joined = meetings.join(disc, "uuid", "left").join(fl, "uuid", "left")
    issues = issue_flags(joined, issue_min, severe_min)
    return joined.select(
        *REPORT_CONSTANTS,
        F.coalesce(F.col("disconnections"), F.lit(0)).cast("long").alias("disconnections"),
        issues["audio_issues"].alias("audio_issues"),
        issues["severe_audio_issues"].alias("severe_audio_issues"),
        flag_text(F.col("host_audio")).alias("host_audio_issues"),
        flag_text(F.col("attendee_audio")).alias("attendee_audio_issues"),
        issues["video_issues"].alias("video_issues"),
        issues["severe_video_issues"].alias("severe_video_issues"),
        flag_text(F.col("host_video")).alias("host_video_issues"),
        flag_text(F.col("attendee_video")).alias("attendee_video_issues"),
    )
