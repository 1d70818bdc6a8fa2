"""Jobs over the meeting listings and the user list. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import meetings as M
from callscope.operators import signins as S
from callscope.plans.workspace import MeetingData
from callscope.sources import tables as T


def meetings_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occurrence's listing from its latest run (duplicates across daily runs removed)."""
    return MeetingData(spark, data_dir, "meetings_latest_run").listings


def meetings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences in report shape: meeting number as ``meeting_id``, visit number, no unused fields."""
    return MeetingData(spark, data_dir, "meetings_clean").meetings


def meetings_in_range(
    spark: SparkSession,
    data_dir: str,
    end: dt.date = dt.date(2024, 3, 15),
    start: dt.date | None = None,
) -> DataFrame:
    """Occurrences starting (UTC date) in [start, end]; start defaults to one day before end."""
    d = MeetingData(spark, data_dir, "meetings_in_range")
    return M.in_date_range(d.meetings, end, start).select(
        "uuid", "meeting_id", "host_id", "start_time", "duration", "visit_id"
    )


def meetings_of_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences hosted by an account on the user list."""
    d = MeetingData(spark, data_dir, "meetings_of_users")
    return M.hosted_by(d.meetings, d.table(T.ACCOUNTS)).select(
        "uuid", "meeting_id", "host_id", "start_time"
    )


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account ids of the user list and distinct meeting numbers of the listings."""
    users = T.accounts(spark, data_dir).select(F.lit("user").alias("kind"), F.col("id"))
    meetings = T.past_meetings(spark, data_dir).select(
        F.lit("meeting").alias("kind"), F.col("id").cast("string").alias("id")
    )
    return users.unionByName(meetings).distinct()


def next_load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next request window after the newest stored meeting date (start + 3 days, inclusive)."""
    return M.next_window(T.past_meetings(spark, data_dir))


def trim_slots(
    spark: SparkSession, data_dir: str, minim: int = 3, maxim: int | None = None
) -> DataFrame:
    """Occurrences with sign-ins, dropping slots in [minim, maxim); the report keeps 0 to 2."""
    d = MeetingData(spark, data_dir, "trim_slots")
    return S.drop_slot_range(S.attach_signins(d.meetings, d.signins), minim, maxim)


PRUNED_SIGNIN_FIELDS = ("user_id", "full_data_center", "harddisk_id", "status", "role")
SCREEN_SHARE_GROUPS = ("as_input", "as_output")


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ins without fields of no analytic use; the quality table is stored without screen share.

    Returns the pruned sign-in rows (exact repeats once). The pruned quality table is written
    to the run folder, partitioned by landing date.
    """
    d = MeetingData(spark, data_dir, "prune_columns")
    qos = d.table(T.QOS_MINUTES).drop(*SCREEN_SHARE_GROUPS)
    T.write_table(qos, d.path("qos_minutes_pruned"), ["run_date"])
    return d.table(T.ATTENDEES).drop(*PRUNED_SIGNIN_FIELDS).distinct()


def reconnect_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence and account: sign-ins, reconnects, first join, last leave, failures."""
    return S.rejoins(MeetingData(spark, data_dir, "reconnect_sessions").signins)
