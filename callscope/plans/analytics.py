"""Analyst reports over the meeting report, sign-ins and quality statistics.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import readings as R
from callscope.functions.text import is_unknown_device, month_start, version_major_minor
from callscope.functions.times import micros
from callscope.operators import identity as I
from callscope.operators import profiles as P
from callscope.operators import quality as Q
from callscope.operators import signins as S
from callscope.plans.workspace import MeetingData
from callscope.sources import tables as T


def _with_participants(d: MeetingData) -> DataFrame:
    return S.attach_signins(d.meetings, d.signins, ["start_time"])


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct meeting numbers, first and last meeting date of the final report."""
    report = MeetingData(spark, data_dir, "table_profile").meetings
    day = F.to_date("start_time")
    return report.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("meeting_id").alias("distinct_meeting_ids"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def meetings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per calendar month of their start."""
    d = MeetingData(spark, data_dir, "meetings_per_month")
    return d.listings.groupBy(month_start(F.col("start_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("meetings")
    )


def slot_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot: occurrences with a sign-in there, those without, and the filled share."""
    d = MeetingData(spark, data_dir, "slot_occupancy")
    rows = P.per_slot_over_total(_with_participants(d), {"filled": F.count(F.lit(1))})
    return rows.select(
        "slot",
        "filled",
        (F.col("total") - F.col("filled")).alias("empty"),
        (F.col("filled") / F.col("total")).alias("filled_share"),
    )


def host_share_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot: host and non-host sign-ins as shares of all listed occurrences."""
    d = MeetingData(spark, data_dir, "host_share_by_slot")
    rows = P.per_slot_over_total(
        _with_participants(d),
        {
            "host": F.count_if(F.col("is_host") == F.lit("Yes")),
            "non_host": F.count_if(F.col("is_host") == F.lit("No")),
        },
    )
    return rows.select(
        "slot",
        "host",
        "non_host",
        (F.col("host") / F.col("total")).alias("host_share"),
        (F.col("non_host") / F.col("total")).alias("non_host_share"),
    )


def _first_slots(d: MeetingData) -> DataFrame:
    return _with_participants(d).filter(F.col("slot").between(0, 2))


def device_share_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each device text among sign-ins in slots 0 to 2."""
    rows = _first_slots(MeetingData(spark, data_dir, "device_share_by_slot"))
    return P.share_within_slot(rows, "device").select("slot", "device", "signins", "share")


def known_device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device shares in slots 0 to 2 without unknown devices (attendees who did not sign in)."""
    rows = _first_slots(MeetingData(spark, data_dir, "known_device_share"))
    known = rows.filter(F.col("device").isNotNull() & ~is_unknown_device(F.col("device")))
    return P.share_within_slot(known, "device").select("slot", "device", "signins", "share")


def guest_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of sign-ins from attendees who did not sign in (unknown device)."""
    rows = _with_participants(MeetingData(spark, data_dir, "guest_trend"))
    return P.monthly_guests(rows.filter(F.col("slot").isNotNull()))


def version_share_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each major.minor client version per slot 0 to 2, unknown versions included."""
    rows = _first_slots(MeetingData(spark, data_dir, "version_share_by_slot"))
    rows = rows.withColumn("version_mm", version_major_minor(F.col("version")))
    return P.share_within_slot(rows, "version_mm").select("slot", "version_mm", "signins", "share")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every column of the sign-in and meeting tables (exact repeats once)."""
    return P.null_shares(T.attendees(spark, data_dir), "attendees").unionByName(
        P.null_shares(T.past_meetings(spark, data_dir), "past_meetings")
    )


def _input_series_with_signins(d: MeetingData, extra: list[str]) -> DataFrame:
    key = F.col("metric_key")
    series = d.scores.filter(
        (F.col("n") > 0) & key.contains("input") & (key.contains("audio") | key.contains("video"))
    )
    signins = d.signins.select("meeting_uuid", "slot", *extra)
    return series.join(signins, ["meeting_uuid", "slot"], "left")


def quality_by_device_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poor-quality rates of input audio and video series by device and client version."""
    d = MeetingData(spark, data_dir, "quality_by_device_version")
    rows = _input_series_with_signins(d, ["device", "version"]).withColumn(
        "version_mm", version_major_minor(F.col("version"))
    )
    return P.poor_rates(rows, ["media", "device", "version_mm"])


def quality_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poor-quality rates of input audio and video series by network type and data center."""
    d = MeetingData(spark, data_dir, "quality_by_network")
    rows = _input_series_with_signins(d, ["network_type", "data_center"])
    return P.poor_rates(rows, ["media", "network_type", "data_center"])


def host_issue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 hosts by occurrences with audio or video issues."""
    return P.top_hosts(MeetingData(spark, data_dir, "host_issue_ranking").report, 20)


def recurring_room_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meeting number reused by several occurrences: how many had trouble."""
    return P.recurring_rooms(MeetingData(spark, data_dir, "recurring_room_quality").report)


def weekly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and week: occurrences and how many had audio or video issues, to watch a
    host's quality over time."""
    return P.weekly_host_quality(MeetingData(spark, data_dir, "weekly_quality_trend").report)


def landing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between landing and meeting start, for listings and quality series pages."""
    d = MeetingData(spark, data_dir, "landing_lag_profile")
    starts = d.listings.select(F.col("uuid"), F.to_date("start_time").alias("_start"))
    meetings = (
        d.table(T.PAST_MEETINGS).select("run_date", "uuid").distinct().join(starts, "uuid")
        .select(F.lit("meetings").alias("source"), F.date_diff("run_date", "_start").alias("lag_days"))
    )
    qos = (
        d.table(T.QOS_MINUTES)
        .select("run_date", F.col("meeting_uuid").alias("uuid"), "page_no", "page_pos")
        .distinct()
        .join(starts, "uuid")
        .select(F.lit("qos").alias("source"), F.date_diff("run_date", "_start").alias("lag_days"))
    )
    return meetings.unionByName(qos).groupBy("source", "lag_days").agg(
        F.count(F.lit(1)).alias("records")
    )


def metric_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each scored metric, exact reading counts.

    ``percentile_approx`` keeps a bounded sketch per key (relative rank error 1/accuracy), so
    a metric with billions of readings never gathers them in one task.
    """
    d = MeetingData(spark, data_dir, "metric_quantiles")
    values = d.valid_samples(R.is_default_scored_key)
    parts = R.reading_parts(F.col("raw"))
    values = values.filter(parts["valid"]).select(
        "metric_key", R.reading_value(parts["number"]).alias("value")
    )
    pct = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("metric_key")
        .agg(F.count(F.lit(1)).alias("readings"), pct.alias("_p"))
        .select(
            "metric_key",
            "readings",
            F.col("_p")[0].alias("p50"),
            F.col("_p")[1].alias("p90"),
            F.col("_p")[2].alias("p99"),
        )
    )


def approx_monthly_participants(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Per month: exact sign-ins and an HLL sketch estimate of distinct accounts.

    The sketch is exact while small (its coupon list holds every distinct value) and within
    about 1% (one standard error at ``lg_k`` 14) for large months.
    """
    rows = _with_participants(MeetingData(spark, data_dir, "approx_monthly_participants"))
    return (
        rows.filter(F.col("slot").isNotNull())
        .groupBy(month_start(F.col("start_time")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("signins"),
            F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("accounts_est"),
        )
    )


def participant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ins grouped into likely persons by shared account id or hardware address."""
    d = MeetingData(spark, data_dir, "participant_identity_groups")
    return I.identity_groups(spark, d.signins)


def slot_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and client-version shares in slots 0 to 2 over all occurrences, absent sign-ins as null."""
    d = MeetingData(spark, data_dir, "slot_value_shares")
    every = d.listings.select("uuid", F.explode(F.array(*map(F.lit, range(3)))).alias("slot"))
    signins = d.signins.select(
        F.col("meeting_uuid").alias("uuid"), "slot", "device", version_major_minor(F.col("version")).alias("version")
    )
    values = F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in ("device", "version")))
    counted = every.join(signins, ["uuid", "slot"], "left").select("slot", F.inline(values)).groupBy(
        "attribute", "slot", "value"
    ).agg(F.count(F.lit(1)).alias("occurrences"))
    share = F.col("occurrences") / F.lit(d.listings.count())
    return counted.select("attribute", "slot", "value", "occurrences", share.alias("share"))


def attendee_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence with an attendee: how long the first one waited for the host to join."""
    d = MeetingData(spark, data_dir, "attendee_waits")
    host = F.col("is_host") == "Yes"
    joins = d.signins.groupBy(F.col("meeting_uuid").alias("uuid")).agg(
        F.count_if(~host).alias("attendees"),
        F.min(F.when(~host, F.col("join_time"))).alias("first_attendee"),
        F.min(F.when(host, F.col("join_time"))).alias("host_joined"),
    ).filter("attendees > 0")
    wait = F.floor((micros("host_joined") - micros("first_attendee")) / 1_000_000)
    return d.listings.select("uuid", "host_id").join(joins, "uuid").select(
        "uuid", "host_id", "first_attendee", "host_joined",
        F.when(wait.isNotNull(), F.greatest(wait, F.lit(0))).cast("long").alias("wait_seconds"),
    )


#: Calendar months that the meeting service keeps records for.
SERVICE_MONTHS = 6


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences whose sign-ins or quality data never landed, with the last day to ask for them."""
    d = MeetingData(spark, data_dir, "refetch_worklist")
    listed = d.listings.select(
        "uuid", F.col("id").alias("meeting_id"), "host_id", "start_time",
        F.add_months(F.to_date("start_time"), SERVICE_MONTHS).alias("last_date"),
    )
    missing = [
        listed.join(d.table(table).select(F.col("meeting_uuid").alias("uuid")), "uuid", "left_anti")
        .withColumn("endpoint", F.lit(endpoint))
        for endpoint, table in (("participants", T.ATTENDEES), ("qos", T.QOS_MINUTES))
    ]
    return missing[0].union(missing[1]).select("uuid", "endpoint", "meeting_id", "host_id", "start_time", "last_date")
