"""Jobs over the quality samples. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions import readings as R
from callscope.functions import text as X
from callscope.operators import features as FT
from callscope.operators import quality as Q
from callscope.plans.workspace import MeetingData
from callscope.sources import tables as T

SAMPLE_COLUMNS = ["meeting_uuid", "meeting_id", "slot", "metric_key", "minute_no", "sample_time", "raw"]
STAT_COLUMNS = ["n", "min", "avg_performance", "max", "bad_mins", "bad_ratio", "poor_meeting"]


def qos_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series, metric and minute with the raw reading text (blanks included)."""
    d = MeetingData(spark, data_dir, "qos_samples")
    return d.samples().withColumnRenamed("date_time", "sample_time").select(*SAMPLE_COLUMNS)


def _valid(d: MeetingData, keys: Callable[[str], bool] | None = None) -> DataFrame:
    return d.valid_samples(keys).withColumnRenamed("date_time", "sample_time")


def qos_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readings: non-blank, of keys reported in the series' first minute."""
    return _valid(MeetingData(spark, data_dir, "qos_valid_samples")).select(*SAMPLE_COLUMNS)


def _without_cpu(d: MeetingData) -> DataFrame:
    return _valid(d, lambda key: key not in R.SKIPPED_CPU_KEYS)


def qos_without_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readings without the four skipped processor-usage keys."""
    return _without_cpu(MeetingData(spark, data_dir, "qos_without_cpu")).select(*SAMPLE_COLUMNS)


def _reading_values(d: MeetingData) -> DataFrame:
    rows = _without_cpu(d).filter(~F.col("metric_key").contains("resolution"))
    parts = R.reading_parts(F.col("raw"))
    return rows.select(
        "meeting_uuid",
        "slot",
        "metric_key",
        "minute_no",
        "raw",
        F.when(parts["valid"], R.reading_value(parts["number"])).alias("value"),
        F.when(parts["valid"], parts["unit"]).alias("unit"),
        parts["valid"].alias("valid"),
    )


def reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable reading parsed into a number and unit, with a validity flag."""
    return _reading_values(MeetingData(spark, data_dir, "reading_values"))


def qos_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences holding unparseable readings: count and the smallest offending text.

    The rejected readings themselves are kept as a table in the run folder.
    """
    d = MeetingData(spark, data_dir, "qos_quarantine")
    rejected = d.save(_reading_values(d).filter(~F.col("valid")), "rejected_readings")
    return rejected.groupBy("meeting_uuid").agg(
        F.count(F.lit(1)).alias("bad_readings"), F.min("raw").alias("example")
    )


def _series_readings(d: MeetingData) -> DataFrame:
    """Admitted (series, key) rows with their non-blank readings in minute order."""
    series = Q.gather_minutes(d.table(T.QOS_MINUTES), d.series_slots)
    return series.select("meeting_uuid", "meeting_id", "slot", "metric_key", "readings")


def qos_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admitted series and key with its non-blank readings in minute order ([] if all blank)."""
    return _series_readings(MeetingData(spark, data_dir, "qos_series"))


def qos_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series statistics under the default thresholds, stored as a table reused by reports."""
    return MeetingData(spark, data_dir, "qos_stats").stats


def qos_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """First usable resolution of each video series (null when all blank)."""
    return MeetingData(spark, data_dir, "qos_resolution").resolutions


def qos_stats_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, mean and maximum of each scored series as text with the unit appended."""
    d = MeetingData(spark, data_dir, "qos_stats_with_units")
    stats = d.save(Q.series_stats(d.series_summary, d.quarantine, "unit"), "qos_stats").filter(F.col("n") > 0)
    unit = F.when(F.col("metric_key").contains("_loss"), F.lit("%")).otherwise(F.col("unit"))
    pct = unit == F.lit("%")

    def decimal_text(c):
        return X.decimal_text(F.col(c))

    def whole_text(c):
        return F.col(c).cast("long").cast("string")

    return stats.select(
        "meeting_uuid",
        "slot",
        "metric_key",
        F.concat(F.when(pct, decimal_text("min")).otherwise(whole_text("min")), unit).alias("min_text"),
        F.concat(decimal_text("avg_performance"), unit).alias("avg_text"),
        F.concat(F.when(pct, decimal_text("max")).otherwise(whole_text("max")), unit).alias("max_text"),
    )


def cpu_usage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional scoring of the processor-usage series against their peak and other thresholds."""
    d = MeetingData(spark, data_dir, "cpu_usage_scores")
    return Q.optional_stats(d.series_summary, d.quarantine, "cpu", "bad_cpu", R.CPU_RULES)


def framerate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame-rate series under the spelling ``frame_rate``, bad below 18 frames per second."""
    d = MeetingData(spark, data_dir, "framerate_scores")
    return Q.optional_stats(d.series_summary, d.quarantine, "frame_rate", "bad_frame", R.FRAME_RATE_RULES)


def screen_share_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence: screen-share series, how many had readings and how many were poor."""
    d = MeetingData(spark, data_dir, "screen_share_scores")
    return (
        d.scores.filter(F.col("media") == F.lit("as"))
        .groupBy("meeting_uuid")
        .agg(
            F.count(F.lit(1)).alias("share_series"),
            F.count_if(F.col("n") > 0).alias("scored_series"),
            F.count_if(F.col("poor_meeting") == F.lit(1)).alias("poor_series"),
        )
    )


def qos_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series statistics keys and ``n`` with the occurrence's listed duration."""
    d = MeetingData(spark, data_dir, "qos_with_duration")
    durations = d.listings.select(F.col("uuid").alias("meeting_uuid"), "duration")
    return d.scores.join(durations, "meeting_uuid", "left").select(
        "meeting_uuid", "slot", "metric_key", "n", "duration"
    )


def participants_with_qos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ins paired by position with quality series, unpaired ones kept on either side."""
    d = MeetingData(spark, data_dir, "participants_with_qos")
    signins = d.signins.select("meeting_uuid", "slot", "id", "is_host", F.lit(True).alias("has_signin"))
    series = d.reporting_slots.withColumn("has_series", F.lit(True))
    return signins.join(series, ["meeting_uuid", "slot"], "full").select(
        "meeting_uuid",
        "slot",
        "id",
        F.coalesce("has_signin", F.lit(False)).alias("has_signin"),
        F.coalesce("has_series", F.lit(False)).alias("has_series"),
        F.coalesce("is_host", F.lit("No")).alias("is_host"),
    )


def slot_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence: sign-ins, series, and paired slots whose series reports another account."""
    d = MeetingData(spark, data_dir, "slot_match_audit")
    ids = (
        d.table(T.QOS_MINUTES)
        .groupBy(*Q.SERIES)
        .agg(
            F.collect_set("participant_id").alias("_ids"),
            F.bool_or(F.col("participant_id").isNull()).alias("_has_null"),
        )
        .join(d.series_slots, Q.SERIES)
        .join(d.reporting_slots, ["meeting_uuid", "slot"], "left_semi")
        .select("meeting_uuid", "slot", "_ids", "_has_null")
    )
    signins = d.signins.select("meeting_uuid", "slot", "id")
    sid = F.col("id")
    differs = F.exists("_ids", lambda x: ~x.eqNullSafe(sid)) | (F.col("_has_null") & sid.isNotNull())
    both = signins.join(ids, ["meeting_uuid", "slot"], "inner").groupBy("meeting_uuid").agg(
        F.count_if(differs).alias("id_mismatches")
    )
    per_signin = signins.groupBy("meeting_uuid").agg(F.count(F.lit(1)).alias("signins"))
    per_series = ids.groupBy("meeting_uuid").agg(F.count(F.lit(1)).alias("series"))
    return (
        per_signin.join(per_series, "meeting_uuid", "full")
        .join(both, "meeting_uuid", "left")
        .select(
            "meeting_uuid",
            F.coalesce("signins", F.lit(0)).cast("long").alias("signins"),
            F.coalesce("series", F.lit(0)).cast("long").alias("series"),
            F.coalesce("id_mismatches", F.lit(0)).cast("long").alias("id_mismatches"),
        )
    )


def meetings_with_qos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed occurrences with their series statistics; one null row for those without any."""
    d = MeetingData(spark, data_dir, "meetings_with_qos")
    stats = d.scores.select(
        F.col("meeting_uuid").alias("uuid"), "slot", "metric_key", "n", "poor_meeting"
    )
    return d.meetings.select("uuid", "meeting_id").join(stats, "uuid", "left")


def bad_minute_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored series: bad readings, runs of consecutive bad readings and the longest run.

    Usable readings of the default-scored keys are taken in minute order (blanks skipped);
    runs are found with two row numbers per series (gaps and islands), so every window stays
    within one series.
    """
    d = MeetingData(spark, data_dir, "bad_minute_streaks")
    flat = d.valid_samples(R.is_default_scored_key)
    rows = flat.join(d.quarantine.select("meeting_uuid"), "meeting_uuid", "left_anti")
    parts = R.reading_parts(F.col("raw"))
    value = R.reading_value(parts["number"])
    bounds = R.bound_columns(F.col("metric_key"), {"default": R.SERIES_RULES})
    rows = rows.filter(parts["valid"]).select(
        "meeting_uuid",
        "slot",
        "metric_key",
        "minute_no",
        R.breaks_bounds(value, *bounds).alias("bad"),
    )
    series = ["meeting_uuid", "slot", "metric_key"]
    in_series = Window.partitionBy(*series).orderBy("minute_no")
    in_kind = Window.partitionBy(*series, "bad").orderBy("minute_no")
    islands = rows.withColumn("_run", F.row_number().over(in_series) - F.row_number().over(in_kind))
    runs = islands.groupBy(*series, "bad", "_run").agg(F.count(F.lit(1)).alias("_len"))
    per_series = runs.groupBy(*series).agg(
        F.sum("_len").cast("long").alias("readings"),
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("_len"))), F.lit(0)).cast("long").alias("bad_minutes"),
        F.count_if(F.col("bad")).alias("bad_runs"),
        F.coalesce(F.max(F.when(F.col("bad"), F.col("_len"))), F.lit(0)).cast("long").alias("longest_bad_run"),
    )
    return per_series


def screen_share_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence: poor screen-share series, and whether the host or an attendee had trouble.

    The limits are those of the audio and video flags in the meeting report.
    """
    d = MeetingData(spark, data_dir, "screen_share_flags")
    poor = d.scores.filter((F.col("media") == "as") & (F.col("poor_meeting") == 1))
    slots = poor.groupBy("meeting_uuid", "slot").agg(
        F.count(F.lit(1)).alias("poor"), F.bool_or(F.col("direction") == "input").alias("input")
    )
    host = F.coalesce(F.col("is_host") == "Yes", F.lit(False))
    counts = (
        slots.join(d.signins.select("meeting_uuid", "slot", "is_host"), ["meeting_uuid", "slot"], "left")
        .groupBy(F.col("meeting_uuid").alias("uuid")).agg(
            F.sum("poor").alias("poor"), F.bool_or(host & F.col("input")).alias("host"),
            F.bool_or(~host & F.col("input")).alias("attendee"),
        )
    )
    share_poor = F.coalesce("poor", F.lit(0)).cast("long")
    return d.listings.select("uuid").join(counts, "uuid", "left").select(
        "uuid", share_poor.alias("share_poor"),
        X.flag_text(share_poor >= FT.ISSUE_MIN_SERIES).alias("share_issues"),
        X.flag_text(share_poor >= FT.SEVERE_MIN_SERIES).alias("severe_share_issues"),
        X.flag_text(F.col("host")).alias("host_share_issues"),
        X.flag_text(F.col("attendee")).alias("attendee_share_issues"),
    )


def qos_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric key: the series that never report it, the evidence for dropping empty columns."""
    minutes = T.qos_minutes(spark, data_dir)
    groups = [f for f in minutes.schema.fields if f.dataType.typeName() == "struct"]
    keys = {f"{g.name}_{x}": F.col(f"{g.name}.{x}") for g in groups for x in g.dataType.names}
    filled = minutes.groupBy(*Q.SERIES).agg(*(
        F.coalesce(F.bool_or(value != ""), F.lit(False)).alias(key) for key, value in keys.items()
    ))
    counts = filled.agg(F.count(F.lit(1)).alias("series"), *(F.count_if(F.col(key)).alias(key) for key in keys))
    rows = F.array(*(F.struct(F.lit(key).alias("metric_key"), F.col(key).alias("filled")) for key in keys))
    return counts.select("series", F.inline(rows)).select(
        "metric_key", "series", "filled", (F.col("series") - F.col("filled")).alias("nulls"),
        F.try_divide(F.col("series") - F.col("filled"), F.col("series")).cast("double").alias("null_share"),
    )


def recommended_range_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences flagged under the thresholds in use, the service's recommended ranges, and both.

    One pass over the readings counts the bad ones under either set of rules.
    """
    scorings = {"current": ("bad_default", R.SERIES_RULES), "recommended": ("bad_recommended", R.RECOMMENDED_RULES)}
    d = MeetingData(
        spark, data_dir, "recommended_range_impact", rule_sets=R.RULE_SETS | {"recommended": R.RECOMMENDED_RULES}
    )
    media = ("audio", "video")
    levels = {"issues": FT.ISSUE_MIN_SERIES, "severe": FT.SEVERE_MIN_SERIES}
    poor = Q.accepted(d.series_summary, d.quarantine).groupBy(F.col("meeting_uuid").alias("uuid")).agg(*(
        F.count_if((Q.poor(*scoring) == 1) & F.col("metric_key").contains(m)).alias(f"{m}_{name}")
        for m in media for name, scoring in scorings.items()
    ))

    def flagged(m: str, least: int, *names: str) -> Column:
        return F.count_if(reduce(and_, (F.col(f"{m}_{name}") >= least for name in names)))

    occurrences = d.listings.select("uuid").join(poor, "uuid", "left").na.fill(0)
    rows = [
        F.struct(
            F.lit(m).alias("media"), F.lit(level).alias("level"), F.count(F.lit(1)).alias("occurrences"),
            flagged(m, least, "current").alias("current"), flagged(m, least, "recommended").alias("recommended"),
            flagged(m, least, *scorings).alias("both"),
        )
        for m in media for level, least in levels.items()
    ]
    return occurrences.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
