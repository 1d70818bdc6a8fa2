"""Quality samples: flattening, admission, parsing, per-series summaries and scores.

The per-minute table holds one row per sign-in series and minute, with one struct per metric
group (``audio_input``, ``video_output``, ``cpu_usage`` ...). A *series* is identified by
(``meeting_uuid``, ``page_no``, ``page_pos``) and numbered into ``slot`` later.

Plan shape: the raw rows are clustered once by series (a series is one sign-in, so the key
is never hot), de-duplicated in that partitioning and collapsed into one row per (series,
metric key), without a row per reading. Quarantine, statistics and flags work from that compact
summary. Single readings are flattened last, after admission and slots are known for the minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callscope.functions import readings as R
from callscope.operators.summaries import LENGTHS, TEXTS, gathered, readings, summaries

SERIES = ["meeting_uuid", "page_no", "page_pos"]
SERIES_KEY = SERIES + ["metric_key"]


def group_columns(qos_minutes: DataFrame) -> list[str]:
    """Metric groups: every struct column of the per-minute table."""
    return [f.name for f in qos_minutes.schema.fields if isinstance(f.dataType, StructType)]


def metric_keys(qos_minutes: DataFrame) -> list[str]:
    """The metric keys of the per-minute table: ``{group}_{field}``."""
    return [f"{g}_{f}" for g in group_columns(qos_minutes) for f in qos_minutes.schema[g].dataType.names]


def packed_readings(qos_minutes: DataFrame) -> list[Column]:
    """All readings of a minute as one text, and the bytes of each (null where none is reported).

    Two values per row are much cheaper to shuffle, compare and hand to Python than one per metric key.
    """
    fields = [f"{g}.{f}" for g in group_columns(qos_minutes) for f in qos_minutes.schema[g].dataType.names]
    raws = [F.col(field).cast("string") for field in fields]
    return [F.concat_ws("", *raws).alias(TEXTS), F.array(*map(F.octet_length, raws)).alias(LENGTHS)]


def distinct_minutes(qos_minutes: DataFrame, keep: list[str], slots: DataFrame | None = None) -> DataFrame:
    """Per-minute rows with exact repeats once, the rows of each series side by side in one partition.

    They have the series, ``keep`` and the packed readings; with ``slots`` (a row per series) also its ``slot``.
    """
    # Rows equal in (series, minute) are exact copies, so de-duplicating the needed columns
    # is the same as de-duplicating whole rows and shuffles fewer bytes.
    needed = qos_minutes.select(*dict.fromkeys([*SERIES, *keep]), *packed_readings(qos_minutes))
    rows = needed.repartition(*SERIES).distinct()
    return (rows if slots is None else rows.join(slots, SERIES)).sortWithinPartitions(*SERIES)


def take_readings(
    qos_minutes: DataFrame, slots: DataFrame, keep: list[str], keys=None, usable: bool = False
) -> DataFrame:
    """``slot``, ``keep``, ``metric_key`` and ``raw`` of each reading of the per-minute rows, exact repeats once.

    ``keys`` (a predicate on metric keys) limits the keys. With ``usable``, blank readings and keys not
    reported in the first minute of their series are left out.
    """
    minutes = distinct_minutes(qos_minutes, ["minute_no", *keep], slots)
    types = {f.name: f.dataType.simpleString() for f in minutes.schema.fields}
    names = metric_keys(qos_minutes)
    out = ", ".join([*(f"{c} {types[c]}" for c in ["slot", *keep]), "metric_key string", "raw string"])
    wanted = {n for n in names if keys is None or keys(n)}
    return minutes.mapInArrow(readings(SERIES, names, wanted, usable, to_arrow_schema(StructType.fromDDL(out))), out)


def gather_minutes(qos_minutes: DataFrame, slots: DataFrame) -> DataFrame:
    """Readings of each (series, metric key) in minute order, without blank ones: ``readings``.

    Exact repeats count once. Keys that the series did not report in its first minute are left out. The
    columns of ``slots`` (a row per series) are added.
    """
    minutes = distinct_minutes(qos_minutes, ["meeting_id", "minute_no"], slots)
    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slots.schema)
    out = f"{own}, meeting_id long, metric_key string, readings array<string>"
    gather = gathered(SERIES, metric_keys(qos_minutes), to_arrow_schema(StructType.fromDDL(out)))
    return minutes.mapInArrow(gather, out)


def summarize_samples(
    samples: DataFrame, series: list[str], lenient: bool = False, rule_sets=R.RULE_SETS, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Numeric aggregates per (``series`` columns, metric key) of flattened readings.

    ``samples`` holds ``metric_key``, ``raw`` (null or '' for blanks), ``minute_no`` and
    ``meeting_id``, and optionally the rule bounds (``lo_*``/``hi_*``); without them the bounds
    are derived from the key. Only numeric
    buffers are used, so the aggregate stays a hash aggregate. ``lenient`` accepts decimal
    numbers in unit readings. Each of ``rule_sets`` gives a count ``bad_{name}``. Columns of
    ``samples`` named in ``extra`` are grouped by too.
    """
    if "lo_default" not in samples.columns:
        samples = samples.select("*", *R.bound_columns(F.col("metric_key"), rule_sets))
    raw = F.col("raw")
    parts = R.reading_parts(raw, lenient)
    nonblank = F.coalesce(raw != F.lit(""), F.lit(False))
    valid = nonblank & parts["valid"]
    bounds = [f"{side}_{name}" for name in rule_sets for side in ("lo", "hi")]
    # Parse every reading once in a projection; the aggregate then reads plain columns
    # instead of re-evaluating the parse for each of its buffers.
    parsed = samples.select(
        *series, "metric_key", *extra, "meeting_id", "minute_no", *bounds,
        nonblank.alias("nonblank"), valid.alias("valid"),
        F.when(valid, parts["number"]).alias("number"),
    ).select(
        "*",
        R.reading_value(F.col("number")).alias("value"),
        R.reading_decimal(F.col("number")).alias("exact"),
    )
    nonblank, valid, value = F.col("nonblank"), F.col("valid"), F.col("value")

    def bad(name):
        return F.count_if(valid & R.breaks_bounds(value, F.col(f"lo_{name}"), F.col(f"hi_{name}")))

    return parsed.groupBy(*series, "metric_key", *extra).agg(
        F.max("meeting_id").alias("meeting_id"),
        F.min("minute_no").alias("first_minute"),
        F.count_if(nonblank).alias("n"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(nonblank & ~valid).alias("n_invalid"),
        F.min(value).alias("vmin"),
        F.max(value).alias("vmax"),
        F.sum("exact").alias("vsum"),
        *[bad(name).alias(f"bad_{name}") for name in rule_sets],
    )


def summarize_series(
    qos_minutes: DataFrame, admit_all: bool = False, lenient: bool = False, rule_sets=R.RULE_SETS,
    slots: DataFrame | None = None,
) -> DataFrame:
    """One row per (series, metric key) with numeric aggregates of its readings, and ``slot`` if ``slots`` are given.

    Resolutions are texts: their keys have a row per distinct reading, kept as ``resolution`` (null for
    all other keys). ``first_minute`` is the key's earliest minute (blank or not); ``admitted`` tells
    whether the key was reported in the series' first minute. ``n`` counts non-blank readings, ``n_valid``
    parseable ones; ``vmin``/``vmax``/``vsum`` are over parseable values (``vsum`` the
    double nearest to the exact sum) and ``unit`` is that of the first one; ``bad_*`` count parseable readings breaking the
    default, processor-usage and frame-rate rules. ``admit_all`` admits every key, also those first seen
    in a later minute.
    """
    minutes = distinct_minutes(qos_minutes, ["meeting_id", "minute_no"], slots)
    rules = {
        key: {name: R.key_bounds(key, rule_set) for name, rule_set in rule_sets.items()} for key in metric_keys(qos_minutes)
    }
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in minutes.schema if f.name in [*SERIES, "slot"]] + [
        "metric_key string", "resolution string", "meeting_id long", "first_minute int", "n long", "n_valid long",
        "n_invalid long", "vmin double", "vmax double", "vsum double", "unit string", "admitted boolean",
        *[f"bad_{name} long" for name in rule_sets],
    ]
    out = ", ".join(columns)
    summary = minutes.mapInArrow(summaries(SERIES, rules, lenient, to_arrow_schema(StructType.fromDDL(out))), out)
    return summary.withColumn("admitted", F.lit(True)) if admit_all else summary


def admit(summary: DataFrame, series: list[str]) -> DataFrame:
    """``admitted``: whether the key was reported in the first minute of its series."""
    of_key = F.min("first_minute").over(Window.partitionBy(*series, "metric_key"))
    first = F.min("first_minute").over(Window.partitionBy(*series))
    return summary.withColumn("_of_key", of_key).withColumn("admitted", F.col("_of_key") == first).drop("_of_key")


def first_resolutions(summary: DataFrame) -> DataFrame:
    """``(meeting_uuid, slot, metric_key, resolution)``: the earliest usable reading of each resolution key.

    Keys with blank readings only have null.
    """
    usable = F.when(F.col("resolution") != F.lit(""), F.struct("first_minute", "resolution"))
    return (
        summary.filter(F.col("admitted") & F.col("metric_key").contains("resolution"))
        .groupBy("meeting_uuid", "slot", "metric_key").agg(F.min(usable)["resolution"].alias("resolution"))
    )


def summarize_decoded(readings: DataFrame) -> DataFrame:
    """Summary rows from the readings of decoded response pages (meeting_uuid, slot, minute_no, metric_key, raw)."""
    series = ["meeting_uuid", "slot"]
    return admit(summarize_samples(readings.withColumn("meeting_id", F.lit(None).cast("long")), series), series)


def summarize_archived(series_readings: DataFrame) -> DataFrame:
    """Summary rows from stored reading series (meeting_uuid, meeting_id, slot, metric_key, readings).

    Archived keys were admitted when stored; a series stored with [] still yields its row.
    """
    samples = series_readings.select(
        "meeting_uuid", "meeting_id", "slot", "metric_key",
        F.posexplode_outer("readings").alias("minute_no", "raw"),
    )
    return summarize_samples(samples, ["meeting_uuid", "slot"]).withColumn("admitted", F.lit(True))


def is_parsed_key(key) -> object:
    """Keys whose readings are parsed as numbers: all but the skipped processor keys and resolutions."""
    return (~key.isin(*R.SKIPPED_CPU_KEYS)) & (~key.contains("resolution"))


def quarantined(summary: DataFrame, lenient: bool = False) -> DataFrame:
    """Occurrences with any unparseable admitted reading: ``meeting_uuid``, ``bad_readings``.

    With ``lenient`` nothing is quarantined: unparseable readings are only left out.
    """
    key = F.col("metric_key")
    if lenient:
        return summary.filter(F.lit(False)).select("meeting_uuid", F.col("n_invalid").alias("bad_readings"))
    return (
        summary.filter(F.col("admitted") & is_parsed_key(key))
        .groupBy("meeting_uuid")
        .agg(F.sum("n_invalid").alias("bad_readings"))
        .filter(F.col("bad_readings") > 0)
    )


def bad_ratio(bad_col: str) -> Column:
    """Share of bad readings of a summary row, rounded."""
    return R.round_2(F.col(bad_col) / F.col("n_valid"))


def poor(bad_col: str, rules) -> Column:
    """1 when a summary row's series is poor under the rules behind ``bad_col``, else 0; null without readings."""
    ratio, limit = bad_ratio(bad_col), F.lit(R.POOR_RATIO)
    over = F.when(R.poor_inclusive(F.col("metric_key"), rules), ratio >= limit).otherwise(ratio > limit)
    return F.when(F.col("n_valid") > 0, over.cast("int"))


def score(rows: DataFrame, bad_col: str, rules, *keep: str) -> DataFrame:
    """Series statistics from summary rows, using the ``bad_col`` count for the given rules; columns ``keep`` stay."""
    key = F.col("metric_key")
    n = F.col("n_valid")
    has = n > 0
    return rows.select(
        "meeting_uuid",
        "meeting_id",
        "slot",
        "metric_key",
        F.split(key, "_").getItem(0).alias("media"),
        F.split(key, "_").getItem(1).alias("direction"),
        n.cast("long").alias("n"),
        F.when(has, F.col("vmin")).alias("min"),
        F.when(has, R.round_2(F.col("vsum").cast("double") / n)).alias("avg_performance"),
        F.when(has, F.col("vmax")).alias("max"),
        F.when(has, F.col(bad_col)).cast("long").alias("bad_mins"),
        F.when(has, bad_ratio(bad_col)).alias("bad_ratio"),
        poor(bad_col, rules).alias("poor_meeting"),
        *keep,
    )


def default_scored(summary: DataFrame) -> DataFrame:
    """Admitted summary rows that the default rules score (processor keys and resolutions excluded)."""
    key = F.col("metric_key")
    return summary.filter(
        F.col("admitted") & is_parsed_key(key) & R.rule_index(key, R.SERIES_RULES).isNotNull()
    )


def accepted(summary: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Summary rows to score by default, those of quarantined occurrences left out."""
    return default_scored(summary).join(quarantine.select("meeting_uuid"), "meeting_uuid", "left_anti")


def series_stats(summary: DataFrame, quarantine: DataFrame, *keep: str) -> DataFrame:
    """Default statistics per (occurrence, slot, key), quarantined occurrences left out."""
    return score(accepted(summary, quarantine), "bad_default", R.SERIES_RULES, *keep)


def optional_stats(summary: DataFrame, quarantine: DataFrame, contains: str, bad_col: str, rules) -> DataFrame:
    """Statistics of admitted keys containing ``contains`` under an optional rule set."""
    rows = summary.filter(F.col("admitted") & F.col("metric_key").contains(contains)).join(
        quarantine.select("meeting_uuid"), "meeting_uuid", "left_anti"
    )
    return score(rows, bad_col, rules).drop("meeting_id", "media", "direction")
