"""Stored formats: the raw quality archive, CSV exports, wide tables, and the stored-batch transform.

Each job takes ``(spark, data_dir)``, writes its files into a fresh run folder below the shared
checkpoint folder, reads them back and returns the read-back rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions import readings as R
from callscope.functions.text import connection_failure, flag_text
from callscope.operators import features as FT
from callscope.operators import quality as Q
from callscope.operators import reshape as W
from callscope.operators import signins as S
from callscope.operators.meetings import REPORT_CONSTANTS
from callscope.plans.workspace import MeetingData
from callscope.sources import archive as A
from callscope.sources import csv_files as C
from callscope.sources import tables as TB

# Sign-in attributes carried per slot in the wide layouts, in table order.
SIGNIN_ATTRS = [
    "id", "user_id", "user_name", "device", "ip_address", "internal_ip_addresses", "location",
    "network_type", "microphone", "speaker", "camera", "data_center", "full_data_center",
    "connection_type", "join_time", "leave_time", "share_application", "share_desktop",
    "share_whiteboard", "recording", "pc_name", "domain", "mac_addr", "harddisk_id", "version",
    "status", "role", "leave_reason",
]
WIDE_SLOTS = [0, 1, 2]
#: Slots side by side in a stored wide table that holds every slot.
BAND_SLOTS = 32


# -- raw quality archive -------------------------------------------------------------------------


def archive_series(d: MeetingData) -> DataFrame:
    """Reading series with the landing day they belong to (the latest day among their rows)."""
    qos = d.table(TB.QOS_MINUTES)
    latest = qos.groupBy(*Q.SERIES).agg(F.max("run_date").alias("run_date")).join(d.series_slots, Q.SERIES)
    return Q.gather_minutes(qos, latest).drop("page_no", "page_pos")


def build_archive(d: MeetingData, out_dir: str | None = None) -> str:
    """Write the JSON Lines archive below ``out_dir`` (default: the run folder); returns its path."""
    path = f"{out_dir or d.run_dir}/qos_archive"
    A.write_archive(A.archive_records(archive_series(d)), path)
    return path


def write_raw_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store raw quality series as JSON records per occurrence and landing day; read back counts.

    A rerun with the same ``out_dir`` replaces the landing days that it writes.
    """
    d = MeetingData(spark, data_dir, "write_raw_archive")
    records = A.read_archive(spark, build_archive(d, out_dir))
    sizes = F.aggregate(
        F.map_values("series"),
        F.lit(0).cast("long"),
        lambda acc, m: acc + F.aggregate(F.map_values(m), F.lit(0).cast("long"), lambda a, arr: a + F.size(arr)),
    )
    return records.select(
        "run_date", "meeting_uuid", F.size("series").cast("long").alias("series"), sizes.alias("readings")
    )


def read_qos_archive(spark: SparkSession, data_dir: str, legacy: bool | None = None) -> DataFrame:
    """Load the stored archive into reading series.

    By default both forms are written and read, line-per-record and the legacy whole-file copy, and
    the series that both hold are returned, so a loss in either form shows. ``legacy`` reads one form.
    """
    d = MeetingData(spark, data_dir, "read_qos_archive")
    path = build_archive(d)
    series = lambda records: A.record_series(records).select("meeting_uuid", "slot", "metric_key", "readings")
    lines = A.read_archive(spark, path)
    if legacy is False:
        return series(lines)
    legacy_path = d.path("qos_archive_legacy")
    A.write_legacy_archive(lines, legacy_path)
    copy = A.read_legacy_archive(spark, legacy_path)
    return series(copy) if legacy else series_in_both(d, series(lines), series(copy), lines, copy)


def series_in_both(d: MeetingData, one: DataFrame, other: DataFrame, records: DataFrame, copies: DataFrame) -> DataFrame:
    """The reading series ``one`` of ``records`` that are the same in ``other``, those of ``copies``.

    Digests of whole slots are compared first, so readings are only shuffled for slots that differ.
    """
    lost = A.slot_digests(records).join(A.slot_digests(copies), ["meeting_uuid", "slot", "digest"], "left_anti")
    differing = d.save(lost.select("meeting_uuid", "slot").distinct(), "differing_slots")
    if differing.isEmpty():
        return one
    key = ["meeting_uuid", "slot"]
    common = one.join(differing, key, "left_semi").intersect(other.join(differing, key, "left_semi"))
    return one.join(differing, key, "left_anti").unionByName(common)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files per landing-date partition of the stored quality table."""
    d = MeetingData(spark, data_dir, "file_manifest")
    path = d.path("qos_minutes")
    TB.write_table(d.table(TB.QOS_MINUTES), path, ["run_date"])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")
    )


def _archived_stats(spark: SparkSession, archive_path: str, occurrences: DataFrame | None = None) -> DataFrame:
    series = A.record_series(A.read_archive(spark, archive_path))
    if occurrences is not None:
        series = series.join(occurrences, "meeting_uuid", "left_semi")
    summary = Q.summarize_archived(series)
    return Q.series_stats(summary, Q.quarantined(summary))


def replay_qos_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series statistics recomputed from the stored archive for listed occurrences."""
    d = MeetingData(spark, data_dir, "replay_qos_archive")
    listed = d.table(TB.PAST_MEETINGS).select(F.col("uuid").alias("meeting_uuid"))
    return _archived_stats(spark, build_archive(d), listed)


# -- raw sign-in archive -------------------------------------------------------------------------


def replay_signin_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the raw sign-in records as a JSON archive, and rebuild the joined sign-in table from it.

    The archive has a partition per landing day below ``out_dir`` (the run folder by default), exact
    repeats once; a rerun replaces its days. One row per sign-in of a listed occurrence, and one with
    null sign-in columns for an occurrence without any. Sign-ins of occurrences that were never listed
    stay in the archive only.
    """
    d = MeetingData(spark, data_dir, "replay_signin_archive")
    raw = d.table(TB.ATTENDEES)
    path = f"{out_dir or d.run_dir}/signin_archive"
    A.write_signins(raw.distinct(), path, [r[0] for r in raw.select("run_date").distinct().collect()])
    signins = S.number_signins(A.read_signins(spark, path, raw.schema))
    meetings = d.listings.select("uuid", F.col("id").alias("meeting_id"), "host_id")
    return meetings.join(signins.select(F.col("meeting_uuid").alias("uuid"), "slot", *SIGNIN_ATTRS), "uuid", "left")


# -- CSV exports -------------------------------------------------------------------------------


def export_report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the meeting report as CSV for analysts and read it back with the report's schema.

    A rerun with the same ``out_dir`` replaces the previous export.
    """
    d = MeetingData(spark, data_dir, "export_report_csv")
    report = d.report
    path = f"{out_dir or d.run_dir}/meeting_report_csv"
    C.write_csv(report, path)
    return C.read_csv(spark, path, report.schema)


def write_report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the pruned sign-in table as CSV per landing day and read it back without loss.

    The files hold all columns; the folders repeat the landing day as ``day``. A rerun with the
    same ``out_dir`` replaces the days that it writes.
    """
    from callscope.plans.listings import PRUNED_SIGNIN_FIELDS

    d = MeetingData(spark, data_dir, "write_report_csv")
    pruned = d.table(TB.ATTENDEES).drop(*PRUNED_SIGNIN_FIELDS).distinct()
    path = f"{out_dir or d.run_dir}/signins_csv"
    C.write_csv(pruned.withColumn("day", F.col("run_date")), path, ["day"])
    return C.read_csv(spark, path, pruned.schema).select(*pruned.columns)


# -- wide layouts ------------------------------------------------------------------------------


def _signin_wide(d: MeetingData, slots: list[int], attrs: list[str], rename=None) -> DataFrame:
    rows = d.signins.withColumnRenamed("meeting_uuid", "uuid")
    return W.spread_slots(rows, "uuid", attrs, slots, rename)


def participants_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occurrence's first three sign-ins side by side: constants, then ``{attribute}_{slot}``."""
    d = MeetingData(spark, data_dir, "participants_wide")
    wide = _signin_wide(d, WIDE_SLOTS, SIGNIN_ATTRS)
    return d.meetings.join(wide, "uuid", "left")


def _quality_keys(d: MeetingData) -> tuple[list[str], list[str]]:
    schema = d.table(TB.QOS_MINUTES).schema
    names = [f"{g}_{f.name}" for g in Q.group_columns(d.table(TB.QOS_MINUTES)) for f in schema[g].dataType.fields]
    scored = [k for k in names if R.is_default_scored_key(k)]
    resolutions = [k for k in names if "resolution" in k]
    return scored, resolutions


def _quality_wide(d: MeetingData, slots: list[int]) -> tuple[DataFrame, list[str]]:
    """Series statistics and resolutions of ``slots`` side by side per ``uuid``, and their columns in order."""
    scored, resolutions = _quality_keys(d)
    stats = W.spread_series(d.scores, scored, slots)
    texts = W.spread_series(d.resolutions, resolutions, slots, ["resolution"])
    texts = texts.withColumnsRenamed({f"{k}_resolution_{s}": f"{k}_{s}" for k in resolutions for s in slots})
    columns = []
    for s in slots:
        columns += [f"{k}_{stat}_{s}" for k in scored for stat in W.STAT_NAMES] + [f"{k}_{s}" for k in resolutions]
    return stats.join(texts, "meeting_uuid", "full").withColumnRenamed("meeting_uuid", "uuid"), columns


def qos_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occurrence's series statistics for slots 0 to 2: ``{key}_{stat}_{slot}`` columns, and
    the first resolution of each video series as ``{key}_{slot}``."""
    d = MeetingData(spark, data_dir, "qos_wide")
    wide, columns = _quality_wide(d, WIDE_SLOTS)
    return d.meetings.select("uuid", "meeting_id").join(wide, "uuid", "left").select("uuid", "meeting_id", *columns)


def _signin_columns(slot: int) -> list[str]:
    cols = []
    for a in SIGNIN_ATTRS:
        if a == "leave_reason":
            cols.append(f"connection_failure_{slot}")
        else:
            cols.append(f"{a}_{slot}")
        if a == "id":
            cols.append(f"id_{slot}_is_host")
    return cols


def build_report_wide(d: MeetingData, slots: list[int] = WIDE_SLOTS) -> DataFrame:
    """Constants, the nine features, sign-in columns of the given slots, then their quality columns."""
    attrs = [a for a in SIGNIN_ATTRS if a != "leave_reason"] + ["connection_failure", "is_host"]

    def rename(a: str, s: int) -> str:
        return f"id_{s}_is_host" if a == "is_host" else f"{a}_{s}"

    signins = _signin_wide(d, slots, attrs, rename)
    quality, quality_cols = _quality_wide(d, slots)
    wide = d.report.join(signins, "uuid", "left").join(quality, "uuid", "left")
    signin_cols = [c for s in slots for c in _signin_columns(s)]
    return wide.select(*REPORT_CONSTANTS, *FT.FEATURES, *signin_cols, *quality_cols)


def report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysts' wide table: constants, nine features, per-slot sign-in and quality columns."""
    d = MeetingData(spark, data_dir, "report_wide")
    return d.save(build_report_wide(d), "report_wide")


def report_versions_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide layout with constants, five meeting features, every client-version column, then the rest."""
    d = MeetingData(spark, data_dir, "report_versions_first")
    wide = d.save(build_report_wide(d), "report_wide")
    five = ["disconnections", "audio_issues", "severe_audio_issues", "video_issues", "severe_video_issues"]
    versions = [c for c in wide.columns if c.startswith("version_")]
    head = list(REPORT_CONSTANTS) + five + versions
    return wide.select(*head, *[c for c in wide.columns if c not in head])


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-in rows recovered from the wide table by slot numbers in column names.

    The quality columns are unpivoted back into per-series rows too (stored in the run folder).
    """
    d = MeetingData(spark, data_dir, "wide_to_long")
    wide = d.save(build_report_wide(d), "report_wide")
    scored, _ = _quality_keys(d)
    TB.write_table(W.unpivot_series(wide, "uuid", scored), d.path("series_from_wide"))
    attrs = ["id", "device", "version", "connection_failure", "is_host"]
    return W.wide_to_long(wide, "uuid", attrs, WIDE_SLOTS).select("uuid", "slot", *attrs)


def read_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table stored as CSV and read back by header names with its declared types."""
    d = MeetingData(spark, data_dir, "read_wide_csv")
    wide = d.save(build_report_wide(d), "report_wide")
    path = d.path("report_wide_csv")
    C.write_csv(wide, path)
    return C.read_wide_csv(spark, path, wide.schema)


def export_wide_slots(
    spark: SparkSession, data_dir: str, first: int = 0, last: int = 8, out_dir: str | None = None
) -> DataFrame:
    """Store the wide report table for the slots ``first`` to ``last``, and read its slots back.

    The table has a row per occurrence and the same columns whether a slot is in use or not; its features
    count all slots. It is kept as CSV below ``out_dir`` (the run folder by default). The result has a
    row per occurrence and slot in the range with a sign-in or a scored quality series.
    """
    d = MeetingData(spark, data_dir, "export_wide_slots")
    wide = build_report_wide(d, list(range(first, last + 1)))
    path = f"{out_dir or d.run_dir}/report_slots_{first}_to_{last}"
    C.write_csv(wide, path)
    stored = C.read_csv(spark, path, wide.schema)
    scored, _ = _quality_keys(d)
    attrs = ["id", "user_name", "join_time", "device", "version", "connection_failure", "is_host"]
    slots = []
    for slot in range(first, last + 1):
        has_readings = [F.col(f"{k}_min_{slot}").isNotNull().cast("long") for k in scored]
        poor = [F.coalesce(F.col(f"{k}_poor_meeting_{slot}"), F.lit(0)).cast("long") for k in scored]
        own = {a: F.col(f"id_{slot}_is_host" if a == "is_host" else f"{a}_{slot}") for a in attrs}
        own["is_host"] = F.coalesce(own["is_host"], F.lit("No"))
        signed_in = F.coalesce(*[F.col(c).cast("string") for c in _signin_columns(slot)]).isNotNull()
        slots.append(F.struct(
            F.lit(slot).alias("slot"), *[column.alias(a) for a, column in own.items()],
            sum(has_readings, F.lit(0).cast("long")).alias("series"), sum(poor, F.lit(0).cast("long")).alias("poor_series"),
            signed_in.alias("_signed_in"),
        ))
    return stored.select("uuid", F.inline(F.array(*slots))).filter("_signed_in OR series > 0").drop("_signed_in")


# -- stored-batch transform ----------------------------------------------------------------------


def _wide_signin_schema(columns: list[str], meetings: T.StructType, attendees: T.StructType) -> T.StructType:
    """Declared types of a stored wide sign-in table, by column name."""
    types = {f.name: f.dataType for f in attendees.fields}
    known = {f.name: f.dataType for f in meetings.fields} | {"first_slot": T.IntegerType()}
    fields = []
    for c in columns:
        parsed = None if c in known else W.slot_of_column(c)
        fields.append(T.StructField(c, types.get(parsed[0], T.StringType()) if parsed else known.get(c, T.StringType())))
    return T.StructType(fields)


def score_stored_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored-batch transform: from the stored archive and wide sign-in CSV to the final table.

    Builds the stored inputs (the JSON archive, and every listed occurrence with all its
    sign-ins as a wide CSV), reads both back, scores the archived series, derives
    disconnections, hosts and flags, and writes the final table as CSV.

    The wide table is split by ``first_slot`` into bands of slots, so that an occurrence may have any
    number of sign-ins.
    """
    d = MeetingData(spark, data_dir, "score_stored_batch")
    archive_path = build_archive(d)
    bands = W.spread_bands(d.signins.withColumnRenamed("meeting_uuid", "uuid"), "uuid", SIGNIN_ATTRS, BAND_SLOTS)
    wide = d.meetings.join(bands, "uuid", "left").withColumn("first_slot", F.coalesce("first_slot", F.lit(0)))
    wide_path = d.path("signins_wide_csv")
    C.write_csv(wide, wide_path, ["first_slot"])

    schema = _wide_signin_schema(wide.columns, d.meetings.schema, d.table(TB.ATTENDEES).schema)
    stored = C.read_wide_csv(spark, wide_path, schema)

    meetings = stored.filter("first_slot = 0").select(*REPORT_CONSTANTS)
    constants = ["uuid", "host_id", "first_slot"]
    signins = W.wide_to_long(stored, constants, ["id", "user_name", "join_time", "leave_reason"]).select(
        F.col("uuid").alias("meeting_uuid"),
        (F.col("first_slot") + F.col("slot")).alias("slot"),
        connection_failure(F.col("leave_reason")).alias("connection_failure"),
        flag_text(F.col("id") == F.col("host_id")).alias("is_host"),
    )
    stats = _archived_stats(spark, archive_path)
    disc = S.disconnections_per_occurrence(signins)
    report = FT.build_report(meetings, disc, FT.side_flags(stats, signins))
    out = d.path("final_table_csv")
    C.write_csv(report, out)
    return C.read_csv(spark, out, report.schema)
