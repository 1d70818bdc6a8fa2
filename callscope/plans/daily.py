"""Scheduled daily processing: one landing day's report partition, and a keyed upsert.

A day's run only touches the occurrences whose rows landed that day: every landed table is
narrowed to those occurrences (a semi-join on the occurrence key) before any heavy work, and
optionally to a look-back window of landing dates sized with the landing-lag profile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscope.context import new_run_dir
from callscope.operators import meetings as M
from callscope.operators.features import FEATURES
from callscope.plans.stored import archive_series
from callscope.plans.workspace import MeetingData
from callscope.sources import archive as A
from callscope.sources import tables as T
from callscope.sources.versions import VersionedTable

#: Columns of the meeting report, and those that the keyed table of `report_upsert` shows.
REPORT_COLUMNS = [*M.REPORT_CONSTANTS, *FEATURES]
REPORT_SCHEMA = (
    "uuid string, meeting_id bigint, host_id string, user_name string, user_email string, start_time timestamp_ntz, "
    "end_time timestamp_ntz, duration int, total_minutes int, participants_count int, visit_id bigint, "
    "disconnections bigint, " + ", ".join(f"{name} string" for name in FEATURES[1:])
)
MERGED_COLUMNS = ["uuid", "meeting_id", "host_id", "start_time", "visit_id", *FEATURES]

EPOCH = dt.date(1970, 1, 1)
_OCCURRENCE_KEY = {T.PAST_MEETINGS: "uuid", T.ATTENDEES: "meeting_uuid", T.QOS_MINUTES: "meeting_uuid"}


def median_run_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The median (lower median for an even count) of the distinct listing run dates; None without any."""
    days = T.past_meetings(spark, data_dir).select(F.unix_date("run_date").alias("d")).distinct()
    row = days.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").alias("m")).first()
    return None if row["m"] is None else EPOCH + dt.timedelta(days=int(row["m"]))


def narrowed(occurrences: DataFrame, upto: dt.date):
    """A table filter: landing dates up to ``upto`` and only the given occurrences."""

    def restrict(name: str, df: DataFrame) -> DataFrame:
        cond = F.col("run_date") <= F.lit(upto)
        df = df.filter(cond)
        key = _OCCURRENCE_KEY.get(name)
        if key is None:
            return df
        return df.join(occurrences.select(F.col("uuid").alias(key)), key, "left_semi")

    return restrict


def report_for(
    spark: SparkSession,
    data_dir: str,
    occurrences: DataFrame,
    upto: dt.date,
    run_dir: str,
) -> DataFrame:
    """The meeting report of ``occurrences`` over rows landed up to ``upto``."""
    d = MeetingData(spark, data_dir, run_dir=run_dir, restrict=narrowed(occurrences, upto))
    return d.report


def daily_report_run(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report partition for landing day D (default: the median listing run date).

    Uses rows landed up to D only, for the occurrences whose latest listing up to D is D.
    Writes the day's raw quality records as an archive partition and replaces only the
    report partition ``report_date = D``, below ``out_dir`` (a fresh run folder by default). A rerun
    of D leaves the same partition, or an empty one if the day has lost its rows. Without any
    listings the result is empty.
    """
    day = run_date or median_run_date(spark, data_dir) or EPOCH
    run_dir = new_run_dir(spark, "daily_report_run")
    out = out_dir or run_dir
    listings = T.past_meetings(spark, data_dir).filter(F.col("run_date") <= F.lit(day))
    todays = M.latest_listing(listings.select("uuid", "run_date")).filter(F.col("run_date") == F.lit(day))
    todays = T.materialize(spark, todays.select("uuid"), f"{run_dir}/occurrences")

    day_only = MeetingData(
        spark, data_dir, run_dir=f"{run_dir}/archive_day",
        restrict=lambda name, df: df.filter(F.col("run_date") == F.lit(day)),
    )
    # Slots count all series landed so far, so one that lands late keeps its place.
    day_only.series_slots = MeetingData(
        spark, data_dir, run_dir=f"{run_dir}/archive_slots",
        restrict=lambda name, df: df.filter(F.col("run_date") <= F.lit(day)),
    ).series_slots
    A.write_archive(A.archive_records(archive_series(day_only)), f"{out}/qos_archive", [day])

    report = report_for(spark, data_dir, todays, day, f"{run_dir}/work")
    rows = report.select(F.lit(day).alias("report_date"), *REPORT_COLUMNS)
    T.overwrite_partitions(rows, f"{out}/report", "report_date", [day])
    stored = spark.read.schema(rows.schema).parquet(f"{out}/report")
    return stored.filter(F.col("report_date") == F.lit(day)).select("report_date", *REPORT_COLUMNS)


def report_upsert(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge what landed up to day D into a report table keyed by occurrence; returns the merged table.

    The table is kept as versions (see :mod:`callscope.sources.versions`) in ``out_dir``, one per
    merged day. A new table starts with the report over the rows landed before D. Then the occurrences
    with any row landed since the last merged day are recomputed from all their rows up to D and form
    the version of D. Files of other occurrences stay as they are, and a run that breaks off changes
    nothing. A rerun of D replaces its version.
    """
    day = run_date or median_run_date(spark, data_dir) or EPOCH
    order = (day - EPOCH).days + 1
    work = new_run_dir(spark, "report_upsert")
    table = VersionedTable(spark, f"{out_dir or work}/report", StructType.fromDDL(REPORT_SCHEMA), ["uuid"])
    merged = [n for n in (table.base() or ())[:1] + tuple(table.versions()) if n < order]
    if not merged:
        before = MeetingData(
            spark, data_dir, run_dir=f"{work}/before", restrict=lambda name, df: df.filter(F.col("run_date") < F.lit(day))
        ).report
        table.add(order - 1, before, before.select("uuid"))
        merged = [order - 1]
    since = EPOCH + dt.timedelta(days=max(merged) - 1)
    landed = [
        T.read_table(spark, data_dir, name).filter(F.col("run_date").between(F.date_add(F.lit(since), 1), F.lit(day)))
        .select(F.col(key).alias("uuid"))
        for name, key in _OCCURRENCE_KEY.items()
    ]
    changed = T.materialize(spark, landed[0].unionByName(landed[1]).unionByName(landed[2]).distinct(), f"{work}/changed")
    table.add(order, report_for(spark, data_dir, changed, day, f"{work}/after"), changed)
    return table.read().select(*MERGED_COLUMNS)
