"""Shared intermediate tables of one job run.

A :class:`MeetingData` reads the landed tables of one data folder and builds, on demand, the
intermediate tables that several results share: the latest listing per occurrence, numbered
sign-ins, the per-series quality summary, the quarantine list and the series statistics.
Each (but for statistics that only feed another result) is written once as Parquet into the run's folder below the shared checkpoint folder and
read back, so downstream queries start from a short lineage and no intermediate is computed
twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.context import new_run_dir
from callscope.functions import readings as R
from callscope.operators import features as FT
from callscope.operators import meetings as M
from callscope.operators import quality as Q
from callscope.operators import signins as S
from callscope.operators.positions import number_by_position
from callscope.sources import tables as T

#: Columns of a reading beside its slot, key and text.
SAMPLE_KEYS = ["meeting_uuid", "meeting_id", "minute_no", "date_time"]


class MeetingData:
    """Lazily built, materialized intermediates for one data folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job: str = "run",
        run_dir: str | None = None,
        restrict: Callable[[str, DataFrame], DataFrame] | None = None,
        reader: Callable[[str], DataFrame] | None = None,
        admit_all: bool = False,
        lenient: bool = False,
        rule_sets: dict[str, tuple] = R.RULE_SETS,
    ):
        """``restrict(name, df)`` narrows each landed table (for example to a landing window);
        ``reader(name)`` replaces the Parquet reader (for example to read a landed store).
        ``admit_all`` scores metric keys first seen after a series' first minute too;
        ``lenient`` accepts decimal unit readings and drops unparseable readings instead of
        quarantining their occurrence. ``rule_sets`` are the rules whose bad readings are counted."""
        self.spark = spark
        self.data_dir = data_dir
        self.run_dir = run_dir or new_run_dir(spark, job)
        self.restrict = restrict
        self.reader = reader
        self.admit_all = admit_all
        self.lenient = lenient
        self.rule_sets = rule_sets

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        T.write_table(df, self.path(name), partition_by)
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        df = self.reader(name) if self.reader else T.read_table(self.spark, self.data_dir, name)
        return self.restrict(name, df) if self.restrict else df

    # -- meetings ---------------------------------------------------------------------------

    @cached_property
    def listings(self) -> DataFrame:
        """Latest listing per occurrence (all columns of past_meetings)."""
        return self.save(M.latest_listing(self.table(T.PAST_MEETINGS)), "meetings_latest_run")

    @cached_property
    def meetings(self) -> DataFrame:
        """Cleaned occurrences in report shape."""
        return M.clean_meetings(self.listings)

    # -- sign-ins ---------------------------------------------------------------------------

    @cached_property
    def signins(self) -> DataFrame:
        """Sign-ins, exact repeats once, with ``slot``, ``connection_failure`` and ``is_host``."""
        numbered = S.with_connection_failure(S.number_signins(self.table(T.ATTENDEES)))
        return self.save(S.with_host_flag(numbered, self.listings), "signins")

    # -- quality ----------------------------------------------------------------------------

    @cached_property
    def series_summary(self) -> DataFrame:
        """Per (series, metric key) summary with ``slot``; resolutions have a row per distinct reading."""
        minutes = self.table(T.QOS_MINUTES)
        summary = Q.summarize_series(minutes, self.admit_all, self.lenient, self.rule_sets, self.series_slots)
        return self.save(summary, "series_summary")

    @cached_property
    def series_slots(self) -> DataFrame:
        """(meeting_uuid, page_no, page_pos) of every quality series with its ``slot``.

        Built from a scan of the three key columns only, one row per series.
        """
        keys = self.table(T.QOS_MINUTES).select(*Q.SERIES).distinct()
        numbered = number_by_position(keys, "meeting_uuid", "page_no", "page_pos")
        return self.save(numbered, "series_slots")

    @cached_property
    def reporting_slots(self) -> DataFrame:
        """(meeting_uuid, slot) of the series that report anything at all, blank readings included."""
        minutes = self.table(T.QOS_MINUTES)
        groups = [f for f in minutes.schema.fields if f.dataType.typeName() == "struct"]
        fields = [F.col(f"{g.name}.{x}") for g in groups for x in g.dataType.names]
        series = minutes.filter(F.coalesce(*fields).isNotNull()).select(*Q.SERIES).distinct()
        return series.join(self.series_slots, Q.SERIES).select("meeting_uuid", "slot")

    def samples(self) -> DataFrame:
        """Readings (blank ones included) with ``slot``; exact repeats once."""
        return Q.take_readings(self.table(T.QOS_MINUTES), self.series_slots, SAMPLE_KEYS)

    def valid_samples(self, keys: Callable[[str], bool] | None = None) -> DataFrame:
        """Non-blank readings of admitted keys; of those that ``keys`` accepts, if given."""
        return Q.take_readings(self.table(T.QOS_MINUTES), self.series_slots, SAMPLE_KEYS, keys, usable=True)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Rejects: occurrences with unparseable readings (``meeting_uuid``, ``bad_readings``)."""
        return self.save(Q.quarantined(self.series_summary, self.lenient), "qos_rejects")

    @property
    def scores(self) -> DataFrame:
        """Series statistics under the default rules, taken from the stored summary with only the columns in use."""
        return Q.series_stats(self.series_summary, self.quarantine)

    @cached_property
    def stats(self) -> DataFrame:
        """Series statistics under the default rules, stored as a table."""
        return self.save(self.scores, "qos_stats")

    @cached_property
    def resolutions(self) -> DataFrame:
        """First usable resolution per slot and key, without quarantined occurrences."""
        found = Q.first_resolutions(self.series_summary)
        return found.join(self.quarantine.select("meeting_uuid"), "meeting_uuid", "left_anti")

    # -- report -----------------------------------------------------------------------------

    @cached_property
    def report(self) -> DataFrame:
        """The meeting report, one row per listed occurrence."""
        disc = S.disconnections_per_occurrence(self.signins)
        flags = FT.side_flags(self.scores, self.signins)
        return self.save(FT.build_report(self.meetings, disc, flags), "meeting_report")
