"""Streaming jobs: incremental meeting report, page decoding, and live quality alerts."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from callscope.context import new_run_dir
from callscope.plans.daily import REPORT_COLUMNS, REPORT_SCHEMA
from callscope.plans.workspace import MeetingData
from callscope.sources import pages as P
from callscope.sources import tables as T
from callscope.sources.versions import VersionedTable
from callscope.streaming import landing as L

_REPORT_KEYS = {T.PAST_MEETINGS: "uuid", T.ATTENDEES: "meeting_uuid", T.QOS_MINUTES: "meeting_uuid"}


def incremental_report(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream landed listings, sign-ins and samples into a report partitioned by report date.

    ``report_date`` is the occurrence's latest listing run date. Whenever any row of an
    occurrence lands, its report row is recomputed from everything landed for it so far, read from
    the days on which its rows landed. The new rows form a version of the report; at the end of the
    run the partitions of their old and new report dates are replaced. Reading resumes from the
    checkpoint, so a restart or a repeated run with the same ``out_dir`` leaves the stored report
    unchanged. Without ``out_dir`` the job starts afresh.
    """
    source = landing_dir or data_dir
    out = out_dir or new_run_dir(spark, "incremental_report")
    schemas = {n: L.landed_schema(spark, data_dir, n) for n in _REPORT_KEYS}
    store = L.LandedStore(spark, f"{out}/landed", _REPORT_KEYS, schemas)
    schema = StructType.fromDDL(f"report_date date, {REPORT_SCHEMA}")
    report = VersionedTable(spark, f"{out}/report_versions", schema, ["uuid"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = store.land(batch_id, {name: L.split_source(batch, name, schemas[name]) for name in _REPORT_KEYS})
        d = MeetingData(spark, data_dir, "incremental_report_batch", reader=store.reader(changed))
        dates = d.listings.select("uuid", F.col("run_date").alias("report_date"))
        report.add(batch_id, d.report.join(dates, "uuid"), changed.select(F.col("key").alias("uuid")))

    streams = {name: L.file_stream(spark, source, name, schemas[name], files_per_batch) for name in _REPORT_KEYS}
    L.run_available(L.union_sources(streams), on_batch, f"{out}/checkpoint")
    report.publish(f"{out}/report", "report_date")
    if not T.is_folder(spark, f"{out}/report"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/report").select("report_date", *REPORT_COLUMNS)


SERIES_ROWS = "run_date date, meeting_uuid string, slot int, participant_id string, minutes int"


def request_series(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """All quality series of a request whenever one of its pages lands.

    The state holds what the rows need of each page landed so far: whether it ends the chain, and its
    series' participants and minutes. A request without series gives one row with no slot.
    """
    pages = json.loads(state.get[0]) if state.exists else {}
    for batch in batches:
        for number, is_last, series in zip(batch["page_no"], batch["is_last"], batch["series"]):
            pages.setdefault(str(number), [bool(is_last), json.loads(series)])
    state.update((json.dumps(pages),))
    end = min((int(n) for n, (is_last, _) in pages.items() if is_last), default=None)
    kept = sorted(int(n) for n in pages if end is None or int(n) <= end)
    series = (one for n in kept for one in pages[str(n)][1])
    found = [(slot, one.get("id"), max(one["minutes"], 0)) for slot, one in enumerate(series)]
    rows = pd.DataFrame(found or [(None, None, None)], columns=["slot", "participant_id", "minutes"])
    yield rows.astype({"slot": "Int32", "minutes": "Int32"}).assign(run_date=key[0], meeting_uuid=key[1])[
        ["run_date", "meeting_uuid", "slot", "participant_id", "minutes"]
    ]


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Decode quality pages as they land into per-series rows, partitioned by run date.

    Every page is decoded once. What chains need to know of earlier pages is kept as state per request,
    so a page that ends a chain, fills a gap or comes again corrects the rows of its request alone.
    """
    source = landing_dir or data_dir
    out = out_dir or new_run_dir(spark, "stream_ingest_pages")
    schema = L.landed_schema(spark, data_dir, T.RESPONSE_PAGES)
    table = VersionedTable(
        spark, f"{out}/qos_series", StructType.fromDDL(SERIES_ROWS), ["run_date", "meeting_uuid"], ["run_date"]
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{new_run_dir(spark, 'stream_ingest_pages_batch')}/rows"
        T.write_table(batch, path)
        rows = spark.read.schema(table.schema).parquet(path)
        table.add(batch_id, rows.filter("slot IS NOT NULL"), rows.select(*table.key).distinct())

    pages = L.file_stream(spark, source, T.RESPONSE_PAGES, schema, files_per_batch)
    requests = P.series_of_pages(pages).groupBy("run_date", "request_key").applyInPandasWithState(
        request_series, SERIES_ROWS, "pages string", "update", GroupStateTimeout.NoTimeout
    )
    L.run_available(requests, on_batch, f"{out}/checkpoint", "update")
    return table.read()


ALERT_SCHEMA = "meeting_uuid string, slot int, metric_key string, n bigint, bad_mins bigint, bad_ratio double"


def stream_qos_flags(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the current set of poor-series alerts while quality samples stream in.

    Each batch recomputes the series statistics of the occurrences it touches from all their landed
    samples, and their alerts replace earlier ones. So late or repeated samples, alerts that stop
    being poor, and occurrences that become quarantined all end up right.
    """
    source = landing_dir or data_dir
    out = out_dir or new_run_dir(spark, "stream_qos_flags")
    schemas = {T.QOS_MINUTES: L.landed_schema(spark, data_dir, T.QOS_MINUTES)}
    store = L.LandedStore(spark, f"{out}/landed", {T.QOS_MINUTES: "meeting_uuid"}, schemas)
    alerts = VersionedTable(spark, f"{out}/alerts", StructType.fromDDL(ALERT_SCHEMA), ["meeting_uuid"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = store.land(batch_id, {T.QOS_MINUTES: batch})
        d = MeetingData(spark, data_dir, "stream_qos_flags_batch", reader=store.reader(changed))
        poor = d.stats.filter(F.col("poor_meeting") == 1).select(*alerts.schema.fieldNames())
        alerts.add(batch_id, poor, changed.select(F.col("key").alias("meeting_uuid")))

    stream = L.file_stream(spark, source, T.QOS_MINUTES, schemas[T.QOS_MINUTES], files_per_batch)
    L.run_available(stream, on_batch, f"{out}/checkpoint")
    return alerts.read()
