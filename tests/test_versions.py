"""Versioned tables, daily runs and streams that touch only what changed. All records are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql.types import StructType

from callscope.plans import daily, report, stored
from callscope.sources import versions
from callscope.streaming import jobs
from helpers import rows_of_spark
from tables import DAY, meeting, series, signin, write_tables

NEXT = DAY + dt.timedelta(days=1)
LATER = DAY + dt.timedelta(days=9)


@pytest.fixture()
def table(spark, scratch):
    return versions.VersionedTable(spark, f"{scratch}/t", StructType.fromDDL("k string, x int, day int"), ["k"], ["day"])


def rows(spark, *values):
    return spark.createDataFrame(values, "k string, x int, day int")


def keys(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "k string")


def content(table):
    return sorted((r.k, r.x, r.day) for r in table.read().collect())


def test_versions_replace_whole_keys_and_keep_other_files(spark, table):
    table.add(1, rows(spark, ("a", 1, 1), ("a", 2, 1), ("b", 3, 2)), keys(spark, "a", "b"))
    files = set(glob.glob(f"{table.path}/**/*.parquet", recursive=True))
    table.add(2, rows(spark, ("a", 9, 5)), keys(spark, "a", "c"))
    assert content(table) == [("a", 9, 5), ("b", 3, 2)]
    assert files < set(glob.glob(f"{table.path}/**/*.parquet", recursive=True))
    table.add(3, rows(spark), keys(spark, "b"))
    assert content(table) == [("a", 9, 5)]


def test_unfinished_versions_do_not_count(spark, table):
    table.add(1, rows(spark, ("a", 1, 1)), keys(spark, "a"))
    table.add(2, rows(spark, ("a", 2, 1)), keys(spark, "a"))
    os.remove(f"{table.path}/order=2/attempt=0/_SUCCESS")  # as if the writer had broken off
    assert content(table) == [("a", 1, 1)]
    table.add(2, rows(spark, ("a", 3, 1)), keys(spark, "a"))
    table.add(2, rows(spark, ("a", 4, 1)), keys(spark, "a"))
    assert content(table) == [("a", 4, 1)]


def test_compaction_changes_nothing_that_readers_see(spark, table, monkeypatch):
    monkeypatch.setattr(versions, "MOST_VERSIONS", 2)
    for n in range(6):
        table.add(n, rows(spark, ("a", n, n), (f"k{n}", n, 0)), keys(spark, "a", f"k{n}", f"k{n - 2}"))
    assert content(table) == [("a", 5, 5), ("k4", 4, 0), ("k5", 5, 0)]
    assert table.base()[0] == 2 and list(table.versions()) == [3, 4, 5]
    with pytest.raises(ValueError):
        table.add(1, rows(spark), keys(spark, "a"))


def test_published_copy_replaces_only_changed_partitions(spark, table, scratch):
    copy = f"{scratch}/copy"
    table.add(0, rows(spark, ("a", 1, 1), ("b", 2, 2), ("c", 3, 3)), keys(spark, "a", "b", "c"))
    table.publish(copy, "day")
    before = {day: os.listdir(f"{copy}/day={day}") for day in (1, 2, 3)}
    table.add(1, rows(spark, ("a", 1, 2)), keys(spark, "a"))
    table.publish(copy, "day")
    assert sorted(tuple(r) for r in spark.read.parquet(copy).collect()) == [("a", 1, 2), ("b", 2, 2), ("c", 3, 3)]
    after = {day: os.listdir(f"{copy}/day={day}") for day in (1, 2, 3)}
    assert [before[d] == after[d] for d in (1, 2, 3)] == [False, False, True]


def tables_of(spark, folder, uuids, day=DAY, **late):
    """Meetings with one poor sign-in each; ``late`` meetings land on other days."""
    days = dict.fromkeys(uuids, day) | late
    return write_tables(spark, folder, {
        "past_meetings": [meeting(u, run_date=d) for u, d in days.items()],
        "attendees": [signin(u, 0, "h1", run_date=d) for u, d in days.items()],
        "qos_minutes": [r | {"run_date": d} for u, d in days.items() for r in series(u, 0, "audio_input", "latency", ["900 ms"] * 2)],
    })


def test_daily_run_has_the_whole_report_and_empties_a_day_without_rows(spark, scratch):
    out = f"{scratch}/out"
    source = tables_of(spark, f"{scratch}/in", ["a", "b"], c=NEXT)
    found = daily.daily_report_run(spark, source, DAY, out)
    want = [r for r in rows_of_spark(report.meeting_report(spark, source)) if r[0] != "c"]
    assert found.columns == ["report_date", *report.meeting_report(spark, source).columns]
    assert rows_of_spark(found.drop("report_date")) == want
    assert daily.daily_report_run(spark, source, NEXT, out).count() == 1
    tables_of(spark, source, [], c=NEXT)  # the first day's rows are withdrawn
    assert daily.daily_report_run(spark, source, DAY, out).count() == 0
    assert spark.read.parquet(f"{out}/report").count() == 1
    assert {r.run_date for r in spark.read.json(f"{out}/qos_archive").select("run_date").distinct().collect()} == {NEXT}


@pytest.mark.parametrize("job", [
    daily.daily_report_run, daily.report_upsert, jobs.incremental_report, jobs.stream_ingest_pages, stored.score_stored_batch,
])
def test_jobs_that_keep_tables_start_from_empty_ones(spark, scratch, job):
    assert job(spark, write_tables(spark, scratch, {})).collect() == []


def test_upsert_leaves_untouched_files_and_catches_up(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    tables_of(spark, source, ["a", "b"], c=NEXT, d=LATER)
    assert {r.uuid for r in daily.report_upsert(spark, source, NEXT, out).collect()} == {"a", "b", "c"}
    files = set(glob.glob(f"{out}/report/**/*.parquet", recursive=True))
    last = daily.report_upsert(spark, source, LATER + dt.timedelta(days=3), out)
    assert rows_of_spark(last) == rows_of_spark(report.meeting_report(spark, source).select(*last.columns))
    assert files < set(glob.glob(f"{out}/report/**/*.parquet", recursive=True))


def test_stream_reads_only_the_days_of_changed_occurrences(spark, scratch):
    source, landing, out = f"{scratch}/in", f"{scratch}/landing", f"{scratch}/out"
    names = ("past_meetings", "attendees", "qos_minutes")
    tables_of(spark, source, ["a"], b=NEXT)
    land = lambda: [
        spark.read.parquet(f"{source}/{n}.parquet").coalesce(1).write.mode("append").parquet(f"{landing}/{n}") for n in names
    ]
    land()
    run = lambda: {r.uuid: r.report_date for r in jobs.incremental_report(spark, source, landing, out).collect()}
    assert run() == {"a": DAY, "b": NEXT}
    for name in names:  # whoever reads the first day again fails
        for path in glob.glob(f"{out}/landed/{name}/batch=*/run_date={DAY}/*.parquet"):
            open(path, "wb").write(b"damaged for the test")
            checksum = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
            if os.path.exists(checksum):
                os.remove(checksum)
    tables_of(spark, source, [], b=LATER)
    land()
    assert run() == {"a": DAY, "b": LATER}


def test_request_state_follows_late_and_ending_pages():
    """A page that ends the chain, or fills a gap, corrects the series of earlier batches."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()

    def land(number, is_last, *ids):
        series = jobs.json.dumps([{"id": i, "minutes": 2} for i in ids])
        batch = jobs.pd.DataFrame({"page_no": [number], "is_last": [is_last], "series": [series]})
        (found,) = jobs.request_series((DAY, "m"), iter([batch]), state)
        return [(r.slot, r.participant_id) for r in found.itertuples() if r.participant_id is not None]

    assert land(3, False, "z") == [(0, "z")]
    assert land(1, False, "a", "b") == [(0, "a"), (1, "b"), (2, "z")]
    assert land(1, False, "a", "b") == [(0, "a"), (1, "b"), (2, "z")]
    assert land(2, True, "c") == [(0, "a"), (1, "b"), (2, "c")]
