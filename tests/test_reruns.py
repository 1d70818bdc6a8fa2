"""Jobs that keep state: late files, changed inputs, broken-off runs and second runs lose nothing.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

from callscope.plans import analytics, quality, stored
from callscope.streaming import jobs
from tables import DAY, meeting, minute, series, signin, write_tables

PAGES = "run_date date, endpoint string, request_key string, page_no int, body string"


def page(key, number, day=DAY, last=True, endpoint="meetings", **body):
    if not body:
        body = {endpoint: [{"uuid": f"{key}{number}"}], "next_page_token": "" if last else "more"}
    return (day, endpoint, key, number, json.dumps(body))


def pages(spark, folder, rows, name="response_pages", mode="overwrite"):
    spark.createDataFrame(rows, PAGES).coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_stream_reads_a_file_with_an_old_timestamp(spark, scratch):
    source = write_tables(spark, f"{scratch}/in", {"qos_minutes": series("a", 0, "audio_input", "latency", ["900 ms"] * 3)})
    land = lambda uuid: spark.createDataFrame(
        write_and_read(spark, scratch, uuid).collect(), spark.read.parquet(f"{source}/qos_minutes.parquet").schema
    ).coalesce(1).write.mode("append").parquet(f"{scratch}/landing/qos_minutes")
    run = lambda: {r.meeting_uuid for r in jobs.stream_qos_flags(spark, source, f"{scratch}/landing", f"{scratch}/out").collect()}
    land("a")
    assert run() == {"a"}
    before = set(glob.glob(f"{scratch}/landing/qos_minutes/*.parquet"))
    land("late")
    (late,) = set(glob.glob(f"{scratch}/landing/qos_minutes/*.parquet")) - before
    os.utime(late, (time.time() - 10 * 86400,) * 2)
    assert run() == {"a", "late"}


def write_and_read(spark, scratch, uuid):
    rows = series(uuid, 0, "audio_input", "latency", ["900 ms"] * 3)
    return spark.read.parquet(write_tables(spark, f"{scratch}/{uuid}", {"qos_minutes": rows}) + "/qos_minutes.parquet")


def test_default_stream_runs_start_afresh_and_empty_tables_work(spark, scratch):
    source = write_tables(spark, f"{scratch}/in", {})
    assert jobs.stream_qos_flags(spark, source).collect() == []
    for uuid in ("a", "b"):
        write_tables(spark, source, {"qos_minutes": series(uuid, 0, "audio_input", "latency", ["900 ms"] * 3)})
        assert [r.meeting_uuid for r in jobs.stream_qos_flags(spark, source).collect()] == [uuid]


def test_csv_rerun_replaces_the_day_and_files_hold_all_columns(spark, scratch):
    for name in ("x1", "x2"):
        source = write_tables(spark, f"{scratch}/in", {"attendees": [signin("m", 0, name)]})
        found = stored.write_report_csv(spark, source, f"{scratch}/out").collect()
        assert [(r.id, r.run_date) for r in found] == [(name, DAY)]
    files = glob.glob(f"{scratch}/out/signins_csv/*/*.csv")
    assert len(files) == 1 and "run_date" in open(files[0], encoding="utf-8").readline()


def test_occurrence_reports(spark, scratch):
    slow = ["900 ms"] * 2
    share = lambda slot, group, field: series("m", slot, group, field, slow if field == "latency" else ["90 ms"] * 2)
    host, guest = signin("m", 0, "h1", device="Mac", version="5.1.2"), signin("m", 1, None)
    guest["join_time"] -= dt.timedelta(seconds=90)
    merged = [a | b for a, b in zip(share(0, "as_input", "latency"), share(0, "as_output", "latency"))]
    merged[0]["as_input"] = merged[1]["as_input"] = {"latency": "900 ms"}
    folder = write_tables(spark, f"{scratch}/in", {
        "past_meetings": [meeting("m"), meeting("quiet")], "attendees": [host, guest],
        "qos_minutes": merged + [minute("m", 5, 0)],
    })
    flags = {r.uuid: tuple(r)[1:] for r in quality.screen_share_flags(spark, folder).collect()}
    assert flags == {"m": (2, "Yes", "No", "Yes", "No"), "quiet": (0, "No", "No", "No", "No")}
    nulls = {r.metric_key: (r.series, r.filled, r.nulls, r.null_share) for r in quality.qos_null_profile(spark, folder).collect()}
    assert len(nulls) == 42 and nulls["as_input_latency"] == (2, 1, 1, 0.5) and nulls["audio_input_jitter"] == (2, 0, 2, 1.0)
    pairs = {(r.slot, r.has_signin, r.has_series) for r in quality.participants_with_qos(spark, folder).collect()}
    assert pairs == {(0, True, True), (1, True, False)}
    assert [(r.signins, r.series) for r in quality.slot_match_audit(spark, folder).collect()] == [(2, 1)]
    assert [(r.uuid, r.wait_seconds) for r in analytics.attendee_waits(spark, folder).collect()] == [("m", 90)]
    missing = {(r.uuid, r.endpoint, r.last_date) for r in analytics.refetch_worklist(spark, folder).collect()}
    assert missing == {("quiet", e, dt.date(2024, 9, 1)) for e in ("participants", "qos")}
    shares = {(r.attribute, r.slot, r.value): r.share for r in analytics.slot_value_shares(spark, folder).collect()}
    assert shares[("device", 0, "Mac")] == shares[("device", 0, None)] == 0.5 and shares[("version", 2, None)] == 1.0
