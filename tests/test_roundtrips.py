"""Round trips through stored formats, and streaming jobs across batches, restarts and re-landing."""

from __future__ import annotations

import datetime as dt
import json
import os

from callscope.plans import ingest_sql, stored_sql
from callscope.streaming import jobs
from helpers import assert_same, data_dir, duck, rows_of_spark


def _land_in_pieces(spark, source: str, landing: str, names, pieces: int = 4) -> None:
    for name in names:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        df.repartition(pieces, "run_date").write.mode("overwrite").parquet(os.path.join(landing, name))


def _reland_copy(spark, landing: str, name: str) -> None:
    """Land some already-landed rows again as a new file (exact repeats)."""
    df = spark.read.parquet(os.path.join(landing, name))
    df.sample(fraction=0.3, seed=7).coalesce(1).write.mode("append").parquet(os.path.join(landing, name))


def test_incremental_report_survives_restart_and_relanding(spark, scratch):
    source = data_dir("sf0.001")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land_in_pieces(spark, source, landing, ["past_meetings", "attendees", "qos_minutes"])
    con = duck(source)
    first = jobs.incremental_report(spark, source, landing_dir=landing, out_dir=out, files_per_batch=1)
    assert_same(first, con, stored_sql.INCREMENTAL_REPORT)
    again = jobs.incremental_report(spark, source, landing_dir=landing, out_dir=out, files_per_batch=1)
    assert_same(again, con, stored_sql.INCREMENTAL_REPORT)
    _reland_copy(spark, landing, "qos_minutes")
    _reland_copy(spark, landing, "attendees")
    relanded = jobs.incremental_report(spark, source, landing_dir=landing, out_dir=out, files_per_batch=1)
    assert_same(relanded, con, stored_sql.INCREMENTAL_REPORT)


def test_stream_ingest_pages_across_batches(spark, scratch):
    source = data_dir("odd")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land_in_pieces(spark, source, landing, ["response_pages"], pieces=5)
    con = duck(source)
    assert_same(jobs.stream_ingest_pages(spark, source, landing_dir=landing, out_dir=out, files_per_batch=1), con, ingest_sql.SCAN_QOS)
    _reland_copy(spark, landing, "response_pages")
    assert_same(jobs.stream_ingest_pages(spark, source, landing_dir=landing, out_dir=out, files_per_batch=1), con, ingest_sql.SCAN_QOS)


def test_stream_qos_flags_across_batches(spark, scratch):
    source = data_dir("odd")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land_in_pieces(spark, source, landing, ["qos_minutes"], pieces=4)
    con = duck(source)
    assert_same(jobs.stream_qos_flags(spark, source, landing_dir=landing, out_dir=out, files_per_batch=1), con, stored_sql.STREAM_QOS_FLAGS)
    _reland_copy(spark, landing, "qos_minutes")
    assert_same(jobs.stream_qos_flags(spark, source, landing_dir=landing, out_dir=out, files_per_batch=1), con, stored_sql.STREAM_QOS_FLAGS)


def test_archive_forms_and_replay_agree(spark):
    from callscope.plans import stored

    folder = data_dir("odd")
    lines = stored.read_qos_archive(spark, folder)
    legacy = stored.read_qos_archive(spark, folder, legacy=True)
    assert rows_of_spark(lines) == rows_of_spark(legacy)
    assert_same(lines, duck(folder), stored_sql.READ_QOS_ARCHIVE)
    assert_same(stored.replay_qos_archive(spark, folder), duck(folder), stored_sql.REPLAY_QOS_ARCHIVE)


def test_file_manifest_covers_every_landing_day(spark):
    from callscope.plans import stored

    folder = data_dir("sf0.001")
    got = stored.file_manifest(spark, folder).collect()
    want = {r[0] for r in duck(folder).execute("SELECT DISTINCT run_date FROM qos_minutes").fetchall()}
    assert {r.run_date for r in got} == want
    assert all(r.files >= 1 and r.bytes > 0 for r in got)


def test_wide_round_trip_recovers_signins(spark):
    from callscope.plans import stored

    folder = data_dir("odd")
    wide = stored.report_wide(spark, folder)
    assert wide.columns[:20][-1] == "attendee_video_issues"
    assert "id_0_is_host" in wide.columns and "video_input_resolution_2" in wide.columns
    assert_same(stored.wide_to_long(spark, folder), duck(folder), stored_sql.WIDE_TO_LONG)
    first = stored.report_versions_first(spark, folder).columns
    assert first[16:19] == ["version_0", "version_1", "version_2"]
