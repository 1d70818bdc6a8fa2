"""Hand-computed cases for parsing, thresholds, rounding and meeting-level flags.

All meetings, accounts and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.functions import readings as R
from callscope.functions import text as X
from callscope.operators.profiles import weekly_host_quality
from callscope.plans import analytics, quality, report, listings
from tables import DAY, meeting, minute, series, signin, write_tables


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, value, unit, valid",
    [
        ("48 ms", 48.0, "ms", True),
        ("0.3%", 0.3, "%", True),
        ("41%", 41.0, "%", True),
        (" 62  kbps ", 62.0, "kbps", True),
        ("27.5 kbps", None, None, False),
        ("abc", None, None, False),
        ("5.2.1%", None, None, False),
        ("7", 7.0, None, True),
    ],
)
def test_reading_parts(spark, raw, value, unit, valid):
    parts = R.reading_parts(F.col("v"))
    row = spark.createDataFrame([(raw,)], "v string").select(
        F.when(parts["valid"], R.reading_value(parts["number"])).alias("value"),
        F.when(parts["valid"], parts["unit"]).alias("unit"),
        parts["valid"].alias("valid"),
    ).first()
    assert (row["value"], row["unit"], row["valid"]) == (value, unit, valid)


@pytest.mark.parametrize(
    "bad, n, ratio", [(1, 8, 0.12), (23, 40, 0.57), (17, 42, 0.4), (17, 43, 0.4), (81, 200, 0.4), (1, 3, 0.33)]
)
def test_round_2_matches_numpy_rounding(spark, bad, n, ratio):
    got = spark.createDataFrame([(bad, n)], "b long, n long").select(R.round_2(F.col("b") / F.col("n"))).first()[0]
    assert got == ratio


def test_text_rules(spark):
    reasons = ["User got disconnected", "Disconnected", "left", None]
    got = [_one(spark, X.connection_failure, r) for r in reasons]
    assert got == [1, 0, 0, None]
    versions = ["5.7.7.1105", "5.10.1", "5", None]
    assert [_one(spark, X.version_major_minor, v) for v in versions] == ["5.7", "5.10", "5", None]
    keys = [None, [], [("visit_id", "7"), ("other", "8")], [("visit_id", " 12 ")], [("visit_id", "x")], [("k", "99999999999999999999")]]
    df = spark.createDataFrame([(k,) for k in keys], "v array<struct<key:string,value:string>>")
    assert [r[0] for r in df.select(X.visit_id(F.col("v"))).collect()] == [None, None, 7, 12, None, None]


def _stats(spark, folder):
    rows = quality.qos_stats(spark, folder).collect()
    return {(r.slot, r.metric_key): r for r in rows}


def test_series_statistics_by_hand(spark, scratch):
    uid = "m1"
    qos = []
    qos += series(uid, 0, "audio_input", "bitrate", ["39 kbps", "40 kbps", "", "80 kbps"])
    qos += series(uid, 1, "video_input", "bitrate", ["399 kbps", "400 kbps"])
    qos += series(uid, 2, "audio_input", "latency", ["101 ms", "101 ms", "100 ms", "50 ms", "48 ms"])
    qos += series(uid, 3, "audio_input", "jitter", ["61 ms", "61 ms", "60 ms", "10 ms", "8 ms"])
    qos += series(uid, 4, "audio_output", "avg_loss", ["4.0%", "4.5%", "0.5%"])
    qos += series(uid, 5, "audio_input", "bitrate", ["", ""])
    qos += series(uid, 6, "video_input", "frame_rate", ["17 fps", "18 fps"])
    folder = write_tables(spark, scratch, {"past_meetings": [meeting(uid)], "qos_minutes": qos})
    s = _stats(spark, folder)
    a = s[(0, "audio_input_bitrate")]
    assert (a.n, a.min, a.avg_performance, a.max, a.bad_mins, a.bad_ratio, a.poor_meeting) == (3, 39, 53.0, 80, 1, 0.33, 0)
    v = s[(1, "video_input_bitrate")]
    assert (v.bad_mins, v.bad_ratio, v.poor_meeting, v.avg_performance) == (1, 0.5, 1, 399.5)
    lat = s[(2, "audio_input_latency")]
    assert (lat.bad_mins, lat.bad_ratio, lat.poor_meeting, lat.avg_performance) == (2, 0.4, 0, 80.0)
    jit = s[(3, "audio_input_jitter")]
    assert (jit.bad_mins, jit.bad_ratio, jit.poor_meeting) == (2, 0.4, 1)
    loss = s[(4, "audio_output_avg_loss")]
    assert (loss.min, loss.avg_performance, loss.max, loss.bad_mins, loss.bad_ratio, loss.poor_meeting) == (0.5, 3.0, 4.5, 1, 0.33, 0)
    blank = s[(5, "audio_input_bitrate")]
    assert (blank.n, blank.min, blank.bad_mins, blank.bad_ratio, blank.poor_meeting) == (0, None, None, None, None)
    assert (6, "video_input_frame_rate") not in s
    fr = {(r.slot, r.metric_key): r for r in quality.framerate_scores(spark, folder).collect()}
    assert (fr[(6, "video_input_frame_rate")].bad_ratio, fr[(6, "video_input_frame_rate")].poor_meeting) == (0.5, 1)
    assert (a.media, a.direction) == ("audio", "input")


def test_cut_off_ratios_after_rounding(spark, scratch):
    uid = "m2"
    qos = []
    qos += series(uid, 0, "audio_input", "latency", ["101 ms"] * 17 + ["10 ms"] * 25)
    qos += series(uid, 1, "audio_input", "jitter", ["61 ms"] * 17 + ["10 ms"] * 26)
    qos += series(uid, 2, "audio_input", "latency", ["101 ms"] * 81 + ["10 ms"] * 119)
    qos += series(uid, 3, "audio_input", "latency", ["101 ms"] * 23 + ["10 ms"] * 17)
    folder = write_tables(spark, scratch, {"qos_minutes": qos})
    s = _stats(spark, folder)
    assert (s[(0, "audio_input_latency")].bad_ratio, s[(0, "audio_input_latency")].poor_meeting) == (0.4, 0)
    assert (s[(1, "audio_input_jitter")].bad_ratio, s[(1, "audio_input_jitter")].poor_meeting) == (0.4, 1)
    assert (s[(2, "audio_input_latency")].bad_ratio, s[(2, "audio_input_latency")].poor_meeting) == (0.4, 0)
    assert s[(3, "audio_input_latency")].bad_ratio == 0.57


def test_admission_resolution_and_quarantine(spark, scratch):
    late = [
        minute("m3", 0, 0, audio_input={"bitrate": "50 kbps"}),
        minute("m3", 0, 1, audio_input={"bitrate": "50 kbps", "latency": "500 ms"}),
    ]
    res = series("m4", 0, "video_input", "resolution", ["", "640*360", "1280*720"])
    bad = series("m5", 0, "audio_input", "bitrate", ["50 kbps", "27.5 kbps"])
    folder = write_tables(spark, scratch, {"qos_minutes": late + res + bad})
    keys = {(r.meeting_uuid, r.metric_key) for r in quality.qos_valid_samples(spark, folder).collect()}
    assert ("m3", "audio_input_bitrate") in keys and ("m3", "audio_input_latency") not in keys
    got = {r.meeting_uuid: r.resolution for r in quality.qos_resolution(spark, folder).collect()}
    assert got["m4"] == "640*360"
    q = {r.meeting_uuid: (r.bad_readings, r.example) for r in quality.qos_quarantine(spark, folder).collect()}
    assert q == {"m5": (1, "27.5 kbps")}
    assert "m5" not in {r.meeting_uuid for r in quality.qos_stats(spark, folder).collect()}


def _flags(spark, folder):
    return {r.uuid: r for r in report.meeting_report(spark, folder).collect()}


def test_meeting_flags_by_hand(spark, scratch):
    poor_in = ["10 kbps"] * 3
    ok = ["900 kbps"] * 3
    meetings = [meeting(u, host="h1") for u in ("a", "b", "c", "d", "e", "f", "g")]
    meetings.append(meeting("g2", host="h1", meeting_id=1))
    signins = [
        signin("a", 0, "h1"),
        signin("b", 0, "h1"), signin("b", 1, "x"),
        signin("d", 0, "h1"), signin("d", 1, "x"), signin("d", 2, "h1"),
        signin("e", 0, "h1"), signin("e", 1, None),
        signin("g", 0, "h1", "got disconnected"), signin("g", 1, "x", "Disconnected"),
        signin("g", 2, "y", "left"), signin("g", 3, "z", None),
        signin("g2", 0, "h1", "got disconnected"),
    ]
    qos = []
    qos += series("a", 0, "audio_input", "bitrate", poor_in)
    qos += series("b", 0, "audio_output", "bitrate", poor_in) + series("b", 1, "audio_output", "bitrate", poor_in)
    for pos in range(4):
        qos += series("c", pos, "video_output", "bitrate", ["10 kbps"] * 3)
    qos += series("c", 4, "video_input", "bitrate", ok)
    for pos in range(5):
        qos += series("f", pos, "video_output", "bitrate", ["10 kbps"] * 3)
    qos += series("d", 0, "video_input", "bitrate", ["900 kbps"] * 3)
    qos += series("d", 1, "video_input", "bitrate", ["900 kbps"] * 3)
    qos += series("d", 2, "video_input", "bitrate", ["10 kbps"] * 3)
    qos += series("e", 0, "audio_input", "bitrate", ok)
    qos += series("e", 1, "audio_input", "bitrate", poor_in)
    folder = write_tables(spark, scratch, {"past_meetings": meetings, "attendees": signins, "qos_minutes": qos})
    f = _flags(spark, folder)
    assert (f["a"].host_audio_issues, f["a"].audio_issues) == ("Yes", "No")
    assert (f["b"].audio_issues, f["b"].host_audio_issues, f["b"].attendee_audio_issues) == ("Yes", "No", "No")
    assert (f["c"].video_issues, f["c"].severe_video_issues) == ("Yes", "No")
    assert (f["f"].video_issues, f["f"].severe_video_issues) == ("Yes", "Yes")
    assert (f["d"].host_video_issues, f["d"].attendee_video_issues) == ("Yes", "No")
    assert f["e"].attendee_audio_issues == "Yes"
    assert f["g"].disconnections == 1 and f["g2"].disconnections == 1
    empty = f["c"]
    assert empty.disconnections == 0
    none = [f[u] for u in ("a", "b", "c", "d", "e", "f", "g", "g2")]
    assert all(getattr(r, c) in ("Yes", "No") for r in none for c in ("audio_issues", "video_issues"))
    assert len(f) == 8


def test_latest_listing_and_duplicates(spark, scratch):
    rows = [
        meeting("a", run_date=DAY, duration=10),
        meeting("a", run_date=DAY + dt.timedelta(days=1), duration=20),
        meeting("a", run_date=DAY + dt.timedelta(days=1), duration=20),
        meeting("b", meeting_id=1, custom_keys=[{"key": "k", "value": "7"}, {"key": "x", "value": "8"}]),
    ]
    folder = write_tables(spark, scratch, {"past_meetings": rows})
    got = {r.uuid: r for r in listings.meetings_clean(spark, folder).collect()}
    assert got["a"].duration == 20 and got["b"].visit_id == 7 and len(got) == 2


def test_next_load_window(spark, scratch):
    folder = write_tables(
        spark, scratch, {"past_meetings": [meeting("a", start_time=dt.datetime(2022, 1, 22, 23, 0))]}
    )
    row = listings.next_load_window(spark, folder).first()
    assert (row.start_date, row.end_date) == (dt.date(2022, 1, 23), dt.date(2022, 1, 26))


def _page(run_date, endpoint, key, page_no, body):
    return dict(run_date=run_date, endpoint=endpoint, request_key=key, page_no=page_no, body=body)


def test_device_and_version_shares_sum_to_one(spark):
    from helpers import data_dir

    for job in (analytics.device_share_by_slot, analytics.known_device_share, analytics.version_share_by_slot):
        sums = job(spark, data_dir("odd")).groupBy("slot").agg(F.sum("share").alias("s")).collect()
        assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_decimal_text(spark):
    values = [45.0, 53.25, 0.3, 0.0001, 1234567890.5, 4.5]
    got = [_one(spark, X.decimal_text, v, "double") for v in values]
    assert got == ["45.0", "53.25", "0.3", "0.0001", "1234567890.5", "4.5"]


def test_lenient_and_admit_all_options(spark, scratch):
    from callscope.plans.workspace import MeetingData

    rows = series("m6", 0, "audio_input", "bitrate", ["50 kbps", "27.5 kbps", "30 kbps"]) + [
        minute("m7", 0, 0, audio_input={"bitrate": "50 kbps"}),
        minute("m7", 0, 1, audio_input={"bitrate": "50 kbps", "latency": "500 ms"}),
    ]
    folder = write_tables(spark, scratch, {"qos_minutes": rows})
    strict = {(r.meeting_uuid, r.metric_key): r for r in MeetingData(spark, folder, "strict").stats.collect()}
    assert ("m6", "audio_input_bitrate") not in strict and ("m7", "audio_input_latency") not in strict
    loose = {(r.meeting_uuid, r.metric_key): r for r in MeetingData(spark, folder, "loose", lenient=True, admit_all=True).stats.collect()}
    m6 = loose[("m6", "audio_input_bitrate")]
    assert (m6.n, m6.min, m6.max, m6.bad_mins) == (3, 27.5, 50.0, 2)
    assert loose[("m7", "audio_input_latency")].bad_mins == 1


def test_issue_thresholds_are_parameters(spark):
    from callscope.operators import features as FT

    counts = spark.createDataFrame([(1, 0), (2, 5), (4, 4)], "audio_poor long, video_poor long")
    default = [tuple(r) for r in counts.select(*FT.issue_flags(counts).values()).collect()]
    assert default == [("No", "No", "No", "No"), ("Yes", "No", "Yes", "Yes"), ("Yes", "No", "Yes", "No")]
    strict = [tuple(r) for r in counts.select(*FT.issue_flags(counts, 1, 4).values()).collect()]
    assert strict == [("Yes", "No", "No", "No"), ("Yes", "No", "Yes", "Yes"), ("Yes", "Yes", "Yes", "Yes")]


def test_bad_minute_streaks_by_hand(spark, scratch):
    readings = ["110 ms", "120 ms", "", "20 ms", "130 ms", "140 ms", "150 ms", "10 ms"]
    folder = write_tables(spark, scratch, {"qos_minutes": series("m8", 0, "audio_input", "latency", readings)})
    row = quality.bad_minute_streaks(spark, folder).first()
    assert (row.readings, row.bad_minutes, row.bad_runs, row.longest_bad_run) == (7, 5, 2, 3)


def test_weekly_host_quality_weeks_start_on_monday(spark):
    rows = [
        ("h1", dt.datetime(2021, 7, 4, 23, 0), "Yes", "No"),  # a Sunday
        ("h1", dt.datetime(2021, 7, 5, 0, 30), "No", "Yes"),  # the next Monday
        ("h1", dt.datetime(2021, 7, 11, 10, 0), "No", "No"),  # Sunday of that week
        ("h2", dt.datetime(2021, 7, 5, 9, 0), None, None),
    ]
    report = spark.createDataFrame(rows, "host_id string, start_time timestamp, audio_issues string, video_issues string")
    got = {(r.host_id, r.week.isoformat()): tuple(r)[2:] for r in weekly_host_quality(report).collect()}
    assert got == {
        ("h1", "2021-06-28"): (1, 1, 0, 1, 1.0),
        ("h1", "2021-07-05"): (2, 0, 1, 1, 0.5),
        ("h2", "2021-07-05"): (1, 0, 0, 0, 0.0),
    }
