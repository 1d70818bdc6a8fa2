"""Wide tables and the sign-in archive against rows worked out by hand. All records are made up."""

from __future__ import annotations

import datetime as dt

from callscope.plans import report, stored
from helpers import rows_of_spark
from tables import DAY, START, meeting, series, signin, write_tables


def two_slots(spark, scratch):
    """A host in slot 0 and a guest in slot 1, each with other readings; nobody in slot 2."""
    host = signin("m", 0, "h1", device="Mac", version="5.1", user_name="Ann", internal_ip_addresses=["10.0.0.1", None])
    guest = signin("m", 1, None, "disconnected", device="Web", user_name="Bo")
    merged = [
        a | b for a, b in zip(
            series("m", 0, "audio_input", "latency", ["900 ms", "100 ms"]),
            series("m", 0, "video_input", "resolution", ["", "640*360"]),
        )
    ]
    merged += series("m", 1, "audio_input", "latency", ["10 ms", "20 ms"])
    return write_tables(spark, f"{scratch}/in", {
        "past_meetings": [meeting("m"), meeting("quiet", host="h2")], "attendees": [guest, host], "qos_minutes": merged,
    })


def by_uuid(df):
    return {r.uuid: r.asDict() for r in df.collect()}


def test_signins_side_by_side(spark, scratch):
    found = by_uuid(stored.participants_wide(spark, two_slots(spark, scratch)))
    row = found["m"]
    assert [row[f"{c}_{s}"] for s in range(3) for c in ("id", "user_name", "device", "version", "leave_reason")] == [
        "h1", "Ann", "Mac", "5.1", "left", None, "Bo", "Web", None, "disconnected", None, None, None, None, None,
    ]
    assert row["host_id"] == "h1" and row["internal_ip_addresses_0"] == ["10.0.0.1", None]
    assert found["quiet"]["user_name_0"] is None and found["quiet"]["host_id"] == "h2"


def test_quality_side_by_side(spark, scratch):
    found = by_uuid(stored.qos_wide(spark, two_slots(spark, scratch)))
    stats = ("min", "avg_performance", "max", "bad_mins", "bad_ratio", "poor_meeting")
    row = found["m"]
    assert [row[f"audio_input_latency_{s}_0"] for s in stats] == [100, 500, 900, 1, 0.5, 1]
    assert [row[f"audio_input_latency_{s}_1"] for s in stats] == [10, 15, 20, 0, 0, 0]
    assert [row[f"video_input_resolution_{s}"] for s in range(3)] == ["640*360", None, None]
    assert row["audio_input_latency_min_2"] is None and row["audio_output_latency_min_0"] is None
    assert set(found["quiet"].values()) == {"quiet", 1, None}


def test_wide_csv_keeps_types_and_places(spark, scratch):
    found = by_uuid(stored.read_wide_csv(spark, two_slots(spark, scratch)))
    row = found["m"]
    assert (row["start_time"], row["id_0_is_host"], row["id_1_is_host"], row["connection_failure_1"]) == (START, "Yes", "No", 1)
    assert (row["disconnections"], row["audio_input_latency_max_0"], row["audio_input_latency_max_1"]) == (1, 900.0, 20.0)
    assert row["video_input_resolution_0"] == "640*360" and found["quiet"]["disconnections"] == 0


def test_export_of_a_slot_range(spark, scratch):
    folder = two_slots(spark, scratch)
    found = sorted(tuple(r) for r in stored.export_wide_slots(spark, folder, 1, 3, scratch).collect())
    assert found == [("m", 1, None, "Bo", START, "Web", None, 1, "No", 1, 0)]
    header = spark.read.option("header", "true").csv(f"{scratch}/report_slots_1_to_3").columns
    assert "user_name_3" in header and "user_name_0" not in header


def test_stored_batch_with_a_thousand_signins(spark, scratch):
    signins = [
        signin("m", k % 30, "h1" if k == 999 else f"a{k}", "disconnected" if k % 10 == 0 else "left", page_no=k // 30 + 1)
        for k in range(1000)
    ]
    poor = series("m", 999 % 5, "audio_input", "latency", ["900 ms"] * 2, page_no=999 // 5 + 1)
    fine = [r for k in range(999) for r in series("m", k % 5, "audio_input", "latency", ["9 ms"], page_no=k // 5 + 1)]
    folder = write_tables(spark, scratch, {"past_meetings": [meeting("m")], "attendees": signins, "qos_minutes": fine + poor})
    (row,) = found = rows_of_spark(stored.score_stored_batch(spark, folder))
    assert found == rows_of_spark(report.meeting_report(spark, folder))
    assert row[11] == 100 and "Yes" in row  # every tenth sign-in broke off, and the host's audio was poor


def test_signin_archive_keeps_every_value(spark, scratch):
    values = [
        dict(user_name="", device="  Mac ", location="a\r\nb c", internal_ip_addresses=[]),
        dict(user_name="Zoë – 診察 🎧", device=None, location="\u0000\"\\", internal_ip_addresses=["", None, "b", "a"]),
        dict(user_name="x" * 100_000, leave_time=dt.datetime(2024, 3, 1, 1, 2, 3, 123456), recording=False),
    ]
    rows = [signin("m", k, None, None, **v) for k, v in enumerate(values)]
    late = signin("m", 0, "z", page_no=2, run_date=DAY + dt.timedelta(days=1))
    folder = write_tables(spark, f"{scratch}/in", {
        "past_meetings": [meeting("m"), meeting("quiet")], "attendees": [*rows, rows[0], late, signin("never listed", 0, "q")],
    })
    found = stored.replay_signin_archive(spark, folder, scratch).orderBy("uuid", "slot").collect()
    assert [(r.uuid, r.slot) for r in found] == [("m", 0), ("m", 1), ("m", 2), ("m", 3), ("quiet", None)]
    for row, value in zip(found, values):
        assert {k: row[k] for k in value} == value
    assert found[0].leave_reason is None and found[3].id == "z"
    again = stored.replay_signin_archive(spark, folder, scratch)
    assert again.count() == 5 and spark.read.json(f"{scratch}/signin_archive").count() == 5
