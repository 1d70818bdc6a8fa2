"""Physical-plan checks: no Python evaluation, no cartesian products, hash aggregation, pruning."""

from __future__ import annotations

from callscope.operators import quality as Q
from callscope.plans import quality, report
from callscope.plans.workspace import MeetingData
from callscope.sources import tables as T
from helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_in_the_jvm(spark):
    df = report.meeting_report(spark, data_dir("sf0.001"))
    d = MeetingData(spark, data_dir("sf0.001"), "plan-check")
    for frame in (df, d.stats, d.series_summary, d.signins):
        plan = _plan(frame)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_series_summary_is_a_hash_aggregate_after_one_series_shuffle(spark):
    qos = T.qos_minutes(spark, data_dir("sf0.001"))
    plan = _plan(Q.summarize_series(qos))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan
    assert plan.count("Exchange hashpartitioning(meeting_uuid") == 1


def test_series_summary_is_stored_with_slots(spark):
    plan = _plan(MeetingData(spark, data_dir("sf0.001"), "plan-check").series_summary)
    assert "Join" not in plan and "Exchange" not in plan


def test_readings_of_a_minute_are_shuffled_as_one_text(spark):
    minutes = Q.distinct_minutes(T.qos_minutes(spark, data_dir("sf0.001")), ["meeting_id", "minute_no"])
    assert Q.group_columns(minutes) == []


def test_packed_readings_keep_blank_missing_and_non_ascii_ones_apart(spark):
    # Readings made up for this test.
    rows = [("a", 1, 0, 7, 0, ("62 kbps", None, "")), ("a", 1, 0, 7, 1, (None, "é", "3%")), ("b", 1, 0, 7, 0, None)]
    minutes = spark.createDataFrame(
        rows * 2,
        "meeting_uuid string, page_no int, page_pos int, meeting_id long, minute_no int, "
        "audio struct<input_x: string, input_y: string, input_z: string>",
    )
    slots = minutes.select(*Q.SERIES).distinct().selectExpr("*", "0 AS slot")
    taken = Q.take_readings(minutes, slots, ["meeting_uuid", "minute_no"])
    assert sorted(map(tuple, taken.select("meeting_uuid", "minute_no", "metric_key", "raw").collect())) == [
        ("a", 0, "audio_input_x", "62 kbps"), ("a", 0, "audio_input_z", ""),
        ("a", 1, "audio_input_y", "é"), ("a", 1, "audio_input_z", "3%"),
    ]


def test_report_stores_no_statistics_of_single_series(spark):
    d = MeetingData(spark, data_dir("sf0.001"), "plan-check")
    assert d.report.columns and not T.path_exists(spark, d.path("qos_stats"))


def test_processor_keys_are_left_out_before_readings_become_rows(spark):
    plan = _plan(quality.qos_without_cpu(spark, data_dir("sf0.001")))
    assert "cpu_usage_system_max_cpu_usage" not in plan


def test_single_readings_are_never_shuffled(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(MeetingData(spark, data_dir("sf0.001"), "plan-check").valid_samples())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not [line for line in plan.splitlines() if "Exchange" in line and "metric_key" in line]


def test_scan_reads_only_needed_columns(spark):
    d = MeetingData(spark, data_dir("sf0.001"), "plan-check")
    plan = d.table(T.QOS_MINUTES).select("meeting_uuid", "page_no", "page_pos").distinct()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<meeting_uuid:string,page_no:int,page_pos:int>" in text


def test_results_do_not_depend_on_partitioning(spark):
    from helpers import rows_of_spark

    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(report.meeting_report(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(report.meeting_report(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
