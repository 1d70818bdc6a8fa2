"""Properties that must hold for any input: numbering, statistics bounds and flag implications."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from callscope.operators.positions import number_by_position
from callscope.plans import quality, report
from helpers import data_dir, duck

positions = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 6), st.integers(0, 40)),
    min_size=1,
    max_size=60,
    unique=True,
)


@settings(max_examples=15, deadline=None)
@given(positions)
def test_two_level_rank_equals_plain_rank(spark, rows):
    df = spark.createDataFrame(rows, "g string, page int, pos int")
    got = {tuple(r[:3]): r[3] for r in number_by_position(df, "g", "page", "pos").select("g", "page", "pos", "slot").collect()}
    plain = df.withColumn("slot", F.dense_rank().over(Window.partitionBy("g").orderBy("page", "pos")) - 1)
    want = {tuple(r[:3]): r[3] for r in plain.collect()}
    assert got == want


def test_statistics_bounds(spark):
    stats = quality.qos_stats(spark, data_dir("odd"))
    bad = stats.filter(
        (F.col("n") > 0)
        & ~(
            (F.col("min") <= F.col("avg_performance") + 0.005)
            & (F.col("avg_performance") <= F.col("max") + 0.005)
            & F.col("bad_mins").between(0, F.col("n"))
            & F.col("bad_ratio").between(0.0, 1.0)
        )
    )
    assert bad.count() == 0
    empty = stats.filter((F.col("n") == 0) & F.col("poor_meeting").isNotNull())
    assert empty.count() == 0


def test_report_implications_and_row_count(spark):
    folder = data_dir("odd")
    rows = report.meeting_report(spark, folder).collect()
    listed = duck(folder).execute("SELECT count(DISTINCT uuid) FROM past_meetings").fetchall()[0][0]
    assert len(rows) == listed == len({r.uuid for r in rows})
    for r in rows:
        if r.severe_audio_issues == "Yes":
            assert r.audio_issues == "Yes"
        if r.severe_video_issues == "Yes":
            assert r.video_issues == "Yes"
        assert r.disconnections >= 0
