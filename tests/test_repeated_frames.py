"""Tests that rows are deduplicated without holding all of a task's rows in a hash table."""

from tests.rows import make_dataframe, make_snapshot_frame, collect_sorted_tuples
from trendlake.operators import feed, frames
from trendlake.operators.slices import Slices
from trendlake.session import materialize
from trendlake.streaming.trading import SUBSCRIPTIONS_SCHEMA


def test_deduplication_and_late_frame_detection_share_one_sort(spark, capsys):
    raw_frames = [
        make_snapshot_frame(1, 100),
        make_snapshot_frame(3, 100),
        make_snapshot_frame(3, 101, frame_id=4),
    ]
    parsed = materialize(
        frames.parse_frames(make_dataframe(spark, "raw_frames", raw_frames * 2))
    )
    flagged = feed.flag_late_frames(
        parsed, spark.createDataFrame([], SUBSCRIPTIONS_SCHEMA)
    )
    flagged.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and plan.count("Sort [") == 1
    assert collect_sorted_tuples(flagged, "frame_id", "late") == [
        (1, False),
        (3, False),
        (4, True),
    ]


def test_rows_with_equal_sort_keys_are_deduplicated_only_if_all_columns_match(
    sliced_spark,
):
    unique_rows = [
        (sort_key, texts)
        for sort_key in (None, *range(20))
        for texts in (None, [None], ["a"], ["b"])
    ]
    df = sliced_spark.createDataFrame(
        [("k", *row) for row in unique_rows * 2],
        "key string, at int, texts array<string>",
    )
    assert (
        collect_sorted_tuples(Slices(df, ["key"], ["at"]).distinct(df), "at", "texts")
        == unique_rows
    )
