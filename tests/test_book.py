import pytest
from tests.awkward import awkward_tables
from tests.compare import assert_same_rows
from tests.rows import make_book_event, make_dataframe, collect_sorted_tuples
from trendlake.operators import book

pytestmark = pytest.mark.concurrent
TOP_OF_BOOK_COLUMNS = ("bid", "bid_size", "ask", "ask_size")


def test_event_compaction_preserves_final_top_of_book(spark):
    events_df = make_dataframe(spark, "book_events", awkward_tables()["book_events"])
    assert_same_rows(
        book.get_final_top_of_book(book.compact_events(events_df)),
        book.get_final_top_of_book(events_df),
    )


def test_depth_limits_are_inclusive_and_exact(spark):
    levels = [
        ("bid", 0.2),
        ("bid", 0.199),
        ("bid", 0.19899999),
        ("ask", 0.6),
        ("ask", 0.603),
        ("ask", 0.60300001),
    ]
    events_df = make_dataframe(
        spark,
        "book_events",
        [make_book_event(1, "i", side, price, 1000.0) for side, price in levels],
    )
    assert collect_sorted_tuples(
        book.compute_depth_near_top(events_df, 0.005), "bid_depth", "ask_depth"
    ) == [pytest.approx((399, 1203))]
