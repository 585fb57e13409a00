"""Live order books, trade tracking and ledger maintenance.

Book and trade state is stored in tables and updated with the batch operators. A per-key stateful function would
route all of a high-volume market's messages through a single task, and its state could not be shared with the other
jobs that admit trades and raise their stops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import book, book_replay, feed, frames
from trendlake.operators.ledger import (
    get_updated_records,
    compute_net_changes,
    summarize_positions,
)
from trendlake.plans import steps
from trendlake.session import materialize, materialize_for_join
from trendlake.settings import PRODUCTION, Strategy
from trendlake.sources.landing import repartition_if_small
from trendlake.sources.schemas import BOOK_EVENTS
from trendlake.sources.warehouse import Warehouse
from trendlake.streaming.runner import (
    DRAIN_OPTIONS,
    StreamOptions,
    read_input_stream,
    run_stream,
)

SUBSCRIPTIONS_SCHEMA = (
    "market string, channel bigint, last_seq bigint, last_frame_id bigint"
)
POSITION_SUMMARY_SCHEMA = "base string, quote string, n_pending bigint, n_open bigint, n_closed bigint, mean_ratio double"


class LiveBooks:
    """Applies a batch of events to the order book state, which is stored as one compacted message per market."""

    def __init__(self, warehouse: Warehouse, state_name: str, events: DataFrame):
        self._state = warehouse.keyed_table(
            f"state/{state_name}", BOOK_EVENTS, ["market"]
        )
        self._events, self._applied = events, None
        if not self._state.is_new:
            stored_events = materialize(
                self._state.read().join(
                    events.select("market").distinct(), "market", "left_semi"
                )
            )
            self._applied = stored_events.groupBy("market").agg(
                F.max(book.message_position()).alias("applied")
            )
            self._events = materialize(
                stored_events.unionByName(self._only_new(events))
            )

    def _only_new(self, messages: DataFrame) -> DataFrame:
        if self._applied is None:
            return messages
        with_last_applied = messages.join(self._applied, "market", "left")
        return with_last_applied.filter(
            F.isnull("applied") | (book.message_position() > F.col("applied"))
        ).drop("applied")

    def ticks(self) -> DataFrame:
        """Return the best bid and ask after each message that is newer than its market's stored state."""
        return self._only_new(book_replay.best_prices(self._events))

    def save(self, run_id: str) -> None:
        self._state.upsert(book.compact_events(self._events), run_id)


def _track_batch(
    warehouse: Warehouse,
    ticks: DataFrame,
    recording: str,
    run_id: str,
    strategy: Strategy,
) -> None:
    """Update trades for the markets in ``ticks``. Rereading the ledger picks up new admissions and raised stops."""

    def filter_to_batch_markets(live_trades: DataFrame) -> DataFrame:
        return live_trades.join(
            materialize_for_join(ticks.select("market").distinct()),
            "market",
            "left_semi",
        )

    wait_for_snapshot = recording == "raw_frames"
    steps.track_trades(
        warehouse,
        ticks,
        recording,
        strategy,
        run_id,
        choose=filter_to_batch_markets,
        wait_for_snapshot=wait_for_snapshot,
    )


def stream_top_of_book(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = DRAIN_OPTIONS,
) -> DataFrame:
    """Maintain live order books, and append the best bid and ask after each message to ``live_ticks``.

    Batches must contain complete messages. A message at or before the last one applied to its market is ignored.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        books = LiveBooks(warehouse, "books", materialize(batch_df, spark))
        warehouse.recording("live_ticks").append(books.ticks(), run_id)
        books.save(run_id)

    run_stream(
        warehouse,
        "books",
        read_input_stream(warehouse, "book_events", pace),
        process_batch,
        pace,
    )
    return warehouse.recording("live_ticks").read()


def stream_trade_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = DRAIN_OPTIONS,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Track the ledger's pending and open trades using ticks that arrive in order within each market.

    Each batch updates the ledger and logs its entries, stop adjustments, exits and rejections in ``trade_events``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        _track_batch(warehouse, materialize(batch_df, spark), "ticks", run_id, strategy)

    run_stream(
        warehouse,
        "lifecycle",
        read_input_stream(warehouse, "ticks", pace).drop("bid_size", "ask_size"),
        process_batch,
        pace,
    )
    return steps.select_tracked_outcomes(warehouse.ledger().read(), strategy)


def live_trade_tracking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = DRAIN_OPTIONS,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Process the raw order book feed in arrival order and keep the ledger up to date.

    A frame whose ``seq`` does not exceed the maximum seen for its market is quarantined as 'late', so it never changes
    an earlier decision. If the spread is too wide to enter, the trade waits for the next snapshot.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    subscriptions_table = warehouse.keyed_table(
        "state/subscriptions", SUBSCRIPTIONS_SCHEMA, ["market"]
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        if subscriptions_table.has_run(run_id):
            return
        parsed_frames = materialize(
            frames.parse_frames(repartition_if_small(batch_df)), spark
        )
        flagged_frames = materialize(
            feed.flag_late_frames(parsed_frames, subscriptions_table.read())
        )
        late_frames = flagged_frames.filter("late").withColumns(
            {"payload": frames.frame_to_json(), "reason": F.lit("late")}
        )
        warehouse.reject(
            "raw_frames",
            frames.get_malformed_frames(parsed_frames).unionByName(
                late_frames.drop("late")
            ),
        )

        on_time_frames = flagged_frames.filter(~F.col("late"))
        books = LiveBooks(
            warehouse, "feed_books", materialize(frames.book_events(on_time_frames))
        )
        _track_batch(
            warehouse, materialize(books.ticks()), "raw_frames", run_id, strategy
        )
        books.save(run_id)
        subscriptions_table.upsert(feed.get_subscription_state(on_time_frames), run_id)

    run_stream(
        warehouse,
        "tracking",
        read_input_stream(warehouse, "raw_frames", pace),
        process_batch,
        pace,
    )
    return steps.select_tracked_outcomes(warehouse.ledger().read(), strategy)


def stream_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = DRAIN_OPTIONS,
) -> DataFrame:
    """Update the ledger and ``position_summary`` from trade changes that may be late, duplicated or out of order.

    The ledger tracks each column's version, so the stream is stateless. Each batch re-aggregates only its own markets.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    market_key = ["base", "quote"]
    summary_table = warehouse.keyed_table(
        "position_summary",
        POSITION_SUMMARY_SCHEMA,
        market_key,
        exists="n_open IS NOT NULL",
    )
    summary_table.replace(summarize_positions(warehouse.ledger().all_trades()))

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        ledger = warehouse.ledger()
        net_changes = materialize(compute_net_changes(batch_df), spark)
        previous_records = (
            ledger.before(run_id)
            .all_records(near=net_changes)
            .join(net_changes, "id", "left_semi")
        )
        updated_records = ledger.upsert(
            get_updated_records(previous_records, net_changes), run_id
        )
        affected_markets = materialize_for_join(
            previous_records.select(market_key)
            .union(updated_records.select(market_key))
            .dropna()
            .distinct()
        )
        summaries = summarize_positions(
            ledger.all_trades().join(affected_markets, market_key, "left_semi")
        )
        summary_table.upsert(
            affected_markets.join(summaries, market_key, "left"), run_id
        )

    run_stream(
        warehouse,
        "ledger_changes",
        read_input_stream(warehouse, "trade_changes", pace),
        process_batch,
        pace,
    )
    return summary_table.read()
