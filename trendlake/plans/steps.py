"""Idempotent steps shared by batch and streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import collect_distinct_days, utc_day
from trendlake.operators import (
    book_replay,
    charts,
    frames,
    ratchet,
    screen,
    tickers,
    tracking,
)
from trendlake.operators.admission import unread
from trendlake.operators.ledger import (
    get_updated_records,
    is_unclosed,
    compute_net_changes,
    find_invalid_changes,
)
from trendlake.operators.stops import CLOSED, OPEN, PENDING, REJECTED_STATUSES
from trendlake.plans import history
from trendlake.session import alongside, materialize
from trendlake.settings import Strategy
from trendlake.sources.landing import repartition_if_small
from trendlake.sources.ledger_store import Ledger
from trendlake.sources.schemas import CANDLE_KEY
from trendlake.sources.table import Table, make_run_id
from trendlake.sources.warehouse import Warehouse

TRACKING = "follow"


def _nullify_valid_payloads(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("payload", F.when(F.isnotnull("error"), F.col("payload")))


def extract_valid_markets(
    warehouse: Warehouse, raw_tickers: DataFrame, strategy: Strategy
) -> DataFrame:
    """Quarantine invalid market lists and return the markets from the valid ones."""
    market_lists = materialize(
        _nullify_valid_payloads(
            tickers.parse_market_lists(repartition_if_small(raw_tickers))
        ),
        warehouse.spark,
    )
    warehouse.reject("raw_tickers", market_lists, "error")
    return tickers.get_listed_markets(market_lists, strategy.base)


@contextmanager
def checked_responses(
    warehouse: Warehouse, raw_charts: DataFrame
) -> Iterator[DataFrame]:
    """Parse chart responses once and yield them, quarantining failed or malformed ones in the background."""
    responses = materialize(
        _nullify_valid_payloads(
            charts.parse_responses(repartition_if_small(raw_charts))
        ),
        warehouse.spark,
    )
    with alongside(warehouse.spark, warehouse.reject, "raw_charts", responses, "error"):
        yield responses


@contextmanager
def checked_frames(warehouse: Warehouse, raw_frames: DataFrame) -> Iterator[DataFrame]:
    """Parse feed frames once and yield them, quarantining malformed ones in the background."""
    parsed = materialize(frames.parse_frames(raw_frames), warehouse.spark)
    with alongside(
        warehouse.spark,
        warehouse.reject,
        "raw_frames",
        frames.get_malformed_frames(parsed),
    ):
        yield parsed


def build_feed_ticks(parsed_frames: DataFrame) -> DataFrame:
    """Return the best bid and ask after each message in the accepted frames."""
    events = materialize(frames.book_events(frames.get_accepted_frames(parsed_frames)))
    return materialize(book_replay.best_prices(events))


def find_new_candles(store: Table, responses: DataFrame) -> DataFrame:
    """Return the first version of each fetched candle missing from ``store``, scanning only the matching days."""
    existing_candles = store.read_days(
        collect_distinct_days(
            charts.explode_candle_versions(responses), utc_day("timestamp")
        )
    )
    return charts.extract_first_versions(responses).join(
        existing_candles, list(CANDLE_KEY), "left_anti"
    )


def make_cycle_id(as_of: datetime, strategy: Strategy) -> str:
    """Build the run id for a refresh. All jobs share it, so stops are raised only once per ``as_of``."""
    return make_run_id("cycle", strategy.base, strategy.period, as_of)


def read_latest_prices(
    warehouse: Warehouse, ledger: Ledger, as_of: datetime, strategy: Strategy
) -> DataFrame:
    """Read candles that include the latest one at or before ``as_of`` for each market with an unclosed trade."""
    unclosed_trades = ledger.trades().filter(is_unclosed(strategy))
    return history.read_latest_candles(
        warehouse.stored_candles(), as_of, 1, strategy, unclosed_trades
    )


def raise_stops(
    ledger: Ledger, candles: DataFrame, as_of: datetime, strategy: Strategy
) -> DataFrame:
    """Write the raised stops to the ledger, at most once per ``as_of``, and return the updated trades."""
    if not ledger.has_run(run_id := make_cycle_id(as_of, strategy)):
        updated_trades = materialize(
            ratchet.raise_once(ledger.trades(), candles, as_of, strategy)
        )
        write_raised_stops(ledger, updated_trades, as_of, strategy)
    return ledger.written_by(run_id)


def write_raised_stops(
    ledger: Ledger, updated_trades: DataFrame, as_of: datetime, strategy: Strategy
) -> None:
    """Write the trades whose stops were raised for ``as_of``, and log their events and the run timestamp."""
    run_columns = {
        "base": F.lit(strategy.base),
        "period": F.lit(strategy.period),
        "timestamp": F.lit(as_of),
    }
    run_record = ledger.spark.range(1, numPartitions=1).withColumns(run_columns)
    logs = {
        "trade_events": ratchet.raise_events(updated_trades, as_of),
        "raise_runs": run_record,
    }
    ledger.write(updated_trades, logs, make_cycle_id(as_of, strategy))


def merge_changes(warehouse: Warehouse, ledger: Ledger, changes: DataFrame) -> None:
    """Upsert the trades modified by ``changes``, in either storage tier, and quarantine invalid changes."""
    records = ledger.all_records(near=changes.withColumnRenamed("trade_id", "id"))
    with alongside(
        warehouse.spark,
        warehouse.reject,
        "trade_changes",
        find_invalid_changes(records, changes),
    ):
        if not (
            updated_records := materialize(
                get_updated_records(records, compute_net_changes(changes))
            )
        ).isEmpty():
            ledger.upsert(updated_records)


def run_refresh(warehouse: Warehouse, as_of: datetime, strategy: Strategy) -> DataFrame:
    """Raise the stops at most once per ``as_of``, republish its shortlist and return the stored result."""
    store = warehouse.stored_candles()
    ledger = warehouse.ledger()
    candles = history.read_cycle_candles(store, ledger.trades(), [as_of], strategy)
    with (
        alongside(warehouse.spark, store.save_extents),
        alongside(
            warehouse.spark, raise_stops, ledger, candles, as_of, strategy
        ) as stops_future,
    ):
        entries = screen.shortlist(
            screen.compute_market_metrics(candles, as_of, strategy), strategy
        )
        # The new shortlist becomes visible to readers only after the stops are raised.
        return warehouse.shortlist().publish(
            entries, as_of, check=lambda _: stops_future.result()
        )


def read_active_shortlist(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return unread entries from the shortlist active at ``as_of`` and subsequent inserts, tagged by ``origin``.

    Shortlists and inserts timestamped after ``as_of`` are ignored.
    """
    listed_at, entries = warehouse.shortlist().in_force(as_of)
    unread_entries = unread(
        entries, warehouse.shortlist_reads().read((listed_at, listed_at))
    )
    inserts = get_unread_inserts(warehouse, (listed_at, as_of)).withColumn(
        "origin", F.lit("inserted")
    )
    return unread_entries.withColumn("origin", F.lit("standing")).unionByName(
        inserts.join(unread_entries, "quote", "left_anti")
    )


def get_unread_inserts(
    warehouse: Warehouse, time_range: tuple[datetime, datetime]
) -> DataFrame:
    accepted_inserts = (
        warehouse.shortlist_inserts()
        .read(time_range)
        .filter(F.isnull("reason"))
        .drop("reason")
    )
    return unread(
        accepted_inserts, warehouse.shortlist_reads(with_landed=False).read(time_range)
    )


def resume_positions(ledger: Ledger, recording: str, strategy: Strategy) -> DataFrame:
    """Convert unclosed trades to positions in ``recording``.

    A trade last tracked in a different recording has its cursor reset and resumes from its last write.
    """
    is_same_recording = F.col("recording") == recording
    cursor_columns = "since", "paused", "feed_load", "last_seq", "last_msg_idx"
    cursor = {name: F.when(is_same_recording, F.col(name)) for name in cursor_columns}
    unclosed_trades = (
        ledger.trades()
        .filter(is_unclosed(strategy))
        .withColumns(cursor | {"recording": F.lit(recording)})
    )
    return tracking.trades_to_positions(unclosed_trades, strategy)


def track_trades(
    warehouse: Warehouse,
    ticks: DataFrame,
    recording: str,
    strategy: Strategy,
    run_id: str | None = None,
    *,
    choose: Callable[[DataFrame], DataFrame] = lambda positions: positions,
    wait_for_snapshot: bool = False,
) -> DataFrame | None:
    """Track unclosed trades over the ``ticks`` of a ``recording``, log their events and update the ledger.

    ``choose`` optionally filters the positions. If ``run_id`` is given, return the records written by that run.
    """
    ledger = warehouse.ledger()
    tracking_run_id = f"{TRACKING}-{run_id}" if run_id else TRACKING
    if not (run_id and ledger.has_run(tracking_run_id)):
        active_positions = choose(resume_positions(ledger, recording, strategy))
        tracked = track_positions_with_trace(
            active_positions, ticks, strategy, wait_for_snapshot=wait_for_snapshot
        )
        ledger.write(
            to_ledger_records(tracked),
            {"trade_events": tracking.build_trade_events(tracked)},
            tracking_run_id,
        )
    return ledger.written_by(tracking_run_id) if run_id else None


def track_positions_with_trace(
    positions: DataFrame, ticks: DataFrame, strategy: Strategy, **manner
) -> DataFrame:
    """Track positions and materialize the result, including the details needed for the event log."""
    initial_positions = positions.withColumn("stored_target", F.col("target"))
    return materialize(
        tracking.follow(initial_positions, ticks, strategy, with_moves=True, **manner),
        positions.sparkSession,
    )


def to_ledger_records(tracked: DataFrame) -> DataFrame:
    """Convert tracked positions to ledger records, marking rejected trades removed with their status as the reason."""
    removal_reason = F.when(F.col("status").isin(*REJECTED_STATUSES), F.col("status"))
    return tracked.filter(F.isnull("move")).withColumn("removed", removal_reason)


def status() -> Column:
    """Return a column with a ledger record's status, or its removal reason if it was removed."""
    trade_status = (
        F.when(F.isnotnull("close_at"), CLOSED)
        .when(F.isnotnull("open"), OPEN)
        .otherwise(PENDING)
    )
    return F.coalesce("removed", trade_status)


def select_tracked_outcomes(records: DataFrame, strategy: Strategy) -> DataFrame:
    """Select the status and outcome columns of ledger records that have been tracked or are awaiting tracking."""
    return (
        records.filter(
            F.isnotnull("since") | (is_unclosed(strategy) & F.isnull("removed"))
        )
        .withColumn("status", status())
        .select(*tracking.OUTCOME_COLUMNS)
    )
