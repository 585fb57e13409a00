"""Trade ledger maintenance and reporting jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import fills, performance, stop_moves, tracking, trade_ticks
from trendlake.plans import loads
from trendlake.session import materialize
from trendlake.settings import DEFAULT_AS_OF, PRODUCTION, Strategy
from trendlake.sources.warehouse import Warehouse


def ledger_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, partial updates and deletes from the change log into the ledger and return its trades.

    Changes with an unknown operation or trade are quarantined, and deleted IDs are kept as tombstones. Each change is
    applied only once, so a rerun never reverts a later stop raise. Subsequent runs read only new files.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    loads.load_changes(warehouse)
    return warehouse.ledger().all_trades()


def restated_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List trade restatements caused by late-arriving frames, with the feed's ``load_no`` and old and new values."""
    replays = Warehouse(spark, data_dir, out_dir).ledger().log("trade_replays").read()
    outcome_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in tracking.OUTCOME_COLUMNS[1:]
        for side in ("old", "new")
    )
    return replays.filter("old != new").selectExpr(
        "id", "market", "load_no", *outcome_exprs
    )


def ledger_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Find trades that violate ledger rules or do not appear to be tracked by any job."""
    return performance.find_rule_violations(
        Warehouse(spark, data_dir, out_dir).read("trades"), as_of - strategy.freshness
    )


def open_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Return unclosed trades marked to market at the latest bid, with their distance to the stop."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return trade_ticks.mark_to_market(
        warehouse.read("trades"), warehouse.read(recording), as_of, strategy
    )


def route_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
) -> DataFrame:
    """Join each trade to its market's ticks over the trade's lifetime."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return trade_ticks.join_ticks_to_trades(
        warehouse.read("trades"), warehouse.read(recording)
    )


def target_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
    stops: str = "trade_changes",
) -> DataFrame:
    """Audit live trades with an as-of join from each of their ticks to the recorded stop in effect at that time.

    ``stops`` selects the source of stop prices: the landed 'trade_changes', the 'trade_events' logged by tracking and
    scheduled cycles, or the 'stop_history' table written by the job of the same name.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    ticks = warehouse.read(recording)
    if stops == "trade_changes":
        return trade_ticks.check_logged_stop_breaches(
            warehouse.input("trades"), warehouse.input(stops), ticks
        )
    ledger_records = warehouse.ledger().all_records()
    if stops == "trade_events":
        stop_history = materialize(
            stop_moves.build_history_from_log(
                ledger_records, materialize(warehouse.trade_events().read())
            )
        )
    elif stops == "stop_history" and not warehouse.stop_history().is_new:
        stop_history = warehouse.stop_history().read()
    else:
        raise ValueError(
            "stops must be 'trade_changes', 'trade_events', or 'stop_history' once that has been written"
        )
    return trade_ticks.check_stop_history_breaches(ledger_records, stop_history, ticks)


def trade_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each closed trade's return, holding time, and entry and exit slippage."""
    return performance.compute_trade_returns(
        Warehouse(spark, data_dir, out_dir).read("trades")
    )


def trade_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report wins, losses and returns per coin and day, with subtotals per coin and base."""
    return performance.build_scorecard(
        Warehouse(spark, data_dir, out_dir).read("trades")
    )


def equity_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the strategy's cumulative return and high-water mark after each trade."""
    return performance.compute_equity_curve(
        Warehouse(spark, data_dir, out_dir).read("trades")
    )


def trade_excursions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
) -> DataFrame:
    """Compute the maximum favorable and adverse excursions of the bid over each closed trade's holding period."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return trade_ticks.compute_excursions(
        warehouse.read("trades"), warehouse.read(recording)
    )


def trade_fill_costs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "book_events",
    stakes: Sequence[int] = (100, 1000, 10_000),
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Simulate fills for closed trades against the recorded book depth, for each notional amount in ``stakes``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return fills.simulate_fills(
        warehouse.read("trades"), warehouse.read(recording), stakes, strategy
    )


def concurrent_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count concurrent open positions over time, since admission does not enforce a position limit."""
    return performance.count_open_positions(
        Warehouse(spark, data_dir, out_dir).read("trades")
    )
