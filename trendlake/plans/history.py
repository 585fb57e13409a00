"""Pruned candle store reads that scan only the history a job needs."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import EPOCH, day_bounds, collect_distinct_days, utc_day
from trendlake.operators import screen
from trendlake.operators.candles import (
    get_latest_candles,
    filter_by_quotes,
    filter_traded_series,
    filter_as_of,
)
from trendlake.operators.ledger import is_unclosed
from trendlake.session import materialize, materialize_for_join
from trendlake.settings import Strategy
from trendlake.sources.candle_store import CandleStore
from trendlake.sources.schemas import CANDLE_KEY

_FEW_QUOTES = 1000


def read_latest_candles(
    store: CandleStore,
    as_of: datetime,
    rows: int,
    strategy: Strategy,
    quotes: DataFrame | None = None,
    predicate: Column | None = None,
) -> DataFrame:
    """Read traded-series candles up to ``as_of``, including the latest ``rows`` per quote regardless of age.

    Reads the last few days, plus only the older day partitions needed by quotes with too few recent candles.
    ``quotes`` restricts which quotes are returned, and ``predicate`` restricts which candles are counted and returned.
    Falls back to a full scan if the store has no persisted extents, since computing them would also require one.
    """

    def filter_requested_quotes(df: DataFrame) -> DataFrame:
        return df if quotes is None else filter_by_quotes(df, quotes)

    def filter_eligible(candles: DataFrame) -> DataFrame:
        return filter_traded_series(
            candles if predicate is None else candles.filter(predicate), strategy
        )

    if not store.has_extents:
        return filter_requested_quotes(
            filter_eligible(filter_as_of(store.read(), as_of))
        )
    since = _get_recent_cutoff(as_of, strategy)
    recent = filter_eligible(store.read((since, as_of)))
    shortfalls = _find_series_shortfalls(
        filter_requested_quotes(filter_traded_series(store.extents(), strategy)),
        recent,
        rows,
    )
    # Daily counts do not account for the predicate, so if one is given, read every day for quotes with a shortfall.
    older = _read_older_candles(
        store,
        (
            shortfalls
            if predicate is None
            else shortfalls.withColumn("lacking", F.lit(2**62))
        ),
        since,
    )
    return (
        filter_requested_quotes(recent)
        if older is None
        else filter_requested_quotes(recent).unionByName(filter_eligible(older))
    )


def read_latest_candles_during(
    store: CandleStore,
    quotes: DataFrame,
    span: tuple[datetime, datetime],
    strategy: Strategy,
) -> DataFrame:
    """Read the traded-series candles needed for an as-of lookup of ``quotes`` at any time in ``span``."""
    span_candles = filter_by_quotes(
        filter_traded_series(store.read(span), strategy), quotes
    )
    return read_latest_candles(store, span[0], 1, strategy, quotes).unionByName(
        span_candles
    )


def read_cycle_candles(
    store: CandleStore,
    trades: DataFrame,
    run_times: Sequence[datetime],
    strategy: Strategy,
    fetched: DataFrame | None = None,
) -> DataFrame:
    """Return all stored and newly ``fetched`` candles required by the cycles at ``run_times``."""

    def union_with_fetched(stored: DataFrame) -> DataFrame:
        stored = stored.withColumn("run_at", F.lit(None).cast("timestamp"))
        return filter_traded_series(
            stored if fetched is None else stored.unionByName(fetched), strategy
        )

    if not store.has_extents:
        return union_with_fetched(filter_as_of(store.read(), run_times[-1]))
    since = _get_recent_cutoff(run_times[0], strategy)
    recent = union_with_fetched(store.read((since, run_times[-1])))
    quotes_missing_history = screen.find_quotes_missing_history(
        recent, trades.filter(is_unclosed(strategy)), run_times[0], strategy
    )
    if (
        older := _read_older_candles(
            store,
            filter_traded_series(store.extents(), strategy).join(
                quotes_missing_history, "quote"
            ),
            since,
        )
    ) is None:
        return recent
    # A cycle reads its candles several times, so materialize the older ones to scan the history only once.
    required_history = materialize(
        get_latest_candles(
            filter_traded_series(older, strategy), ["quote"], strategy.long_rows
        ).drop("age")
    )
    return recent.unionByName(required_history, allowMissingColumns=True)


def replay_standings(
    candles: DataFrame, run_batches: Iterable[Sequence[datetime]], strategy: Strategy
) -> DataFrame:
    """Apply ``screen.compute_market_metrics_by_run`` to any number of run batches, given in ascending order.

    Only the first batch scans the history. Each later batch uses a few candles per quote carried over from the
    previous batch, plus those that have since become visible, so the cost per batch does not grow during the replay.
    """
    seen_at = F.col("seen_at")
    series = filter_traded_series(candles, strategy).withColumn(
        "seen_at", F.greatest("timestamp", "run_at")
    )
    batch_metrics = []
    for run_times in run_batches:
        if not batch_metrics:
            high_water_mark = run_times[0]
            visible = series.filter(seen_at <= run_times[0])
            incoming = materialize(
                series.filter(seen_at > high_water_mark).orderBy(seen_at)
            )
        in_lookback = F.col("timestamp") > run_times[0] - strategy.lookback
        older = get_latest_candles(
            visible.filter(~in_lookback), ["quote"], strategy.long_rows
        ).drop("age")
        carryover = materialize(visible.filter(in_lookback).unionByName(older))
        high_water_mark, visible = run_times[-1], carryover.unionByName(
            incoming.filter((seen_at > high_water_mark) & (seen_at <= run_times[-1]))
        )
        batch_metrics.append(
            materialize(
                screen.compute_market_metrics_by_run(
                    visible.drop("seen_at"), run_times, strategy
                )
            )
        )
    return reduce(
        DataFrame.unionByName,
        batch_metrics
        or [screen.compute_market_metrics(candles, EPOCH, strategy).limit(0)],
    )


def read_latest_candle_keys(
    store: CandleStore, markets: DataFrame, as_of: datetime, strategy: Strategy
) -> DataFrame:
    """Return candle keys that include the latest traded-series candle at ``as_of``, if any, for each of ``markets``.

    Uses the extents when available, reading candles only for markets with data both up to and after ``as_of``.
    """
    if not store.has_extents:
        return store.read().select(*CANDLE_KEY)
    extents = materialize(
        filter_by_quotes(
            filter_traded_series(store.extents().drop("days"), strategy), markets
        )
    )
    latest_keys = extents.withColumnRenamed("newest", "timestamp").select(*CANDLE_KEY)
    if (
        spanning_extents := extents.filter(
            (F.col("first") <= as_of) & (F.col("newest") > as_of)
        )
    ).isEmpty():
        return latest_keys
    return latest_keys.union(
        read_latest_candles(store, as_of, 1, strategy, spanning_extents).select(
            *CANDLE_KEY
        )
    )


def _get_recent_cutoff(as_of: datetime, strategy: Strategy) -> datetime:
    return day_bounds((as_of - 2 * strategy.lookback).astimezone(UTC).date())[0]


def _find_series_shortfalls(
    extents: DataFrame, recent: DataFrame, rows: int
) -> DataFrame:
    with_counts = extents.join(recent.groupBy("quote").count(), "quote", "left")
    return with_counts.withColumn("lacking", rows - F.nvl("count", F.lit(0))).filter(
        "lacking > 0"
    )


def _read_older_candles(
    store: CandleStore, shortfalls: DataFrame, since: datetime
) -> DataFrame | None:
    """Read the latest day partitions before ``since`` that cover each series' ``lacking`` count.

    Returns None if no series in ``shortfalls`` has candles before ``since``.
    """
    shortfalls = shortfalls.filter(F.col("first") < since).select(
        "quote", _required_days(since).alias("days")
    )
    if not (shortfall_rows := shortfalls.take(_FEW_QUOTES + 1)):
        return None
    if len(shortfall_rows) <= _FEW_QUOTES:
        # Unlike a join, an IN filter is pushed down to the scan, which can then skip other quotes' row groups.
        days = {day for row in shortfall_rows for day in row.days}
        return store.read_days(days).filter(
            F.col("quote").isin([row.quote for row in shortfall_rows])
        )
    shortfalls = materialize_for_join(shortfalls)
    return filter_by_quotes(
        store.read_days(collect_distinct_days(shortfalls, F.explode("days"))),
        shortfalls,
    )


def _required_days(since: datetime) -> Column:
    """Return the days needed to cover a series' shortfall, accumulating daily counts backwards from ``since``.

    If the recorded counts do not cover it, include all earlier days of the series, since any of them may be needed.
    """
    older_entries = F.filter("days", lambda entry: entry["day"] < since.date())
    required_count = F.get(older_entries, 0)["newer"] + F.col("lacking")
    oldest_entry = F.element_at("days", -1)
    selected_days = F.filter(
        older_entries, lambda entry: entry["newer"] < required_count
    )["day"]
    first_day = utc_day("first")
    last_day = F.least(oldest_entry["day"], F.lit(since.date())) - 1
    is_covered = (first_day > last_day) | (
        oldest_entry["newer"] + oldest_entry["candles"] >= required_count
    )
    return F.when(is_covered, selected_days).otherwise(
        F.concat(selected_days, F.sequence(first_day, last_day))
    )
