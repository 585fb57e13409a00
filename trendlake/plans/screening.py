"""Indicator jobs and the production and research screens."""

import logging
import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.clock import MAX_TIMESTAMP, day_bounds, get_time_range
from trendlake.functions.prices import all_positive
from trendlake.operators import indicators, screen, smoothing, validity
from trendlake.operators.candles import (
    filter_by_quotes,
    filter_traded_series,
    filter_as_of,
    with_mid_price_turnover,
)
from trendlake.plans import history, steps
from trendlake.session import materialize, materialize_for_join
from trendlake.settings import (
    DEFAULT_ADMISSION_AT,
    DEFAULT_AS_OF,
    PRODUCTION,
    RESEARCH,
    Strategy,
)
from trendlake.sources.schemas import CANDLE_KEY, SERIES_KEY, SHORTLIST
from trendlake.sources.table import make_run_id
from trendlake.sources.warehouse import Warehouse

RESEARCH_SHORTLIST_SCHEMA = (
    "quote string, timestamp timestamp, average double, confidence double"
)

logger = logging.getLogger(__name__)


def shortlist_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Raise the stops, then screen all markets for liquid, low-volatility uptrends and replace the shortlist.

    Stops are raised once per ``as_of``; the screen runs on every call. A shortlist with a later timestamp stays active.
    """
    return steps.run_refresh(Warehouse(spark, data_dir, out_dir), as_of, strategy)


def _read_recent_candles(
    warehouse: Warehouse, as_of: datetime, lookback: timedelta
) -> DataFrame:
    return filter_as_of(
        warehouse.stored_candles().read((as_of - lookback, as_of)), as_of, lookback
    )


def _read_long_window_candles(
    warehouse: Warehouse,
    as_of: datetime,
    strategy: Strategy,
    quotes: DataFrame | None = None,
) -> DataFrame:
    return history.read_latest_candles(
        warehouse.stored_candles(), as_of, strategy.long_rows, strategy, quotes
    )


def _screen_active_trends(
    warehouse: Warehouse, as_of: datetime, strategy: Strategy, measure: str
) -> DataFrame:
    """Run the research screen, computing indicators only for quotes that were active by ``measure`` in the last day."""
    activity = screen.find_active_quotes(
        _read_recent_candles(warehouse, as_of, timedelta(days=1)), as_of, strategy
    )
    active_quotes = materialize_for_join(
        activity.filter(F.col("measure") == measure).select("quote")
    )
    return screen.get_current_trends(
        _read_long_window_candles(warehouse, as_of, strategy, active_quotes), strategy
    )


def screen_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Report the first production screen filter that each market fails."""
    candles = _read_long_window_candles(
        Warehouse(spark, data_dir, out_dir), as_of, strategy
    )
    return screen.build_screening_funnel(
        screen.compute_market_metrics(candles, as_of, strategy), strategy
    )


def shortlist_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | None = None,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Backfill the production screen's results for every historical candle, or only for one UTC ``day``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    candles = warehouse.read("candles")
    if day is None:
        entries = screen.build_historical_shortlists(candles, strategy)
    else:
        day_start, day_end = day_bounds(day)
        entries = screen.build_historical_shortlists(
            filter_as_of(candles, day_end), strategy, since=day_start
        )
    table = warehouse.table(
        "shortlist_history",
        SHORTLIST,
        time_column="timestamp",
        sort_by=["quote", "timestamp"],
    )
    table.replace(entries, day=day)
    return table.read()


def eligible_symbols(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Return the markets whose recent candles pass the screen's freshness, completeness and minimum price checks."""
    return screen.get_eligible_quotes(
        _read_recent_candles(
            Warehouse(spark, data_dir, out_dir), as_of, strategy.lookback
        ),
        as_of,
        strategy,
    )


def liquid_symbols_24h(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = RESEARCH,
) -> DataFrame:
    """Return the markets with fresh data that meet the 24-hour activity threshold, by raw volume and by turnover."""
    recent_candles = _read_recent_candles(
        Warehouse(spark, data_dir, out_dir), as_of, timedelta(days=1)
    )
    return screen.find_active_quotes(recent_candles, as_of, strategy)


def latest_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Return each market's latest price and indicators, which are the inputs to every screen."""
    return indicators.latest(
        _read_long_window_candles(Warehouse(spark, data_dir, out_dir), as_of, strategy),
        ["quote"],
        strategy,
    )


def rolling_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Compute the moving averages, rolling turnover and rolling volatility at every candle of every series."""
    candles = Warehouse(spark, data_dir, out_dir).read("candles")
    slices = indicators.build_series_slices(candles, SERIES_KEY, strategy)
    return indicators.rolling(candles, slices, strategy).select(
        *CANDLE_KEY, *indicators.INDICATORS
    )


def exponential_trend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Compute the short, medium and long exponential moving averages over each series' full history."""
    return smoothing.compute_emas(
        Warehouse(spark, data_dir, out_dir).read("candles"), strategy
    )


def trend_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = RESEARCH,
) -> DataFrame:
    """Rank the liquid markets that are in an uptrend, strongest first, and report their volatility."""
    trends = _screen_active_trends(
        Warehouse(spark, data_dir, out_dir), as_of, strategy, "turnover"
    )
    ranked = screen.rank_by_confidence(
        materialize(trends.withColumn("timestamp", F.lit(as_of)))
    )
    report = ranked.selectExpr(
        "quote", "rank", "average", "volatility_med AS volatility", "ma_short AS ma10"
    )
    return report.sort("rank")


def volume_shortlist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = RESEARCH,
) -> DataFrame:
    """Screen on 24-hour raw volume and a slower short moving average, then overwrite ``research_shortlist``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    trends = _screen_active_trends(warehouse, as_of, strategy, "volume")
    table = warehouse.table("research_shortlist", RESEARCH_SHORTLIST_SCHEMA)
    return table.replace(trends.withColumn("timestamp", F.lit(as_of)))


def _read_watchlist_candles(
    warehouse: Warehouse, as_of: datetime, seconds: int
) -> DataFrame:
    return filter_by_quotes(
        _read_recent_candles(warehouse, as_of, timedelta(seconds=seconds)),
        warehouse.input("watchlist"),
    )


def seed_shortlist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Replace the shortlist with the watchlist coins at their latest prices, to test trading without screening."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    watchlist = warehouse.input("watchlist")
    candles = history.read_latest_candles(
        warehouse.stored_candles(),
        as_of,
        1,
        strategy,
        watchlist,
        all_positive("average"),
    )
    return warehouse.shortlist().publish(
        screen.build_manual_entries(candles, as_of, strategy), as_of
    )


def shortlist_insert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    quote: str,
    price: float,
    as_of: datetime = DEFAULT_ADMISSION_AT,
) -> DataFrame:
    """Manually insert one coin into the active shortlist, with ``price`` as its target, and return the stored list.

    The entry needs no candles, bypasses screening, and stays active until it is read or the next shortlist takes
    effect. An insert missing from the returned list was rejected, with a logged warning and a ``reason`` in
    ``shortlist_inserts``: its quote is 'already_listed', was 'already_read' for this timestamp, or was
    'inserted_later' on this shortlist. Inserts are idempotent.
    """
    if not quote or not 0 < price < math.inf:
        raise ValueError("an insert needs a quote and a positive price")
    warehouse = Warehouse(spark, data_dir, out_dir)
    inserts = warehouse.shortlist_inserts()
    reason = _get_rejection_reason(warehouse, quote, as_of)
    entry = spark.range(1, numPartitions=1).select(
        *map(F.lit, (quote, as_of, price, price, 1, reason))
    )
    inserts.append(
        entry.toDF(*inserts.columns), make_run_id("insert", quote, as_of, float(price))
    )
    if reason:
        logger.warning("%s was not inserted: %s", quote, reason)
    return steps.read_active_shortlist(warehouse, as_of)


def _get_rejection_reason(
    warehouse: Warehouse, quote: str, as_of: datetime
) -> str | None:
    matches_quote = F.col("quote") == quote
    shortlist_store = warehouse.shortlist()
    if (
        not steps.read_active_shortlist(warehouse, as_of)
        .filter(matches_quote)
        .isEmpty()
    ):
        return validity.ALREADY_LISTED
    if (
        not warehouse.shortlist_reads(with_landed=False)
        .read((as_of, as_of))
        .filter(matches_quote)
        .isEmpty()
    ):
        return validity.ALREADY_READ
    next_insert_at, _ = get_time_range(
        steps.get_unread_inserts(warehouse, (as_of, MAX_TIMESTAMP)).filter(
            matches_quote
        ),
        "timestamp",
    )
    has_later_insert = (
        next_insert_at > as_of and shortlist_store.in_force(next_insert_at)[0] <= as_of
    )
    return validity.INSERTED_LATER if has_later_insert else None


def watchlist_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    seconds: int = 7200,
    strategy: Strategy = RESEARCH,
) -> DataFrame:
    """Return per-candle volume for the watchlist coins over a lookback of ``seconds``."""
    candles = _read_watchlist_candles(
        Warehouse(spark, data_dir, out_dir), as_of, seconds
    )
    return filter_traded_series(candles, strategy).select(
        "quote", "timestamp", "volume"
    )


def mid_price_turnover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    seconds: int = 9000,
) -> DataFrame:
    """Compute mid-price turnover for the watchlist coins' recent candles, across all bases and periods."""
    candles = _read_watchlist_candles(
        Warehouse(spark, data_dir, out_dir), as_of, seconds
    )
    return with_mid_price_turnover(candles).sort("quote", "timestamp")


def trend_probe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strategy: Strategy = RESEARCH,
) -> DataFrame:
    """Return each watchlist coin's latest moving averages, with column ``f`` flagging short > medium > long."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    candles = _read_long_window_candles(
        warehouse, as_of, strategy, warehouse.input("watchlist")
    )
    return indicators.latest(candles, ["quote"], strategy).selectExpr(
        "quote",
        "timestamp",
        "average - ma_short AS diff",
        "average",
        "ma_short AS ma10",
        "ma_med AS ma30",
        "ma_long AS ma200",
        "ma_short > ma_med AND ma_med > ma_long AS f",
    )
