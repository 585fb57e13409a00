"""Jobs that ingest market lists and candles, run data quality checks and maintain the candle store."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.clock import day_bounds
from trendlake.operators import candles, charts, tickers
from trendlake.operators.ledger import is_unclosed
from trendlake.plans import history, loads, steps
from trendlake.settings import (
    DEFAULT_FIRST_REFRESH,
    DEFAULT_LAST_REFRESH,
    PRODUCTION,
    Strategy,
)
from trendlake.sources.compaction import compact
from trendlake.sources.schemas import CANDLE_COLUMNS, CANDLE_KEY, CANDLE_LAYOUT, CANDLES
from trendlake.sources.table import make_run_id
from trendlake.sources.warehouse import Warehouse

ARCHIVE_APPENDS = 3


def market_universe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Return which markets appear in the exchange's market lists, and when. Invalid documents are quarantined."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return steps.extract_valid_markets(
        warehouse, warehouse.input("raw_tickers"), strategy
    )


def resume_cursors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_FIRST_REFRESH,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Compute the time range of the next incremental fetch for each listed market.

    Once a load or cycle has persisted the series extents, candles are read only if a listed market has data after
    ``as_of``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    market_lists = tickers.parse_market_lists(
        warehouse.input("raw_tickers").filter(F.col("run_at") <= as_of)
    )
    markets = tickers.get_listed_markets(market_lists, strategy.base)
    latest_keys = history.read_latest_candle_keys(
        warehouse.stored_candles(), markets, as_of, strategy
    )
    return candles.compute_fetch_ranges(markets, latest_keys, as_of, strategy)


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every fetched version of each candle, with the ID of its source response."""
    responses = charts.parse_responses(
        Warehouse(spark, data_dir).input("raw_charts").distinct()
    )
    return charts.explode_candle_versions(responses).select(
        "fetch_id", "element_idx", *CANDLE_COLUMNS
    )


def ingest_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count responses, failures and candles per series. Rejected responses are quarantined."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    with steps.checked_responses(warehouse, warehouse.input("raw_charts")) as responses:
        return charts.summarize_responses(responses)


def candle_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append candles from newly landed responses to the store and return it. Deduplication is first-write-wins."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    loads.load_candles(warehouse, with_report=False)
    return warehouse.candles().read()


def candle_catch_up(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load as in ``candle_ingest``, and return this job's statistics and high-water mark per load and series."""
    return loads.load_candles(Warehouse(spark, data_dir, out_dir))


def fetch_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_LAST_REFRESH,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Run the scheduled cycle: list markets, ingest their new candles, raise stops and replace the shortlist.

    Returns one row per listed or shortlisted quote with the number of candles ``added``, its new shortlist entry and
    the highest stop among its unclosed trades. Only newly landed files are parsed. Candle writes and stop raises are
    idempotent for a given ``as_of``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    listed_markets, new_candles = loads.load_listed_candles(warehouse, as_of, strategy)
    shortlist_entries = steps.run_refresh(warehouse, as_of, strategy)

    unclosed_trades = warehouse.ledger().trades().filter(is_unclosed(strategy))
    return (
        listed_markets.select("quote")
        .join(shortlist_entries, "quote", "full")
        .join(
            new_candles.groupBy("quote").agg(F.count("*").alias("added")),
            "quote",
            "left",
        )
        .join(
            unclosed_trades.groupBy("quote").agg(F.max("target").alias("trade_target")),
            "quote",
            "left",
        )
        .fillna(0, ["added"])
        .select("quote", "added", "average", "target", "confidence", "trade_target")
    )


def candle_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find gaps in each candle series. Incremental fetches only move forward and never backfill them."""
    return candles.find_gaps(Warehouse(spark, data_dir, out_dir).read("candles"))


def candle_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count data quality failures per stored series and write the invalid candles to ``candle_faults``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    stored = warehouse.read("candles")
    warehouse.table("candle_faults", f"{CANDLES}, faults array<string>").replace(
        candles.find_invalid_candles(stored)
    )
    return candles.count_quality_failures(stored)


def candle_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find candles that the exchange revised after their first version was stored."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    responses = charts.parse_responses(warehouse.input("raw_charts").distinct())
    return charts.find_revisions(responses, warehouse.read("candles"))


def candle_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | None = None,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Write hourly, four-hour and daily rollups to ``rolled_candles``, for the full history or one UTC ``day``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    source_candles = (
        warehouse.candles()
        .read(day and day_bounds(day))
        .filter(F.col("period") == strategy.period)
    )
    rollup_table = warehouse.table(
        "rolled_candles",
        f"{CANDLES}, n_candles bigint",
        time_column="timestamp",
        sort_by=CANDLE_LAYOUT,
    )
    rollup_table.replace(candles.rollup(source_candles), day=day)
    return rollup_table.read()


def compact_candles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """Compact the candle store, or one UTC ``day`` partition, into a few large files and return its inventory."""
    store = Warehouse(spark, data_dir, out_dir).candles()
    compact(store, day)
    return candles.summarize_daily_inventory(store.read())


def candle_store_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the landed candles to ``candle_archive`` in resumable batches, compact it and return its inventory."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    archive = warehouse.table(
        "candle_archive", CANDLES, time_column="timestamp", sort_by=CANDLE_LAYOUT
    )
    landed_candles = warehouse.input("candles")
    for bucket in range(ARCHIVE_APPENDS):
        batch = landed_candles.filter(
            F.pmod(F.xxhash64(*CANDLE_KEY), F.lit(ARCHIVE_APPENDS)) == bucket
        )
        archive.append(batch, make_run_id("copy", bucket))
    compact(archive)
    return candles.summarize_daily_inventory(archive.read())
