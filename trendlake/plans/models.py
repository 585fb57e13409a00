"""Training and scoring jobs for price and trade models. Each model is saved under ``models`` and reloaded to score."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import bad_prints, features, learning
from trendlake.session import materialize
from trendlake.settings import DEFAULT_AS_OF, DEFAULT_TRAIN_UNTIL, PRODUCTION, Strategy
from trendlake.sources.warehouse import Warehouse


def direction_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Model the probability that a coin's price is higher an hour later, and score candles from ``train_until`` on."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    examples = features.build_direction_examples(
        warehouse.read("candles"), timedelta(hours=1), strategy
    )
    return learning.probabilities(
        examples,
        "rose",
        train_until,
        warehouse.new_model_dir("direction"),
        penalty=0.001,
    )


def trade_win_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Train a profitability classifier on closed trades, and score those opened from ``train_until`` on."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    examples = features.build_trade_examples(
        warehouse.read("trades"), warehouse.read("candles"), strategy
    )
    return learning.probabilities(
        examples, "won", train_until, warehouse.new_model_dir("trade_win"), penalty=0.01
    )


def bid_move_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recording: str = "ticks",
    train_until: datetime = DEFAULT_AS_OF,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Train a classifier on top-of-book sizes to predict the direction of the next bid move, for entry timing."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    examples = features.build_bid_move_examples(warehouse.read(recording), strategy)
    return learning.probabilities(
        examples, "rose", train_until, warehouse.new_model_dir("bid_move")
    )


def range_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Forecast each candle's price range from earlier candles, for use as a forward-looking volatility filter."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    examples = features.build_range_examples(warehouse.read("candles"), strategy)
    return learning.fit_and_forecast(
        examples, "actual", train_until, warehouse.new_model_dir("range")
    )


def market_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    segments: int = 4,
    strategy: Strategy = PRODUCTION,
) -> DataFrame:
    """Cluster markets by turnover and volatility, so that screening thresholds can be set per segment."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    profiles = materialize(
        learning.build_market_profiles(warehouse.read("candles"), strategy)
    )
    model_table = warehouse.table("models/segments", learning.SEGMENT_MODEL_SCHEMA)
    return learning.assign_segments(
        profiles, model_table.replace(learning.fit_segments(profiles, segments))
    )


def bad_print_detector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_score: float = 8.0,
) -> DataFrame:
    """Fit a baseline candle profile per series, and return the outliers and invalid candles that distort screening."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    metrics = materialize(bad_prints.compute_candle_metrics(warehouse.read("candles")))
    model_table = warehouse.table("models/candle_shapes", bad_prints.PROFILE_SCHEMA)
    return bad_prints.flag_anomalies(
        metrics, model_table.replace(bad_prints.fit_profiles(metrics)), max_score
    )
