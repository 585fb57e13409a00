"""Build labelled examples for model training.

Each example has ``features``, the time they became available (``known_at``) and the time its label became available
(``settled_at``). Splitting on both timestamps prevents future data from leaking into training.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from trendlake.functions.clock import add_duration
from trendlake.functions.prices import (
    bid_changed,
    candle_range,
    entry_spread,
    all_positive,
)
from trendlake.operators import indicators
from trendlake.operators.candles import filter_traded_series
from trendlake.operators.intervals import join_as_of
from trendlake.operators.ledger import is_settled
from trendlake.operators.slices import Slices, nearest_non_null
from trendlake.operators.trends import filter_priced_candles
from trendlake.settings import Strategy
from trendlake.sources.schemas import MESSAGE_KEY, MESSAGE_ORDER

# Log returns much larger than this saturate when scaled, so an outlier price cannot dominate the model fit.
TYPICAL_MOVE = 0.005


def _scaled_log_return(price_col: str, reference_col: str) -> Column:
    """Compute the log return from ``reference_col`` to ``price_col``, tanh-scaled to [-1, 1]; 0 if either is null."""
    return F.coalesce(
        F.tanh(F.log(F.try_divide(price_col, reference_col)) / TYPICAL_MOVE), F.lit(0.0)
    )


def _compute_momentum(candles: DataFrame, strategy: Strategy) -> DataFrame:
    priced_candles = filter_priced_candles(candles, strategy)
    return indicators.rolling(
        priced_candles,
        indicators.build_series_slices(priced_candles, ["quote"], strategy),
        strategy,
        before=F.lag("average").over,
        oldest=F.lag("average", strategy.medium_rows - 1).over,
    )


def build_direction_examples(
    candles: DataFrame, horizon: timedelta, strategy: Strategy
) -> DataFrame:
    """Label candles that have a full medium window of history by whether the price ``rose`` one ``horizon`` later."""
    future_prices = filter_priced_candles(candles, strategy).select(
        "quote",
        add_duration("timestamp", -horizon).alias("timestamp"),
        F.col("timestamp").alias("settled_at"),
        F.col("average").alias("later"),
    )
    is_flat = (F.abs(_scaled_log_return("average", "ma_med")) < 1e-9).cast("double")
    features = F.array(
        _scaled_log_return("average", "before"),
        _scaled_log_return("average", "ma_short"),
        _scaled_log_return("average", "ma_med"),
        is_flat,
    )
    return (
        _compute_momentum(candles, strategy)
        .filter(F.isnotnull("oldest"))
        .join(future_prices, ["quote", "timestamp"])
        .withColumns(
            {
                "rose": F.col("later") > F.col("average"),
                "features": features,
                "known_at": F.col("timestamp"),
            }
        )
        .select("quote", "timestamp", "rose", "features", "known_at", "settled_at")
    )


def build_trade_examples(
    trades: DataFrame, candles: DataFrame, strategy: Strategy
) -> DataFrame:
    """Label settled trades with ``won``, using entry slippage and the last completed candle's momentum as features."""
    entries = trades.filter(
        (F.col("base") == strategy.base) & is_settled() & all_positive("open_average")
    ).select(
        "id",
        "quote",
        (F.col("close") > F.col("open")).alias("won"),
        _scaled_log_return("open", "open_average").alias("slippage"),
        F.col("open_at").alias("known_at"),
        F.greatest("open_at", "close_at").alias("settled_at"),
    )
    momentum = _compute_momentum(candles, strategy).select(
        "quote",
        add_duration("timestamp", timedelta(seconds=strategy.period)).alias("known_at"),
        F.array(
            _scaled_log_return("average", "ma_short"),
            _scaled_log_return("average", "ma_med"),
        ).alias("momentum"),
    )
    features = F.concat(F.array("slippage"), F.coalesce("momentum", F.lit([0.0, 0.0])))
    examples = join_as_of(entries, momentum, "quote", "known_at")
    return examples.select(
        "id", "won", features.alias("features"), "known_at", "settled_at"
    )


def build_range_examples(candles: DataFrame, strategy: Strategy) -> DataFrame:
    """Label each valid candle with its ``actual`` range.

    The features are the previous range and the short and medium moving averages of preceding ranges.
    """
    ranges = (
        filter_traded_series(candles, strategy)
        .filter(all_positive("low") & (F.col("high") >= F.col("low")))
        .select("quote", "timestamp", candle_range().alias("actual"))
    )

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        window_sizes = (1, strategy.short_rows, strategy.medium_rows)
        means = F.array(
            *(
                F.avg("actual").over(window.rowsBetween(-size, -1))
                for size in window_sizes
            )
        )
        has_history = F.lag("actual", strategy.medium_rows).over(window).isNotNull()
        return df.withColumn("features", F.when(has_history, means))

    return (
        Slices(ranges, ["quote"], ["timestamp"], behind=strategy.medium_rows)
        .rolling(ranges, add_features)
        .filter(F.isnotnull("features"))
        .withColumns({"known_at": F.col("timestamp"), "settled_at": F.col("timestamp")})
    )


def build_bid_move_examples(ticks: DataFrame, strategy: Strategy) -> DataFrame:
    """Label ticks followed by a bid change with ``rose``, using size imbalance and a wide-spread flag as features."""
    valid_ticks = ticks.filter(all_positive("bid", "ask", "bid_size", "ask_size")).drop(
        "kind"
    )
    imbalance = (F.col("bid_size") - F.col("ask_size")) / (
        F.col("bid_size") + F.col("ask_size")
    )
    is_wide_spread = (entry_spread() > strategy.max_spread).cast("double")
    # Only the last duplicate of a tick can be followed by a different bid, so each tick is counted once.
    slices = Slices(valid_ticks, ["market"], MESSAGE_ORDER)
    return (
        slices.running(
            slices.thinned(valid_ticks),
            backwards=True,
            next=nearest_non_null(F.struct("bid", "ts")),
        )
        .filter(bid_changed(F.col("next.bid")))
        .select(
            *MESSAGE_KEY,
            (F.col("next.bid") > F.col("bid")).alias("rose"),
            F.array(imbalance, is_wide_spread).alias("features"),
            F.col("ts").alias("known_at"),
            F.greatest("ts", "next.ts").alias("settled_at"),
        )
    )
