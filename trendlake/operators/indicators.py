"""Moving averages, turnover and volatility of candle series.

Window frames are row-based, not time-based: they span gaps, include candles without prices and are truncated when
the series has too few rows. Nulls are ignored, and an aggregate with no non-null input is null.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendlake.functions.prices import candle_range, turnover
from trendlake.operators.candles import get_latest_candles
from trendlake.operators.slices import Slices
from trendlake.settings import Strategy

INDICATORS = ("ma_short", "ma_med", "ma_long", "base_volume_med", "volatility_med")

# Applies an aggregate function to a column over the last N candles.
TrailingAggregator = Callable[[Callable[[Column], Column], Column, int], Column]


def _build_recent_indicators(
    trailing_agg: TrailingAggregator, strategy: Strategy
) -> dict[str, Column]:
    return {
        "ma_short": clamped_mean(trailing_agg, strategy.short_rows),
        "base_volume_med": trailing_agg(F.sum, turnover(), strategy.medium_rows),
        "volatility_med": trailing_agg(F.max, candle_range(), strategy.medium_rows),
    }


def clamped_mean(trailing_agg: TrailingAggregator, rows: int) -> Column:
    """Return the mean price, floored at the minimum so floating-point error cannot make a flat market trend."""
    return F.greatest(
        trailing_agg(F.avg, F.col("average"), rows),
        trailing_agg(F.min, F.col("average"), rows),
    )


def make_sliding_aggregator(window: WindowSpec) -> TrailingAggregator:
    return lambda agg_func, value, rows: agg_func(value).over(
        window.rowsBetween(1 - rows, 0)
    )


def with_moving_averages(
    candles: DataFrame, window: WindowSpec, lengths: dict[str, int], **more: Column
) -> DataFrame:
    """Add a moving average of the price for each entry in ``lengths``, plus ``more`` columns in the same pass.

    Spark recomputes a sliding sum for every row, so only the shortest frame is summed in full. Longer frames combine
    its lagged sums with a remainder. Unlike subtracting cumulative sums, this loses no precision after a price spike.
    """
    block_size = min(lengths.values())
    price = F.coalesce("average", F.lit(0.0))
    partial_aggs = {
        "_block": F.sum(price).over(window.rowsBetween(1 - block_size, 0)),
        "_priced": F.count("average").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    means = {}
    for name, length in lengths.items():
        covered_rows = length - length % block_size
        terms = [
            F.lag("_block", offset, 0.0).over(window)
            for offset in range(block_size, covered_rows, block_size)
        ]
        if covered_rows < length:
            partial_aggs[f"_rest_{name}"] = F.sum(price).over(
                window.rowsBetween(1 - length, -covered_rows)
            )
            terms.append(F.coalesce(f"_rest_{name}", F.lit(0.0)))
        count = F.col("_priced") - F.lag("_priced", length, 0).over(window)
        means[name] = F.try_divide(sum(terms, F.col("_block")), count)
    return (
        candles.withColumns(partial_aggs | more).withColumns(means).drop(*partial_aggs)
    )


def trending(
    short_col: str = "ma_short", medium_col: str = "ma_med", long_col: str = "ma_long"
) -> Column:
    """Return whether price > short > medium > long moving average, or null if the result depends on a null."""
    return (
        (F.col("average") > F.col(short_col))
        & (F.col(short_col) > F.col(medium_col))
        & (F.col(medium_col) > F.col(long_col))
    )


def confidence() -> Column:
    """Return the ratio of the price to its medium moving average."""
    return F.try_divide("average", "ma_med")


def build_series_slices(
    candles: DataFrame, keys: Sequence[str], strategy: Strategy, ahead: int = 0
) -> Slices:
    """Split each series into slices with enough lookback for the strategy's window frames."""
    return Slices(
        candles, keys, ["timestamp"], behind=max(strategy.long_rows - 1, 1), ahead=ahead
    )


def get_indicator_column_names(variant: Strategy) -> dict[str, str]:
    """Map each indicator to its ``rolling`` output column for a variant. Variants with equal frames share columns."""
    medium_rows = variant.medium_rows
    suffixes = {
        "ma_short": variant.short_rows,
        "ma_long": f"{medium_rows}_{variant.long_rows}",
    }
    return {name: f"{name}_{suffixes.get(name, medium_rows)}" for name in INDICATORS}


def _with_variants(
    candles: DataFrame, window: WindowSpec, variants: Sequence[Strategy]
) -> DataFrame:
    lengths = defaultdict(dict)
    recent_cols = defaultdict(dict)
    for variant in variants:
        col_names, medium_rows = (
            get_indicator_column_names(variant),
            variant.medium_rows,
        )
        lengths[medium_rows] |= {
            col_names["ma_med"]: medium_rows,
            col_names["ma_long"]: variant.long_rows,
        }
        recent_cols[medium_rows] |= {
            col_names[name]: expr
            for name, expr in _build_recent_indicators(
                make_sliding_aggregator(window), variant
            ).items()
        }
    for medium_rows in lengths:
        candles = with_moving_averages(
            candles, window, lengths[medium_rows], **recent_cols[medium_rows]
        )
    return candles


def rolling(
    candles: DataFrame,
    slices: Slices,
    strategy: Strategy,
    variants: Sequence[Strategy] = (),
    **more: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add rolling indicators to every candle, plus any ``more`` columns over the same window.

    Indicators for ``variants`` are added in the same pass; see ``get_indicator_column_names``. A frame shared by
    several variants is summed only once.
    """

    def add_indicators(df: DataFrame, window: WindowSpec) -> DataFrame:
        extra_cols = {name: build_column(window) for name, build_column in more.items()}
        lengths = {"ma_med": strategy.medium_rows, "ma_long": strategy.long_rows}
        df = _with_variants(df, window, variants)
        return with_moving_averages(
            df,
            window,
            lengths,
            **_build_recent_indicators(make_sliding_aggregator(window), strategy),
            **extra_cols,
        )

    return slices.rolling(candles, add_indicators)


def latest(candles: DataFrame, keys: Sequence[str], strategy: Strategy) -> DataFrame:
    """Return the ``timestamp``, ``average``, ``volume`` and indicators at the latest candle of each series."""
    return aggregate_by_age(
        get_latest_candles(candles, keys, strategy.long_rows), keys, strategy
    )


def aggregate_by_age(
    ranked_candles: DataFrame, keys: Sequence[str], strategy: Strategy
) -> DataFrame:
    """Compute ``latest`` for candles that already have an ``age``, using one aggregation and no sliding window."""

    def trailing_agg(
        agg_func: Callable[[Column], Column], value: Column, rows: int
    ) -> Column:
        return agg_func(F.when(F.col("age") <= rows, value))

    latest_cols = {
        name: trailing_agg(F.max, F.col(name), 1)
        for name in ("timestamp", "average", "volume")
    }
    agg_exprs = latest_cols | _build_recent_indicators(trailing_agg, strategy)
    agg_exprs["ma_med"] = trailing_agg(F.avg, F.col("average"), strategy.medium_rows)
    agg_exprs["ma_long"] = trailing_agg(F.avg, F.col("average"), strategy.long_rows)
    return ranked_candles.groupBy(*keys).agg(
        *(agg_exprs[name].alias(name) for name in (*latest_cols, *INDICATORS))
    )
