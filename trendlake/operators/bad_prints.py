"""Fit a baseline profile for each series and flag anomalous candles."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from trendlake.operators.candles import build_quality_checks
from trendlake.operators.slices import Slices
from trendlake.session import materialize
from trendlake.sources.schemas import CANDLE_KEY, SERIES_KEY

# Minimum spread for each anomaly metric (all are log ratios). Without this floor,
# the first move in a flat market would get an infinite anomaly score.
MIN_SPREADS = {"range_spike": 0.001, "price_jump": 0.001, "volume_spike": 0.25}
INVALID_REASONS = ("not_positive", "inverted", "outside_range", "negative_volume")
PROFILE_SCHEMA = (
    "base string, quote string, period int, typical array<double>, spread array<double>"
)

_CONTEXT_ROWS = 3
_MIN_CANDLES = 30


def compute_candle_metrics(candles: DataFrame) -> DataFrame:
    """Return each candle's ``measures``, in ``MIN_SPREADS`` order, and its first failed check as ``impossible``.

    Price and volume are compared with the median of the preceding few candles, so a spike does not cause a false
    positive on the next candle, and no lookahead is needed.
    """

    def with_metrics(df: DataFrame, window: WindowSpec) -> DataFrame:
        def log_ratio_to_median(name: str) -> Column:
            lagged = (
                F.lag(name, offset).over(window)
                for offset in range(1, _CONTEXT_ROWS + 1)
            )
            recent_values = F.sort_array(
                F.filter(F.array(*lagged), lambda value: value > 0)
            )
            return F.log(
                F.try_divide(
                    name, F.get(recent_values, F.shiftright(F.size(recent_values), 1))
                )
            )

        metrics = F.array(
            F.log(F.try_divide("high", "low")),
            F.abs(log_ratio_to_median("average")),
            log_ratio_to_median("volume"),
        )
        return df.withColumn("measures", metrics)

    checks = build_quality_checks()
    invalid_reason = F.coalesce(
        *(F.when(checks[name], name) for name in INVALID_REASONS)
    )
    candle_metrics = Slices(
        candles, SERIES_KEY, ["timestamp"], behind=_CONTEXT_ROWS
    ).rolling(candles, with_metrics)
    return candle_metrics.select(
        *CANDLE_KEY, "measures", invalid_reason.alias("impossible")
    )


def fit_profiles(candle_metrics: DataFrame) -> DataFrame:
    """Compute each metric's median (``typical``) and its distance to the 90th percentile (``spread``) per series.

    Quantiles are robust to the outliers being detected. Short series fall back to the median profile for their period.
    """
    metric_indices = range(len(MIN_SPREADS))
    valid_metrics = F.when(F.isnull("impossible"), F.col("measures"))
    quantiles = [
        F.percentile_approx(valid_metrics[i], [0.5, 0.9], 1000) for i in metric_indices
    ]
    series_profiles = materialize(
        candle_metrics.groupBy(*SERIES_KEY).agg(
            (F.count(valid_metrics) >= _MIN_CANDLES).alias("is_long"),
            F.array(*(pair[0] for pair in quantiles)).alias("typical"),
            F.array(*(pair[1] - pair[0] for pair in quantiles)).alias("spread"),
        )
    )
    stats = ("typical", "spread")
    medians = (
        F.array(
            *(F.percentile_approx(F.col(stat)[i], 0.5) for i in metric_indices)
        ).alias(stat)
        for stat in stats
    )
    pooled_profiles = (
        series_profiles.filter("is_long")
        .groupBy("period")
        .agg(F.struct(*medians).alias("pooled"))
    )
    fallback = F.when(~F.col("is_long"), F.col("pooled"))
    return series_profiles.join(pooled_profiles, "period", "left").select(
        *SERIES_KEY, *(F.coalesce(fallback[stat], stat).alias(stat) for stat in stats)
    )


def flag_anomalies(
    candle_metrics: DataFrame, profiles: DataFrame, max_score: float
) -> DataFrame:
    """Return candles that are invalid or have a metric more than ``max_score`` spreads above its median.

    ``reason`` names the failed check or the highest-scoring metric, and ``score`` is that metric's distance in spreads.
    """

    def score_metric(index: int, reason: str) -> Column:
        spread = F.greatest(F.col("spread")[index], F.lit(MIN_SPREADS[reason]))
        score = (F.col("measures")[index] - F.col("typical")[index]) / spread
        return F.struct(score.alias("score"), F.lit(reason).alias("reason"))

    top_metric = F.greatest(
        *(score_metric(i, reason) for i, reason in enumerate(MIN_SPREADS))
    )
    return (
        candle_metrics.join(profiles, list(SERIES_KEY), "left")
        .filter(F.isnotnull("impossible") | (top_metric["score"] > max_score))
        .select(
            *CANDLE_KEY,
            F.coalesce("impossible", top_metric["reason"]).alias("reason"),
            F.when(F.isnull("impossible"), top_metric["score"]).alias("score"),
        )
    )
