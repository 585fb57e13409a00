"""Backtest the trading rules against historical signals."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators import indicators, tracking
from trendlake.operators.admission import admit_non_overlapping
from trendlake.operators.bundles import (
    mark_group_starts,
    map_bundles,
    column_to_numpy,
    sort_table,
)
from trendlake.operators.trends import filter_priced_candles
from trendlake.session import materialize
from trendlake.settings import Strategy

CANDLE_POSITION_COLUMNS = ("quote", "open_at", "open", "target", "close_at", "close")


def compare_stops(
    entries: DataFrame, ticks: DataFrame, stops_bps: Sequence[int], strategy: Strategy
) -> DataFrame:
    """Simulate each entry independently at each stop distance (in basis points) and aggregate by quote and distance."""
    variants = entries.select(
        "quote",
        "timestamp",
        "target",
        F.explode(F.lit(list(stops_bps))).alias("stop_bps"),
    )
    variants = variants.withColumn("stop_factor", 1 - F.col("stop_bps") / 10_000)
    return_ratio = F.try_divide("close", "open")
    return (
        tracking.follow(
            tracking.entries_to_positions(variants, strategy), ticks, strategy
        )
        .filter(F.isnotnull("open"))
        .groupBy("quote", "stop_bps")
        .agg(
            F.count("*").alias("entered"),
            F.count("close").alias("closed"),
            F.count_if(return_ratio > 1).alias("wins"),
            F.avg(return_ratio).alias("mean_ratio"),
        )
    )


def replay_queue(entries: DataFrame, ticks: DataFrame, strategy: Strategy) -> DataFrame:
    """Return the entries that arrive while their market has no active position, with their outcomes.

    Each entry's outcome is independent of the others, so all are simulated in parallel. Only admission is
    sequential, and it needs just the start and end times.
    """
    candidates = tracking.entries_to_positions(
        entries.select("quote", "timestamp", "target"), strategy
    )
    outcomes = tracking.follow_in_time(candidates, ticks, strategy).select(
        "quote",
        "timestamp",
        "status",
        "open_at",
        "open",
        "target",
        tracking.ended_at().alias("ended_at"),
        "close",
    )
    return admit_non_overlapping(
        materialize(outcomes), ["quote"], "timestamp", F.col("ended_at")
    )


def backtest_on_candles(candles: DataFrame, strategy: Strategy) -> DataFrame:
    """Enter on trending candles with a full history, one position per quote, and exit below the trailing stop.

    As in ``replay_queue``, each signal is simulated independently and kept only if its quote has no open position.
    """
    priced = filter_priced_candles(candles, strategy)
    slices = indicators.build_series_slices(priced, ["quote"], strategy)
    with_indicators = indicators.rolling(
        priced, slices, strategy, oldest=F.lag("average", strategy.long_rows - 1).over
    )
    signal = F.coalesce(F.isnotnull("oldest") & indicators.trending(), F.lit(False))
    # Represent each candle as a candidate position, so it shares a schema with positions from earlier slices.
    position_columns = {
        "is_held": signal,
        "is_candle": F.lit(True),
        "open_at": F.col("timestamp"),
        "open": F.col("average"),
        "target": F.col("average") * strategy.stop_factor,
        "close_at": F.lit(None).cast("timestamp"),
        "close": F.lit(None).cast("double"),
    }
    candidates = slices.reusable(
        slices.tag(with_indicators)
        .withColumns(position_columns)
        .select("quote", "slice", "last_slice", *position_columns)
    )

    def simulate(df: DataFrame) -> DataFrame:
        return materialize(
            map_bundles(
                slices,
                [df],
                partial(_simulate_positions, strategy=strategy),
                candidates.schema,
            )
        )

    needs_next_slice = F.isnull("close_at") & (F.col("slice") < F.col("last_slice"))
    pass_results = [simulate(candidates)]
    # The stop compounds on every candle, so positions rarely span more than two slices.
    while (
        slices.split
        and not (open_positions := pass_results[-1].filter(needs_next_slice)).isEmpty()
    ):
        open_positions = open_positions.withColumns(
            {"slice": F.col("slice") + 1, "is_candle": F.lit(False)}
        )
        next_candles = candidates.join(
            open_positions, slices.partition, "left_semi"
        ).withColumn("is_held", F.lit(False))
        pass_results.append(simulate(next_candles.unionByName(open_positions)))
    outcomes = (
        reduce(DataFrame.unionByName, pass_results)
        .filter(~needs_next_slice)
        .select(*CANDLE_POSITION_COLUMNS)
    )
    return admit_non_overlapping(outcomes, ["quote"], "open_at", F.col("close_at"))


def _simulate_positions(bundle: pa.Table, strategy: Strategy) -> pa.Table:
    """Advance all open positions by one candle per vectorized step, until each exits or its slice ends."""
    table = sort_table(bundle, ["quote", "slice", "open_at"])
    prices = column_to_numpy(table, "open")
    candle_indices = np.flatnonzero(column_to_numpy(table, "is_candle"))
    is_slice_start = mark_group_starts(table, ["quote", "slice"])
    position_indices = np.flatnonzero(column_to_numpy(table, "is_held"))
    slice_ends = np.append(np.flatnonzero(is_slice_start), len(table))[
        is_slice_start.cumsum()[position_indices]
    ]
    cursors = np.append(candle_indices, len(table))[
        candle_indices.searchsorted(position_indices, "right")
    ]
    stops = column_to_numpy(table, "target")[position_indices]
    active = np.flatnonzero(cursors < slice_ends)
    while len(active := active[prices[cursors[active]] >= stops[active]]):
        for _ in range(max(strategy.period // strategy.refresh_seconds, 1)):
            stops[active] = np.maximum(
                strategy.stop_factor * prices[cursors[active]],
                strategy.rise_factor * stops[active],
            )
        cursors[active] += 1
        active = active[cursors[active] < slice_ends[active]]
    entries = table.take(position_indices)
    exits = table.take(pa.array(cursors, mask=cursors >= slice_ends))
    outcome_columns = {
        "target": pa.array(stops),
        "close_at": exits["open_at"],
        "close": exits["open"],
    }
    return pa.table(dict(zip(entries.column_names, entries.columns)) | outcome_columns)
