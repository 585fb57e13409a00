"""Exponential moving averages (EMAs) over full candle series."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.bundles import (
    mark_group_starts,
    map_bundles,
    column_to_numpy,
    sort_table,
)
from trendlake.operators.slices import Slices
from trendlake.settings import Strategy
from trendlake.sources.schemas import CANDLE_KEY, SERIES_KEY

_SLICE_KEY = (*SERIES_KEY, "slice")
_SLICE_SCHEMA = "base string, quote string, period int, slice int"


def compute_emas(candles: DataFrame, strategy: Strategy) -> DataFrame:
    """Compute ``ema_short``, ``ema_med`` and ``ema_long`` for every candle with a positive average.

    EMAs are first computed independently per slice. The recurrence is linear, so the full-series EMA differs only
    by the offset at the start of the slice, decayed once per candle. That correction is added afterwards.
    """
    spans = {
        "ema_short": strategy.short_rows,
        "ema_med": strategy.medium_rows,
        "ema_long": strategy.long_rows,
    }
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    ema_schema = ", ".join(f"{name} double" for name in spans)
    prices_df = candles.filter(F.col("average") > 0).select(*CANDLE_KEY, "average")
    slices = Slices(prices_df, SERIES_KEY, ["timestamp"])

    def compute_bundle_emas(bundle: pa.Table) -> pa.Table:
        table = sort_table(bundle, CANDLE_KEY)
        prices = pd.Series(column_to_numpy(table, "average")).groupby(
            mark_group_starts(table, _SLICE_KEY).cumsum()
        )
        derived_cols = {
            "first_price": prices.transform("first"),
            "steps": prices.cumcount() + 1,
        }
        derived_cols |= {
            name: prices.ewm(span=span, adjust=False).mean()
            for name, span in spans.items()
        }
        key_cols = {name: table[name] for name in (*_SLICE_KEY, "timestamp")}
        return pa.table(
            key_cols
            | {name: values.to_numpy() for name, values in derived_cols.items()}
        )

    def compute_slice_emas(tagged_df: DataFrame) -> DataFrame:
        schema = f"{_SLICE_SCHEMA}, timestamp timestamp, first_price double, steps bigint, {ema_schema}"
        return map_bundles(slices, [tagged_df], compute_bundle_emas, schema)

    tagged_df = slices.tag(prices_df)
    if not slices.split:
        return compute_slice_emas(tagged_df).select(*CANDLE_KEY, *spans)

    def compute_start_offsets(slice_ends: pd.DataFrame) -> pd.DataFrame:
        slice_ends = slice_ends.sort_values("slice")
        first_price = slice_ends["first_price"].to_numpy()
        steps = slice_ends["steps"].to_numpy()
        for name, decay in decays.items():
            last_local_ema = slice_ends[name].to_numpy()
            offsets = np.zeros(len(slice_ends))
            for i in range(1, len(slice_ends)):
                offsets[i] = (
                    last_local_ema[i - 1]
                    + offsets[i - 1] * decay ** steps[i - 1]
                    - first_price[i]
                )
            slice_ends[name] = offsets
        return slice_ends[[*_SLICE_KEY, *decays]]

    offsets_df = (
        compute_slice_emas(tagged_df.filter("last_slice > 0"))
        .groupBy(*_SLICE_KEY)
        .agg(
            *(
                F.max_by(name, "steps").alias(name)
                for name in ("first_price", "steps", *spans)
            )
        )
        .groupBy(*SERIES_KEY)
        .applyInPandas(compute_start_offsets, f"{_SLICE_SCHEMA}, {ema_schema}")
        .select(*_SLICE_KEY, F.struct(*spans).alias("gap"))
    )

    def correct_ema(name: str) -> Column:
        return F.col(name) + F.coalesce(
            F.col("gap")[name] * F.pow(F.lit(decays[name]), "steps"), F.lit(0.0)
        )

    return (
        compute_slice_emas(tagged_df)
        .join(F.broadcast(offsets_df), list(_SLICE_KEY), "left")
        .select(*CANDLE_KEY, *(correct_ema(name).alias(name) for name in spans))
    )
