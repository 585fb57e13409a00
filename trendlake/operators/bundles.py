"""Run vectorized code on slices, for the few recurrences that window functions cannot express.

For low-volume markets, the overhead of one Python call per market would exceed the work itself. Slices are therefore
hash-partitioned into enough bundles that full slices rarely collide. Each bundle is sent to Python as one Arrow table.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake.operators.slices import Slices


def map_bundles(
    slices: Slices,
    tagged: Sequence[DataFrame],
    compute: Callable[..., pa.Table],
    schema: StructType | str,
    more_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute`` to each bundle of one slice-tagged DataFrame, or to the cogrouped bundles of two.

    Rows with equal keys, slice and ``more_keys`` share a bundle and are passed to ``compute`` in no particular order.
    """
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    # Input timestamps carry the session time zone, but output timestamps must be UTC.
    arrow_schema = to_arrow_schema(schema)
    parallelism = tagged[0].sparkSession.sparkContext.defaultParallelism
    num_bundles = 4 * max(parallelism, math.ceil(slices.row_count / slices.size))
    bundle_id = F.pmod(
        F.xxhash64(*slices.keys, "slice", *more_keys), F.lit(num_bundles)
    ).alias("bundle")
    # Re-alias the columns to avoid ambiguous references when both sides of a cogroup come from the same DataFrame.
    first_df, *other_dfs = (
        df.select(*(F.col(name).alias(name) for name in df.columns), bundle_id)
        for df in tagged
    )

    def compute_and_cast(*tables: pa.Table) -> pa.Table:
        return compute(*tables).select(arrow_schema.names).cast(arrow_schema)

    if not other_dfs:
        return first_df.groupBy("bundle").applyInArrow(
            lambda table: compute_and_cast(table), schema
        )
    cogrouped = first_df.groupBy("bundle").cogroup(other_dfs[0].groupBy("bundle"))
    return cogrouped.applyInArrow(
        lambda left, right: compute_and_cast(left, right), schema
    )


def sort_table(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    return table.combine_chunks().sort_by([(column, "ascending") for column in columns])


def column_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    """Convert a column to a NumPy array, with timestamps as epoch microseconds and null doubles as NaN."""
    values = table[column]
    return (
        values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values
    ).to_numpy()


def mark_group_starts(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of the first row of each group in a sorted table. The grouping ``columns`` must be non-null."""
    is_start = np.zeros(len(table), dtype=bool)
    is_start[:1] = True
    if len(table) > 1:
        for column in columns:
            is_start[1:] |= pc.not_equal(
                table[column][1:], table[column][:-1]
            ).to_numpy()
    return is_start


def get_group_ranges(table: pa.Table, columns: Sequence[str]) -> dict[tuple, slice]:
    """Map each distinct value of ``columns`` to its row range in a sorted table."""
    starts = np.flatnonzero(mark_group_starts(table, columns))
    keys = zip(*(table[column].take(starts).to_pylist() for column in columns))
    return dict(
        zip(keys, map(slice, starts.tolist(), [*starts[1:].tolist(), len(table)]))
    )
