"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES_SETTING = "spark.trendlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20
_SALT_COLUMN = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a stored ``lookup_df`` with unique keys. Broadcast it if small, otherwise use a salted join."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with unique keys, salting each key with a hash of the ``spread_by`` column.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(spread_by), F.lit(num_salts))
    )
    salted_lookup_df = (
        salted_df.select(*join_keys, _SALT_COLUMN)
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of a stored, flat-schema table is within ``spark.trendlake.broadcastBytes``."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    variable_widths = [
        F.nvl(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    size_bytes = df.agg(
        F.sum(sum(variable_widths, F.lit(8 * (len(df.columns) + 1))))
    ).first()[0]
    return (size_bytes or 0) <= max_bytes
