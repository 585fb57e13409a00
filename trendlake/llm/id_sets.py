"""Bitmap joins between id sets and DataFrames that are too expensive to shuffle.

An id set is stored as a bitmap with one 64-bit word per non-empty range of 64 ids. With dense ids, a 16 MB broadcast
covers 44 million rows regardless of selectivity. The bitmap's size is checked, and one too large to broadcast falls
back to a shuffle join with the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.skew import broadcast_if_small
from trendlake.session import materialize


def semi_join(df: DataFrame, ids_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose ``key`` is in ``ids_df``. Duplicate ids have no effect, and null keys never match."""
    return _bitmap_join(df, ids_df.select(key), key, "left_semi")


def anti_join(df: DataFrame, ids_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``ids_df``: the complement of ``semi_join``."""
    return _bitmap_join(df, ids_df.select(key), key, "left_anti")


def replicate_rows(
    df: DataFrame, counts_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Emit each row ``copies`` times, using the maximum value that ``counts_df`` lists for its ``key``."""
    copy_index = F.explode(F.sequence(F.lit(1), "copies")).alias("layer")
    return _bitmap_join(
        df, counts_df.filter("copies > 0").select(key, copy_index), key, "inner"
    ).select(df["*"])


def _bitmap_join(df: DataFrame, ids_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join on an id bitmap. Extra ``ids_df`` columns define separate sets; an inner join emits a row per matching set."""
    word_index, bit_mask = _bitmap_position(ids_df[key])
    words_df = ids_df.groupBy(word_index.alias("word"), *ids_df.drop(key).columns).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    bitmap_df = broadcast_if_small(materialize(words_df.select("word", "bits")))
    word_index, bit_mask = _bitmap_position(df[key])
    return df.join(
        bitmap_df,
        (word_index == bitmap_df["word"])
        & (bit_mask.bitwiseAND(bitmap_df["bits"]) != 0),
        how,
    )


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    numeric_key = key.cast("bigint")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), numeric_key.bitwiseAND(63).cast("int")
    )
    return F.shiftright(numeric_key, 6), bit_mask
