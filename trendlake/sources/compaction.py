"""Compaction of the small files produced by frequent appends."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import day_bounds
from trendlake.sources.table import Table


class CompactionError(RuntimeError):
    """The compacted files do not match the table's rows and were not published."""


def compact(table: Table, day: date | None = None) -> None:
    """Compact ``table``, or one ``day`` of it, publishing the new files only after verifying that the rows match."""
    time_range = day and day_bounds(day)
    original_df = table.read(time_range)

    def validate_rows(compacted_table: Table) -> None:
        if not has_same_rows(original_df, compacted_table.read(time_range)):
            raise CompactionError(f"compacting {table.path} would change its rows")

    table.replace(original_df, day=day, check=validate_rows)


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Compare row counts and sums of 64-bit row hashes in a single scan, without shuffling the rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*left.columns, *map(F.isnull, left.columns)).cast(
        "decimal(20,0)"
    )
    signed_hashes = left.select(F.lit(1).alias("sign"), row_hash.alias("digest")).union(
        right.select(F.lit(-1), row_hash)
    )
    return not any(
        signed_hashes.agg(F.sum("sign"), F.sum(F.col("sign") * F.col("digest"))).first()
    )
