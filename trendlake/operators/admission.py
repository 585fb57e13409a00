"""Dequeue shortlist entries and convert them to trades, with at most one active trade per market."""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import end_time_micros
from trendlake.operators.bundles import (
    get_group_ranges,
    map_bundles,
    column_to_numpy,
    sort_table,
)
from trendlake.operators.ledger import is_unclosed
from trendlake.operators.skew import salted_join
from trendlake.operators.slices import Slices, nearest_non_null, with_row_number
from trendlake.session import materialize
from trendlake.settings import Strategy

ENTRY_KEY = ["quote", "timestamp"]
_MIN_TIMESTAMP = -(
    2**63
)  # Sentinel in epoch microseconds that sorts before every timestamp


def unread(entries: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the entries that have not been dequeued. Reads are tracked separately for each quote and run."""
    return entries.join(reads.select(ENTRY_KEY), ENTRY_KEY, "left_anti")


def exclude_occupied_markets(
    entries: DataFrame, trades: DataFrame, strategy: Strategy
) -> DataFrame:
    return entries.join(
        trades.filter(is_unclosed(strategy)).select("quote"), "quote", "left_anti"
    )


def build_pending_trades(
    entries: DataFrame, admitted_at: Column | datetime, strategy: Strategy
) -> DataFrame:
    """Convert each entry to a pending trade without an id. ``listed_at`` identifies the entry's run."""
    return entries.select(
        F.lit(strategy.base).alias("base"),
        "quote",
        F.lit(admitted_at).alias("open_at"),
        F.lit(admitted_at).alias("updated_at"),
        F.col("average").alias("open_average"),
        "target",
        F.col("timestamp").alias("listed_at"),
        "confidence",
    )


def assign_trade_ids(new_trades: DataFrame, last_id: int) -> DataFrame:
    """Assign sequential ids after ``last_id``, ordered by run, descending confidence and quote."""
    numbered = with_row_number(
        materialize(new_trades),
        ["base"],
        ["listed_at", -F.col("confidence"), "quote"],
        "id",
    )
    return numbered.withColumn("id", F.col("id") + last_id)


def admit_non_overlapping(
    candidates: DataFrame, keys: Sequence[str], start: str, end: Column
) -> DataFrame:
    """In each group, admit the candidates that start strictly after all previously admitted ones have ended.

    ``end`` is the time a candidate would end if admitted; null means open-ended and blocks all later candidates.
    ``start`` must be unique within a group.
    """
    start_micros = F.unix_micros(start)
    intervals = candidates.withColumns(
        {"_start": start_micros, "_end": F.greatest(start_micros, end_time_micros(end))}
    )
    slices = Slices(intervals, keys, ["_start"])
    tagged = slices.reusable(slices.tag(intervals))
    if slices.split:
        first_admitted = _find_first_admitted(tagged.filter("last_slice > 0"), slices)
        tagged = tagged.join(F.broadcast(first_admitted), slices.partition, "left")
        tagged = tagged.filter("last_slice = 0 OR _start >= _first")

    def select_admitted(bundle: pa.Table) -> pa.Table:
        rows, first_indices, successors = _find_successors(bundle, keys)
        admitted, current = [first_indices], first_indices
        while len(current := successors[current][successors[current] != current]):
            admitted.append(current)
        return rows.take(np.concatenate(admitted))

    return map_bundles(slices, [tagged], select_admitted, candidates.schema)


def _find_successors(
    bundle: pa.Table, keys: Sequence[str]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the sorted rows, the first index of each slice, and the index of each row's successor.

    A row's successor is the first row in its slice that starts after it ends, or the row itself if there is none.
    """
    rows = sort_table(bundle, [*keys, "slice", "_start"])
    starts = column_to_numpy(rows, "_start")
    ends = column_to_numpy(rows, "_end")
    successors = np.arange(len(rows))
    spans = get_group_ranges(rows, [*keys, "slice"]).values()
    for span in spans:
        next_indices = span.start + starts[span].searchsorted(ends[span], "right")
        successors[span] = np.where(
            next_indices < span.stop, next_indices, successors[span]
        )
    return rows, np.array([span.start for span in spans]), successors


def _find_first_admitted(split_groups: DataFrame, slices: Slices) -> DataFrame:
    """Return the start (``_first``) of the first admitted candidate, if any, in each slice of ``split_groups``.

    For every candidate, tasks compute an exit time: the end of the last interval its slice would admit if that
    candidate were admitted first. Each exit time points to the next candidate, and thus to the next exit time. Pointer
    doubling finds all reachable jumps in a logarithmic number of passes, without rescanning the candidates.
    """
    keys = slices.keys

    def add_exit_times(bundle: pa.Table) -> pa.Table:
        rows, _, chain_ends = _find_successors(bundle, keys)
        while not np.array_equal(chain_ends, chain_ends[chain_ends]):
            chain_ends = chain_ends[chain_ends]
        return rows.append_column("_exit", rows["_end"].take(chain_ends))

    intervals = split_groups.select(*keys, "slice", "_start", "_end")
    exit_times = materialize(
        map_bundles(
            slices,
            [intervals],
            add_exit_times,
            intervals.withColumnRenamed("_end", "_exit").schema,
        )
    )
    lookup_times = exit_times.select(
        *keys, F.explode(F.array("_exit", F.lit(_MIN_TIMESTAMP))).alias("_free")
    ).distinct()
    candidate = F.struct("slice", F.col("_start").alias("_first"), "_exit").alias(
        "_entry"
    )
    timeline = exit_times.select(
        *keys, F.col("_start").alias("_free"), candidate
    ).unionByName(lookup_times, allowMissingColumns=True)
    timeline = timeline.withColumn("_asks", F.isnull("_entry"))
    matched = Slices(timeline, keys, ["_free", "_asks"]).running(
        timeline, backwards=True, _next=nearest_non_null("_entry")
    )
    jumps = matched.filter("_asks AND _next IS NOT NULL").select(
        *keys, "_free", "_next.*"
    )
    jumps = materialize(jumps.withColumn("_taken", F.col("_free") == _MIN_TIMESTAMP))
    for _ in range((slices.most_slices - 1).bit_length()):
        next_jumps = jumps.select(
            *keys, F.col("_free").alias("_exit"), F.col("_exit").alias("_further")
        )
        reached = jumps.filter("_taken").select(
            *keys, F.col("_exit").alias("_free"), F.lit(True).alias("_reached")
        )
        doubled = salted_join(
            jumps, next_jumps, [*keys, "_exit"], "_free", "left"
        ).join(reached, [*keys, "_free"], "left")
        updates = {
            "_exit": F.col("_further"),
            "_taken": F.col("_taken") | F.isnotnull("_reached"),
        }
        jumps = materialize(doubled.withColumns(updates).select(jumps.columns))
    return jumps.filter("_taken").select(*keys, "slice", "_first")
