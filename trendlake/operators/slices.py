"""Skew-resistant ordered window operations.

A window partitioned by market sends all of a busy market's rows to one task. ``Slices`` first counts the rows per
group and range-partitions each oversized group into slices of about equal size. Windows then run per slice, using
partial aggregates from other slices (``running``) or overlap rows copied from adjacent slices (``rolling``).
Results match a single window over the whole group. If no group is oversized, that plain window is used instead.
"""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from trendlake.functions.once import with_column_once
from trendlake.session import materialize, materialize_for_join

SLICE_ROWS_SETTING = "spark.trendlake.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
# The slice size grows to stay within this count, so tables with one row per slice are bounded and safe to broadcast.
MAX_SLICES = 250_000
SAMPLES_PER_SLICE = 32
_MAX_INLINE_NAMES = 1000


def get_slice_rows(spark: SparkSession) -> int:
    """Return the configured target number of rows per slice."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of ``value``. ``merge`` combines a slice's local result with that of preceding slices."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda local, prefix: F.coalesce(local + prefix, local, prefix)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def nearest_non_null(value: Column | str) -> RunningAggregate:
    """Return a running aggregate that selects the nearest non-null value."""
    return RunningAggregate(value, _last_non_null, F.coalesce)


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def count_leading(
    rows: DataFrame,
    output_col: str,
    array: Column | str,
    predicate: Callable[[Column], Column],
    max_length: int,
) -> DataFrame:
    """Add ``output_col``, the number of leading elements of sorted ``array`` matching ``predicate``, by binary search."""
    rows = rows.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        count = F.col(output_col) + (1 << bit)
        rows = rows.withColumn(
            output_col,
            F.when(predicate(F.get(array, count - 1)), count).otherwise(
                F.col(output_col)
            ),
        )
    # Prevent inlining into a filter, where the expression would triple in size with each step.
    return with_column_once(rows, output_col, F.col(output_col))


class Slices:
    """Slice boundaries for ``rows``, grouped by ``keys`` and sorted by ``order``.

    The constructor triggers a count over the key columns. Rows that tie on ``order`` stay in one slice. ``behind``
    and ``ahead`` are the maximum lookback and lookahead of ``rolling``, in rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        behind: int = 0,
        ahead: int = 0,
    ):
        self.keys, self.order = list(keys), list(order)
        self.behind, self.ahead = behind, ahead
        first_key = (
            F.col(keys[0])
            if keys and dict(rows.dtypes)[keys[0]] == "string"
            else F.lit("")
        )
        hot_keys_agg = F.slice(
            F.collect_set(
                F.when(F.col("count") > get_slice_rows(rows.sparkSession), first_key)
            ),
            1,
            _MAX_INLINE_NAMES + 1,
        )
        row_count, max_group_size, hot_keys = (
            rows.groupBy(*keys)
            .count()
            .agg(F.sum("count"), F.max("count"), hot_keys_agg)
            .first()
        )
        # Unlike a join with the boundaries, an IN filter can be pushed down to the scan to skip small groups.
        self._may_be_cut = (
            first_key.isin(hot_keys)
            if 0 < len(hot_keys) <= _MAX_INLINE_NAMES
            else F.lit(True)
        )
        self.row_count = row_count or 0
        self.size = max(
            get_slice_rows(rows.sparkSession),
            behind + 1,
            ahead + 1,
            math.ceil(self.row_count / MAX_SLICES),
        )
        self.split = (max_group_size or 0) > 2 * self.size
        self.partition = [*keys, "slice"] if self.split else self.keys
        self.most_slices, self._has_crowds = 1, False
        if self.split:
            self._choose_cuts(rows.filter(self._may_be_cut))

    def _choose_cuts(self, rows: DataFrame) -> None:
        """Use every n-th sampled row as a boundary, so each slice has at least n rows, enough for the overlap."""
        samples_per_slice = min(
            self.size, max(SAMPLES_PER_SLICE, self.behind + 1, self.ahead + 1)
        )
        sample_idx = (
            F.row_number().over(Window.partitionBy(*self.keys).orderBy("_cut")) - 1
        )
        boundaries = materialize(
            rows.select(*self.keys, F.struct(*self.order).alias("_cut"))
            .sample(samples_per_slice / self.size, seed=0)
            .withColumn("_place", sample_idx)
            .filter((F.col("_place") > 0) & (F.col("_place") % samples_per_slice == 0))
            .groupBy(*self.keys)
            .agg(
                F.sort_array(F.collect_set("_cut")).alias("_cuts"),
                F.count("*").alias("_wanted"),
            )
        )
        max_boundaries, has_ties = boundaries.agg(
            F.max(F.size("_cuts")), F.bool_or(F.size("_cuts") < F.col("_wanted"))
        ).first()
        self._cuts, self.most_slices, self._has_crowds = (
            boundaries.drop("_wanted"),
            1 + (max_boundaries or 0),
            bool(has_ties),
        )

    def tag(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``slice`` and its group's ``last_slice``. Both are 0 in a group that is not split.

        Pre-tagged rows keep their tags through ``running`` and ``rolling``, so those calls share one shuffle.
        """
        if "slice" in rows.columns:
            return rows
        if not self.split:
            return rows.withColumns({"slice": F.lit(0), "last_slice": F.lit(0)})
        sort_key = F.struct(*self.order)
        rows = rows.join(F.broadcast(self._cuts), self.keys, "left")
        rows = rows.withColumn(
            "last_slice", F.coalesce(F.array_size("_cuts"), F.lit(0))
        )
        return count_leading(
            rows,
            "slice",
            "_cuts",
            lambda boundary: boundary <= sort_key,
            self.most_slices,
        ).drop("_cuts")

    def only_cut(self, tagged_df: DataFrame) -> DataFrame:
        """Filter ``tagged_df`` to groups with more than one slice."""
        return tagged_df.filter(self._may_be_cut & (F.col("last_slice") > 0))

    def thinned(self, rows: DataFrame) -> DataFrame:
        """Deduplicate only if sampling found enough duplicates of a row to exceed the slice size."""
        return rows.distinct() if self._has_crowds else rows

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate and tag rows, sharing the shuffle and sort with downstream windows.

        Duplicates are adjacent in that sort. A plain ``distinct`` would also hold a task's rows in two hash tables.
        """
        sort_cols = [
            *self.order,
            *(
                name
                for name in rows.columns
                if name not in (*self.partition, *self.order)
            ),
        ]
        window = Window.partitionBy(*self.partition).orderBy(*sort_cols)
        matches_previous = (
            F.lag(name).over(window).eqNullSafe(F.col(name)) for name in sort_cols
        )
        is_duplicate = reduce(
            operator.and_, matches_previous, F.row_number().over(window) > 1
        )
        return (
            self.tag(self.thinned(rows))
            .withColumn("_is_copy", is_duplicate)
            .filter(~F.col("_is_copy"))
            .drop("_is_copy")
        )

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if ``running`` would otherwise compute it twice."""
        return materialize(rows) if self.split else rows

    def with_totals(
        self, rows: DataFrame, keys: list[str], **aggregates: Column
    ) -> DataFrame:
        """Add ``aggregates`` computed per ``keys``, which must include the group keys."""
        if not self.split:
            return rows.withColumns(
                {
                    name: expr.over(Window.partitionBy(keys))
                    for name, expr in aggregates.items()
                }
            )
        rows = materialize(rows)
        totals = rows.groupBy(keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return rows.join(materialize_for_join(totals), keys)

    def running(
        self,
        rows: DataFrame,
        *,
        inclusive: bool = False,
        backwards: bool = False,
        within: Sequence[str] = (),
        summarise: DataFrame | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add aggregates over the group's preceding rows, or following rows if ``backwards``; null for an empty frame.

        ``inclusive`` includes the current row. ``within`` lists extra partition columns. Per-slice aggregates need a
        second pass over ``rows``; pass ``summarise`` to use a cheaper DataFrame that gives the same results.
        """
        direction = F.desc if backwards else F.asc
        window = (
            Window.partitionBy(*self.partition, *within)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )
        local_aggs = {
            name: spec.aggregate(spec.value).over(window)
            for name, spec in aggregates.items()
        }
        if not self.split:
            return rows.withColumns(local_aggs)

        tagged_df = self.tag(rows)
        source_df = tagged_df if summarise is None else self.tag(summarise)
        prefix_df = self._carried(
            source_df, [*self.keys, *within], backwards, aggregates
        )
        merged_aggs = {
            name: spec.merge(local_aggs[name], F.col("_carried")[name])
            for name, spec in aggregates.items()
        }
        return (
            tagged_df.join(
                prefix_df if within else F.broadcast(prefix_df),
                [*self.partition, *within],
                "left",
            )
            .withColumns(merged_aggs)
            .select(*dict.fromkeys([*rows.columns, *aggregates]))
        )

    def _carried(
        self,
        tagged_df: DataFrame,
        group_cols: list[str],
        backwards: bool,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Return the aggregates over all preceding slices for each slice of a split group."""

        def aggregate_slice(spec: RunningAggregate) -> Column:
            if spec.aggregate is not _last_non_null:
                return spec.aggregate(spec.value)
            sort_key = F.when(F.isnotnull(spec.value), F.struct(*self.order))
            return (F.min_by if backwards else F.max_by)(spec.value, sort_key)

        preceding_slices = (
            Window.partitionBy(*group_cols)
            .orderBy(F.desc("slice") if backwards else "slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = F.struct(
            *(
                spec.aggregate(name).over(preceding_slices).alias(name)
                for name, spec in aggregates.items()
            )
        )
        return (
            tagged_df.filter("last_slice > 0")
            .groupBy(*group_cols, "slice")
            .agg(
                *(
                    aggregate_slice(spec).alias(name)
                    for name, spec in aggregates.items()
                )
            )
            .select(*group_cols, "slice", prefix_aggs.alias("_carried"))
        )

    def rolling(
        self, rows: DataFrame, compute: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> DataFrame:
        """Apply ``compute``, which adds window columns whose frames must stay within ``behind`` and ``ahead``.

        ``rows`` must be the rows passed to the constructor, and ``order`` must be unique within a group.
        """
        window = Window.partitionBy(*self.partition).orderBy(*self.order)
        if not self.split:
            return compute(rows, window)

        tagged_df = self.tag(rows).withColumn("_borrowed", F.lit(False))
        lookback_df = self._lend(
            tagged_df.filter("slice < last_slice"), F.desc, self.behind, +1
        )
        lookahead_df = self._lend(tagged_df.filter("slice > 0"), F.asc, self.ahead, -1)
        result_df = compute(
            tagged_df.unionByName(lookback_df).unionByName(lookahead_df), window
        )
        return result_df.filter(~F.col("_borrowed")).drop(
            *set(tagged_df.columns).difference(rows.columns)
        )

    def _lend(
        self,
        tagged_df: DataFrame,
        direction: Callable[[str], Column],
        count: int,
        slice_offset: int,
    ) -> DataFrame:
        """Return ``count`` rows from one end of each slice, retagged as overlap rows of the adjacent slice."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.partition).orderBy(*map(direction, self.order))
        )
        overlap_df = (
            tagged_df.withColumn("_place", row_number)
            .filter(F.col("_place") <= count)
            .drop("_place")
        )
        return overlap_df.withColumns(
            {"slice": F.col("slice") + slice_offset, "_borrowed": F.lit(True)}
        )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group in ascending ``order``."""
    keyed_df = rows.withColumn("_order", F.struct(*order))
    slices = Slices(keyed_df, keys, ["_order"])
    return slices.running(
        keyed_df, inclusive=True, **{output_col: total(F.lit(1))}
    ).drop("_order")
