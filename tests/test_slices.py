from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.rows import at, collect_sorted_tuples
from trendlake.operators.admission import admit_non_overlapping
from trendlake.operators.components import connected_components
from trendlake.operators.slices import (
    SLICE_ROWS_SETTING,
    Slices,
    running_max,
    nearest_non_null,
    total,
)

pytestmark = pytest.mark.concurrent


def test_hot_key_is_sliced_evenly_despite_skewed_sort_column(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "2000")
    df = session.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS key", "exp(id / 200) AS place"
    )
    slice_sizes = collect_sorted_tuples(
        Slices(df, ["key"], ["place"]).tag(df).groupBy("key", "slice").count(),
        "key",
        "slice",
        "count",
    )
    assert max(count for *_, count in slice_sizes) < 4000
    assert sum(count for *_, count in slice_sizes) == 90_000


def test_running_aggregates_carry_across_all_null_slices(sliced_spark):
    values = [i % 7 if i % 60 == 5 else None for i in range(200)]
    df = sliced_spark.createDataFrame(
        [("k", *pair) for pair in enumerate(values)], "key string, place int, value int"
    )
    slices = Slices(df, ["key"], ["place"])
    assert slices.most_slices > 10
    aggregates = slices.running(
        df, sum=total("value"), max=running_max("value"), last=nearest_non_null("value")
    )
    non_null_prefixes = accumulate(
        values[:-1],
        lambda acc, value: acc if value is None else [*acc, value],
        initial=[],
    )
    expected = [
        (sum(prefix), max(prefix), prefix[-1]) if prefix else (None,) * 3
        for prefix in non_null_prefixes
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(aggregates, "place", "sum", "max", "last")
    ] == expected


@pytest.mark.parametrize("length", [2, 40, None])
def test_admission_is_exact_when_each_slice_depends_on_previous_slices(
    sliced_spark, length
):
    rows = [("k", at(start), length and at(start + length)) for start in range(100)]
    candidates = sliced_spark.createDataFrame(
        rows, "key string, start timestamp, end timestamp"
    )
    admitted = admit_non_overlapping(candidates, ["key"], "start", F.col("end"))
    assert collect_sorted_tuples(admitted, "start") == [
        (at(start),) for start in range(0, 100, (length or 100) + 1)
    ]


def test_connected_components_resolves_long_chain_with_unordered_ids(spark):
    chain = [f"{i * 37 % 101:03d}" for i in range(1, 101)]
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [("y", "x")]
    roots = connected_components(
        spark.createDataFrame(edges, "node string, root string")
    )
    assert dict(collect_sorted_tuples(roots, "node", "root")) == {
        node: "001" for node in chain if node != "001"
    } | {"y": "x"}
