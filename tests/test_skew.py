import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import collect_sorted_tuples
from trendlake.operators import skew
from trendlake.operators.components import connected_components
from trendlake.operators.slices import SLICE_ROWS_SETTING

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(skew.BROADCAST_BYTES_SETTING, "1000")
    session.conf.set(SLICE_ROWS_SETTING, "1000")
    return session


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_broadcast_size_check_accounts_for_string_length(unaided):
    small_df, large_df = (
        unaided.range(10).withColumn("text", F.repeat(F.lit("x"), length))
        for length in (10, 100)
    )
    assert skew.fits_broadcast(small_df) and not skew.fits_broadcast(large_df)


def test_lookup_join_distributes_hot_key_and_matches_left_join(unaided):
    skewed_df = unaided.range(4000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 0 WHEN id % 9 > 0 THEN id END AS key"
    )
    lookup_df = unaided.range(0, 4000, 2).selectExpr("id AS key", "-id AS value")
    joined = skew.lookup_join(skewed_df, lookup_df, ["key"], spread_by="id")
    assert_same_rows(joined, skewed_df.join(lookup_df, "key", "left"))
    assert largest_partition_share(joined) < 0.4


def test_connected_components_merges_chains_across_edge_partitions(sliced_spark):
    chains = [[step * 37 % 101 + offset for step in range(101)] for offset in (0, 1000)]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots = connected_components(sliced_spark.createDataFrame(edges, ["node", "root"]))
    assert collect_sorted_tuples(roots, "node", "root") == sorted(
        (node, chain[0]) for chain in chains for node in chain[1:]
    )
