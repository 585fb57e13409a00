"""Tests that subscribing to a new channel in each interval avoids unnecessary data movement."""

import re

from pyspark.sql import functions as F

from tests.rows import at, make_dataframe, make_tick, collect_sorted_tuples
from trendlake.operators import frames
from trendlake.sources.warehouse import Warehouse


def test_append_writes_one_file_for_quiet_market_and_many_for_hot_market(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        make_tick(quote, seq * step, 10)
        for quote, step in (("BUSY", 500), ("CALM", 1))
        for seq in range(100)
    ]
    written = (
        Warehouse(session, str(tmp_path))
        .recording("live_ticks")
        .append(make_dataframe(session, "ticks", rows))
    )
    file_counts = (
        written.select("market", F.input_file_name())
        .distinct()
        .groupBy("market")
        .count()
    )
    (_, hot_file_count), (_, quiet_file_count) = collect_sorted_tuples(
        file_counts, "market", "count"
    )
    assert hot_file_count > 4 and quiet_file_count == 1
