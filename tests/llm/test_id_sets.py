from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendlake.llm import id_sets
from trendlake.operators.skew import BROADCAST_BYTES_SETTING

IDS = [None, -(2**63), -65, -64, -1, 0, 0, 1, 31, 32, 63, 64, 127, 2**32, 2**63 - 1]
COPIES = [
    (None, 1),
    (-(2**63), 1),
    (-64, 2),
    (-1, 1),
    (0, 1),
    (0, 3),
    (1, 0),
    (32, 1),
    (63, 2),
    (5, 1),
    (2**63 - 1, 1),
]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
@pytest.mark.parametrize("copies", [COPIES, []], ids=["odd", "empty"])
def test_bitmap_joins_and_replication_match_reference(request, session, copies):
    spark = request.getfixturevalue(session)
    df = spark.createDataFrame(zip(IDS), "doc_id bigint")
    df = df.withColumns(
        dict.fromkeys(["word", "bits", "layer", "copies"], F.lit("clash"))
    )
    counts = spark.createDataFrame(copies, "doc_id bigint, copies bigint")
    max_copies = dict(sorted(pair for pair in copies if pair[0] is not None))

    def count_ids(result) -> Counter:
        assert result.dtypes == df.dtypes
        return Counter(row.doc_id for row in result.collect())

    assert count_ids(id_sets.semi_join(df, counts)) == Counter(
        key for key in IDS if key in max_copies
    )
    assert count_ids(id_sets.anti_join(df, counts)) == Counter(
        key for key in IDS if key not in max_copies
    )
    assert count_ids(id_sets.replicate_rows(df, counts)) == Counter(
        key for key in IDS for _ in range(max_copies.get(key, 0))
    )


def test_anti_join_avoids_shuffle_when_raw_ids_exceed_broadcast_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "40000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    unmatched = id_sets.anti_join(
        session.range(100_000), session.range(0, 100_000, 2), "id"
    )
    unmatched.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert tuple(unmatched.agg(F.count("*"), F.min(F.col("id") % 2)).first()) == (
        50_000,
        1,
    )
