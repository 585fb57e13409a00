from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.rows import (
    at,
    make_candle,
    make_dataframe,
    write_input_tables,
    collect_sorted_tuples,
    make_uptrend,
)
from trendlake.plans.ingest import compact_candles
from trendlake.plans.screening import screen_funnel
from trendlake.session import (
    resolve_hadoop_path,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)
from trendlake.sources.compaction import has_same_rows
from trendlake.sources.keyed_table import KeyedTable
from trendlake.sources.table import Table, make_run_id
from trendlake.sources.warehouse import Warehouse

pytestmark = pytest.mark.concurrent
SCHEMA = "id bigint, value string"


def values(spark, value: str, *ids: int):
    return spark.range(1).select(
        F.explode(F.lit(list(ids))).alias("id"), F.lit(value).alias("value")
    )


def test_append_is_idempotent_per_run_id(spark, tmp_path):
    for value in ("first", "retried"):
        written = Table(spark, str(tmp_path), SCHEMA).append(
            values(spark, value, 1), make_run_id("load", "Ω/..", at())
        )
    assert (
        collect_sorted_tuples(written, "value")
        == collect_sorted_tuples(Table(spark, str(tmp_path), SCHEMA).read(), "value")
        == [("first",)]
    )


def test_failed_write_or_validation_preserves_existing_rows(spark, tmp_path):
    def fail_validation(_):
        raise ValueError

    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(values(spark, "kept", 1))
    with pytest.raises(PySparkException):
        table.replace(
            values(spark, "lost", 2).withColumn("value", F.raise_error("a task died"))
        )
    with pytest.raises(ValueError):
        table.replace(values(spark, "lost", 3), check=fail_validation)
    assert collect_sorted_tuples(
        Table(spark, str(tmp_path), SCHEMA).read(), "value"
    ) == [("kept",)]


def test_write_interrupted_after_claiming_version_is_still_committed(spark, tmp_path):
    Table(spark, str(tmp_path), SCHEMA).append(values(spark, "claimed", 1))
    next((tmp_path / "_published").iterdir()).rmdir()
    Table(spark, str(tmp_path), SCHEMA).append(values(spark, "next", 2))
    assert collect_sorted_tuples(
        Table(spark, str(tmp_path), SCHEMA).read(), "value"
    ) == [("claimed",), ("next",)]


def test_repeated_day_compaction_does_not_duplicate_input_candles(spark, tmp_path):
    candles = make_uptrend("AAA", 150)
    dirs = write_input_tables(tmp_path / "in", {"candles": candles[::2]}), str(
        tmp_path / "out"
    )
    warehouse = Warehouse(spark, *dirs)
    warehouse.candles().append(make_dataframe(spark, "candles", candles[1::2]))
    for _ in range(2):
        compact_candles(spark, *dirs, day=at(-86400).date())
        assert has_same_rows(
            warehouse.read("candles"), make_dataframe(spark, "candles", candles)
        )
        assert collect_sorted_tuples(screen_funnel(spark, *dirs), "outcome") == [
            ("completeness",)
        ]


def test_upserts_override_initial_rows_and_are_periodically_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_UPSERTS", 2)
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], opening=values(spark, "opening", 0, 1)
    )
    expected = {0: "opening"}
    for i in range(1, 10):
        table.upsert(values(spark, f"write {i}", i, i + 1))
        expected |= dict.fromkeys((i, i + 1), f"write {i}")
        assert collect_sorted_tuples(table.read(), "id", "value") == sorted(
            expected.items()
        )
        assert len(table.live_folders()) <= 2


def test_compaction_preserves_rows_and_writes_one_file_per_day(spark, tmp_path):
    dirs = str(tmp_path / "in"), str(tmp_path / "out")
    warehouse = Warehouse(spark, *dirs)
    for i in range(3):
        warehouse.candles().append(
            make_dataframe(
                spark,
                "candles",
                [make_candle(f"Q{i}", day * 86400, 1) for day in (0, 1)],
            )
        )
    before = warehouse.candles().read()
    compact_candles(spark, *dirs, day=at().date())
    assert has_same_rows(warehouse.candles().read(), before)
    assert len(warehouse.candles().live_folders()) == 4
    compact_candles(spark, *dirs, day=at(86400).date())
    assert has_same_rows(warehouse.candles().read(), before)
    assert len(warehouse.candles().live_folders()) == 2
    compact_candles(spark, *dirs)
    after = warehouse.candles().read()
    assert (len(before.inputFiles()), len(after.inputFiles())) == (6, 2)
    assert has_same_rows(after, before)


def test_has_same_rows_distinguishes_nulls_in_different_columns(spark):
    null_high_df, null_low_df = (
        make_dataframe(spark, "candles", [make_candle("AAA", 0, 1, **{column: None})])
        for column in ("high", "low")
    )
    assert not has_same_rows(null_high_df, null_low_df)


def test_scratch_scope_deletes_only_directories_created_within_it(spark):
    def exists(path: str) -> bool:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        return file_system.exists(hadoop_path)

    unscoped_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark)
    assert exists(unscoped_dir) and not exists(scoped_dir)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
