"""Filtering trades and merging the change log into the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.prices import all_positive
from trendlake.settings import Strategy
from trendlake.sources.schemas import TRADE_VALUE_COLUMNS

INSERT, UPDATE, DELETE = OPERATIONS = ("insert", "update", "delete")
DELETED = "deleted"
NOT_INSERTED = "not_inserted"  # Removal reason for a record that has received updates but no insert yet


def is_unclosed(strategy: Strategy) -> Column:
    """Return whether a trade is in the strategy's base currency and still pending or open."""
    return (F.col("base") == strategy.base) & F.isnull("close_at")


def is_settled() -> Column:
    """Return whether a trade is closed with valid entry and exit prices."""
    return F.isnotnull("close_at") & all_positive("open", "close")


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Compact the change log to one net change per trade, regardless of ordering or duplicates.

    Each column takes the non-null ``value`` with the highest ``version``.
    """
    op = F.col("op")
    latest_values = (
        F.max(
            F.when(
                (op != DELETE) & F.isnotnull(name),
                F.struct("version", F.col(name).alias("value")),
            )
        ).alias(name)
        for name in TRADE_VALUE_COLUMNS
    )
    return (
        changes.filter(op.isin(*OPERATIONS))
        .groupBy(F.col("trade_id").alias("id"))
        .agg(
            F.bool_or(op == INSERT).alias("inserted"),
            F.bool_or(op == DELETE).alias("deleted"),
            *latest_values
        )
    )


def get_updated_records(records: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Apply ``net_changes`` to the ledger ``records`` and return the rows to upsert. Nulls never overwrite values.

    A column is only updated by a higher version, so a replayed write never reverts a later write by another job.
    Updates to an unknown id are retained until its insert arrives. Deletes of an unknown id are retained as
    tombstones, so a late insert cannot restore the trade.
    """
    change = F.col("change")
    values = {}
    versions = []
    is_changed = F.isnull("known")
    for name in TRADE_VALUE_COLUMNS:
        incoming_version = change[name]["version"]
        stored_version = F.col("versions")[name]
        is_newer = F.coalesce(
            incoming_version > stored_version, F.isnotnull(incoming_version)
        )
        values[name], is_changed = (
            F.when(is_newer, change[name]["value"]).otherwise(F.col(name)),
            is_changed | is_newer,
        )
        versions.append(F.greatest(incoming_version, stored_version).alias(name))
    is_insert_pending = (
        F.isnull("known") | (F.col("removed") == NOT_INSERTED)
    ) & ~change["inserted"]
    removal_reason = F.coalesce(
        F.nullif("removed", F.lit(NOT_INSERTED)),
        F.when(change["deleted"], DELETED),
        F.when(is_insert_pending, NOT_INSERTED),
    )
    return (
        net_changes.select(
            "id", F.struct("inserted", "deleted", *TRADE_VALUE_COLUMNS).alias("change")
        )
        .join(records.withColumn("known", F.lit(True)), "id", "left")
        .filter(is_changed | ~removal_reason.eqNullSafe(F.col("removed")))
        .withColumns(
            values | {"versions": F.struct(*versions), "removed": removal_reason}
        )
        .select(records.columns)
    )


def find_invalid_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return changes with an unknown operation or whose trade is neither stored nor inserted, with a ``reason``."""
    is_known_op = F.col("op").isin(*OPERATIONS)
    inserted_ids = changes.filter(F.col("op") == INSERT).select("trade_id")
    stored_records = records.filter(~F.col("removed").eqNullSafe(NOT_INSERTED))
    known_ids = stored_records.select(F.col("id").alias("trade_id")).unionByName(
        inserted_ids
    )
    orphan_changes = changes.filter(is_known_op).join(
        known_ids, "trade_id", "left_anti"
    )
    unknown_ops = changes.filter(~is_known_op).withColumn("reason", F.lit("unknown_op"))
    return orphan_changes.withColumn("reason", F.lit("unknown_trade")).unionByName(
        unknown_ops
    )


def summarize_positions(trades: DataFrame) -> DataFrame:
    """Return each market's pending, open and closed trade counts and the mean return ratio of its settled trades."""
    is_active = F.isnull("close_at")
    return (
        trades.dropna(subset=["base", "quote"])
        .groupBy("base", "quote")
        .agg(
            F.count_if(is_active & F.isnull("open")).alias("n_pending"),
            F.count_if(is_active & F.isnotnull("open")).alias("n_open"),
            F.count_if(~is_active).alias("n_closed"),
            F.avg(F.when(is_settled(), F.try_divide("close", "open"))).alias(
                "mean_ratio"
            ),
        )
    )
