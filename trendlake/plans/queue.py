"""Shortlist queue history: the validity interval and outcome of every entry and manual insert."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import validity
from trendlake.settings import DEFAULT_ADMISSION_AT, PRODUCTION, Strategy
from trendlake.sources.warehouse import Warehouse


def shortlist_validity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strategy: Strategy = PRODUCTION
) -> DataFrame:
    """Write every queue entry with its outcome (``fate``) and end of validity (``valid_to``), and return the table.

    An entry is valid until it is 'read', or remains 'unread' until the next run clears the list. A manual insert is
    'refused' if its quote already has an active entry. Empty runs do not appear in the landed data, so its runs are
    assumed to follow the schedule, and an entry ``between_runs`` is treated as a manual insert. Lists and inserts
    written by the jobs are valid until the next published list, and have a null ``valid_to`` until one exists.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    shortlist = warehouse.shortlist()
    inserts = warehouse.shortlist_inserts()
    landed_entries, published_entries, published_lists = shortlist.history()
    entries = validity.add_scheduled_expiry(
        landed_entries, strategy.refresh_seconds
    ).withColumn("is_recorded", F.lit(False))
    recorded = (
        inserts.read()
        .withColumn("between_runs", F.lit(True))
        .unionByName(published_entries, allowMissingColumns=True)
    )
    recorded = recorded.fillna({"between_runs": False}).withColumn(
        "is_recorded", F.lit(True)
    )
    if not inserts.is_new:
        # Admission treats each landed timestamp as the start of a new list, which expires earlier inserts.
        open_ended = recorded.withColumn("cleared_at", F.lit(None).cast("timestamp"))
        recorded = validity.cap_expiry_at_next_list(
            open_ended, landed_entries.select("timestamp").distinct()
        )
    entries = entries.unionByName(recorded, allowMissingColumns=True)
    if not shortlist.lists.is_new:
        entries = validity.cap_expiry_at_next_list(entries, published_lists)
    resolved_entries = validity.resolve_entry_validity(
        entries, warehouse.shortlist_reads().read()
    )
    return warehouse.shortlist_validity().replace(resolved_entries).drop("reason")


def shortlist_at(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_ADMISSION_AT
) -> DataFrame:
    """Return the entries valid at ``as_of`` from the table written by ``shortlist_validity``."""
    return validity.filter_valid_at(
        Warehouse(spark, data_dir, out_dir).shortlist_validity().read(), as_of
    ).drop("reason")


def refused_inserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return rejected manual inserts, each with its ``reason``, from the table written by ``shortlist_validity``."""
    resolved_entries = Warehouse(spark, data_dir, out_dir).shortlist_validity().read()
    return resolved_entries.filter(F.isnotnull("reason")).drop(
        "between_runs", "fate", "valid_to"
    )
