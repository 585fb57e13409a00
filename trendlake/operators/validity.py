"""Compute the validity interval and outcome of each shortlist queue entry."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.clock import floor_time, add_duration
from trendlake.operators.admission import ENTRY_KEY, admit_non_overlapping
from trendlake.operators.slices import Slices, nearest_non_null
from trendlake.session import materialize

# Insert rejection reasons: the quote is already active, was submitted for the same timestamp, or is active later in the same list.
ALREADY_LISTED = "already_listed"
ALREADY_READ = "already_read"
INSERTED_LATER = "inserted_later"
_SLOT_KEY = ["quote", "cleared_at"]


def add_scheduled_expiry(entries: DataFrame, interval_seconds: int) -> DataFrame:
    """Add a ``between_runs`` flag and the next run time as ``cleared_at``, given a run every ``interval_seconds``."""
    last_run = floor_time("timestamp", interval_seconds)
    next_run = add_duration(last_run, timedelta(seconds=interval_seconds))
    return entries.withColumns(
        {"between_runs": F.col("timestamp") != last_run, "cleared_at": next_run}
    )


def cap_expiry_at_next_list(entries: DataFrame, shortlists: DataFrame) -> DataFrame:
    """Cap ``cleared_at`` at the next ``timestamp`` in ``shortlists``. Null means there has been no later run."""
    timeline = entries.unionByName(shortlists, allowMissingColumns=True).withColumn(
        "queue", F.lit(0)
    )
    listed_at = F.when(F.isnull("quote"), F.col("timestamp"))
    return (
        Slices(timeline, ["queue"], ["timestamp", "quote"])
        .running(timeline, backwards=True, next_list=nearest_non_null(listed_at))
        .filter(F.isnotnull("quote"))
        .withColumn("cleared_at", F.least("cleared_at", "next_list"))
        .select(entries.columns)
    )


def resolve_entry_validity(entries: DataFrame, reads: DataFrame) -> DataFrame:
    """Add ``fate`` and ``valid_to``: an entry is valid until it is first 'read', or expires 'unread' at ``cleared_at``.

    An entry with a ``reason`` is 'refused' and never valid. An entry that arrives while its quote is already active
    is also refused, unless its outcome was recorded (``is_recorded``).
    """
    is_read_before_expiry = F.isnull("cleared_at") | (
        F.col("read_at") < F.col("cleared_at")
    )
    first_reads = (
        reads.filter("read_at >= timestamp")
        .groupBy(ENTRY_KEY)
        .agg(F.min("read_at").alias("read_at"))
    )
    with_reads = entries.join(first_reads, ENTRY_KEY, "left")
    with_reads = materialize(
        with_reads.withColumn(
            "read_at", F.when(is_read_before_expiry, F.col("read_at"))
        )
    )

    end = F.coalesce("read_at", "cleared_at")
    is_refused = F.isnotnull("reason")
    conflicts = _find_conflicting_entries(
        with_reads.filter(~F.col("is_recorded")).select(
            *_SLOT_KEY, "timestamp", end.alias("end")
        )
    )
    outcome = (
        F.when(is_refused, "refused")
        .when(F.isnotnull("read_at"), "read")
        .otherwise("unread")
    )
    return (
        with_reads.join(conflicts.withColumn("clashes", F.lit(True)), ENTRY_KEY, "left")
        .withColumn(
            "reason",
            F.coalesce(
                "reason",
                F.when(F.col("clashes") & ~F.col("is_recorded"), ALREADY_LISTED),
            ),
        )
        .withColumns({"fate": outcome, "valid_to": F.when(~is_refused, end)})
    )


def filter_valid_at(resolved_entries: DataFrame, as_of: datetime) -> DataFrame:
    """Filter the output of ``resolve_entry_validity`` to entries that were valid at ``as_of``."""
    is_open_ended = F.isnull("valid_to") & (F.col("fate") != "refused")
    return resolved_entries.filter(
        (F.col("timestamp") <= as_of) & ((F.col("valid_to") > as_of) | is_open_ended)
    )


def _find_conflicting_entries(entries: DataFrame) -> DataFrame:
    """Find entries that arrive while an accepted entry for their quote is active. Refused entries do not block others."""
    candidates = materialize(
        entries.join(
            entries.groupBy(_SLOT_KEY).count().filter("count > 1"),
            _SLOT_KEY,
            "left_semi",
        )
    )
    accepted = admit_non_overlapping(
        candidates,
        _SLOT_KEY,
        "timestamp",
        add_duration("end", timedelta(microseconds=-1)),
    )
    return candidates.join(accepted, ENTRY_KEY, "left_anti").select(ENTRY_KEY)
