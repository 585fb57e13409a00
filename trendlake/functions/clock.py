"""Timestamp arithmetic based on the UTC epoch, so results are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)
MAX_EPOCH_MILLIS = 253_402_300_799_999  # the end of the year 9999
OPEN_END_MICROS = 2**63 - 1  # sentinel in epoch microseconds, later than any timestamp


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. The result is exact over the bigint range."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of length ``seconds`` that contains ``ts``."""
    return floor_div(F.unix_micros(ts), seconds * MICROS_PER_SECOND)


def floor_time(ts: Column | str, seconds: Column | int) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned bucket of length ``seconds``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds).cast("long") * MICROS_PER_SECOND)
    )


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``ts``. A day interval would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(ts) + duration // timedelta(microseconds=1))


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def end_time_micros(ts: Column | str) -> Column:
    """Convert an end time to epoch microseconds, mapping null (open-ended) to ``OPEN_END_MICROS``."""
    return F.coalesce(F.unix_micros(ts), F.lit(OPEN_END_MICROS))


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def day_bounds(day: date) -> tuple[datetime, datetime]:
    """Return the inclusive start and end timestamps of a UTC day."""
    return datetime.combine(day, time.min, UTC), datetime.combine(day, time.max, UTC)


def get_time_range(
    df: DataFrame, column: str, margin: timedelta = timedelta()
) -> tuple[datetime, datetime]:
    """Return the min and max of ``column`` (the epoch if ``df`` is empty), widened by ``margin``."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return from_micros(min_micros or 0) - margin, from_micros(max_micros or 0) + margin


def collect_distinct_days(df: DataFrame, day_col: Column | str) -> set[date]:
    """Collect the distinct values of ``day_col`` for partition pruning."""
    return {row[0] for row in df.select(day_col).distinct().collect()}
