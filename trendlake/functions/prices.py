"""Column expressions for market names, spreads and other price calculations."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices within this tolerance are treated as equal, and sizes below it as zero.
EPSILON = 1e-10


def market_name(base: Column | str = "base", quote: Column | str = "quote") -> Column:
    """Return the market name as ``base_quote``, or null if either part is null."""
    return F.concat(base, F.lit("_"), quote)


def all_positive(*columns: str) -> Column:
    return reduce(operator.and_, (F.col(column) > 0 for column in columns))


def entry_spread() -> Column:
    """Return the bid-ask spread relative to the bid, used when buying."""
    return F.try_divide(F.col("ask") - F.col("bid"), "bid")


def exit_spread() -> Column:
    """Return the bid-ask spread relative to the ask, used when selling."""
    return F.try_divide(F.col("ask") - F.col("bid"), "ask")


def bid_changed(previous_bid: Column) -> Column:
    """Return whether ``bid`` differs from ``previous_bid``, or null if there is no previous bid."""
    return F.abs(F.col("bid") - previous_bid) > EPSILON


def candle_range() -> Column:
    """Return a candle's high-low range relative to its low, or null if the low is zero."""
    return F.try_divide(F.col("high") - F.col("low"), "low")


def turnover() -> Column:
    """Return a candle's volume in its pricing currency."""
    return F.col("volume") * F.col("average")
