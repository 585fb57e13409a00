"""Helpers that prevent the optimizer from duplicating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` only once per row.

    The optimizer inlines a projected expression into every filter that uses it, unless it passes through a generator.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
