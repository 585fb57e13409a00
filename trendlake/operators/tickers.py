"""Parsing and aggregation of the exchange's market lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.once import with_column_once
from trendlake.functions.payloads import parse_strict_json


def parse_market_lists(raw_tickers: DataFrame) -> DataFrame:
    """Parse each payload into ``markets``, or set ``error`` if it is malformed or any entry lacks an integer id."""
    parsed_df = with_column_once(
        raw_tickers,
        "entries",
        parse_strict_json(F.col("payload"), "map<string, struct<id: bigint>>"),
    )
    is_valid = F.forall(F.map_values("entries"), lambda entry: entry["id"].isNotNull())
    return (
        parsed_df.withColumn("markets", F.when(is_valid, F.map_keys("entries")))
        .withColumn("error", F.when(F.col("markets").isNull(), "payload"))
        .drop("entries")
    )


def get_listed_markets(market_lists: DataFrame, base: str) -> DataFrame:
    """Return the markets for ``base``, with the first run, last run and number of runs that listed each one."""
    tokens = F.split("market", "_")
    return (
        market_lists.select("run_at", F.explode("markets").alias("market"))
        .select(
            "run_at", F.get(tokens, 0).alias("base"), F.get(tokens, 1).alias("quote")
        )
        .filter((F.col("base") == base) & F.col("quote").isNotNull())
        .groupBy("base", "quote")
        .agg(
            F.min("run_at").alias("first_listed"),
            F.max("run_at").alias("last_listed"),
            F.count_distinct("run_at").alias("runs"),
        )
    )
