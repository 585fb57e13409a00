"""Parse the exchange's chart responses and extract their candles."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.clock import MAX_EPOCH_MILLIS, floor_div, from_micros
from trendlake.functions.once import with_column_once
from trendlake.functions.payloads import NUMBER_PATTERN, parse_strict_json
from trendlake.sources.schemas import CANDLE_COLUMNS, CANDLE_KEY, SERIES_KEY

# Maps each numeric field of a chart element to its column name.
NUMERIC_FIELDS = {
    "high": "high",
    "low": "low",
    "open": "open",
    "close": "close",
    "volume": "volume",
    "quoteVolume": "quote_volume",
    "weightedAverage": "average",
}
VERSION_ORDER = ("run_at", "fetch_id", "element_idx")
# Candles were stored in single precision, so smaller relative differences do not count as revisions.
REVISION_TOLERANCE = 1e-6
RUNS_PER_GROUP = 36  # runs batched into one query plan; does not affect results

_ELEMENT_FIELDS_PATTERN = rf"\A\d++ (?:{NUMBER_PATTERN} ){{{len(NUMERIC_FIELDS)}}}\z"


def parse_responses(raw_charts: DataFrame) -> DataFrame:
    """Add each response's typed ``elements``, or its ``error``: 'http' for a failed request, otherwise 'payload'.

    A single invalid element rejects the whole response. Duplicate rows are kept.
    """
    fields_ddl = ", ".join(f"{field}: string" for field in ("date", *NUMERIC_FIELDS))
    is_http_success = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    parsed_elements = F.transform(
        parse_strict_json(F.col("payload"), f"array<struct<{fields_ddl}>>"),
        _parse_element,
    )
    error = (
        F.when(~is_http_success, "http")
        .when(F.forall("elements", _is_in_range), None)
        .otherwise("payload")
    )
    return (
        with_column_once(
            raw_charts, "elements", F.when(is_http_success, parsed_elements)
        )
        .withColumn("error", error)
        .withColumn("elements", F.when(F.col("error").isNull(), F.col("elements")))
    )


def _parse_element(element: Column) -> Column:
    """Cast the element's fields to numbers, or return null if any field is missing or non-numeric."""
    joined_fields = F.concat(
        *(
            part
            for field in ("date", *NUMERIC_FIELDS)
            for part in (element[field], F.lit(" "))
        )
    )
    values = (
        element[field].try_cast("double").alias(column)
        for field, column in NUMERIC_FIELDS.items()
    )
    return F.when(
        joined_fields.rlike(_ELEMENT_FIELDS_PATTERN),
        F.struct(element["date"].try_cast("long").alias("millis"), *values),
    )


def _is_in_range(element: Column) -> Column:
    max_abs_value = F.greatest(
        *(F.abs(element[column]) for column in NUMERIC_FIELDS.values())
    )
    return (element["millis"] <= MAX_EPOCH_MILLIS) & (max_abs_value < float("inf"))


def _is_candle(element: Column) -> Column:
    """Check that the element is not the exchange's "no new data" sentinel, which is dated at epoch second 0."""
    return element["millis"] >= 1000


def explode_candle_versions(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per candle, with the response identifiers and element index."""
    return (
        responses.select(
            "run_at",
            "fetch_id",
            *SERIES_KEY,
            F.posexplode("elements").alias("element_idx", "element"),
        )
        .filter(_is_candle(F.col("element")))
        .select("*", "element.*")
        .withColumn("timestamp", F.timestamp_seconds(floor_div(F.col("millis"), 1000)))
        .select(*VERSION_ORDER, *CANDLE_COLUMNS)
    )


def extract_first_versions(responses: DataFrame) -> DataFrame:
    """Return the first fetched version of each candle (the one that gets stored), with its ``run_at``."""
    return deduplicate_versions(explode_candle_versions(responses))


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep the first version of each candle, like ``extract_first_versions`` but for already exploded responses."""
    row_number = F.row_number().over(
        Window.partitionBy(*CANDLE_KEY).orderBy(*VERSION_ORDER)
    )
    return (
        versions.withColumn("place", row_number)
        .filter("place = 1")
        .select("run_at", *CANDLE_COLUMNS)
    )


def iter_run_batches(
    responses: DataFrame, after: datetime | None = None
) -> Iterator[list[datetime]]:
    """Yield the distinct ``run_at`` values later than ``after``, in order, in batches of up to ``RUNS_PER_GROUP``."""
    while True:
        remaining = (
            responses if after is None else responses.filter(F.col("run_at") > after)
        )
        rows = (
            remaining.select(F.unix_micros("run_at").alias("micros"))
            .distinct()
            .orderBy("micros")
            .take(RUNS_PER_GROUP)
        )
        run_times = [from_micros(row.micros) for row in rows]
        if run_times:
            yield run_times
        if len(run_times) < RUNS_PER_GROUP:
            return
        after = run_times[-1]


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return the response, failure and candle counts per series, and the error of its latest response."""
    outcomes = responses.select(
        *SERIES_KEY,
        "run_at",
        "fetch_id",
        "error",
        F.array_size(F.filter("elements", _is_candle)).alias("candles"),
    ).distinct()
    return outcomes.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("error") == "http").alias("http_errors"),
        F.count_if(F.col("error") == "payload").alias("bad_payloads"),
        F.coalesce(F.sum("candles"), F.lit(0)).alias("n_candles"),
        F.max_by("error", F.struct("run_at", "fetch_id")).alias("last_error"),
    )


def summarize_load(
    responses: DataFrame, added_candles: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Summarize a load per series: response counts, candles added, and the high watermark before and after.

    ``watermarks`` holds each stored series' ``mark_before``. Added candles older than that count as ``backfilled``.
    """
    key_columns = list(SERIES_KEY)
    outcomes = responses.select(*key_columns, "fetch_id", "error").distinct()
    return (
        outcomes.unionByName(
            added_candles.select(*CANDLE_KEY), allowMissingColumns=True
        )
        .join(watermarks, key_columns, "left")
        .groupBy(*key_columns, "mark_before")
        .agg(
            F.count("fetch_id").alias("responses"),
            F.count("error").alias("rejected"),
            F.count("timestamp").alias("added"),
            F.count_if(F.col("timestamp") < F.col("mark_before")).alias("backfilled"),
            F.greatest(F.max("timestamp"), "mark_before").alias("mark_after"),
        )
    )


def find_revisions(
    distinct_responses: DataFrame, stored_candles: DataFrame
) -> DataFrame:
    """Find candles whose latest fetched average or volume differs from the stored (or else first fetched) version."""
    values = F.struct("average", "volume")
    version_key = F.struct(*VERSION_ORDER)
    fetched = (
        explode_candle_versions(distinct_responses)
        .groupBy(*CANDLE_KEY)
        .agg(
            F.count("*").alias("fetched"),
            F.min_by(values, version_key).alias("first"),
            F.max_by(values, version_key).alias("latest"),
        )
    )
    baseline = F.coalesce("stored", "first")
    latest = F.col("latest")

    def is_revised(name: str) -> Column:
        scale = F.greatest(F.abs(baseline[name]), F.abs(latest[name]))
        return baseline[name].isNull() | (
            F.abs(baseline[name] - latest[name]) > REVISION_TOLERANCE * scale
        )

    return (
        fetched.join(
            stored_candles.select(*CANDLE_KEY, values.alias("stored")),
            list(CANDLE_KEY),
            "left",
        )
        .filter(is_revised("average") | is_revised("volume"))
        .select(
            *CANDLE_KEY,
            "fetched",
            baseline["average"].alias("kept_average"),
            latest["average"].alias("latest_average"),
            baseline["volume"].alias("kept_volume"),
            latest["volume"].alias("latest_volume"),
        )
    )
