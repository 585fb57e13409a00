"""Strict JSON parsing that returns null for malformed input instead of failing or parsing it permissively."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.functions.once import evaluate_once

NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON value matching ``schema``, returning null otherwise.

    On its own, ``from_json`` ignores trailing text, wraps a single object in an array and returns partial results on
    error. Wrapping the text in an envelope whose last field must be parsed prevents all three.
    """
    envelope = F.concat(F.lit('{"values":['), text, F.lit('],"whole":true}'))

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (
            parsed["whole"]
            & parsed["corrupt"].isNull()
            & (F.array_size(parsed["values"]) == 1)
        )
        return F.when(is_valid, F.get(parsed["values"], 0))

    return evaluate_once(
        F.from_json(
            envelope,
            f"values array<{schema}>, whole boolean, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_single_value,
    )
