"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import filler

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "fingerprint mask bucket n kept level stratum words topic rate copies col cell block score _salt".split()


def prose(seed: int, num_words: int = 80) -> str:
    return filler.words(Random(seed), num_words, num_words)


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "en", "a"),
    (4, "One", "de", "b"),
    (5, "Two WORDS", "de", None),
    (6, prose(6), "en", "a"),
    (6, prose(6), "en", "a"),
    (7, prose(6), "fr", "b"),
    (None, prose(8), "en", "a"),
    (
        -9,
        "İstanbul ÉTÉ 😀 a b 　 c\x1cd 漢字かな\r\n\n it's <|endoftext|>.\x00 \x85 ",
        None,
        "b",
    ),
    (2**62, prose(10, 70_000), "en", "a"),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, ...)`` rows, adding columns to test name collisions."""
    df = spark.createDataFrame(
        [(*row, "en", "a")[:4] for row in rows], DOCUMENTS_SCHEMA
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
