"""Keyword-based topic tagging and token count estimation for corpora that lack this metadata."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.corpus import doc_id, sanitize_text

DEFAULT_TOPIC = "general"
TOPIC_KEYWORDS = {
    "arts": "album artist concert film gallery museum music novel painting poem theatre",
    "business": "bank company customers economy investors market prices profit revenue shares trade",
    "health": "cancer clinical diet disease doctor hospital medical patients symptoms therapy treatment",
    "law": "contract copyright court judge law lawyer legal license licensed rights statute",
    "politics": "campaign congress election government minister parliament policy president senate voters",
    "science": "climate experiment molecules physics quantum researchers scientists species theorem theory",
    "sports": "championship coach football goal league match players season team tournament",
    "technology": "algorithm api code computer database network password server software token",
}


def profile_documents(
    docs: DataFrame, keywords: Mapping[str, str] = TOPIC_KEYWORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``topic`` and ``n_tokens`` in a single pass over the text.

    Tokens are runs of letters or digits, and runs of other non-whitespace characters. The topic with the most
    distinct keyword matches is assigned, with ties broken by name. Texts with no matches default to ``general``.

    A null or empty text has zero tokens, and long texts are not truncated. All rows are preserved, including duplicates
    and rows with a null id, source or language. Empty input produces empty output. Other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        F.lower(sanitize_text()), F.lit(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"), 0
    )
    tokenized = docs.select(doc_id(), "source", "lang", tokens.alias("tokens"))
    matched_keywords = F.array_intersect(
        "tokens", _word_array_literal(" ".join(keywords.values()))
    )
    doc_stats = tokenized.withColumns(
        {"found": matched_keywords, "n_tokens": F.size("tokens").cast("bigint")}
    )

    def build_rank_key(topic: str, n_matches: Column) -> Column:
        return F.struct(
            (-n_matches).cast("double").alias("rank"), F.lit(topic).alias("topic")
        )

    rank_keys = [
        build_rank_key(
            topic, F.size(F.array_intersect("found", _word_array_literal(words)))
        )
        for topic, words in keywords.items()
    ]
    topic = F.array_min(
        F.array(build_rank_key(DEFAULT_TOPIC, F.lit(0.5)), *rank_keys)
    ).topic
    return doc_stats.select(
        "doc_id", "source", "lang", topic.alias("topic"), "n_tokens"
    )


def _word_array_literal(words: str) -> Column:
    return F.split(F.lit(words), " ")
