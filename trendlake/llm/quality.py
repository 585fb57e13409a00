"""Quality rules with cutoffs calibrated on labelled holdouts to bound the false rejection rate.

The candidate cutoffs form a predefined sequence of levels: level 0 rejects nothing, and each higher level tightens
every rule. Following Angelopoulos et al., "Learn then Test" (2021), a stratum may use a level only if an exact
binomial test shows that its false rejection rate is low enough. Implemented entirely with DataFrame expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.once import evaluate_once
from trendlake.llm import binomial
from trendlake.llm.corpus import doc_id, sanitize_text, exclude_documents
from trendlake.operators.skew import lookup_join
from trendlake.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document when a ratio of two counts crosses a cutoff interpolated from ``loose`` to ``strict``."""

    name: str
    count: str
    per: str
    loose: float
    strict: float

    def cutoff(self, level: Column, n_levels: int) -> Column:
        return F.when(
            level > 0, self.loose + (self.strict - self.loose) * level / n_levels
        )

    def rejects(self, level: Column, n_levels: int) -> Column:
        ratio = F.try_divide(self.count, self.per)
        cutoff = self.cutoff(level, n_levels)
        return F.coalesce(
            ratio > cutoff if self.loose > self.strict else ratio < cutoff, F.lit(False)
        )


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", loose=0.6, strict=0.02),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", loose=0.9, strict=0.2),
    QualityRule("doubled_words", "n_doubled_words", "n_words", loose=0.6, strict=0.1),
    QualityRule("non_letters", "n_non_letters", "word_chars", loose=0.8, strict=0.2),
    QualityRule("capitals", "n_capitals", "word_chars", loose=0.8, strict=0.2),
    QualityRule("long_words", "word_chars", "n_words", loose=24.0, strict=8.0),
    QualityRule("short_words", "word_chars", "n_words", loose=1.2, strict=3.2),
)


@dataclass(frozen=True)
class RiskControl:
    """With probability ``1 - significance``, the rules reject at most ``max_false_rejection`` of the good documents
    that pass the base checks, in all strata simultaneously. The holdout must be an independent sample of each stratum.
    """

    max_false_rejection: float = 0.05
    significance: float = 0.05
    rules: Sequence[QualityRule] = QUALITY_RULES
    levels: int = 20

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0 < self.significance < 0.5):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and significance between 0 and 0.5"
            )

    def broken_rules(self, level: Column) -> Column:
        return F.array_compact(
            F.array(
                *(
                    F.when(rule.rejects(level, self.levels), rule.name)
                    for rule in self.rules
                )
            )
        )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    control: RiskControl = RiskControl(),
) -> DataFrame:
    """Compute metrics, calibrate cutoffs on rows with a ``quality`` label (1 good, 0 bad), and apply them to all rows.

    Returns the columns of ``compute_quality_metrics`` and ``apply_cutoffs``. A null or empty text has no words and
    fails the base checks. Texts are never truncated. Null is a valid stratum. Duplicate rows and rows with a null id
    are each evaluated on their own text. Null labels are ignored, and an id with both labels counts once, as good.
    Without labels only the base checks apply; empty input returns no rows. Other columns are ignored.
    """
    metrics = compute_quality_metrics(docs, strata)
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, control), control)


def drop_rejected(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop every document id that has a row rejected by ``evaluate_quality``, preserving all columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, labels, **options).filter(~F.col("kept"))
    )


def compute_quality_metrics(
    docs: DataFrame, strata: Sequence[str] = ("lang",)
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``stratum``, the counts used by the rules, and ``base_failed``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by 5-grams that occur more than once. The base checks need no labels:
    a text fails if it has fewer than ten words, or if more than 20% of its words are in such 5-grams.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    stratum = F.to_json(F.array(*(F.col(name).cast("string") for name in strata)))
    tokenized = docs.select(
        doc_id(), stratum.alias("stratum"), sanitize_text().alias("text")
    ).withColumns(
        {
            "words": F.array_remove(F.split(text, f"[{_SPACE}]+"), ""),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_non_letters": F.regexp_count(text, F.lit(rf"[^\p{{L}}{_SPACE}\p{{M}}]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    metrics = tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return materialize(
        metrics.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
        )
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Choose a ``level`` for each labelled stratum, with its ``cutoffs``, holdout counts and exact ``risk_bound``.

    The significance is divided among the strata (Bonferroni). Within a stratum, levels are tested from loose to strict
    until one fails (fixed-sequence testing), which needs no further correction. Any passing level is valid, so the one
    with the fewest holdout errors is selected, with ties going to the loosest. Strata with too few labels use level 0.
    """
    levels = range(control.levels + 1)
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    n_levels_passed = F.size(
        F.filter(
            F.lit(list(levels)), lambda level: F.size(control.broken_rules(level)) == 0
        )
    )
    holdout = (
        metrics.filter(~F.col("base_failed"))
        .join(doc_labels, "doc_id")
        .groupBy("doc_id", "stratum", "good")
        .agg(F.min(n_levels_passed).alias("rejected_from"))
    )
    histogram = materialize(
        holdout.groupBy("stratum", "good", "rejected_from").agg(F.count("*").alias("n"))
    )
    significance = control.significance / max(
        1, histogram.select("stratum").distinct().count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    level, is_good = F.col("level"), F.col("good")
    is_rejected = level >= F.col("rejected_from")
    level_stats = (
        histogram.withColumn("level", F.explode(F.lit(list(levels))))
        .groupBy("stratum", "level")
        .agg(
            count_where(is_good).alias("n_good"),
            count_where(is_good & is_rejected).alias("n_good_rejected"),
            count_where(~is_good).alias("n_bad"),
            count_where(~is_good & ~is_rejected).alias("n_bad_kept"),
        )
    )
    # Stricter levels reject supersets, so p-values never decrease and the passing levels form a prefix of the sequence.
    n_good = F.col("n_good")
    n_good_rejected = F.col("n_good_rejected")
    p_value = binomial.cdf(n_good_rejected, n_good, F.lit(control.max_false_rejection))
    valid_levels = level_stats.filter(
        (level == 0)
        | (
            (n_good_rejected < control.max_false_rejection * n_good)
            & (p_value <= significance)
        )
    )
    best = F.min_by(
        F.struct(*level_stats.columns),
        F.struct(n_good_rejected + F.col("n_bad_kept"), level),
    )
    cutoffs = F.struct(
        *(rule.cutoff(level, control.levels).alias(rule.name) for rule in control.rules)
    )
    risk_bound = F.when(level == 0, 0.0).otherwise(
        binomial.upper_bound(n_good_rejected, n_good, significance)
    )
    selected_levels = (
        valid_levels.groupBy("stratum").agg(best.alias("best")).select("best.*")
    )
    return materialize(
        selected_levels.withColumns({"risk_bound": risk_bound, "cutoffs": cutoffs})
    )


def apply_cutoffs(
    metrics: DataFrame, calibration: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Add ``kept``, ``broken_rules`` and the stratum's ``level`` and ``risk_bound`` to ``metrics``."""
    with_levels = lookup_join(
        metrics,
        calibration.select("stratum", "level", "risk_bound"),
        ["stratum"],
        spread_by="doc_id",
    )
    with_levels = with_levels.fillna(0, ["level", "risk_bound"])
    evaluated = with_levels.withColumn(
        "broken_rules", control.broken_rules(F.col("level"))
    )
    passes_checks = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    return evaluated.select(
        *metrics.columns,
        passes_checks.alias("kept"),
        "broken_rules",
        "level",
        "risk_bound",
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams, found by sorting. Skips the sort if all n-gram hashes are distinct."""
    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), n_ngrams - 1)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("at"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == F.get(ngrams, i - 1).text) | (
                ngram.text == F.get(ngrams, i + 1).text
            )

        spans = F.transform(
            F.filter(ngrams, is_duplicate),
            lambda ngram: F.sequence(ngram.at, ngram.at + REPEAT_WINDOW - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            evaluate_once(
                F.sort_array(F.transform(starts, build_ngram)), count_covered_words
            )
        )
    )
