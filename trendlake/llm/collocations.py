"""Mine the top collocations per language using best-first branch and bound.

A phrase that occurs ``a`` times can be split into a prefix and a suffix that occur ``l`` and ``r`` times. Its score is
the minimum Dice coefficient ``2a / (l + r)`` over all splits, in millionths and rounded down. When a phrase is extended
to the right, its first word's count is unchanged, ``a`` cannot increase and ``r`` is at least ``a``. So
``2a / (first word count + a)`` is an upper ``bound`` on the score of the phrase and of all phrases that start with it.

Every frequent word has the maximum possible bound, so the search starts from all frequent bigrams. Each further pass
over the corpus expands the frontier phrases with the highest bounds by counting their one-word extensions on either
side, which also determines whether a longer phrase subsumes them. The search stops when all frontier bounds are below
the lowest score in the confirmed top k. Bounds equal to that score are expanded too, so ties are resolved correctly.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm import phrase_counts
from trendlake.operators.skew import lookup_join
from trendlake.operators.slices import with_row_number
from trendlake.session import materialize

SCORE_SCALE = 1_000_000
_KEY_COLUMNS = ["lang", "phrase"]
# Most top-scoring phrases may turn out to be subsumed, so each pass multiplies the candidate limit by this factor.
_EXPANSION_FACTOR = 4


@dataclass(frozen=True)
class MiningCriteria:
    top: int = 2000  # phrases per language
    min_count: int = 30
    max_words: int = 4
    absorbing_percent: int = (
        80  # a phrase is dropped if a longer one covers this percentage of its occurrences
    )

    def __post_init__(self):
        if min(self.top, self.min_count) < 1 or self.max_words < 2:
            raise ValueError(
                "top and min_count must be at least 1, and max_words at least 2"
            )


def mine(docs: DataFrame, criteria: MiningCriteria = MiningCriteria()) -> DataFrame:
    """Return the top-scoring phrases for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, the language's total word count ``n``,
    and ``score``. The result is identical to that of an exhaustive count. Score ties are broken by count and then by
    the phrase's bytes; if several splits tie, the first is reported.

    A null language is treated as 'und'. Null and empty texts have no words, long texts are not truncated and duplicate
    rows are counted each time. An empty table or a language without frequent phrases produces no rows. Only ``lang``
    and ``text`` are read.
    """
    corpus = phrase_counts.prepare_corpus(docs)
    word_counts = materialize(phrase_counts.count_words(corpus))
    lang_totals = materialize(word_counts.groupBy("lang").agg(F.sum("a").alias("n")))
    phrases = search(corpus, word_counts, criteria)

    candidates = _filter_by_threshold(
        phrases.filter(_qualifies(criteria)),
        "score",
        _compute_thresholds(phrases, criteria, criteria.top),
    )
    ranked = with_row_number(
        materialize(candidates),
        ["lang"],
        [-F.col("score"), -F.col("a"), "phrase"],
        "rank",
    )
    top_phrases = lookup_join(
        ranked.filter(F.col("rank") <= criteria.top), lang_totals, ["lang"], "phrase"
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def search(
    corpus: DataFrame, word_counts: DataFrame, criteria: MiningCriteria
) -> DataFrame:
    """Run the search and return every frequent phrase visited, with its score, bound and ``expanded`` flag.

    ``longer`` is the highest count among the phrase's visited one-word extensions. That is enough to determine whether
    any longer phrase subsumes it, since the intermediate phrases are at least as frequent as the longer one.
    """
    is_frequent = F.col("a") >= criteria.min_count
    total_words = word_counts.agg(F.sum("a")).first()[0] or 0
    word_counts = word_counts.filter(is_frequent)
    with phrase_counts.pair_counts(corpus, word_counts, total_words) as counts:
        bigrams = materialize(counts.filter(is_frequent))
    phrases = materialize(_score_phrases(bigrams, word_counts))

    for iteration in count(1):
        unexpanded = phrases.filter(~_is_fully_expanded(criteria))
        candidates = _filter_by_threshold(
            unexpanded,
            "bound",
            _compute_thresholds(
                phrases, criteria, criteria.top * _EXPANSION_FACTOR**iteration
            ),
        )
        frontier = materialize(
            _with_suffixes(candidates).join(
                phrases.filter("expanded"), _KEY_COLUMNS, "left_anti"
            )
        )
        if frontier.isEmpty():
            return phrases
        with phrase_counts.extension_counts(
            corpus, frontier, bigrams, criteria.max_words, total_words
        ) as counts:
            extensions = materialize(counts.filter(is_frequent))
        phrases = materialize(
            _update_search_state(phrases, frontier, extensions, word_counts)
        )


def dice_score(joint_count: Column, left_count: Column, right_count: Column) -> Column:
    """Compute the scaled Dice coefficient of a split. The result is exact for all 64-bit counts."""
    joint_count, left_count, right_count = (
        value.cast("decimal(20,0)") for value in (joint_count, left_count, right_count)
    )
    return F.call_function(
        "div", joint_count * (2 * SCORE_SCALE), left_count + right_count
    )


def _slice_phrase(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), F.lit(start), length), " ")


def _phrase_length() -> Column:
    return F.size(F.split("phrase", " "))


def _score_phrases(phrases: DataFrame, subphrase_counts: DataFrame) -> DataFrame:
    """Score ``phrases`` using the prefix and suffix counts in ``subphrase_counts``.

    A phrase with a missing count was reached only by left extension and is dropped. It is visited again, with all
    counts available, if its own prefix is expanded.
    """
    splits = phrases.withColumn("size", _phrase_length()).withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    )
    for side, subphrase in (
        ("l", _slice_phrase(1, F.col("k"))),
        ("r", _slice_phrase(F.col("k") + 1, F.col("size"))),
    ):
        counts = subphrase_counts.select(
            "lang", F.col("phrase").alias("part"), F.col("a").alias(side)
        )
        splits = lookup_join(
            splits.withColumn("part", subphrase),
            counts,
            ["lang", "part"],
            "phrase",
            "inner",
        )
    joint_count = F.col("a")
    scored_split = F.struct(
        dice_score(joint_count, F.col("l"), F.col("r")).alias("score"), "k", "l", "r"
    )
    return (
        splits.groupBy(*_KEY_COLUMNS, "size", "a")
        .agg(
            F.min(scored_split).alias("cut"),
            F.max("l").alias("first_word"),
            F.count("*").alias("cuts"),
        )
        .filter("cuts = size - 1")
        .select(
            *_KEY_COLUMNS,
            "size",
            "a",
            "cut.l",
            "cut.r",
            "cut.score",
            dice_score(joint_count, F.col("first_word"), joint_count).alias("bound"),
        )
        .withColumns({"longer": F.lit(None).cast("bigint"), "expanded": F.lit(False)})
    )


def _with_suffixes(phrases: DataFrame) -> DataFrame:
    """Return ``phrases`` and their suffixes, which must also be expanded so that every split has a suffix count."""
    suffix_starts = phrases.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    )
    return suffix_starts.select(
        "lang", _slice_phrase(F.col("first"), F.col("size")).alias("phrase")
    ).distinct()


def _update_search_state(
    phrases: DataFrame,
    frontier: DataFrame,
    extensions: DataFrame,
    word_counts: DataFrame,
) -> DataFrame:
    """Merge ``extensions`` into the search state and mark the ``frontier`` as expanded."""
    new_phrases = materialize(extensions.join(phrases, _KEY_COLUMNS, "left_anti"))
    subphrase_counts = reduce(
        DataFrame.unionByName,
        (df.select(*_KEY_COLUMNS, "a") for df in (word_counts, phrases, new_phrases)),
    )
    subphrase = F.explode(
        F.array(
            _slice_phrase(1, _phrase_length() - 1), _slice_phrase(2, _phrase_length())
        )
    )
    extension_counts = extensions.select(
        "lang", subphrase.alias("phrase"), F.col("a").alias("longer")
    )
    state_dfs = (
        phrases,
        _score_phrases(new_phrases, subphrase_counts),
        extension_counts,
        frontier.withColumn("expanded", F.lit(True)),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), state_dfs)
        .groupBy(_KEY_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in phrases.drop(*_KEY_COLUMNS).columns))
        .filter(F.isnotnull("score"))
    )


def _is_fully_expanded(criteria: MiningCriteria) -> Column:
    return F.col("expanded") | (F.col("size") == criteria.max_words)


def _may_qualify(criteria: MiningCriteria) -> Column:
    extension_count, phrase_count = (
        F.col(name).cast("decimal(20,0)") for name in ("longer", "a")
    )
    return F.isnull(extension_count) | (
        extension_count * 100 < phrase_count * criteria.absorbing_percent
    )


def _qualifies(criteria: MiningCriteria) -> Column:
    return _is_fully_expanded(criteria) & _may_qualify(criteria)


def _compute_thresholds(
    phrases: DataFrame, criteria: MiningCriteria, candidate_limit: int
) -> DataFrame:
    """Compute the highest score per language reached by ``top`` confirmed phrases or ``candidate_limit`` candidates.

    Scores are grouped into buckets about 2% wide, so the running sums cover fewer than 700 rows per language.
    """
    running_window = Window.partitionBy("lang").orderBy(F.desc("score"))
    score_bucket = F.floor(F.log1p("score") * 50)
    confirmed_count = F.count_if(_qualifies(criteria)).alias("sure")
    candidate_count = F.count_if(_may_qualify(criteria)).alias("possible")
    meets_target = (F.sum("sure").over(running_window) >= criteria.top) | (
        F.sum("possible").over(running_window) >= float(candidate_limit)
    )
    buckets = phrases.groupBy("lang", score_bucket).agg(
        confirmed_count, candidate_count, F.min("score").alias("score")
    )
    eligible_buckets = buckets.withColumn("is_enough", meets_target).filter("is_enough")
    return materialize(
        eligible_buckets.groupBy("lang").agg(F.max("score").alias("threshold"))
    )


def _filter_by_threshold(
    phrases: DataFrame, metric_column: str, thresholds: DataFrame
) -> DataFrame:
    """Keep the ``phrases`` whose ``metric_column`` is at or above their language's threshold, if it has one."""
    joined = lookup_join(phrases, thresholds, ["lang"], "phrase")
    return joined.filter(F.col(metric_column) >= F.nvl("threshold", F.lit(0))).drop(
        "threshold"
    )
