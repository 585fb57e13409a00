"""Document scoring by the cross-entropy difference between a target and a background language model.

Implements the criterion of Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both
n-gram models use the same order, Witten-Bell smoothing and tokenizer vocabulary, so no token is out of vocabulary
for only one of them and their losses are directly comparable.

The models share one table of exact counts, which is never collected or broadcast. Lookups are batched by document
block: each block sends one packed request per table shard for its distinct n-grams. This avoids skew from frequent
n-grams, and Spark sorts a few rows per block rather than one per n-gram.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import tasks
from trendlake.llm.corpus import texts
from trendlake.llm.encoding import Encoder, broadcast_tokenizer
from trendlake.operators.skew import lookup_join
from trendlake.session import materialize

MODELS = ("target", "background")
BLOCK_BYTES = 4 << 20
SHARD_GRAMS = 250_000
_TOKENS_PER_BATCH = 50_000
_COLUMNS = (
    "gram",
    *(
        f"{model}_{name}"
        for model in MODELS
        for name in ("count", "total", "followers")
    ),
)


@dataclass(frozen=True)
class TokenBlocks:
    """Tokenized documents: one row per ``block`` with its ``doc_ids``, ``lengths``, ``digests`` and token ``ids``."""

    table: DataFrame
    vocabulary_size: int


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes each n-gram as a unique integer ``gram`` with one non-zero digit per token; 0 is the empty n-gram."""

    order: int
    vocabulary_size: int

    def __post_init__(self):
        if self.order < 1 or self.radix**self.order >= 2**63:
            raise ValueError(
                f"n-grams of order {self.order} over {self.vocabulary_size} tokens do not fit 63 bits"
            )

    @property
    def radix(self) -> int:
        """The encoding base. Its highest digit marks document boundaries: it pads the start and is predicted as EOS."""
        return self.vocabulary_size + 2

    def of_block(self, lengths: np.ndarray, packed_ids: bytes) -> np.ndarray:
        """Return the highest-order n-gram ending at each token of a block, including each document's EOS token."""
        digits = (
            np.frombuffer(
                zstandard.decompress(packed_ids), _token_id_dtype(self.vocabulary_size)
            ).astype(np.int64)
            + 1
        )
        digits = np.insert(digits, np.cumsum(lengths), self.radix - 1)
        grams = digits.copy()
        at_boundary = np.zeros(len(digits), bool)
        for lag in range(1, self.order):
            lagged_digits = np.roll(digits, lag)
            at_boundary |= lagged_digits == self.radix - 1
            grams += (
                np.where(at_boundary, self.radix - 1, lagged_digits) * self.radix**lag
            )
        return grams

    def endings(self, grams: np.ndarray) -> list[np.ndarray]:
        """Return the suffixes of length 1 through ``order`` of the given highest-order n-grams."""
        return [grams % self.radix**length for length in range(1, self.order + 1)]


@dataclass(frozen=True)
class PairedNgramModels:
    """One row per ``gram``, with each model's ``count`` and context statistics (``total``, distinct ``followers``)."""

    table: DataFrame
    grams: NgramEncoder


def cross_entropy_difference(
    docs: DataFrame,
    target_docs: DataFrame,
    order: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Fit the target model on ``target_docs`` and the background model on ``docs``, then ``score`` all ``docs``.

    Scoring is leave-one-out, so a document gains no advantage from being in the target corpus.
    Null or empty text is scored on its EOS token alone, and texts are never truncated. Duplicate rows are counted and
    scored individually, and null ids pass through. With no target documents the target model is uniform; an empty
    ``docs`` returns no rows. Other columns are ignored.
    """
    corpus = encode_blocks(docs, tokenizer_path)
    target = encode_blocks(target_docs, tokenizer_path)
    return score(corpus, fit(target, corpus, order), fitted_on=(target, corpus))


def encode_blocks(
    docs: DataFrame, tokenizer_path: str | None = None, block_bytes: int = BLOCK_BYTES
) -> TokenBlocks:
    """Tokenize documents into materialized blocks of about ``block_bytes`` of text. Documents are never split."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = Encoder(tokenizer)
        for block, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            ids, offsets = encoder.encode(chunk["text"])
            ids = ids.astype(_token_id_dtype(encoder.vocabulary_size))
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh64_digest, np.split(ids, offsets[1:-1]))),
                np.int64,
            )
            packed_ids = zstandard.compress(ids.tobytes(), level=1)
            yield [block], [chunk["doc_id"].to_pylist()], [np.diff(offsets)], [
                digests
            ], [packed_ids]

    schema = "block bigint, doc_ids array<bigint>, lengths array<bigint>, digests array<bigint>, ids binary"
    blocks_df = materialize(
        tasks.map_chunks(texts(docs), encode_chunks, schema, block_bytes)
    )
    return TokenBlocks(blocks_df, Encoder(tokenizer).vocabulary_size)


def fit(
    target: TokenBlocks, background: TokenBlocks, order: int = 2
) -> PairedNgramModels:
    """Count all n-grams of up to ``order`` tokens in both corpora, without pruning."""
    grams = _shared(NgramEncoder(order, target.vocabulary_size), background)

    def count_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            np.unique(block_ngrams, return_counts=True)
            for block_ngrams in _iter_block_ngrams(chunks, grams)
        )

    target_df, background_df = (
        tasks.map_chunks(
            blocks.table.select("lengths", "ids"),
            count_ngrams,
            f"gram bigint, {model} bigint",
        )
        for model, blocks in zip(MODELS, (target, background))
    )
    sum_exprs = [F.nvl(F.sum(model), F.lit(0)).alias(model) for model in MODELS]
    highest_order_df = (
        target_df.unionByName(background_df, allowMissingColumns=True)
        .groupBy("gram")
        .agg(*sum_exprs)
    )
    suffixes = F.array(
        *(F.col("gram") % grams.radix**length for length in range(1, order + 1))
    )
    counts_df = (
        highest_order_df.withColumn("gram", F.explode(suffixes))
        .groupBy("gram")
        .agg(*sum_exprs)
    )
    # Each n-gram contributes to both its own row and its context's row.
    is_own = F.col("is_own")
    exploded_df = counts_df.withColumn("is_own", F.explode(F.lit([True, False])))
    group_key = (
        F.when(is_own, F.col("gram"))
        .otherwise(F.expr(f"gram DIV {grams.radix}"))
        .alias("gram")
    )
    stat_exprs = [
        F.sum(F.when(condition, value).otherwise(0)).alias(f"{model}_{name}")
        for model in MODELS
        for name, condition, value in (
            ("count", is_own, F.col(model)),
            ("total", ~is_own, F.col(model)),
            ("followers", ~is_own & (F.col(model) > 0), 1),
        )
    ]
    return PairedNgramModels(
        materialize(exploded_df.groupBy(group_key).agg(*stat_exprs)), grams
    )


def score(
    blocks: TokenBlocks,
    models: PairedNgramModels,
    ngrams_per_shard: int = SHARD_GRAMS,
    fitted_on: Sequence[TokenBlocks] = (),
) -> DataFrame:
    """Return each document's ``n_tokens`` (including EOS), both losses in bits per token, and their difference.

    ``score`` is the target loss minus the background loss, so lower means more similar to the target. Models overfit
    their training documents, so passing both training corpora as ``fitted_on`` enables leave-one-out scoring: one copy
    of the document being scored is subtracted from the counts of each model trained on its text. A task holds about
    ``ngrams_per_shard`` model rows in memory at a time; this setting does not affect the results.
    """
    grams = _shared(models.grams, blocks)
    lookup_results = _lookup_block_counts(blocks, models, ngrams_per_shard)
    for model, corpus in zip(MODELS, fitted_on):
        lookup_results = lookup_results.unionByName(
            _find_corpus_members(blocks, corpus, model), allowMissingColumns=True
        )
    lookup_results = lookup_results.groupBy("block")
    schema = (
        "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
    )
    losses_df = (
        blocks.table.groupBy("block")
        .cogroup(lookup_results)
        .applyInArrow(partial(_block_losses, grams=grams), schema)
    )
    return losses_df.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )


def _find_corpus_members(
    blocks: TokenBlocks, corpus: TokenBlocks, output_col: str
) -> DataFrame:
    """For each ``block``, collect the indices of the documents whose text is in ``corpus`` into ``output_col``."""
    if corpus is blocks:
        return blocks.table.select(
            "block", F.sequence(F.lit(0), F.size("lengths") - 1).alias(output_col)
        )
    doc_digests_df = blocks.table.select(
        "block", F.posexplode("digests").alias("place", "digest")
    )
    corpus_digests_df = materialize(
        corpus.table.select(F.explode("digests").alias("digest")).distinct()
    )
    matched_df = lookup_join(
        doc_digests_df, corpus_digests_df, ["digest"], "block", "inner"
    )
    return matched_df.groupBy("block").agg(F.collect_list("place").alias(output_col))


def _lookup_block_counts(
    blocks: TokenBlocks, models: PairedNgramModels, ngrams_per_shard: int
) -> DataFrame:
    """Look up the model rows that each ``block`` needs, returning one ``packed`` value per block and matching shard."""
    grams = models.grams
    min_shards = 1 + models.table.count() // ngrams_per_shard
    # Keep the shard count coprime with the radix so that every token of an n-gram affects its shard assignment.
    n_shards = next(
        n for n in itertools.count(min_shards) if math.gcd(n, grams.radix) == 1
    )
    # Every block queries nearly every shard, so replicate the shards if there are too few to use all shuffle partitions.
    n_replicas = -(
        -int(blocks.table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        // n_shards
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("gram")
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "packed": [_pack([rows[name].to_numpy() for name in _COLUMNS])],
            }
        )

    def build_requests(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunks:
            for block, block_ngrams in zip(
                chunk["block"].to_pylist(), _iter_block_ngrams([chunk], grams)
            ):
                suffixes = np.concatenate(
                    grams.endings(pc.unique(block_ngrams).to_numpy())
                )
                lookup_keys = np.sort(
                    pc.unique(
                        np.concatenate([suffixes, suffixes // grams.radix])
                    ).to_numpy()
                )
                lookup_keys = lookup_keys[
                    np.argsort(lookup_keys % n_shards, kind="stable")
                ]
                shards, shard_starts = np.unique(
                    lookup_keys % n_shards, return_index=True
                )
                yield shards, np.full(len(shards), block), [
                    _pack([keys]) for keys in np.split(lookup_keys, shard_starts[1:])
                ]

    def serve_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        current_shard = table = None
        for shard, block, packed in rows:
            if block is None:
                current_shard = shard
                table = _unpack(packed, len(_COLUMNS))
            elif shard == current_shard:
                (lookup_keys,) = _unpack(packed, 1)
                indices = np.searchsorted(table[0], lookup_keys)
                yield block, _pack(
                    table[
                        :, indices[table[0].take(indices, mode="clip") == lookup_keys]
                    ]
                )

    by_shard = models.table.withColumn("shard", F.col("gram") % n_shards).groupBy(
        "shard"
    )
    shards_df = by_shard.applyInArrow(pack_shard, "shard bigint, packed binary")
    shards_df = shards_df.withColumn(
        "replica", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    schema = "shard bigint, block bigint, packed binary"
    requests_df = tasks.map_chunks(
        blocks.table.select("block", "lengths", "ids"), build_requests, schema
    )
    requests_df = requests_df.withColumn(
        "replica", F.pmod(F.xxhash64("block"), F.lit(n_replicas))
    )
    colocated_df = requests_df.unionByName(
        shards_df, allowMissingColumns=True
    ).repartition("shard", "replica")
    # Shard rows have a null block and sort first, so each shard is loaded before its requests are streamed.
    sorted_df = colocated_df.sortWithinPartitions("shard", "replica", "block").drop(
        "replica"
    )
    return tasks.map_rows(sorted_df, serve_requests, "block bigint, packed binary")


def _pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length integer columns. Bytes are grouped by significance (byte shuffle), since most are zero."""
    return zstandard.compress(
        np.ascontiguousarray(columns, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes(),
        level=1,
    )


def _unpack(packed: bytes, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view("<i8").reshape(n_columns, -1)


def _block_losses(
    block: pa.Table, answers: pa.Table, *, grams: NgramEncoder
) -> pa.Table:
    n_tokens = block["lengths"][0].values.to_numpy() + 1
    block_ngrams = pc.dictionary_encode(
        grams.of_block(n_tokens - 1, block["ids"][0].as_py())
    )
    unseen_row = np.array([[-1]] + [[0]] * (len(_COLUMNS) - 1))
    payloads = answers["packed"].drop_null().to_pylist()
    table = dict(
        zip(
            _COLUMNS,
            np.hstack(
                [unseen_row, *(_unpack(packed, len(_COLUMNS)) for packed in payloads)]
            ),
        )
    )
    is_member = {model: np.zeros(len(n_tokens), bool) for model in MODELS}
    for model in set(MODELS).intersection(answers.column_names):
        is_member[model][pc.list_flatten(answers[model]).to_numpy()] = True

    def lookup_rows(keys: np.ndarray) -> np.ndarray:
        return pc.index_in(keys, pa.array(table["gram"])).fill_null(0).to_numpy()

    suffixes = grams.endings(block_ngrams.dictionary.to_numpy())
    rows_by_order = [
        (lookup_rows(suffix), lookup_rows(suffix // grams.radix)) for suffix in suffixes
    ]
    doc_offsets = np.append(0, n_tokens.cumsum())
    batch_losses = []
    for batch in tasks.split_by_weight(n_tokens, _TOKENS_PER_BATCH):
        ngram_indices = block_ngrams.indices[
            doc_offsets[batch.start] : doc_offsets[batch.stop]
        ].to_numpy()
        doc_indices = np.repeat(np.arange(batch.start, batch.stop), n_tokens[batch])
        probs = dict.fromkeys(MODELS, 1 / (grams.radix - 1))
        for ngram_rows, context_rows in rows_by_order:
            probs = _interpolate_probabilities(
                probs,
                table,
                doc_indices,
                ngram_rows[ngram_indices],
                context_rows[ngram_indices],
                is_member,
            )
        batch_losses.append(
            [
                np.bincount(doc_indices - batch.start, -np.log2(probs[model]))
                for model in MODELS
            ]
        )
    losses = {
        f"{model}_loss": total / n_tokens
        for model, total in zip(MODELS, np.hstack(batch_losses))
    }
    return pa.table(
        {"doc_id": block["doc_ids"][0].values, "n_tokens": n_tokens, **losses}
    )


def _interpolate_probabilities(
    lower_order_probs: dict,
    table: dict,
    doc_indices: np.ndarray,
    ngram_rows: np.ndarray,
    context_rows: np.ndarray,
    is_member: dict,
) -> dict[str, np.ndarray]:
    """Compute each model's token probabilities by Witten-Bell interpolation with ``lower_order_probs``.

    For a document in a model's training corpus, exclude its own counts and the context followers unique to it.
    """
    ngram_groups, context_groups = (
        pc.dictionary_encode(doc_indices << 32 | rows).indices.to_numpy()
        for rows in (ngram_rows, context_rows)
    )
    doc_counts = np.bincount(ngram_groups)[ngram_groups]
    doc_totals = np.bincount(context_groups)[context_groups]
    probs = {}
    for model in MODELS:
        is_left_out = is_member[model][doc_indices]
        count = table[f"{model}_count"][ngram_rows] - doc_counts * is_left_out
        total = table[f"{model}_total"][context_rows] - doc_totals * is_left_out
        excluded_followers = np.bincount(
            context_groups, (is_left_out & (count == 0)) / doc_counts
        ).round()[context_groups]
        # An unseen context has zero followers and a zero total, so it backs off to the lower-order probability.
        followers = np.maximum(
            table[f"{model}_followers"][context_rows] - excluded_followers, 1
        )
        probs[model] = (count + followers * lower_order_probs[model]) / (
            total + followers
        )
    return probs


def _iter_block_ngrams(chunks, grams: NgramEncoder) -> Iterator[np.ndarray]:
    for chunk in chunks:
        for lengths, packed_ids in zip(chunk["lengths"], chunk["ids"]):
            yield grams.of_block(lengths.values.to_numpy(), packed_ids.as_py())


def _shared(grams: NgramEncoder, blocks: TokenBlocks) -> NgramEncoder:
    if grams.vocabulary_size != blocks.vocabulary_size:
        raise ValueError("both models and the scored documents must use one tokenizer")
    return grams


def _token_id_dtype(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 2**16 else "<u4"
