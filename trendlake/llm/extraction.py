"""Main-text extraction from web pages using a tree-structured CRF over the DOM.

Each node is labelled *frame* (a wrapper around the article), *boilerplate* or *content*. Parent-child potentials
propagate evidence in both directions: content paragraphs raise the score of their container and thus of short sibling
lines, while a container that resembles a comment thread lowers the scores of even its well-written paragraphs.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import tasks, tree_crf
from trendlake.llm.corpus import normalize_pages, sanitize_text
from trendlake.llm.dom import Pages

FRAME, BOILERPLATE, CONTENT = STATES = range(3)


def train(
    labelled_df: DataFrame, max_pages: int = 1000, max_page_bytes: int = 1 << 20
) -> np.ndarray:
    """Fit the model weights on labelled pages with columns ``html`` and ``text`` (the main text, one block per line).

    Spark parses a hash-based sample of at most ``max_pages`` pages, each up to ``max_page_bytes``, and only numeric
    node data is collected to the driver. Rows with null text are skipped. Raises ``ValueError`` if no rows remain.
    """
    valid_df = labelled_df.filter("text IS NOT NULL").select(
        sanitize_text("html").alias("html"), sanitize_text().alias("text")
    )
    sample_df = valid_df.filter(F.octet_length("html") <= max_page_bytes).withColumn(
        "page", F.xxhash64("html", "text")
    )

    def featurize_nodes(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunks:
            pages = Pages(chunk["html"].to_pylist())
            forest = pages.forest
            states = _label_nodes(pages, chunk["text"].to_pylist())
            parent_offsets = np.where(
                forest.parents < 0, 0, np.arange(len(states)) - forest.parents
            )
            yield parent_offsets, forest.depths, states, list(pages.features())

    schema = "steps_back bigint, depth bigint, state bigint, features array<float>"
    nodes = tasks.map_chunks(
        sample_df.orderBy("page").limit(max_pages), featurize_nodes, schema
    ).toArrow()
    if not len(nodes):
        raise ValueError("there is no labelled page to train on")
    parent_offsets, depths, states = (
        nodes[name].to_numpy() for name in ("steps_back", "depth", "state")
    )
    forest = tree_crf.Forest(
        np.where(depths == 0, -1, np.arange(len(nodes)) - parent_offsets), depths
    )
    features = (
        nodes["features"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    return tree_crf.fit(forest, features, states, len(STATES))


def extract(pages: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """Extract each page's text blocks whose marginal probability of being content exceeds ``threshold``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed and joined with
    newlines in page order; ``<br>`` ends a block. Returns ``page_id``, ``url``, ``text``, ``n_chars`` (in code points)
    and ``confidence`` (the mean marginal of the extracted blocks). Requires no shuffle.

    HTML that is null, empty or has no article yields empty text and a null confidence. Pages are parsed in full
    regardless of size or depth. Duplicate rows are preserved, null ids and URLs pass through, and empty input returns
    no rows. Other columns are ignored.
    """

    def extract_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunks:
            parsed = Pages(chunk["html"].to_pylist())
            marginals = tree_crf.compute_pair_marginals(
                parsed.forest, parsed.features(), weights
            )[:, :, CONTENT].sum(axis=1)
            content_nodes = np.flatnonzero(
                (marginals > threshold)
                & np.array([bool(text) for text in parsed.texts])
            )
            blocks_by_page = np.split(
                content_nodes, np.searchsorted(content_nodes, parsed.bounds[1:-1])
            )
            texts = [
                "\n".join([parsed.texts[node] for node in blocks])
                for blocks in blocks_by_page
            ]
            confidences = [
                marginals[blocks].mean() if len(blocks) else None
                for blocks in blocks_by_page
            ]
            yield chunk["page_id"], chunk["url"], texts, [
                len(text) for text in texts
            ], confidences

    schema = (
        "page_id bigint, url string, text string, n_chars bigint, confidence double"
    )
    return tasks.map_chunks(normalize_pages(pages), extract_chunks, schema)


def _label_nodes(pages: Pages, main_texts: list[str]) -> np.ndarray:
    """Label subtrees with main text as content, the wrappers around all of it as frame, and the rest as boilerplate."""
    forest = pages.forest
    is_labelled = np.zeros(len(pages.texts), bool)
    for (start, end), main_text in zip(pairwise(pages.bounds), main_texts):
        line_counts = Counter(
            filter(None, (" ".join(line.split()) for line in main_text.split("\n")))
        )
        matches = [
            node for node in range(start, end) if pages.texts[node] in line_counts
        ]
        # If the page repeats a line (e.g. in breadcrumbs), prefer the occurrence closest to the longest match.
        anchor_node = max(matches, key=lambda node: len(pages.texts[node]), default=0)
        for node in sorted(matches, key=lambda node: abs(node - anchor_node)):
            is_labelled[node] = line_counts[pages.texts[node]] > 0
            line_counts[pages.texts[node]] -= 1
    subtree_counts = forest.subtree_sums(is_labelled)
    states = np.where(subtree_counts > 0, CONTENT, BOILERPLATE)
    contains_all = (subtree_counts > 0) & (
        subtree_counts == np.repeat(subtree_counts[forest.roots], np.diff(pages.bounds))
    )
    states[forest.parents[contains_all & ~is_labelled & (forest.depths > 0)]] = FRAME
    return states
