import html
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import sort_rows
from trendlake.llm import extraction, tree_crf
from trendlake.llm.corpus import read_table
from trendlake.llm.dom import Pages
from trendlake.llm.page_examples import generate_labelled_pages

# Handwritten test pages whose exact layouts are not in the starter training set.
FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs to the northern pier, the port authority said."
SECOND_PARAGRAPH = "Fishing crews had been unloading forty miles away, which added a day to every trip and spoiled some catches."
READER_COMMENT = "I have lived here for thirty years and the pier was never maintained properly, so nobody should be surprised."
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><h2>Costs</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Fuel<li>Ice</ul>"
ARTICLE_TEXT = "\n".join(
    ["Harbour reopens", FIRST_PARAGRAPH, "Costs", SECOND_PARAGRAPH, "Fuel", "Ice"]
)
LINKS = '<a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a>'
LAYOUTS = [
    f"""<header><h1>The Courier</h1><nav>{LINKS}</nav></header><div id="cookie-banner">This site uses cookies.</div>
    <main><article>{ARTICLE_HTML}<div class="share">{LINKS}</div><section id="comments"><h3>2 comments</h3>
    <div class="comment"><p>{READER_COMMENT}</p></div></section></article><aside><p>{READER_COMMENT}</p></aside></main>
    <footer><p>© The Courier</p></footer>""",
    f"""<div id="top">{LINKS}</div><div class="wrap">
    <div class="postBody">{ARTICLE_HTML}<div class="adSlot">{READER_COMMENT}</div></div>
    <div class="commentList">{f"<div><b>Ann</b><p>{READER_COMMENT}</p></div>" * 9}</div>
    <form><p>{READER_COMMENT}</p><label>Name</label><input></form></div><div class="foot">Imprint and terms apply.</div>""",
    f"""<div class="a"><div class="b">{LINKS}</div><div class="c"><div class="d">{ARTICLE_HTML}</div>
    <div class="e"><h3>More</h3><ul><li><a href="/1">{FIRST_PARAGRAPH}</a></li></ul></div></div>
    <div class="f">© 2020</div></div>""",
    f"<table><tr><td>{LINKS}</td><td>{ARTICLE_HTML}</td></tr><tr><td>© The Courier, {LINKS}</td></tr></table>",
    f"<main><article>{ARTICLE_HTML}</article><section><h2>Comments (9)</h2>{f'<p>{READER_COMMENT}</p>' * 9}</section></main>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def weights(spark):
    return extraction.train(generate_labelled_pages(spark))


def run_extraction(spark, weights, rows: list[tuple]) -> list[tuple]:
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).withColumn("text", F.lit("clash"))
    return sort_rows(extraction.extract(pages, weights).drop("confidence").collect())


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 2, 2, -1, 5])
    features = rng.normal(size=(7, 4))
    weights = rng.normal(size=(4, 3, 3))
    potentials = np.tensordot(features, weights, 1)
    expected = np.zeros((7, 3, 3))
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        indices = np.arange(7), np.where(parents < 0, 0, states[parents]), states
        expected[indices] += np.exp(potentials[indices].sum())
    actual = tree_crf.compute_pair_marginals(
        tree_crf.Forest(parents, np.array([0, 1, 1, 2, 2, 0, 1])), features, weights
    )
    np.testing.assert_allclose(actual, expected / expected[0].sum(), atol=1e-12)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a \n\t b&amp;c &#233;&#x41;&lt;p&gt; <b>d</b>e<br>f<p>g",
            ["a b&c éA<p> de", "f", "g"],
        ),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>x --><p title="a>b">y</P>',
            ["y"],
        ),
        (
            '<p>a<span hidden>b</span><p style="display: none">c</p><svg><text>d</text></svg>1 < 2',
            ["a", "1 < 2"],
        ),
        ("<p>a</div></b>b<svg>c<script>d", ["a", "bc"]),
        (
            '<p>a<script src="a.js"/>var secret = 1;</script>b<svg/>c</svg><style/>d',
            ["abcd"],
        ),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=[
        "references",
        "scripts",
        "hidden",
        "unbalanced",
        "self-closed",
        "huge reference",
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [text for text in Pages([markup]).texts if text] == blocks


def test_held_out_pages_are_extracted_accurately(spark, weights):
    held_out = generate_labelled_pages(spark, 400, seed=1).withColumn(
        "url", F.lit(None)
    )
    actual = dict(
        extraction.extract(held_out, weights).select("page_id", "text").collect()
    )
    expected = dict(held_out.select("page_id", "text").collect())
    actual_counts, expected_counts = (
        Counter((page_id, word) for page_id in texts for word in texts[page_id].split())
        for texts in (actual, expected)
    )
    assert (actual_counts & expected_counts).total() >= 0.97 * max(
        actual_counts.total(), expected_counts.total()
    )


def test_extracts_only_article_text_from_unseen_layouts(spark, weights):
    rows = [(page_id, None, layout) for page_id, layout in enumerate(LAYOUTS)]
    assert run_extraction(spark, weights, rows) == [
        (page_id, None, ARTICLE_TEXT, len(ARTICLE_TEXT)) for page_id, _, _ in rows
    ]


@pytest.mark.parametrize(
    "frame", ["<article>{}</article>", f"<nav>{LINKS}</nav><div>{{}}</div>"]
)
def test_keeps_sections_on_any_topic_and_drops_comments_and_ads(spark, weights, frame):
    topics = {
        "Discussion": "",
        "Government response": "",
        "Prior art": "related-work",
        "Halving": "binary-search",
    }
    topics |= {"Cookies": "cookies", "Public comments": ""}
    comment_thread = f"<section><h2>Discussion</h2>{f'<div><b>Ann</b><p>{READER_COMMENT}</p></div>' * 3}</section>"
    advert = (
        f'<div id="newsletter"><h3>Never miss a story</h3><p>{READER_COMMENT}</p></div>'
    )
    rows, expected = [], []
    for (topic, anchor), boilerplate in itertools.product(
        topics.items(), ("", advert + comment_thread)
    ):
        section = f'<section id="{anchor}"><h2 id="{anchor}-title">{topic}</h2><p>{SECOND_PARAGRAPH}</p></section>'
        rows.append(
            (len(rows), None, frame.format(ARTICLE_HTML + section + boilerplate))
        )
        expected.append(
            (
                len(expected),
                None,
                text := f"{ARTICLE_TEXT}\n{topic}\n{SECOND_PARAGRAPH}",
                len(text),
            )
        )
    assert run_extraction(spark, weights, rows) == sort_rows(expected)


def test_extracts_article_text_from_sample_pages(spark, weights, sample_dir):
    pages = read_table(spark, sample_dir, "pages")
    actual = dict(
        extraction.extract(pages, weights).select("page_id", "text").collect()
    )
    for page in pages.collect():
        parts = re.split(
            "<[^>]*>", page.html.split("<article>")[1].split("</article>")[0]
        )
        assert actual[page.page_id] == "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )


def test_handles_edge_case_pages_and_empty_input(spark, weights):
    long_text = "\n".join([FIRST_PARAGRAPH] * 20_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<article><p>😀 is one code point.</p></article>"),
        (3, "u", "<div>" * 3000 + f"<article>{ARTICLE_HTML}</article>"),
        (4, "u", f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"),
        *[(5, "u", ARTICLE_HTML)] * 2,
    ]
    texts = [
        "",
        "",
        "😀 is one code point.",
        ARTICLE_TEXT,
        long_text,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert run_extraction(spark, weights, rows) == sort_rows(expected)
    assert run_extraction(spark, weights, []) == []


def test_training_requires_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        extraction.train(
            spark.createDataFrame([("<p>a", None)], "html string, text string")
        )
