"""Test extraction on held-out synthetic pages that influenced neither the features nor the seed training set."""

from collections import Counter

from trendlake.llm import extraction
from trendlake.llm.dom import Pages
from trendlake.llm.page_examples import generate_labelled_pages

FIRST_PARAGRAPH = "<p>Bees find their way home by the angle of the sun, and they correct for its movement during the day.</p>"
SECOND_PARAGRAPH = "<p>On cloudy days they fall back on landmarks, which young foragers learn in short flights around the hive.</p>"
THIRD_PARAGRAPH = "<p>Moving a hive by a few yards can therefore confuse a colony more than moving it by several miles.</p>"
NEWSLETTER_PROMO = "Our weekly letter brings the best garden stories to your inbox, free of charge and without any obligation."
READER_COMMENT = "My grandfather kept bees for forty years and he always said exactly the same thing about moving them."
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in ("Start", "Topics", "About us")
    )
    + "</ul>"
)
# Each page is a sequence of HTML fragments alternating between boilerplate and main content.
PAGES = {
    "blog": (
        f'<div id="page"><div id="branding"><h1><a href="/">Garden notes</a></h1>{MENU}</div><div id="primary">'
        '<div class="hentry">',
        f'<h2 class="entry-title">Homing</h2><div class="entry-content">{FIRST_PARAGRAPH}{SECOND_PARAGRAPH}{THIRD_PARAGRAPH}</div>',
        f'</div><div id="respond"><h3>2 thoughts on Homing</h3><ol>{f"<li><cite>Jo</cite><p>{READER_COMMENT}</p>" * 2}</ol>'
        f'</div></div><div id="secondary" class="widget-area"><p>{NEWSLETTER_PROMO}</p>{MENU}</div></div>',
    ),
    "encyclopedia": (
        f'<div id="panel">{MENU * 3}</div><div id="content" role="main">',
        f'<h1>Homing</h1><div id="bodyContent">{FIRST_PARAGRAPH}<h2><span id="Social_learning">Social learning</span></h2>{SECOND_PARAGRAPH}'
        f'<h2><span id="Navigation">Navigation</span></h2>{THIRD_PARAGRAPH}</div>',
        f'</div><div id="footer"><p>This page was last edited in May.</p>{MENU}</div>',
    ),
    "manual": (
        f'<nav class="sidebar">{MENU * 2}</nav><div class="document"><div class="body">',
        f'<section id="homing"><h1>Homing</h1>{FIRST_PARAGRAPH}<section id="search-flights"><h2>Search flights</h2>{SECOND_PARAGRAPH}'
        f'<section id="response-times"><h3>Response times</h3>{THIRD_PARAGRAPH}<pre>hive.move(3)</pre></section></section>'
        "</section>",
        '</div></div><div class="footer">Built with a site generator.</div>',
    ),
    "paper": (
        f"<header>{MENU}</header><main><article>",
        f'<h1>Homing</h1><section id="s1"><h2>Results</h2>{FIRST_PARAGRAPH}</section><section id="discussion"><h2>4. Discussion'
        f'</h2>{SECOND_PARAGRAPH}</section><section id="author-contributions"><h2>Author contributions</h2>{THIRD_PARAGRAPH}</section>',
        f"</article><aside><h2>Similar papers</h2>{MENU}</aside></main><footer><p>{NEWSLETTER_PROMO}</p></footer>",
    ),
    "news": (
        f'<div class="consent-wall"><p>{NEWSLETTER_PROMO}</p><button>Accept</button></div><nav>{MENU}</nav><article>',
        f"<h1>Homing</h1>{FIRST_PARAGRAPH}",
        f'<div id="ad-slot-2"><span>Advertisement</span><p>{NEWSLETTER_PROMO}</p></div>',
        f"{SECOND_PARAGRAPH}<blockquote>{THIRD_PARAGRAPH}</blockquote>",
        f'</article><div id="disqus_thread"><div><p>{READER_COMMENT}</p></div><div><p>{READER_COMMENT}</p></div></div>',
    ),
    "utility classes": (
        f'<div class="flex h-16">{MENU}</div><div class="mx-auto"><div class="max-w-prose">',
        f'<h1 class="text-xl">Homing</h1>{FIRST_PARAGRAPH}{SECOND_PARAGRAPH}<ol><li>Wait for dusk</li><li>Close the entrance</li></ol>{THIRD_PARAGRAPH}',
        f'</div><div class="mt-8"><h2>Discussion</h2>{f"<div><b>Jo</b><p>{READER_COMMENT}</p></div>" * 4}</div></div>'
        f'<div class="py-4">{MENU}<p>© Garden notes</p></div>',
    ),
}


def test_extraction_has_high_word_precision_and_recall(spark):
    rows = [
        (page_id, name, "".join(parts))
        for page_id, (name, parts) in enumerate(PAGES.items())
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    actual = dict(
        extraction.extract(pages, extraction.train(generate_labelled_pages(spark)))
        .select("url", "text")
        .collect()
    )
    expected = {
        name: " ".join(Pages(parts[1::2]).texts) for name, parts in PAGES.items()
    }
    actual_words, expected_words = (
        Counter((name, word) for name in texts for word in texts[name].split())
        for texts in (actual, expected)
    )
    assert (actual_words & expected_words).total() >= 0.9 * max(
        actual_words.total(), expected_words.total()
    )
