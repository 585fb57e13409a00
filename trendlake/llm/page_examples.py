"""Synthetic labelled pages for training the extractor when no real labelled data is available.

Because the pages are generated, their main text is known. They vary as real sites do: in markup (semantic elements,
descriptive class names or neither), boilerplate placement (before, beside, inside and after the article) and length.
"""

from collections.abc import Iterator
from html import escape
from random import Random

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm import filler, tasks

# Maps each page component to its semantic tag and commonly used class names.
_MARKUP_VARIANTS = {
    "article": ("article", "post entry story article-body content"),
    "main": ("main", "main content main-content"),
    "body": ("div", "entry-content post-body text"),
    "heading": ("header", "entry-header post-title"),
    "masthead": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu navbar breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget side-content"),
    "footer": ("footer", "footer site-footer copyright"),
    "advert": ("div", "ad ads advert sponsored-content promo banner"),
    "notice": ("div", "cookie-notice consent alert popup"),
    "links": ("div", "share social related-posts tags"),
    "byline": ("p", "byline post-meta author date"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment reply comment-body"),
    "form": ("form", "newsletter search signup"),
}
_NOTICES = (
    "We use cookies.",
    "Subscribe to our newsletter",
    "Advertisement",
    "Sponsored",
    "Sign in",
    "© All rights reserved.",
)
# Article section headings containing words that usually indicate boilerplate.
_TOPICS = "Discussion, Immune response, Market share, Social policy, Local search, Informed consent, Side effects"


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 800, seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` rows of ``page_id``, ``html`` and main ``text``. Deterministic for a given ``seed``."""

    def generate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (page_id,) in rows:
            page = _PageGenerator(Random(f"{seed} {page_id}"))
            yield page_id, page.html(), "\n".join(page.lines)

    return tasks.map_rows(
        spark.range(n_pages),
        generate_partition,
        "page_id bigint, html string, text string",
    )


class _PageGenerator:
    def __init__(self, random: Random):
        self.random, self.lines = random, []
        self.is_semantic, self.is_named = self.chance(0.5), self.chance(0.75)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, *renderers, each: float) -> str:
        """Shuffle ``renderers``, call each with probability ``each``, and concatenate the results."""
        return "".join(
            render()
            for render in self.random.sample(renderers, len(renderers))
            if self.chance(each)
        )

    def marked(self, component: str, inner: str) -> str:
        tag, class_names = _MARKUP_VARIANTS[component]
        tag = tag if tag == "form" or self.is_semantic and self.chance(0.9) else "div"
        name = (
            self.random.choice(class_names.split())
            if self.is_named and self.chance(0.9)
            else "x1"
        )
        if tag in (
            "article",
            "main",
            "nav",
            "aside",
            "header",
            "footer",
        ) and self.chance(0.5):
            return f"<{tag}>{inner}</{tag}>"
        attribute = "id" if self.chance(0.2) else "class"
        return (
            f'<{tag} {attribute}="{name}">{inner}</{tag}>'
            if name != "x1" or tag != "p"
            else f"<div>{inner}</div>"
        )

    def wrapped(self, inner: str, probability: float) -> str:
        while self.chance(probability):
            inner = f"<div>{inner}</div>"
        return inner

    def cell(self, inner: str) -> str:
        """Render a table cell, unwrapping a single ``div``, since layout tables often use the cell as the container."""
        is_single_div = (
            inner.startswith("<div")
            and inner.endswith("</div>")
            and inner.count("<div") == 1
        )
        return "<td>" + (
            inner.partition(">")[2].removesuffix("</div>") if is_single_div else inner
        )

    def html(self) -> str:
        main_column = self.some(self.menu, self.advert, each=0.15) + (
            self.article() if self.chance(0.97) else ""
        )
        main_column += self.some(
            self.comments, self.links, self.advert, self.form, each=0.25
        )
        if self.chance(0.5):
            main_column = self.marked("main", main_column)
        columns = self.random.sample(
            [main_column, self.some(self.sidebar, each=0.5)], 2
        )
        header = self.some(self.masthead, self.menu, each=0.7) + self.some(
            self.notice, self.advert, each=0.4
        )
        footer = self.some(self.footer, each=0.9) + self.some(self.notice, each=0.15)
        if not self.is_semantic and self.chance(0.2):
            rows = ([header], columns, [footer])
            body = (
                "<table>"
                + "".join("<tr>" + "".join(map(self.cell, row)) for row in rows)
                + "</table>"
            )
        else:
            body = header + self.wrapped("".join(columns), 0.35) + footer
        if self.chance(0.1):
            # Some sites wrap the whole page in a form, or in a container named after a component such as the sidebar.
            body = self.random.choice(
                ["<form>{}</form>", '<div class="has-sidebar">{}</div>']
            ).format(body)
        return f"<!DOCTYPE html><html><head><title>{self.words(2, 6)}</title></head><body>{self.wrapped(body, 0.25)}"

    def article(self) -> str:
        title = (
            self.block("h1" if self.chance(0.85) else "h2", self.words(2, 10))
            if self.chance(0.9)
            else ""
        )
        title += self.some(self.byline, each=0.25)
        if self.chance(0.15):
            title = self.marked("heading", title)
        paragraph_tag = self.random.choices(["p", "div", "br"], [16, 2, 1])[0]
        body = self.block(paragraph_tag, self.prose())
        for _ in range(self.random.choice([0, 0, 1, 2, 3, 5, 8, 14])):
            body += self.some(
                self.advert, self.links, self.form, self.notice, self.sidebar, each=0.03
            )
            body += (
                self.inset()
                if self.chance(0.25)
                else self.block(paragraph_tag, self.prose())
            )
        while self.chance(0.2):
            body += self.section()
        if self.chance(0.3):
            body = self.marked("body", body)
        content = (
            title + body + self.some(self.links, self.comments, self.footer, each=0.12)
        )
        return (
            self.wrapped(self.marked("article", content), 0.15)
            if self.chance(0.95)
            else content
        )

    def block(self, tag: str, text: str) -> str:
        self.lines.append(text)
        first, *rest = escape(text).split(" ")
        if len(rest) > 3 and self.chance(0.25):
            first = self.random.choice(['<a href="/">{}</a>', "<em>{}</em>"]).format(
                first
            )
        inner = " ".join([first, *rest])
        return f"{inner}<br><br>" if tag == "br" else f"<{tag}>{inner}</{tag}>"

    def prose(self) -> str:
        """Generate paragraph text, or occasionally a fragment or boilerplate-like line, as found in real articles."""
        if self.chance(0.15):
            return self.random.choice(
                [self.words(1, 4), self.words(5, 60), self.random.choice(_NOTICES)]
            )
        return self.sentences(1, 7)

    def inset(self) -> str:
        tag = self.random.choice(
            ["h2", "h3", "ul", "table", "blockquote", "pre", "section", "figure"]
        )
        count = self.random.randint(2, 4)
        if tag == "ul":
            inner = "".join(self.block("li", self.words(1, 14)) for _ in range(count))
        elif tag == "table":
            rows = (
                self.block("td", self.words(1, 2)) + self.block("td", self.words(1, 5))
                for _ in range(count)
            )
            inner = "".join(f"<tr>{row}</tr>" for row in rows)
        elif tag == "section":
            return self.section()
        elif tag == "figure":
            inner = '<img src="a.png">' + self.block("figcaption", self.words(3, 12))
        elif tag == "blockquote" and self.chance(0.5):
            inner = self.block("p", self.sentences(1, 2))
        else:
            return self.block(tag, self.words(1, 9))
        return f"<{tag}>{inner}</{tag}>"

    def section(self) -> str:
        topic = (
            self.random.choice(_TOPICS.split(", "))
            if self.chance(0.5)
            else self.words(1, 6)
        )
        tag = self.random.choice(["section", "div"])
        anchor = f' id="{"-".join(topic.lower().split())}"' * self.chance(0.6)
        heading = self.block("h2", topic)
        paragraphs = "".join(
            self.block("p", self.prose()) for _ in range(self.random.randint(1, 4))
        )
        return f"<{tag}{anchor}>{heading}{paragraphs}</{tag}>"

    def words(self, min_words: int, max_words: int) -> str:
        return filler.words(self.random, min_words, max_words).capitalize()

    def sentences(self, min_sentences: int, max_sentences: int) -> str:
        return filler.sentences(self.random, min_sentences, max_sentences)

    def blurb(self) -> str:
        text = self.random.choice(["", "", *_NOTICES]) + " " + self.sentences(1, 3)
        return self.random.choice(
            ["{}", "<p>{}</p>", '<p>{} <a href="/">More</a></p>']
        ).format(text)

    def link_list(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.random.randint(2, 5))
        ]
        return (
            " | ".join(links)
            if self.chance(0.35)
            else f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        )

    def caption(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3>"

    def menu(self) -> str:
        return self.marked("menu", self.link_list(2))

    def masthead(self) -> str:
        template = self.random.choice(
            [
                "<h1>{}</h1>",
                '<h1><a href="/">{}</a></h1>',
                "<div>{}</div>",
                "<p>{}</p>",
                "{}",
            ]
        )
        return self.marked(
            "masthead",
            template.format(self.words(1, 5))
            + self.some(self.menu, self.form, each=0.4),
        )

    def sidebar(self) -> str:
        caption = self.some(self.caption, each=0.6)
        return self.marked(
            "sidebar", caption + self.some(self.links, self.blurb, self.blurb, each=0.6)
        )

    def footer(self) -> str:
        return self.marked("footer", self.blurb() + self.some(self.menu, each=0.3))

    def advert(self) -> str:
        return self.marked("advert", self.blurb())

    def notice(self) -> str:
        return self.marked(
            "notice", self.blurb() + "<button>OK</button>" * self.chance(0.5)
        )

    def links(self) -> str:
        return self.marked(
            "links", self.some(self.caption, each=0.5) + self.link_list(9)
        )

    def byline(self) -> str:
        template = self.random.choice(['By <a href="/">{}</a>', "By {}, 3 May"])
        return self.marked("byline", template.format(self.words(2, 2)))

    def form(self) -> str:
        fields = f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 1)}</button>"
        return self.marked(
            "form", self.some(self.caption, self.blurb, each=0.4) + fields
        )

    def comments(self) -> str:
        def render_comment() -> str:
            author = self.random.choice(
                ["<b>{}</b>", '<div><a href="/">{}</a></div>', ""]
            ).format(self.words(1, 2))
            reply = '<a href="/">Reply</a>' * self.chance(0.4)
            return self.marked(
                "comment", f"{author}<p>{self.sentences(1, 6)}</p>{reply}"
            )

        heading = self.random.choice(
            ["<h2>Comments</h2>", "<h2>Discussion</h2>", self.caption(), ""]
        )
        thread = [render_comment() for _ in range(self.random.randint(1, 6))]
        body = (
            f"<ol>{''.join(f'<li>{item}</li>' for item in thread)}</ol>"
            if self.chance(0.25)
            else "".join(thread)
        )
        return self.marked("comments", heading + body + self.some(self.form, each=0.3))
