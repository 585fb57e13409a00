"""Parse HTML into trees of block elements and text blocks, and extract numeric features for each node."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from html import unescape
from operator import or_
from typing import NamedTuple

import numpy as np

from trendlake.llm.tree_crf import Forest

# Tags that start a new text block, grouped by their role in the page.
_TAGS_BY_ROLE = {
    "text": "",
    "root": "",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "quotation": "blockquote pre",
    "figure": "figure figcaption",
    "article": "article",
    "main": "main",
    "navigation": "nav menu",
    "aside": "aside dialog",
    "header": "header hgroup",
    "footer": "footer address",
    "form": "form fieldset",
    "control": "button label legend",
    "section": "section details summary",
    "division": "div center",
}
# Keywords in class, id and role attributes that indicate an element's purpose.
_HINTS = {
    "content": "article body content entry main post story text",
    "furniture": "banner breadcrumb breadcrumbs complementary contentinfo foot footer header masthead menu nav navbar "
    "navigation pager pagination rail search side sidebar toolbar topbar widget",
    "interruption": "ad ads advert advertisement alert consent cookie cookies gdpr modal newsletter notice popup promo "
    "recommended related share sharing signup social sponsor sponsored subscribe teaser",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses thread",
    "credits": "author byline copyright date meta tags",
}
_NOTICE = re.compile(
    r"©|\b(?:cookies?|subscribe|newsletter|advertisement|sponsored|sign (?:in|up)|comments?|reply)\b",
    re.I,
)
# Headings that introduce a comment thread, and ambiguous ones that could also introduce an article section.
_COMMENTS = "comments?|kommentare?|commentaires?|comentarios?"
_THREAD_HEADING = re.compile(
    rf"(?:(?:\d+|no|one|all|top|readers?'?|user|leave a|add a) )?(?:{_COMMENTS})[\W\d]*"
    r"|(?:\d+|leave a) (?:responses?|repl\w+)\W*|(?:responses|replies|discussion) ?\(\d+\)",
    re.I,
)
_DISCUSSION_HEADING = re.compile(
    rf"(?:\w+ )?(?:{_COMMENTS}|responses?|replies|discussion)[\W\d]*", re.I
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_NON_TEXT_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio canvas iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}

_ROLE_IDS = {name: role_id for role_id, name in enumerate(_TAGS_BY_ROLE)}
_BLOCK_TAG_ROLES = {
    tag: _ROLE_IDS[name] for name, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}
_HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(_HINTS.values())
    for word in words.split()
}
_BOILERPLATE_MASK = (1 << len(_HINTS)) - 1 - _HINT_BITS["content"]
# Additional flags. _ID_SAYS_MORE marks an id with non-hint words. Hints from ids are stored in the bits above these.
_HIDDEN, _LINK, _ID_SAYS_MORE = (1 << len(_HINTS) + bit for bit in range(3))
_ID_SHIFT = len(_HINTS) + 3
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node(NamedTuple):
    parent: int
    depth: int
    part: int
    hints: int
    link_chars: int = 0
    text: str = ""


class _OpenElement(NamedTuple):
    tag: str
    block: int  # stack index of the nearest block element
    node: int
    flags: int


class _PageParser:
    """Linear-time parser that appends one page to a node list, tolerating malformed HTML much as a browser does."""

    def __init__(self, nodes: list[Node]):
        self._nodes, self._pieces = nodes, []
        self._stack = [_OpenElement("", 0, len(nodes), 0)]
        self._places = defaultdict(list)
        nodes.append(Node(-1, 0, _ROLE_IDS["root"], 0))

    def read(self, html: str) -> None:
        position, unclosed_tags = 0, set()
        while match := _TAG.search(html, position):
            self._add_text(html[position : match.start()])
            position, (slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag in ("br", "hr"):
                self._end_block()
            elif slash:
                self._close(tag)
            elif tag not in _NON_TEXT_TAGS:
                self._open(tag, attributes)
            elif tag not in unclosed_tags and (
                tag in _RAW_TEXT_TAGS or not attributes.endswith("/")
            ):
                if end_tag_match := re.compile(rf"</{tag}(?=[\s/>])", re.I).search(
                    html, position
                ):
                    position = end_tag_match.start()
                elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                    position = len(html)
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].flags & _HIDDEN:
            self._pieces.append((_decode_entities(text), self._stack[-1].flags))

    def _open(self, tag: str, attributes: str) -> None:
        if not tag or tag in _VOID_TAGS:
            return
        flags = _parse_attribute_flags(attributes) if attributes else 0
        stack = self._stack
        if tag in _BLOCK_TAG_ROLES:
            self._end_block()
            while stack[stack[-1].block].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._pop_to(stack[-1].block)
            element = _OpenElement(
                tag,
                len(stack),
                len(self._nodes),
                (flags | stack[-1].flags) & (_HIDDEN | _LINK),
            )
            self._add_node(_BLOCK_TAG_ROLES[tag], flags | stack[-1].flags)
        else:
            if tag == "a":
                self._close(tag)
                flags |= _LINK if "href" in attributes.lower() else 0
            element = _OpenElement(
                tag, stack[-1].block, stack[-1].node, flags | stack[-1].flags
            )
        self._places[tag].append(len(stack))
        stack.append(element)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAG_ROLES:
            self._end_block()
        if (indices := self._places.get(tag)) and (
            tag in _BLOCK_TAG_ROLES or indices[-1] > self._stack[-1].block
        ):
            self._pop_to(indices[-1])

    def _pop_to(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join([fragment for fragment, _ in fragments]).split())
        ):
            # The block inherits an inline element's hints only if that element contains all of the text.
            common_flags = (
                _BOILERPLATE_MASK | _BOILERPLATE_MASK << _ID_SHIFT | _ID_SAYS_MORE
            )
            link_chars = 0
            for fragment, flags in fragments:
                if not fragment.isspace():
                    common_flags &= flags
                    link_chars += len(fragment) if flags & _LINK else 0
            self._add_node(
                _ROLE_IDS["text"], common_flags, min(link_chars, len(text)), text
            )

    def _add_node(self, *fields) -> None:
        parent = self._stack[-1].node
        self._nodes.append(Node(parent, self._nodes[parent].depth + 1, *fields))


def _decode_entities(text: str) -> str:
    # Truncate numeric entities: Python rejects integers with thousands of digits, and no code point needs even eight.
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _word_hints(text: str) -> int:
    return reduce(
        or_,
        (
            _HINT_BITS.get(word.lower(), _ID_SAYS_MORE)
            for word in _NAME_PART.findall(text)
        ),
        0,
    )


def _parse_attribute_flags(attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "role", "itemprop"):
            flags |= _word_hints(value) & ~_ID_SAYS_MORE
        elif name in ("id", "aria-label"):
            hints = _word_hints(value)
            flags |= hints & _ID_SAYS_MORE | (hints & ~_ID_SAYS_MORE) << _ID_SHIFT
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display:\s*none|visibility:\s*hidden", value, re.I)
        ):
            flags |= _HIDDEN
    return flags


class Pages:
    """A batch of pages parsed into one ``forest``. ``texts`` holds each node's text, empty except for text blocks."""

    def __init__(self, html_pages: Sequence[str]):
        nodes, roots = [], []
        for html in html_pages:
            roots.append(len(nodes))
            _PageParser(nodes).read(html)
        *numeric_fields, self.texts = zip(*nodes)
        parents, depths, self._parts, self._hints, self._link_chars = map(
            np.array, numeric_fields
        )
        self.forest = Forest(parents, depths)
        self.bounds = np.array([*roots, len(nodes)])

    def features(self) -> np.ndarray:
        """Build a feature matrix with one row per node, covering its role, attribute hints and text statistics."""
        forest = self.forest
        roles = self._parts
        has_role = self._is_part
        subtree_sums = self.forest.subtree_sums
        page_sizes = np.diff(self.bounds)
        root = np.repeat(self.bounds[:-1], page_sizes)
        parent = np.maximum(forest.parents, root)
        node_chars = np.array([len(text) for text in self.texts])
        is_sentence = np.array(
            [text.endswith((".", "!", "?", "。", '"', "”")) for text in self.texts]
        )
        is_notice = np.array(
            [0 < len(text) < 200 and bool(_NOTICE.search(text)) for text in self.texts]
        )
        subtree_chars = subtree_sums(node_chars)
        subtree_blocks = np.maximum(subtree_sums(node_chars > 0), 1)

        def normalize_by_page_max(values: np.ndarray) -> np.ndarray:
            return values / np.repeat(
                np.maximum(np.maximum.reduceat(values, self.bounds[:-1]), 1e-9),
                page_sizes,
            )

        hints, topic_features = self._cues(parent, node_chars)
        is_boilerplate = (hints & _BOILERPLATE_MASK > 0) | has_role(
            "navigation", "aside", "header", "footer", "form"
        )
        # Prose is text outside links. It is down-weighted for each enclosing element marked as boilerplate.
        weight = 0.1 ** np.minimum(forest.path_sums(is_boilerplate), 4)
        node_prose = (node_chars - self._link_chars) * weight
        prose_score = normalize_by_page_max(subtree_sums(node_prose))
        # Direct prose is the prose contained directly in an element or in its paragraphs.
        container = np.where(
            has_role("paragraph", "title", "heading", "quotation")[parent],
            parent[parent],
            parent,
        )
        direct_prose_score = normalize_by_page_max(
            np.bincount(container, node_prose, len(roles))
        )
        contains_main_prose = subtree_sums(direct_prose_score == 1) > 0
        title_score = normalize_by_page_max(subtree_sums(has_role("title") * weight))
        # A story is the smallest element that contains both the top-scoring title and a sentence of prose.
        is_prose_sentence = is_sentence & (weight == 1) & ~has_role("title")[parent]
        contains_story = (title_score > 0.5) & (
            subtree_sums(is_prose_sentence * node_prose) > 0
        )
        is_story = contains_story & (subtree_sums(contains_story) == 1)
        in_story = forest.path_sums(is_story) > 0
        cumulative_titles = np.cumsum(has_role("title") & (title_score > 0.5))
        is_semantic = has_role("article", "main")
        contains_semantic = subtree_sums(is_semantic) > 0
        in_semantic = forest.path_sums(is_semantic) > 0
        columns = [
            np.ones(len(roles)),
            *(roles == role_id for role_id in _ROLE_IDS.values()),
            *(hints >> bit & 1 for bit in range(len(_HINTS))),
            is_boilerplate,
            is_boilerplate & contains_main_prose,
            is_boilerplate
            & (title_score > 0.5)
            & (direct_prose_score[parent] + in_semantic > 0.5),
            subtree_chars == 0,
            np.minimum(np.log1p(subtree_chars / subtree_blocks) / 6, 1),
            np.minimum(np.log(subtree_blocks) / 4, 1),
            subtree_sums(self._link_chars) / np.maximum(subtree_chars, 1),
            subtree_sums(is_sentence) / subtree_blocks,
            subtree_sums(is_notice) / subtree_blocks,
            prose_score,
            direct_prose_score,
            direct_prose_score[parent],
            contains_main_prose,
            title_score,
            np.bincount(parent, has_role("title"), len(roles)) > 0,
            (cumulative_titles == cumulative_titles[root])
            & (title_score[root] > 0)
            & (title_score <= 0.5),
            is_story,
            in_story,
            contains_story[root] & ~contains_story & ~in_story,
            contains_semantic,
            in_semantic,
            contains_semantic[root] & ~contains_semantic & ~in_semantic,
            *topic_features,
        ]
        return np.array(columns, np.float32).T

    def _is_part(self, *role_names: str) -> np.ndarray:
        return np.isin(self._parts, [_ROLE_IDS[name] for name in role_names])

    def _cues(
        self, parent: np.ndarray, node_chars: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each node's hints, plus separate features for signals that may only indicate a section's topic.

        A class indicates an element's purpose, but an id or a heading often names its topic, as in "related-work" or
        "Discussion". These count as hints unless the element is structured like part of the surrounding prose.
        """
        forest = self.forest
        has_role = self._is_part
        subtree_sums = self.forest.subtree_sums
        has_heading, is_thread, is_discussion = np.zeros((3, len(parent)), bool)
        heading_hints = np.zeros(len(parent), int)
        for node in np.flatnonzero(
            has_role("heading", "title")[parent] & (node_chars > 0)
        ):
            heading, text = parent[node], self.texts[node]
            heading_hints[node] = heading_hints[heading] = _word_hints(text)
            if (
                heading == (container := parent[heading]) + 1
                and self._parts[heading] == _ROLE_IDS["heading"]
            ):
                has_heading[container], heading_hints[container] = (
                    True,
                    heading_hints[node],
                )
                is_thread[container] = bool(_THREAD_HEADING.fullmatch(text))
                is_discussion[container] = bool(_DISCUSSION_HEADING.fullmatch(text))

        # Unlike comments in a thread, paragraphs in a section do not each have a wrapper element.
        subtree_chars = np.maximum(subtree_sums(node_chars), 1)
        wrapper_depth = forest.path_sums(has_role("division", "article", "form"))
        is_plain = (
            subtree_sums(node_chars * wrapper_depth) / subtree_chars
            < wrapper_depth + 0.5
        ) & (subtree_sums(self._link_chars) < subtree_chars / 2)
        has_prose_child = (
            np.bincount(parent, has_role("title", "paragraph"), len(parent)) > 0
        )
        in_prose = (forest.path_sums(has_role("article") | has_prose_child) > 0)[parent]
        is_block = has_role(
            "text",
            "paragraph",
            "title",
            "heading",
            "list",
            "item",
            "table",
            "quotation",
            "figure",
        )
        is_section = has_heading & has_role("section", "division") & is_plain & in_prose

        id_hints = self._hints >> _ID_SHIFT
        has_topic_id = (id_hints & _BOILERPLATE_MASK > 0) & (
            (self._hints & _ID_SAYS_MORE | id_hints & heading_hints) > 0
        )
        has_topic_id &= is_section | is_block & is_plain & in_prose
        hints = (
            self._hints
            | id_hints * ~has_topic_id
            | _HINT_BITS["comments"] * (is_thread | is_discussion & ~is_section)
        )
        return hints, [
            is_section,
            has_topic_id,
            is_discussion & is_section & ~is_thread,
        ]
