"""Parse an HTML page into a tree of block elements that contain text, each with two hashes.

``content`` hashes the tags and text of an element's subtree. ``place`` hashes the tags and class
names on its path from the root, ignoring text, so it is stable across pages that share a template.

Like a browser, the parser tolerates missing end tags, unmatched end tags and tags inside scripts.
It runs in linear time without recursion, so there is no limit on page length or nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_digest as _digest

# Element kinds, derived from the element's own markup. Order matters: kinds >= CONTAINER are
# containers that could hold the main content, and kinds >= FURNITURE are marked as boilerplate.
TEXT, HEADING, TITLE, CONTAINER, MAIN, ARTICLE, FURNITURE, FORM, COMMENTS = range(9)

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center div fieldset form html main section td".split()
)
_FLOW_TAGS = frozenset(
    """address blockquote br caption dd details dl dt figcaption figure hgroup hr li ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _CONTAINER_TAGS | _FLOW_TAGS
_CONTROL_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps a start tag to (siblings, containers). The tag implicitly closes an open sibling, unless one
# of the containers was opened in between.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}
# A class, id or role indicates boilerplate if it consists only of these words and qualifiers.
_COMMENT_WORDS = frozenset("comment comments replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related share sidebar social sponsor sponsored
    subscribe toolbar""".split()
)
_QUALIFIERS = frozenset(
    """area articles bar block bottom box buttons container global item left links list main page
    panel posts primary reader right secondary section site slot top unit user widget wrap
    wrapper""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Attributes that can mark an element as boilerplate or as an article.
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "class|hidden|id|itemprop|role|style", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Node(NamedTuple):
    """A block element, or a text node next to block elements. Only leaves have ``chars``."""

    parent: int
    content: bytes
    place: bytes
    kind: int
    chars: int = 0
    link_chars: int = 0


class Page(NamedTuple):
    """A parsed page: ``nodes`` in document order, root first, and leaf ``texts`` by node index."""

    nodes: list[Node]
    texts: dict[int, str]


def parse_page(html: str, use_markup: bool = True) -> Page:
    """Parse ``html``, decoding character references and collapsing whitespace.

    If ``use_markup`` is false, semantic tags and class, id or role names are not used to classify
    blocks as articles or boilerplate.
    """
    builder = _PageBuilder(use_markup)
    parts = iter(_MARKUP_PATTERN.split(html))
    builder.add_text(next(parts))
    # re.split returns the capture groups of each match, followed by the text after it.
    for _, slash, tag, attributes, text in zip(*[parts] * (_MARKUP_PATTERN.groups + 1)):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


@dataclass(slots=True)
class _OpenBlock:
    depth: int
    node: int
    place: bytes
    kind: int
    in_article: bool
    children: list[bytes] = field(default_factory=list)


class _PageBuilder:
    """Tracks the stack of open elements and hashes each block from its children when it closes."""

    def __init__(self, use_markup: bool) -> None:
        self._use_markup = use_markup
        self._nodes: list[Node | None] = [None]
        self._leaves: dict[int, str] = {}
        # Stack of (tag, is_suppressed). Text inside inline boilerplate is suppressed.
        self._open = [("", False)]
        self._blocks = [_OpenBlock(0, 0, bytes(8), CONTAINER, False)]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._texts: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if tag != "br":
                self._end_implied(tag)
            self._end_text()
        elif tag == "a":
            self.end(tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        parent, (_, is_suppressed) = self._blocks[-1], self._open[-1]
        relevant_attrs = (
            attributes
            if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            else ""
        )
        kind, signature = _classify_element(
            tag, relevant_attrs, parent.in_article, self._use_markup
        )
        is_block = tag in _BLOCK_TAGS or kind in (MAIN, ARTICLE)
        if is_block:
            self._end_text()
            path_hash = _digest(parent.place + signature) if signature else parent.place
            kind, in_article = (
                FURNITURE if is_suppressed else kind
            ), parent.in_article or kind == ARTICLE
            block = _OpenBlock(
                len(self._open), len(self._nodes), path_hash, kind, in_article
            )
            self._blocks.append(block)
            self._nodes.append(None)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, not is_block and (is_suppressed or kind >= FURNITURE)))

    def end(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if depth and (
            tag in _BLOCK_TAGS
            or tag in _CONTROL_TAGS
            or depth >= self._blocks[-1].depth
        ):
            self._close_from(depth)
        elif tag in ("p", "br"):
            self._end_text()

    def add_text(self, text: str) -> None:
        if not self._open[-1][1]:
            if "&" in text:
                text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._texts.append(text)
            if self._depths["a"][-1]:
                self._link_chars += len(" ".join(text.split()))

    def finish(self) -> Page:
        self._close_from(0)
        return Page(self._nodes, self._leaves)

    def _end_implied(self, tag: str) -> None:
        if paragraph_depth := self._depths["p"][-1]:
            self._close_from(paragraph_depth)
        if tag in _IMPLIED_END_TAGS:
            siblings, containers = _IMPLIED_END_TAGS[tag]
            for sibling in siblings:
                sibling_depth = self._depths[sibling][-1]
                if sibling_depth and all(
                    sibling_depth > self._depths[container][-1]
                    for container in containers
                ):
                    self._close_from(sibling_depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, _ = self._open.pop()
            self._depths[tag].pop()
            if len(self._open) == self._blocks[-1].depth:
                self._close_block(tag)

    def _close_block(self, tag: str) -> None:
        """Close the current block. A text-only block becomes a leaf; an empty one is dropped."""
        block = self._blocks[-1]
        if block.children:
            self._end_text()
        char_counts = self._take_text(block.node)
        self._blocks.pop()
        if not block.children:
            self._nodes.pop()
            return
        content_hash = _digest(tag.encode() + b"".join(block.children))
        parent = self._blocks[-1] if self._blocks else block
        self._nodes[block.node] = Node(
            parent.node, content_hash, block.place, block.kind, *char_counts
        )
        parent.children.append(content_hash)

    def _end_text(self) -> None:
        """Flush buffered text into its own leaf node, alongside the block's other children."""
        if char_counts := self._take_text(len(self._nodes)):
            block = self._blocks[-1]
            leaf = Node(
                block.node, block.children[-1], _digest(block.place), TEXT, *char_counts
            )
            self._nodes.append(leaf)

    def _take_text(self, node_idx: int) -> tuple[int, ...]:
        """Assign buffered text to a node and return ``(chars, link_chars)``, or ``()`` if blank."""
        if not self._texts:
            return ()
        text = " ".join("".join(self._texts).split())
        link_chars = self._link_chars
        self._texts, self._link_chars = [], 0
        if not text:
            return ()
        block, self._leaves[node_idx] = self._blocks[-1], text
        block.children.append(_digest(text.encode()))
        # An article's title often links to the article itself, so don't count it as link text.
        return len(text), 0 if block.kind == TITLE and block.in_article else link_chars


@lru_cache(maxsize=1024)
def _classify_element(
    tag: str, attributes: str, in_article: bool, use_markup: bool
) -> tuple[int, bytes]:
    """Return an element's kind and the signature it contributes to the path hash.

    Digits in class, id and role names are ignored because they vary between pages.
    """
    if tag in ("html", "body"):
        return CONTAINER, b""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore a heading's id, which is an anchor generated from its text.
    name_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    names = [
        re.findall("[a-z]+", name)
        for key in name_attrs
        for name in attrs.get(key, "").split()
    ]
    signature = " ".join([tag, *sorted(set(map("-".join, names)))]).encode()

    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden = is_hidden or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    if tag in _CONTROL_TAGS or (is_hidden and tag != "main"):
        return FURNITURE, signature
    if use_markup and (kind := _kind_from_markup(tag, attrs, names, in_article)):
        return kind, signature
    if tag in _HEADING_TAGS:
        return TITLE if tag == "h1" else HEADING, signature
    return CONTAINER if tag in _CONTAINER_TAGS else TEXT, signature


def _kind_from_markup(
    tag: str, attrs: dict[str, str], names: list[list[str]], in_article: bool
) -> int | None:
    roles = tag, attrs.get("role")
    if "main" in roles and not in_article:
        return MAIN
    boilerplate_words = (
        _BOILERPLATE_WORDS - {"header"} if in_article else _BOILERPLATE_WORDS
    )
    boilerplate_matches = [
        words
        for name in names
        if (words := set(name) - _QUALIFIERS) and words <= boilerplate_words
    ]
    if any(words & _COMMENT_WORDS for words in boilerplate_matches):
        return COMMENTS
    if "article" in roles or attrs.get("itemprop") == "articlebody" and not in_article:
        return ARTICLE
    if tag == "form":
        return FORM
    if (
        boilerplate_matches
        or tag in _BOILERPLATE_TAGS
        and not (tag == "header" and in_article)
    ):
        return FURNITURE
    return None
