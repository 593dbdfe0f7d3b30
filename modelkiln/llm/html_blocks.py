"""Parse an HTML page into a token stream of tags and words, and the text blocks within it."""

import html
import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Elements whose content is never rendered as text and contains no relevant markup.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |({_RAW_TEXT_TAG_PATTERN})(?=[\s>]).*?(?:</\1\s*>|\Z)
        |(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog button select svg".split()
)
_BLOCK_TAGS = _PROSE_TAGS.union(
    _BOILERPLATE_TAGS - {"button", "select", "svg"},
    "html head body main article section div center address details summary fieldset".split(),
    "hgroup hr table caption thead tbody tfoot tr td th".split(),
)
_CONTAINER_TAGS = _BLOCK_TAGS - _PROSE_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "body": {"head"},
}
# Keywords in classes, ids and roles that commonly indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Keywords that mark a header as part of the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Keywords that mark a name as a layout modifier, as in "has-sidebar".
_LAYOUT_WORDS = frozenset("has with without no layout".split())
# Prefixes of classes that list an article's topics, as in "tag-cookies".
_TOPIC_PREFIXES = ("tag-", "category-")


def _parse_attributes(tag: str, attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's classes, id and role, and whether it is hidden."""
    names, is_hidden = [], False
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role"):
            names += value.strip("\"'").split()
        elif key == "hidden" or (
            key == "style" and _DISPLAY_NONE_PATTERN.search(value)
        ):
            is_hidden = True
    if tag == "article" or not _ARTICLE_WORDS.isdisjoint(names):
        names = [name for name in names if not name.startswith(_TOPIC_PREFIXES)]
    labels = set()
    for name in names:
        words = set(map(str.lower, _LABEL_WORD_PATTERN.findall(name)))
        if words.isdisjoint(_LAYOUT_WORDS):
            labels |= words
    return labels, is_hidden


@dataclass(eq=False)
class Container:
    """A structural element, such as a div, section or cell, spanning tokens ``start`` to ``end``."""

    name: str = ""
    parent: "Container | None" = None
    start: int = 0
    end: float = math.inf

    def outwards(self) -> Iterator["Container"]:
        """Yield this container and its ancestors, innermost first."""
        container = self
        while container:
            yield container
            container = container.parent


class Element(NamedTuple):
    """An open element, with context flags derived from its own markup and its ancestors."""

    name: str
    container: Container
    in_article: bool = False
    in_furniture: bool = False
    in_link: bool = False
    number: int = 0


class Block(NamedTuple):
    """A paragraph, heading, list item or cell whose words span tokens ``start`` to ``end``."""

    text: str
    start: int
    end: int
    tag: str
    container: Container
    in_article: bool
    in_furniture: bool
    mostly_links: bool


class Page:
    """A page parsed into ``tokens`` and ``blocks``, with best-effort handling of malformed HTML.

    Some layouts wrap everything in a form, or in a div like "content-sidebar-wrap". If a page
    yields only boilerplate and links, it is parsed again without treating such *wrappers* as
    boilerplate: the forms around its first headline, and the divs and sections around that
    headline's article.
    """

    def __init__(self, source: str) -> None:
        segments = _MARKUP_PATTERN.split(source)
        self._read(segments, ())
        if self._wrappers and all(
            block.in_furniture or block.mostly_links for block in self.blocks
        ):
            self._read(segments, self._wrappers)

    def _read(self, segments: list[str], exempt_ids: Collection[int]) -> None:
        self.tokens: list[str] = []
        self.blocks: list[Block] = []
        root = Element("", Container())
        self._open, self._open_blocks, self._n_open = [root], [root], Counter()
        self._texts, self._linked = [], 0
        self._exempt, self._wrappers, self._n_elements = exempt_ids, None, 0
        self._add_text(segments[0])
        for tag, attributes, text in zip(
            segments[2::4], segments[3::4], segments[4::4]
        ):
            if tag and tag[0] == "/":
                self._close(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block("</>")

    def _add_text(self, text: str) -> None:
        if self._open[-1].in_furniture == self._open_blocks[-1].in_furniture:
            self._texts.append(html.unescape(text))
            self._linked += self._open[-1].in_link * len(text.strip())

    def _end_block(self, tag: str) -> None:
        if self._texts and (words := "".join(self._texts).split()):
            text, start, (*context, _, _) = (
                " ".join(words),
                len(self.tokens),
                self._open_blocks[-1],
            )
            mostly_links = 2 * self._linked > len(text)
            self.blocks.append(
                Block(text, start, start + len(words), *context, mostly_links)
            )
            self.tokens += words
        self._texts, self._linked = [], 0
        self.tokens.append(tag)

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            while (innermost := self._open_blocks[-1].name) in {
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(name, ()),
            }:
                self._close(innermost)
            self._end_block(f"<{name}>")
        if name == "br":
            self._texts.append(" ")
        is_self_closing = attributes[-2:] in ("/", " /", '"/', "'/")
        if name in _VOID_TAGS or (is_self_closing and name not in _BLOCK_TAGS):
            return
        if name == "h1" and self._wrappers is None and self._may_be_wrapped():
            self._wrappers = self._open_wrappers()
        self._n_elements += 1
        self._open.append(self._element(name, attributes))
        self._n_open[name] += 1
        if name in _BLOCK_TAGS:
            self._open_blocks.append(self._open[-1])

    def _may_be_wrapped(self) -> bool:
        return self._open[-1].in_article or self._n_open["form"] > 0

    def _open_wrappers(self) -> set[int]:
        wrapper_tags = (
            ("form", "div", "section") if self._open[-1].in_article else ("form",)
        )
        outside_article = (
            element for element in self._open_blocks if not element.in_article
        )
        return {
            element.number
            for element in outside_article
            if element.name in wrapper_tags
        }

    def _element(self, name: str, attributes: str) -> Element:
        parent = self._open[-1]
        labels = set()
        is_hidden = False
        if attributes and name not in ("html", "body"):
            labels, is_hidden = _parse_attributes(name, attributes)
        is_boilerplate_type = name in _BOILERPLATE_TAGS
        if name == "header" or ("header" in labels and not is_boilerplate_type):
            is_boilerplate_type = not parent.in_article and labels.isdisjoint(
                _ARTICLE_WORDS
            )
        is_boilerplate = is_boilerplate_type or not labels.isdisjoint(
            _BOILERPLATE_WORDS
        )
        in_boilerplate = parent.in_furniture or (
            is_boilerplate and self._n_elements not in self._exempt
        )
        is_excluded = is_hidden or (in_boilerplate and name != "main")
        container = parent.container
        if name in _CONTAINER_TAGS:
            container = Container(name, container, len(self.tokens))
        in_article = parent.in_article or name in ("article", "main")
        in_link = parent.in_link or name == "a"
        return Element(
            name, container, in_article, is_excluded, in_link, self._n_elements
        )

    def _close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block(f"</{name}>")
        while self._n_open[name] and (
            name in _BLOCK_TAGS or self._open[-1].name not in _BLOCK_TAGS
        ):
            closed = self._open.pop()
            self._n_open[closed.name] -= 1
            if closed.name in _BLOCK_TAGS:
                self._open_blocks.pop()
            if closed.name in _CONTAINER_TAGS:
                closed.container.end = len(self.tokens)
            if closed.name == name:
                break
