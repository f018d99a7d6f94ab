"""HTML tokenizer that splits a page into tag and text tokens, each with its structural context.

Parsing is lenient, as in browsers: unclosed elements are allowed, and unmatched end tags are
ignored. Scripts, styles and comments are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from itertools import filterfalse
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate to eight digits: that is already out of Unicode range, and int() rejects huge inputs.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML element categories used by the tokenizer.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = frozenset("li dt dd tr td th option".split())
_CONTAINER_TAGS = frozenset(
    "html body main article section div td nav aside header footer form".split()
)
BLOCK_TAGS = (
    _HEADING_TAGS
    | _ITEM_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        """p ul ol dl table caption blockquote pre figure figcaption address hr head center details
    summary dialog fieldset menu""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_KNOWN_TAGS = BLOCK_TAGS | _VOID_TAGS | frozenset("a b i em strong span".split())
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select svg template".split()
)

# Class, id or role keywords that indicate boilerplate, except in modifiers such as "has-sidebar".
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer foot
    contentinfo copyright sidebar aside complementary widget related recommended popular trending
    share sharing social newsletter subscribe signup login search cookie cookies consent gdpr notice
    popup modal dialog comment comments reply replies disqus discussion byline tags""".split()
)
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|with|without|no|tag|category)[-_].*|.*[-_](?:open|closed|free)"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TokenContext(NamedTuple):
    """A token's ``element``, that element's ``position``, its ``block`` and its ancestor state.

    ``marks`` contains ``article`` or ``main`` if the token is inside such an element. ``container``
    identifies the innermost element that groups blocks; sibling sections, and siblings with the
    same class, share an id. ``furniture`` is the position of the innermost boilerplate element, or
    0 if there is none. ``articles`` likewise holds the outermost and innermost article positions.
    """

    element: str = ""
    position: int = 0
    block: str = "body"
    container: int = -1
    marks: frozenset[str] = frozenset()
    in_link: bool = False
    furniture: int = 0
    articles: tuple[int, int] = (0, 0)


class Token(NamedTuple):
    """Either an element's start or end ``tag``, or decoded ``text`` containing ``size`` words."""

    place: TokenContext
    tag: str | None = None
    text: str = ""
    size: int = 1

    @property
    def is_prose(self) -> bool:
        """Whether this is a non-blank text token outside a link."""
        return bool(self.size) and not self.tag and not self.place.in_link


def _text(context: TokenContext, markup: str) -> Token:
    text = unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", markup))
    return Token(context, None, text, len(text.split()))


def _has_boilerplate_attributes(name: str, attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    non_modifier_names = " ".join(filterfalse(_MODIFIER_CLASS_PATTERN.fullmatch, names))
    words = {word.lower() for word in _NAME_PART_PATTERN.findall(non_modifier_names)}
    if name == "article":
        return "comment" in words
    return name not in ("html", "body", "main") and not words.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )


class _OpenElementStack:
    def __init__(self, wrappers: Collection[int]) -> None:
        self._places = [TokenContext()]
        self._counts = Counter()
        self._containers = {}
        self._wrappers = wrappers

    @property
    def place(self) -> TokenContext:
        return self._places[-1]

    def open(self, name: str, markup: str, position: int) -> TokenContext:
        block = self.place.block
        if name in BLOCK_TAGS and (
            block == "p" or block in _HEADING_TAGS or block == name in _ITEM_TAGS
        ):
            self.close(block)
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(markup)
        }
        context = self._inside(name, attributes, position)
        if name not in _VOID_TAGS and (name in _KNOWN_TAGS or not markup.endswith("/")):
            self._places.append(context)
            self._counts[name] += 1
        return context

    def _inside(
        self, name: str, attributes: dict[str, str], position: int
    ) -> TokenContext:
        parent = self.place
        marks = {name, attributes.get("role")} & {"article", "main"}
        container = parent.container
        boilerplate_pos = 0 if "main" in marks else parent.furniture
        if name in _CONTAINER_TAGS:
            group_key = (
                name if name == "section" else attributes.get("class") or position
            )
            container = self._containers.setdefault(
                (parent.position, group_key), position
            )
        is_boilerplate = (
            name in _BOILERPLATE_TAGS
            or (name == "header" and not parent.marks)
            or (attributes and _has_boilerplate_attributes(name, attributes))
        )
        if is_boilerplate and position not in self._wrappers:
            boilerplate_pos = position
        block = name if name in BLOCK_TAGS else parent.block
        in_link = parent.in_link or (name == "a" and "href" in attributes)
        articles = parent.articles
        if "article" in marks:
            articles = articles[0] or position, position
        marks = parent.marks | marks
        return TokenContext(
            name, position, block, container, marks, in_link, boilerplate_pos, articles
        )

    def close(self, name: str) -> TokenContext:
        context = self.place
        while self._counts[name]:
            context = self._places.pop()
            self._counts[context.element] -= 1
            if context.element == name:
                break
        return context


def _iter_tokens(html: str, wrappers: Collection[int]) -> Iterator[Token]:
    stack, offset = _OpenElementStack(wrappers), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if offset < match.start():
            yield _text(stack.place, html[offset : match.start()])
        offset = match.end()
        if match["name"]:
            name = match["name"].lower()
            if match["end"]:
                context = stack.close(name)
            else:
                context = stack.open(name, match["attributes"], offset)
            yield Token(context, name if name in _KNOWN_TAGS else "other")
    if offset < len(html):
        yield _text(stack.place, html[offset:])


def _wrappers(tokens: list[Token]) -> set[int]:
    """Return the positions of elements that look like boilerplate but wrap the main content.

    A wrapper contains either a headline and most of the paragraph text, or all of the page's
    headlines, with the first inside an article.
    """
    first_idx = {}
    last_idx = {}
    cumulative_words = [0]
    headlines = []
    for i, token in enumerate(tokens):
        first_idx.setdefault(token.place.furniture, i)
        last_idx[token.place.furniture] = i
        block = token.place.block if token.is_prose else None
        cumulative_words.append(cumulative_words[-1] + token.size * (block == "p"))
        if block == "h1":
            headlines.append(i)

    def has_content(start: int, stop: int) -> bool:
        num_headlines = bisect_left(headlines, stop) - bisect_left(headlines, start)
        if (
            num_headlines
            and 2 * (cumulative_words[stop] - cumulative_words[start])
            > cumulative_words[-1]
        ):
            return True
        return (
            0 < num_headlines == len(headlines)
            and "article" in tokens[headlines[0]].place.marks
        )

    return {
        pos
        for pos in first_idx.keys() - {0}
        if has_content(first_idx[pos], last_idx[pos] + 1)
    }


def tokenize(html: str) -> list[Token]:
    """Tokenize an HTML page, mapping uncommon inline elements to the tag ``other``.

    Content wrappers, such as a page-wide form or a layout named after its sidebar, are not
    boilerplate. If the first pass finds one, the page is tokenized again.
    """
    tokens = list(_iter_tokens(html, ()))
    return (
        list(_iter_tokens(html, wrappers))
        if (wrappers := _wrappers(tokens))
        else tokens
    )
