"""Strip the markup from an HTML page, producing one line per block of text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Hashable
from itertools import chain
from typing import NamedTuple

# Tags grouped by their effect on line extraction. All other tags are inline and are stripped.
_CONTAINER_TAGS = {"article", "body", "center", "div", "main", "section", "table", "td"}
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address aside blockquote br caption dd details dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer label menu nav object select svg".split()
)
_SIBLING_CLOSED_TAGS = {"a", "dd", "dt", "li", "option", "p", "td", "th", "tr"}
_PAGE_LEVEL_TAGS = {"html", "body", "main"}

# Tokens in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Tokens that make a boilerplate match ambiguous: "sidebar-left" may be a page layout wrapper.
_LAYOUT_NAMES = set(
    "active closed content disabled enabled fixed layout left open right sticky wrap".split()
)
# Tokens that mark a header as part of the article.
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
# Modifier classes such as "has-sidebar" do not describe the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S*|\bcomments-(?:open|closed)"
)

# An unclosed comment, script or tag runs to the end of the page, which keeps the scan linear.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
      (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<close>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*+(\d{1,8})\d*")


class Container(NamedTuple):
    """An element that groups blocks. Siblings with the same markup pattern share a ``family``."""

    place: int = -1
    family: Hashable = None


class Line(NamedTuple):
    """A block of text with its link character count and its context in the page.

    ``heading`` is h1, h2 or empty. ``doubtful_in`` is the offset of the nearest enclosing container
    whose name could indicate either boilerplate or a page layout wrapper.
    """

    text: str
    link_chars: int
    container: Container
    heading: str
    in_article: bool
    in_form: bool
    doubtful_in: int | None

    @property
    def own_chars(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.link_chars

    @property
    def is_title(self) -> bool:
        return self.heading == "h1"


class _ElementContext(NamedTuple):
    """State of an open element. Direct text belongs to ``text_in``, children to ``blocks_in``."""

    name: str = ""
    text_in: Container = Container()
    blocks_in: Container = Container()
    furniture: bool = False
    doubtful: int | None = None
    heading: str = ""
    article: bool = False
    form: bool = False
    link: bool = False


def parse_page_lines(page: str) -> list[Line]:
    """Return the visible text blocks in page order, excluding those marked up as boilerplate."""
    stack = [_ElementContext()]
    open_counts = Counter()
    lines, parts, link_chars, cursor = [], [], 0, 0
    for markup in chain(_MARKUP_PATTERN.finditer(page), [None]):
        element = stack[-1]
        text = page[cursor : markup.start() if markup else None]
        if text and not element.furniture:
            parts.append(html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text)))
            link_chars += len(" ".join(parts[-1].split())) if element.link else 0
        name = (markup["name"] or "").lower() if markup else "body"
        if name in _BLOCK_TAGS:
            if block := " ".join("".join(parts).split()):
                context = (
                    element.text_in,
                    element.heading,
                    element.article,
                    element.form,
                    element.doubtful,
                )
                lines.append(Line(block, link_chars, *context))
            parts, link_chars = [], 0
        if markup:
            cursor = markup.end()
            if name:
                _update_tag_stack(stack, open_counts, name, markup)
    return lines


def _update_tag_stack(
    stack: list[_ElementContext], open_counts: Counter, name: str, tag: re.Match
) -> None:
    """Update the stack of open elements, tolerating missing and unmatched end tags."""
    if tag["close"]:
        name_to_close = name if open_counts[name] else None
    elif open_counts["p"] and name in _BLOCK_TAGS and name not in _VOID_TAGS:
        name_to_close = "p"
    else:
        name_to_close = (
            name if name in _SIBLING_CLOSED_TAGS and stack[-1].name == name else None
        )
    while name_to_close:
        popped_name = stack.pop().name
        open_counts[popped_name] -= 1
        if popped_name == name_to_close:
            break
    if not (
        tag["close"] or name in _VOID_TAGS or (name != "a" and tag[0].endswith("/>"))
    ):
        stack.append(_create_child_context(stack[-1], name, tag))
        open_counts[name] += 1


def _create_child_context(
    parent: _ElementContext, name: str, tag: re.Match
) -> _ElementContext:
    attribute_pairs = _ATTRIBUTE_PATTERN.findall(tag["attributes"].lower())
    attributes = {key: value.strip("\"'") for key, value in attribute_pairs}
    labels = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    tokens = set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", labels)))
    is_boilerplate = parent.furniture
    ambiguous_offset = parent.doubtful
    if name in _PAGE_LEVEL_TAGS:
        is_boilerplate, ambiguous_offset = False, None
    elif name in _BOILERPLATE_TAGS or _is_hidden(attributes):
        is_boilerplate = True
    elif _has_boilerplate_name(parent, name, tokens):
        if name in _CONTAINER_TAGS and tokens & _LAYOUT_NAMES:
            ambiguous_offset = tag.start()
        else:
            is_boilerplate = True
    container = parent.blocks_in
    if name in _CONTAINER_TAGS and not parent.article:
        sibling_key = (
            attributes.get("class") or name == "section" or ("alone", tag.start())
        )
        container = Container(tag.start(), (parent.blocks_in.place, name, sibling_key))
    return _ElementContext(
        name,
        # Treat text directly inside a div as a paragraph of the parent container.
        (
            parent.blocks_in
            if name == "div"
            else container if name in _BLOCK_TAGS else parent.text_in
        ),
        container,
        is_boilerplate,
        ambiguous_offset,
        name if name in ("h1", "h2") else parent.heading,
        parent.article or name == "article",
        parent.form or name == "form",
        parent.link or (name == "a" and "href" in attributes),
    )


def _has_boilerplate_name(parent: _ElementContext, name: str, tokens: set[str]) -> bool:
    """Check whether the tag name or attribute tokens indicate boilerplate.

    An article's header is kept because it holds the title. Nested articles are treated as comments.
    """
    if tokens & _BOILERPLATE_NAMES:
        return True
    if parent.article:
        return name == "article"
    return "header" in tokens | {name} and tokens.isdisjoint(_ARTICLE_NAMES)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
