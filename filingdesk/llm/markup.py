"""One page as runs of text and the hashed elements around them, for use inside tasks.

Reading takes one pass and no recursion, and any input gives a result: unclosed elements end with
their parent, and stray end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Elements by their part in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre summary td th tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup main menu nav ol section table tbody tfoot thead ul""".split()
)
_BREAK_TAGS = _BLOCK_TAGS | {"br", "hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Start tags that end an open element of these kinds.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role that name something other than the article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*+>?
    | (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
# A class such as "has-sidebar" or "tag-social" describes its element, but does not name it.
_DESCRIPTIVE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")


@dataclass(eq=False)
class Element:
    """An element, which holds the page's runs from ``start`` to below ``end``.

    Attributes:
        tag: Its name, or ``main`` if that is its role.
        furniture: Whether its tag or its being hidden says that it is no part of an article.
        hinted: Whether its class, id or role suggests that, or it is a form.
        digest: A hash of its tags and words, but not of attributes, which vary from page to page.
        n_chars: The characters of its words, and ``link_chars`` those of them inside links.
        has_headline: Whether it is or contains an ``h1`` or the ``main`` element.
    """

    tag: str
    start: int
    end: int = 0
    furniture: bool = False
    hinted: bool = False
    digest: int = 0
    n_chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    content: list[str] = field(default_factory=list)


class Page:
    """``runs`` of decoded text, with None between blocks, and the ``elements`` that hold words.

    Elements are listed as they start, so a parent comes before its children. Inline elements are
    left out unless they may be furniture.
    """

    def __init__(self, html: str):
        self.title = ""
        self.runs: list[str | None] = []
        self.elements: list[Element] = []
        self._open: list[tuple[str, Element]] = [("", Element("", 0))]
        self._n_open: Counter[str] = Counter()
        self._in_link = False
        for text, closing, tag, attributes in self._tokens(html.removeprefix("\ufeff")):
            if text:
                self._add_text(unescape(text))
            if tag == "a":
                self._in_link = not closing and "href" in attributes.lower()
            if closing:
                self._close(tag)
            elif tag and tag not in _VOID_TAGS:
                self._start(tag, attributes)
            if tag in _BREAK_TAGS:
                self.runs.append(None)
        while len(self._open) > 1:
            self._pop()
        self.elements = [element for element in self.elements if element.n_chars]

    def _tokens(self, html: str) -> Iterator[tuple[str, bool, str, str]]:
        """Each text with the tag after it. Comments, scripts and the like have no tag."""
        at = 0
        while found := _MARKUP.search(html, at):
            text, (closing, tag, attributes) = html[at : found.start()], found.groups(
                ""
            )
            at, tag = found.end(), tag.lower()
            if (
                tag in _NON_RENDERED_END_PATTERNS
                and not closing
                and not attributes.endswith("/")
            ):
                ending = _NON_RENDERED_END_PATTERNS[tag].search(html, at)
                if tag == "title" and not self.title:
                    self.title = html[at : ending.start()]
                at, tag = ending.end(), ""
            yield text, bool(closing), tag, attributes
        yield html[at:], False, "", ""

    def _add_text(self, text: str) -> None:
        self.runs.append(text)
        if words := " ".join(text.split()):
            parent = self._open[-1][1]
            parent.content.append(words)
            parent.n_chars += len(words)
            parent.link_chars += len(words) if self._in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif attributes.endswith("/") or not (attributes or tag in _BOILERPLATE_TAGS):
            return
        element = Element(tag, len(self.runs), hinted=tag == "form")
        in_content = self._n_open["article"] or self._n_open["main"]
        # An article inside another is a comment on it.
        element.furniture = (
            tag in _BOILERPLATE_TAGS
            or (tag == "header" and not in_content)
            or (tag == "article" and self._n_open["article"] > 0)
        )
        if attributes and tag not in ("html", "body"):
            _parse_attributes(element, attributes, bool(in_content))
        if tag in _BLOCK_TAGS or element.furniture or element.hinted:
            element.has_headline = element.tag in ("h1", "main")
            self.elements.append(element)
            self._open.append((tag, element))
            self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._pop()

    def _pop(self) -> None:
        tag, element = self._open.pop()
        self._n_open[tag] -= 1
        self._in_link = self._in_link and tag not in _BLOCK_TAGS
        element.end = len(self.runs)
        if element.n_chars:
            element.digest = hash_texts(element.tag, *element.content)
            parent = self._open[-1][1]
            parent.content.append(f"<{element.digest}>")
            parent.n_chars += element.n_chars
            parent.link_chars += element.link_chars
            parent.has_headline |= element.has_headline


def hash_texts(*texts: str) -> int:
    """A hash that fits a signed 64-bit column and is never negative."""
    return xxh3_64_intdigest("\0".join(texts).encode()) >> 1


def _parse_attributes(element: Element, attributes: str, in_content: bool) -> None:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        element.furniture = True
    if values.get("role") == "main":
        element.tag = "main"
    # The id of a heading or paragraph is made from its words, and says nothing about its part.
    keys = ("class", "role") if element.tag in PROSE_TAGS else ("class", "role", "id")
    for name in (name for key in keys for name in values.get(key, "").split()):
        if not name.startswith(_DESCRIPTIVE_PREFIXES):
            words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
            is_site_header = "header" in words and not in_content
            element.hinted |= is_site_header or bool(words & _BOILERPLATE_WORDS)
