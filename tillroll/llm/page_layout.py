"""Parse HTML into a tree of layout elements containing text blocks. Accepts any string, even malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# Elements that are never part of an article's text.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg template video".split()
)
# Elements that divide a page into sections. Other elements do so only if they have a class or an id.
_LAYOUT_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article center details div dl fieldset figure form main ol section table td ul".split()
)
# Elements that delimit a text block.
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary th tr".split()
)
_ARTICLE_TAGS = ("article", "main")
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Keywords in a class, id or role that indicate boilerplate such as menus, notices, ads and comments.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        | !--.*?(?:-->|\Z)
        | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Element:
    """A layout element. Elements at the same position in different pages have the same ``path``.

    ``words`` is the word count of its own text; the fields after it cover its whole subtree. ``furniture``
    is true if the markup identifies the element as boilerplate rather than article content.
    """

    parent: "Element | None"
    tag: str
    label: str
    path: int
    depth: int
    furniture: bool = False
    children: list[str] = field(default_factory=list)
    words: int = 0
    branch_words: int = 0
    links: int = 0
    link_words: int = 0
    has_title: bool = False


class Page(NamedTuple):
    """A page's elements, parents first, and its (element, text, word count) blocks in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str, int]]


@lru_cache(maxsize=4096)
def _describe_element(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's label (ignoring digits in attributes), its boilerplate keywords and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    is_hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    return ".".join([tag, *sorted(words)]), _BOILERPLATE_KEYWORDS & words, is_hidden


class _PageBuilder:
    def __init__(self) -> None:
        self.current = Element(None, "", "page", 0, 0)
        self.page = Page([self.current], [])
        self.open_tags: Counter[str] = Counter()
        self.siblings: Counter[tuple[int, str]] = Counter()
        self.pending: list[str] = []
        self.in_link = False

    def text(self, text: str) -> None:
        self.pending.append(unescape(text))
        if self.in_link:
            self.current.link_words += len(text.split())

    def end_block(self) -> None:
        if self.pending:
            if words := "".join(self.pending).split():
                self.page.blocks.append((self.current, " ".join(words), len(words)))
                self.current.words += len(words)
            self.pending.clear()

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            if (self.current.tag == "p" and tag != "br") or (
                self.current.tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.end(self.current.tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        label, keywords, is_hidden = _describe_element(tag, attributes)
        if (
            tag in _LAYOUT_TAGS
            or (is_block and label != tag)
            or keywords
            or is_hidden
            or self.open_tags[tag]
        ):
            self._enter(tag, label)
            # A header inside the article contains its title, so it isn't boilerplate.
            ignored_markers = (
                {"header"}
                if self.open_tags["article"] or self.open_tags["main"]
                else set()
            )
            boilerplate_markers = keywords | (
                {tag} if tag in _BOILERPLATE_TAGS or tag == "form" else set()
            )
            self.current.furniture = is_hidden or bool(
                boilerplate_markers - ignored_markers
            )
        if tag == "a":
            self.in_link = "href" in attributes.lower()
            self.current.links += self.in_link
        elif tag == "h1":
            self.current.has_title = True

    def _enter(self, tag: str, label: str) -> None:
        self.end_block()
        parent = self.current
        parent.children.append(label)
        self.siblings[parent.path, label] += 1
        path = (
            xxhash.xxh3_64_intdigest(
                f"{label} {self.siblings[parent.path, label]}".encode(), parent.path
            )
            >> 1
        )
        self.current = Element(parent, tag, label, path, parent.depth + 1)
        self.page.elements.append(self.current)
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a" or tag in _LAYOUT_TAGS:
            self.in_link = False
        if tag in _BLOCK_TAGS or self.open_tags[tag]:
            self.end_block()
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent


def _sum_subtree_words(elements: list[Element]) -> None:
    """Compute the word count of every subtree, excluding boilerplate."""
    for element in elements:
        element.branch_words = 0 if element.furniture else element.words
    for element in reversed(elements[1:]):
        element.parent.branch_words += element.branch_words


def _mark_boilerplate(elements: list[Element]) -> None:
    """Propagate boilerplate flags to descendants, and flag link lists and anything outside the main article element."""
    root = elements[0]
    markup_flags = [element.furniture for element in elements]
    for element in reversed(elements):
        element.branch_words += element.words
        if parent := element.parent:
            parent.branch_words += element.branch_words
            parent.has_title |= element.has_title and not (
                element.furniture and element.tag in _BOILERPLATE_TAGS
            )
            parent.links += element.links
            parent.link_words += element.link_words
    for element, is_flagged in zip(elements[1:], markup_flags[1:]):
        # A form, or a class such as "with-sidebar", may wrap the whole page.
        has_most_words = 2 * element.branch_words > root.branch_words
        wraps_page = element.has_title and (
            has_most_words or element.tag in _ARTICLE_TAGS
        )
        is_menu = (
            element.links > 1
            and not element.has_title
            and element.link_words > 0.8 * element.branch_words
        )
        is_flagged &= element.tag in _BOILERPLATE_TAGS or not wraps_page
        element.furniture = element.parent.furniture or is_flagged or is_menu
    _sum_subtree_words(elements)

    def score_candidate(element: Element) -> tuple:
        has_most_words = 2 * element.branch_words > root.branch_words
        return (
            element.has_title,
            element.tag == "article",
            has_most_words,
            element.branch_words,
        )

    candidates = [
        element
        for element in elements
        if element.tag in _ARTICLE_TAGS and not element.furniture
    ]
    candidates = [
        element
        for element in candidates
        if element.has_title or 2 * element.branch_words > root.branch_words
    ]
    if candidates:
        article_elements = {max(candidates, key=score_candidate)}
        for element in elements:
            if element.parent in article_elements:
                article_elements.add(element)
            element.furniture |= element not in article_elements


def parse_page(html: str, trust_markup: bool = True) -> Page:
    """Parse a full page, stripping scripts, styles and comments, decoding entities and collapsing whitespace.

    If ``trust_markup`` is false, no element is marked as boilerplate.
    """
    builder = _PageBuilder()
    parts = [None] * _MARKUP_PATTERN.groups + _MARKUP_PATTERN.split(html)
    for _, closing, tag, attributes, text in zip(
        *[iter(parts)] * (_MARKUP_PATTERN.groups + 1)
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    if trust_markup:
        _mark_boilerplate(builder.page.elements)
    else:
        for element in builder.page.elements:
            element.furniture = False
    _sum_subtree_words(builder.page.elements)
    return builder.page
