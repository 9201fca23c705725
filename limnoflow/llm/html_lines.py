"""Strip HTML markup and parse a page into one line per text block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by layout behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure "
        "footer header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
# Maps a start tag to the open blocks it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Boilerplate indicators: tags, and words in a class, id or role. Words in the pattern almost always
# mean boilerplate, even inside compound names. The ambiguous words can also name article topics.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)
_BOILERPLATE_WORD_PATTERN = re.compile(
    "^(ads?|adbox|gdpr|nav|topnav)$|advert|banner|breadcrumb|comment(?!ar)|cookie|footer|menu|"
    "navbar|navigation|newsletter|sidebar|sponsor|subscribe(?!r)|widget"
)
_AMBIGUOUS_WORDS = frozenset(
    "alert alertdialog aside complementary consent contentinfo copyright dialog disclaimer "
    "discussion foot legal login masthead modal notice notices pager pagination popup promo "
    "promoted recommended related relatedposts replies reply respond responses search share "
    "sharing side signup social tags toolbar topbar".split()
)
# Boilerplate words that are treated as topics when used in the id of a section inside an article.
_TOPIC_WORDS = frozenset(
    "advertising banners cookie cookies menu menus navigation sponsorship widgets".split()
)
# Words that indicate article content, and generic layout words.
_CONTENT_WORDS = frozenset(
    "article body content entry intro lead post prose story text".split()
)
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset(
    "area articles bar block bottom box buttons col column container form global icons inner item "
    "left links list main media page panel posts primary right secondary section site slot stories "
    "thread tools top unit user wrap wrapper".split()
)
_AMBIGUOUS_WEIGHT = 0.5

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
        .*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# State and taxonomy classes (e.g. "has-sidebar", "tag-cookies"), which don't describe the role.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*+|comments[-_](?:open|closed|(?:en|dis)abled))"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with subtree statistics and context inherited from its ancestors.

    Attributes:
        weight: Multiplier for its text length. 0 if it is hidden or inside boilerplate such as a
            menu or advert, and less than 1 if a class, id or role suggests boilerplate.
        suspect: True for a block that looks like boilerplate but might wrap the whole page.
        aside: True for an inline element whose class, id or role marks it as boilerplate.
        header: The enclosing page, article or section header.
        main: The enclosing element marked as the page's main content.
        article: The enclosing element marked as an article.
        container: The enclosing article, or else the nearest multi-line layout container.
        shell: The outermost element that contains exactly the same lines.
        frames: True if it has a ``nav`` or ``aside`` descendant.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    weight: float = 1
    suspect: bool = False
    aside: bool = False
    named_content: bool = False
    header: Element | None = None
    main: Element | None = None
    block: Element | None = None
    article: Element | None = None
    container: Element | None = None
    shell: Element | None = None
    n_lines: int = 0
    n_chars: int = 0
    n_titles: int = 0
    n_articles: int = 0
    frames: bool = False


@dataclass(slots=True)
class Line:
    """One block's text, with counts of its links, link characters and boilerplate characters."""

    text: str
    block: Element
    n_links: int
    link_chars: int
    furniture_chars: int


def parse_page_lines(html: str) -> list[Line]:
    """Return the page's lines in document order. Runs in linear time, even on malformed HTML."""
    parser, pos = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > pos:
            parser.add_text(html[pos:start])
        pos = end
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[pos:])
    return parser.finish()


class _PageParser:
    """Tracks tag nesting and implicitly closes elements whose end tags are optional in HTML."""

    def __init__(self) -> None:
        root = Element("body")
        root.block = root.container = root.shell = root
        self._current = root
        self._elements = [root]
        self._open: Counter[str] = Counter()
        self._lines: list[Line] = []
        self._parts: list[str] = []
        self._n_links = self._link_chars = self._furniture_chars = 0

    def add_text(self, raw_text: str) -> None:
        element = self._current
        if element.block.weight and not element.weight:
            return
        text = _decode_references(raw_text) if "&" in raw_text else raw_text
        self._parts.append(text)
        if self._open["a"]:
            self._link_chars += len(" ".join(text.split()))
        if element.aside:
            self._furniture_chars += len("".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self.close("p")
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._current.block.tag == implied_tag:
                    self.close(implied_tag)
        elif tag == "a":
            self.close("a")
            if "href" not in attributes.lower():
                return
            self._n_links += 1
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or _is_self_closing(attributes)
        ):
            return
        parent = self._current
        element = Element(tag, parent, aside=parent.aside)
        is_attribution = tag == "footer" and parent.tag in ("blockquote", "figure")
        element.weight = (
            0 if tag in _BOILERPLATE_TAGS and not is_attribution else parent.weight
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.suspect = tag == "form"
        element.header = element if tag == "header" else None
        element.main = element if tag == "main" else None
        element.article = element if tag == "article" else None
        if attributes and not (self._open["pre"] or self._open["code"]):
            _parse_attributes(element, attributes, in_article=self._open["article"] > 0)
        element.n_titles = int(tag == "h1" or bool(element.main))
        self._current = element
        self._elements.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        n_open = self._open[tag]
        while n_open and self._open[tag] == n_open:
            if self._current.tag in _BLOCK_TAGS:
                self._end_line()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def finish(self) -> list[Line]:
        self._end_line()
        root, *descendants = self._elements
        for element in reversed(descendants):
            _propagate_to_parent(element)
        for element in descendants:
            _inherit_from_parent(element, root)
        return self._lines

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._current.block
            counts = self._n_links, self._link_chars, self._furniture_chars
            self._lines.append(Line(text, block, *counts))
            if block.weight:
                block.n_lines += 1
                block.n_chars += len(text)
        self._parts, self._n_links, self._link_chars, self._furniture_chars = (
            [],
            0,
            0,
            0,
        )


def _decode_references(raw_text: str) -> str:
    """Decode character references. Eight digits are enough to detect an out-of-range code point."""
    return unescape(
        _LONG_CHARREF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw_text
        )
    )


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _parse_attributes(element: Element, attributes: str, in_article: bool) -> None:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if attrs.keys() == {"href"}:
        return
    element.classes, role = attrs.get("class", ""), attrs.get("role", "")
    class_words = [
        _words(name)
        for name in _STATE_CLASS_PATTERN.sub("", f"{element.classes} {role}").split()
    ]
    # A heading's id is usually just a slug of its text, and a section's often is too.
    id_words = set() if element.tag in HEADING_TAGS else _words(attrs.get("id", ""))
    if element.tag == "section" and in_article:
        id_words -= _TOPIC_WORDS
    weights = [_name_weight(words, is_class=True) for words in class_words]
    if element.tag == "section" and id_words <= _AMBIGUOUS_WORDS | _LAYOUT_WORDS:
        weights.append(max(_name_weight(id_words, is_class=False), _AMBIGUOUS_WEIGHT))
    else:
        weights.append(_name_weight(id_words, is_class=False))
    content_names = [
        words for words in (*class_words, id_words) if words and words <= _CONTENT_WORDS
    ]

    has_boilerplate_name = min(weights) == 0 and not any(
        len(words) > 1 for words in content_names
    )
    element.named_content = bool(content_names)
    element.suspect |= has_boilerplate_name and element.block is element
    element.aside |= has_boilerplate_name and element.block is not element
    if element.tag not in HEADING_TAGS and "header" in id_words.union(*class_words):
        element.header = element
    element.weight = min(element.weight, min(weights) or 1)
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        element.weight = 0
    if role in ("article", "main"):
        setattr(element, role, element)


def _words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}


def _name_weight(words: set[str], is_class: bool) -> float:
    """Return 0 for a clear boilerplate name, a reduced weight for an ambiguous one, or else 1."""
    boilerplate_words = set(filter(_BOILERPLATE_WORD_PATTERN.search, words))
    if not boilerplate_words and not words & _AMBIGUOUS_WORDS:
        return 1
    has_topic = bool(words - boilerplate_words - _AMBIGUOUS_WORDS - _LAYOUT_WORDS)
    return (
        _AMBIGUOUS_WEIGHT if has_topic and not (boilerplate_words and is_class) else 0
    )


def _propagate_to_parent(element: Element) -> None:
    """Add an element's subtree statistics to its parent. Its children must be processed first."""
    parent = element.parent
    parent.n_lines += element.n_lines
    parent.n_chars += element.n_chars
    parent.n_titles += element.n_titles
    parent.n_articles += element.n_articles + bool(element.article)
    parent.frames |= element.frames or element.tag in ("aside", "nav")


def _is_page_wrapper(element: Element, root: Element) -> bool:
    """Check if an element wraps the article, even if its tag, class or id suggests boilerplate."""
    if element.n_lines < 2 or 2 * element.n_chars <= root.n_chars:
        return False
    if element.n_titles:
        return element.tag != "header" or element.n_titles == root.n_titles
    return element.frames and (
        element.tag == "form" or element.n_articles == root.n_articles == 1
    )


def _inherit_from_parent(element: Element, root: Element) -> None:
    """Resolve an element's weight and enclosing elements. Its parent must be processed first."""
    parent = element.parent
    wraps_page = _is_page_wrapper(element, root)
    # Per the HTML standard, a nested article is a comment on the outer one.
    is_comment = bool(element.article and parent.article)
    is_suspect = element.suspect or is_comment or (element.header and parent is root)
    element.weight = (
        0 if is_suspect and not wraps_page else min(element.weight, parent.weight)
    )
    element.header = parent.header or (None if wraps_page else element.header)
    element.main = parent.main or element.main
    element.article = parent.article or element.article
    is_container = (
        element.tag in CONTAINER_TAGS and element.n_lines > 1 and not element.header
    )
    element.container = element.article or (
        element if is_container else parent.container
    )
    element.shell = parent.shell if element.n_lines == parent.n_lines else element
