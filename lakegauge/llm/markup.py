"""Parse an HTML page into the elements and text blocks used as template tokens."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

# Containers that can be template slots, other block-level tags that start a text block, and void tags (no content).
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre".split(),
    "summary table th tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, and keywords in a class, id or role, that flag an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# Like a header tag, an element with one of these names is boilerplate unless it is inside the article.
_SITE_HEADERS = ("header", "site-header")

# Matches a comment, an element never rendered as text, a tag, or a declaration. Each may be truncated at end of input.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Numeric character references with thousands of digits can exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+|\d{3,}")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 256


@dataclass(eq=False)
class Element:
    """A block-level element. ``token`` is a hash of its DOM path, so the same tag gets a different token per role."""

    tag: str
    token: int
    parent: "Element | None" = None
    is_marked: bool = False
    has_name: bool = False
    has_children: bool = False
    is_furniture: bool = False
    slot: "Element | None" = None

    def and_ancestors(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class TextBlock(NamedTuple):
    """Contiguous text within an element. ``prose`` is the number of non-link characters."""

    element: Element
    token: int
    text: str
    prose: int


def parse_page(page: str) -> list[Element | TextBlock]:
    """Return a root element, then all elements and text blocks in document order. Malformed HTML is tolerated."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(page)
    for text, closing_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    parser.end_block()
    _assign_boilerplate_and_slots(parser.nodes)
    return parser.nodes


class _PageParser:
    def __init__(self):
        self.nodes: list[Element | TextBlock] = [Element("", token=0)]
        self._open = [self.nodes[0]]
        # A stack of open inline elements per tag; each entry records whether the element hides its text.
        self._inline: dict[str, list[bool]] = {}
        self._hiding = self._linked = 0
        self._texts: list[str] = []
        self._is_line_empty = True
        self._unnamed = Counter()

    def add_text(self, text: str) -> None:
        if not self._hiding:
            self._texts.append(
                html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._linked += len(text) if self._inline.get("a") else 0
            self._is_line_empty &= text.isspace()

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                element = self._open[-1]
                self.nodes.append(
                    TextBlock(
                        element,
                        _hash_token(element, f">{text}"),
                        text,
                        max(len(text) - self._linked, 0),
                    )
                )
            self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        name, has_boilerplate_hint = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        has_boilerplate_hint |= tag in _BOILERPLATE_TAGS
        if tag in _BLOCK_TAGS:
            self._open_block(tag, name, has_boilerplate_hint)
        elif tag == "br":
            self._break_line()
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and not attributes.endswith("/")
        ):
            hides_text = has_boilerplate_hint and self._open[-1].tag != "pre"
            self._inline.setdefault(tag, []).append(hides_text)
            self._hiding += hides_text

    def close(self, tag: str) -> None:
        if self._inline.get(tag):
            self._hiding -= self._inline[tag].pop()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    self._close_from(depth)
                    break

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace. A second consecutive one creates a blank line and ends the block."""
        if self._is_line_empty:
            self.end_block()
        self.add_text(" ")
        self._is_line_empty = True

    def _open_block(self, tag: str, name: str, has_boilerplate_hint: bool) -> None:
        self.end_block()
        while (
            self._open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            or len(self._open) > _MAX_DEPTH
        ):
            self._close_from(len(self._open) - 1)
        parent = self._open[-1]
        path_segment = f"{tag} {name}"
        if tag == "header" or name in _SITE_HEADERS:
            has_boilerplate_hint |= all(
                ancestor.tag not in ("article", "main") for ancestor in self._open
            )
        if tag in ("div", "td") and not name:
            # Unnamed siblings can only be distinguished by position.
            self._unnamed[parent] += 1
            path_segment += str(self._unnamed[parent])
        parent.has_children = True
        self.nodes.append(
            Element(
                tag,
                _hash_token(parent, path_segment),
                parent,
                has_boilerplate_hint,
                has_name=bool(name),
            )
        )
        if tag not in _VOID_TAGS:
            self._open.append(self.nodes[-1])

    def _close_from(self, depth: int) -> None:
        del self._open[depth:]
        self._inline, self._hiding = {}, 0


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name (from its class, id or role) and whether it is hidden or flagged as boilerplate."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = [
        values[attribute]
        for attribute in ("class", "id", "role")
        if values.get(attribute)
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if not names:
        return "", is_hidden
    name_words = re.findall(
        "[a-z0-9]+", _MODIFIER_CLASS_PATTERN.sub("", " ".join(names))
    )
    return _SERIAL_NUMBER_PATTERN.sub(
        "", names[0]
    ), is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(name_words)


def _hash_token(parent: Element, name: str) -> int:
    return xxhash.xxh3_64_intdigest(name.encode(), parent.token) >> 1


def _assign_boilerplate_and_slots(nodes: list[Element | TextBlock]) -> None:
    """Flag boilerplate and assign each element to a container's slot. Parents must precede their children."""
    root, *elements = (node for node in nodes if isinstance(node, Element))
    wrappers = _find_page_wrappers(
        elements, [node for node in nodes if isinstance(node, TextBlock)]
    )
    root.slot = root
    for element in elements:
        element.is_furniture = element.parent.is_furniture or (
            element.is_marked and element not in wrappers
        )
        is_paragraph = (
            element.tag in ("div", "td")
            and not element.has_children
            and not element.has_name
        )
        element.slot = (
            element
            if element.tag in CONTAINER_TAGS and not is_paragraph
            else element.parent.slot
        )


def _find_page_wrappers(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Find wrapper elements whose boilerplate hints should be ignored, such as a form around the whole page.

    A wrapper contains ``main``, or is a ``div`` or ``form`` containing an ``h1`` and most of the page's non-link text.
    """
    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.element] += block.prose
    total = non_link_chars.total()
    main_ancestors = set()
    title_ancestors = set()
    for element in reversed(elements):
        non_link_chars[element.parent] += non_link_chars[element]
        for tag, ancestors in (("main", main_ancestors), ("h1", title_ancestors)):
            if element.tag == tag or element in ancestors:
                ancestors.update((element, element.parent))
    return main_ancestors | {
        ancestor
        for ancestor in title_ancestors
        if ancestor.tag in ("div", "form") and 2 * non_link_chars[ancestor] > total
    }
