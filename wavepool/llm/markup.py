"""Lenient parsing of possibly malformed HTML into a well-nested tree of block elements and text."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from wavepool.llm.wrappers import LINK, TEXT, Node, collapse_repeats

HIDDEN = "hidden"

_TOKEN_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | !\[CDATA\[.*?(?:\]\]>|\Z)
      | [!?][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+(?![a-z])")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tags grouped by parsing behaviour: inline elements, controls and embedded content,
# void elements, and start tags that implicitly close certain open elements.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(("html", "head", "body"))
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
    **dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS),
}
# An element whose depth and subtree height both exceed this is replaced by its children. This caps the
# tree depth at about twice this value while preserving the structure of a menu or article at any depth.
_MAX_DEPTH = 32


class Page(NamedTuple):
    """A parsed page: its layout tree (``shape``) and the text blocks it references, in document order."""

    shape: Node
    blocks: list[str]


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: Node
    # If set, the element's text is discarded without breaking the surrounding line.
    is_muted: bool = False
    line: list[str] = field(default_factory=list)
    n_link_chars: int = 0
    n_levels_within: int = 0


def read_page(markup: str) -> Page:
    """Parse HTML, decoding entities, collapsing whitespace, closing unclosed tags and ignoring unmatched end tags."""
    parser, pos = _PageParser(), 0
    for token in _TOKEN_PATTERN.finditer(markup):
        if pos < token.start():
            parser.add_text(markup[pos : token.start()])
        pos = token.end()
        _, slash, tag, raw_attrs = token.groups()
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attrs)
    parser.add_text(markup[pos:])
    root = parser.open[0].node
    parser.close_to(0)
    return Page(root, parser.blocks)


class _PageParser:
    def __init__(self):
        self.open = [_OpenElement("", Node("page"))]
        self.blocks = []
        self.in_link = False
        self.n_open = Counter()
        self.dissolved = set()

    def add_text(self, text: str) -> None:
        self.open[-1].line.append(
            html.unescape(
                _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text) if "&#" in text else text
            )
        )
        self.open[-1].n_link_chars += self.in_link * len(text.strip())

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS:
            self.in_link = "href" in raw_attrs.lower() if tag == "a" else self.in_link
            discard_text = (
                tag in _NON_TEXT_TAGS or self.open[-1].is_muted or _is_hidden(raw_attrs)
            )
            if discard_text and tag not in _VOID_TAGS and not raw_attrs.endswith("/"):
                self._enter(_OpenElement(tag, Node(tag), is_muted=True))
        elif tag not in _IGNORED_TAGS:
            self._end_line()
            if tag in _VOID_TAGS:
                return
            while self.open[-1].tag == "p" or self.open[
                -1
            ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.close_to(len(self.open) - 1)
            node = Node(_build_element_label(tag, raw_attrs) if raw_attrs else tag)
            self.open[-1].node.children.append(node)
            self._enter(_OpenElement(tag, node))

    def end(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if tag in ("br", "p"):
            self._end_line()
        if self.n_open[tag]:
            self.close_to(
                next(
                    depth
                    for depth in reversed(range(len(self.open)))
                    if self.open[depth].tag == tag
                )
            )

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self._end_line()
            closed = self.open.pop()
            self.n_open[closed.tag] -= 1
            self.in_link &= closed.is_muted
            if min(len(self.open), closed.n_levels_within) > _MAX_DEPTH:
                self.dissolved.add(closed.node)
            else:
                closed.node.children = collapse_repeats(
                    self._undissolved(closed.node.children)
                )
            if self.open:
                self.open[-1].n_levels_within = max(
                    self.open[-1].n_levels_within, closed.n_levels_within + 1
                )

    def _enter(self, element: _OpenElement) -> None:
        self.open.append(element)
        self.n_open[element.tag] += 1

    def _undissolved(self, nodes: list[Node]) -> list[Node]:
        flattened, stack = [], nodes[::-1]
        while stack:
            if (node := stack.pop()) in self.dissolved:
                stack += reversed(node.children)
            else:
                flattened.append(node)
        return flattened

    def _end_line(self) -> None:
        element = self.open[-1]
        if not element.line:
            return
        if text := " ".join("".join(element.line).replace("\ufeff", "").split()):
            is_prose = (
                element.tag == "p"
                or element.tag in HEADING_TAGS
                or 2 * element.n_link_chars <= len(text)
            )
            kind = TEXT if is_prose else LINK
            text_node = Node(
                kind,
                n_chars=len(text),
                texts=[zlib.crc32(text.encode())],
                blocks=[len(self.blocks)],
            )
            element.node.children.append(text_node)
            self.blocks.append(text)
        element.line, element.n_link_chars = [], 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }


def _is_hidden(raw_attrs: str) -> bool:
    raw_attrs = raw_attrs.lower()
    if "hidden" not in raw_attrs and "none" not in raw_attrs:
        return False
    attrs = _parse_attributes(raw_attrs)
    style_match = _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    return "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(style_match)


def _is_anchor(tag: str, element_id: str) -> bool:
    """Return whether an id is a title slug, such as ``side-effects``, which carries no layout information."""
    is_title = (
        len(_NAME_WORD_PATTERN.findall(element_id)) > 1
        and "comment" not in element_id.lower()
    )
    return is_title and (tag in HEADING_TAGS or tag == "section")


def _build_element_label(tag: str, raw_attrs: str) -> str:
    """Build a label from the tag and its id, class, role and itemprop words, dropping per-comment or per-post numbers."""
    attrs = _parse_attributes(raw_attrs)
    if _is_anchor(tag, attrs.get("id", "")):
        attrs.pop("id", None)
    attr_values = " ".join(
        attrs.get(name, "") for name in ("id", "class", "role", "itemprop")
    )
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(attr_values)
        if not word.isdigit()
    }
    return " ".join(
        [tag, *sorted(words | {HIDDEN} if _is_hidden(raw_attrs) else words)]
    )
