"""Parse HTML into a tree of block elements, with blocks of visible text as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their role in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_CONTROL_TAGS = set("button input label select textarea".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Open elements implicitly closed by each start tag. Any block also closes an open paragraph, and
# a paragraph or heading closes an open heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Node:
    """A block element, or a text block if ``text`` is set. Counts exclude descendants."""

    tag: str
    parent: int
    tokens: frozenset[str] = frozenset()
    text: str = ""
    n_link_chars: int = 0
    n_tags: int = 0
    n_controls: int = 0


def parse(html: str) -> list[Node]:
    """Return nodes in document order, parents first. Malformed HTML is repaired, never rejected."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")))
    # Discard an unterminated tag or comment at the end of the input, as browsers do.
    if not _MARKUP_START.match(builder.rawdata):
        builder.close()
    builder.end_block()
    return builder.nodes


@dataclass
class _OpenElement:
    """An unclosed element on the parser stack, with the state that applies to its text."""

    tag: str
    block: int
    is_block: bool = True
    is_hidden: bool = False
    is_link: bool = False
    tokens: frozenset[str] = frozenset()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("root", 0)]
        self._stack = [_OpenElement("", 0)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_link_chars = 0
        self._wrapping: frozenset[str] | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and tag not in _NON_TEXT_TAGS
        )
        if is_block:
            self._end_implied(tag)
        parent = self._stack[-1]
        self.nodes[parent.block].n_tags += 1
        self.nodes[parent.block].n_controls += tag in _CONTROL_TAGS
        if tag in _VOID_TAGS:
            if not parent.is_hidden:
                self._add_void(tag)
            return

        tokens, is_hidden = (
            _read_attributes(dict(attrs)) if attrs else (frozenset(), False)
        )
        block = parent.block
        if is_block := is_block and not parent.is_hidden:
            self.end_block()
            self.nodes.append(Node(tag, parent.block, tokens))
            block, tokens = len(self.nodes) - 1, frozenset()
        else:
            tokens = tokens or parent.tokens
        is_hidden = is_hidden and tag not in ("html", "body")
        is_hidden = is_hidden or parent.is_hidden or tag in _NON_TEXT_TAGS
        is_link = (
            parent.is_link or tag == "a" and any(name == "href" for name, _ in attrs)
        )
        self._stack.append(
            _OpenElement(tag, block, is_block, is_hidden, is_link, tokens)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("body", "html") or not self._n_open[tag]:
            return
        # An inline end tag does not close a block that was opened inside the element.
        while (
            not (tag in _INLINE_TAGS and self._stack[-1].is_block)
            and self._pop() != tag
        ):
            pass

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.is_hidden:
            return
        self._pieces.append(data)
        if visible_text := data.strip():
            self._after_break = False
            self._n_link_chars += len(visible_text) * element.is_link
            prev_tokens = self._wrapping
            self._wrapping = (
                element.tokens if prev_tokens is None else prev_tokens & element.tokens
            )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class raises on most such sections."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Flush buffered text to a leaf, with the tokens of inline elements that wrap all of it."""
        if text := " ".join("".join(self._pieces).split()):
            tokens = self._wrapping or frozenset()
            n_link_chars = min(self._n_link_chars, len(text))
            self.nodes.append(
                Node("#text", self._stack[-1].block, tokens, text, n_link_chars)
            )
        self._pieces, self._n_link_chars, self._wrapping = [], 0, None

    def _add_void(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace, and a repeated ``<br>`` or an ``<hr>`` as a block break."""
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _end_implied(self, tag: str) -> None:
        if any(
            self._n_open[name]
            for name in ("noscript", "template", "svg", "object", "button")
        ):
            return
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while True:
            current = self.nodes[self._stack[-1].block].tag
            closes_heading = current in _HEADING_TAGS and (
                tag == "p" or tag in _HEADING_TAGS
            )
            if current != "p" and current not in tags_to_close and not closes_heading:
                return
            while not self._stack[-1].is_block:
                self._pop()
            self._pop()

    def _pop(self) -> str:
        if self._stack[-1].is_block:
            self.end_block()
        tag = self._stack.pop().tag
        self._n_open[tag] -= 1
        return tag


def _read_attributes(attrs: dict[str, str | None]) -> tuple[frozenset[str], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    names = " ".join(
        attrs.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style") or "")
    )
    return frozenset(token.lower() for token in _TOKEN.findall(names)), is_hidden
