"""Parse HTML into text blocks, each linked to its position in the element tree."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their role in page layout, following the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist dialog iframe math noscript object option script select style svg "
    "template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure footer form head header hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_TAGS_CLOSED_BY_BLOCK = frozenset({"p", "head"})
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``names`` holds its class, id, role and itemprop values."""

    tag: str
    names: str
    parent: Element | None
    depth: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with the number of characters inside links."""

    text: str
    element: Element
    link_chars: int


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _BlockParser(HTMLParser):
    def __init__(self, is_inset: Callable[[str], bool]) -> None:
        super().__init__()
        self._is_inset = is_inset
        # Saved state per open inset: stack depth, and the enclosing block's text parts and link length.
        self._interrupted: list[tuple[int, list[str], int]] = []
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None)]
        # Stack of open elements as (tag, nearest block-level element, is visible).
        self._open = [("", self.elements[0], True)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self._open[-1][1], min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                enclosing_tag := self._open[-1][1].tag
            ) in _TAGS_CLOSED_BY_BLOCK or enclosing_tag in tags_to_close:
                self.handle_endtag(enclosing_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag in _VOID_TAGS:
            return
        _, element, is_parent_visible = self._open[-1]
        attributes = dict(attrs)
        names = (
            " ".join(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES)
            if attrs
            else ""
        )
        names = f"{tag} {names}" if "-" in tag else names.strip()
        if is_inset := tag not in _BLOCK_TAGS and self._is_inset(names):
            self._interrupted.append((len(self._open), self._parts, self._link_chars))
            self._parts, self._link_chars = [], 0
        if is_inset or tag in _BLOCK_TAGS:
            element = Element(tag, names, element, element.depth + 1)
            self.elements.append(element)
        is_hidden = tag in _SKIPPED_TAGS or bool(attrs) and _is_hidden(attributes)
        self._open.append((tag, element, is_parent_visible and not is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            innermost_tag = self._open[-1][0]
            if innermost_tag in _BLOCK_TAGS:
                # A misnested inline end tag must not close a block that was opened after it started.
                if tag not in _BLOCK_TAGS and tag not in _SKIPPED_TAGS and tag != "a":
                    return
                self.end_block()
            elif self._interrupted and self._interrupted[-1][0] == len(self._open) - 1:
                self.end_block()
                _, self._parts, self._link_chars = self._interrupted.pop()
            self._open.pop()
            self._open_tags[innermost_tag] -= 1
            if innermost_tag == tag:
                return

    def close(self) -> None:
        super().close()
        while self._interrupted:
            self.handle_endtag(self._open[-1][0])
        self.end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start)


def parse_blocks(
    html: str, is_inset: Callable[[str], bool]
) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks in document order and the block-level elements, parents first.

    Character references are decoded and whitespace is collapsed. Two consecutive ``<br>`` tags end
    a block, and missing end tags are inferred. An inline or custom element whose names satisfy
    ``is_inset`` becomes a separate block without splitting the surrounding text.
    """
    parser = _BlockParser(is_inset)
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.blocks, parser.elements
