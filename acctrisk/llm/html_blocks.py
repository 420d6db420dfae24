"""Parse an HTML page into blocks of visible text, each with its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tags grouped by how they affect the surrounding text, following the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Each alternative also matches markup left unterminated at the end of the page, which keeps the scan linear.
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_TAG_BODY_PATTERN}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | <(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate long references to avoid Python's int conversion limit. Eight significant digits already exceed Unicode.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A node in the element tree. ``names`` holds its classes and roles, and ``anchor`` holds its id.

    ``container`` is the nearest block-level ancestor.
    """

    tag: str
    names: str = ""
    anchor: str = ""
    parent: "Element | None" = None
    container: "Element | None" = None
    depth: int = 0
    hidden: bool = False
    is_link: bool = False
    is_open: bool = True

    def block(self) -> "Element":
        """Return this element if it is block-level, otherwise its container."""
        return self if self.tag in _BLOCK_TAGS else self.container or self


@dataclass
class Block:
    """A run of text, with its smallest enclosing ``element`` and its tree ``distance`` from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int

    @property
    def ends_sentence(self) -> bool:
        """Whether the text ends with sentence-final punctuation, ignoring closing quotes and parentheses."""
        return self.text.rstrip("\"'”’»)").endswith((".", "!", "?", "…", "。"))


class Page:
    """A parsed page with its ``elements`` (parents first) and ``blocks`` in document order. Accepts malformed HTML."""

    def __init__(self, html: str):
        self._current = Element("")
        self.elements, self.blocks = [self._current], []
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._holder = None
        self._shallowest = 0
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._close(tag.lower())
            elif tag:
                self._begin(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._in_hidden_inline():
            self._end_block()
            while (
                open_tag := self._current.block().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self._break_line()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = " ".join(
            attrs[name] for name in ("class", "role", "itemprop") if name in attrs
        )
        hides_text = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )
        parent = self._current
        element_id = attrs.get("id", "")
        hidden = parent.hidden or (hides_text and tag not in ("html", "body"))
        is_link = parent.is_link or (tag == "a" and "href" in attrs)
        self._current = Element(
            tag,
            names,
            element_id,
            parent,
            parent.block(),
            parent.depth + 1,
            hidden,
            is_link,
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _in_hidden_inline(self) -> bool:
        return self._current.hidden and not self._current.block().hidden

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._current.block().hidden:
            self._end_block()
        # An inline end tag never closes a visible block-level element.
        while self._open[tag] and (
            tag in _BLOCK_TAGS
            or self._current.hidden
            or self._current.tag not in _BLOCK_TAGS
        ):
            closed, self._current = self._current, self._current.parent
            closed.is_open = False
            self._open[closed.tag] -= 1
            self._shallowest = min(self._shallowest, self._current.depth)
            if closed.tag == tag:
                break

    def _break_line(self) -> None:
        """Treat a single line break as a space, and end the block on two consecutive breaks."""
        if self._pieces[-1:] == ["\n"]:
            self._end_block()
        elif self._pieces:
            self._pieces.append("\n")

    def _add_text(self, text: str) -> None:
        if self._current.hidden:
            return
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if text.strip():
            self._holder = self._holder or self._current
            while not self._holder.is_open:
                self._holder = self._holder.parent
            self._link_chars += len(text.strip()) * self._current.is_link
            self._pieces.append(text)
        elif text and self._pieces[-1:] not in ([], ["\n"]):
            self._pieces.append(" ")

    def _end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._pieces).split())
            element = self._holder
            depths = element.block().depth, (
                self.blocks[-1].element.block().depth if self.blocks else 0
            )
            distance = sum(depths) - 2 * min(self._shallowest, *depths)
            self.blocks.append(
                Block(text, min(1.0, self._link_chars / len(text)), element, distance)
            )
            self._pieces, self._link_chars, self._holder, self._shallowest = (
                [],
                0,
                None,
                self._current.depth,
            )
