"""A lenient HTML parser that builds a tree of block elements with their visible text at the leaves."""

import re
from collections.abc import Iterator
from html import unescape

TEXT, LINKS = "#text", "#links"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
# Elements not rendered as text. An unclosed script or style consumes the rest of the page, as in a browser.
_SKIPPED_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video".split()
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.I) for tag in _SKIPPED_TAGS
}
# For elements with optional end tags: (open tags that a new one implicitly closes, tags that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
}
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Deeper elements become siblings instead of children, which bounds recursion depth without losing text.
_MAX_DEPTH = 100


class Node:
    """An element or text block. ``size`` is its total character count, and ``linked`` is the count inside links."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str] | None = None,
        text: str = "",
        linked: int = 0,
    ) -> None:
        self.tag = tag
        self.attributes = attributes or {}
        self.text = text
        self.size, self.linked = len(text), linked
        self.children: list[Node] = []
        self.is_furniture = False

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def adopt(self, children: list["Node"]) -> "Node":
        """Set this node's children, dropping those without text, and update its character counts."""
        self.children = [child for child in children if child.size]
        self.size = sum(child.size for child in children)
        self.linked = sum(child.linked for child in children)
        return self


def parse(html: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag = match[1]
        tag = (match[2] or "").lower()
        attributes = match[3]
        if is_end_tag:
            builder.end(tag)
        elif tag not in _END_TAG_PATTERNS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := _END_TAG_PATTERNS[tag].search(html, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[position:])
    return builder.finish()


def _parse_attributes(source: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(source)}
        if source
        else {}
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Node("body")]
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False
        self.hidden_by = None

    def add_text(self, source: str) -> None:
        if not self.hidden_by:
            self.pieces.append(text := unescape(source))
            self.linked += len(text.strip()) if self.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
            if (
                self.open[-1].tag == "p"
                or self.open[-1].tag in HEADINGS
                or len(self.open) > _MAX_DEPTH
            ):
                self._close(len(self.open) - 1)
            self.open[-1].children.append(
                element := Node(tag, _parse_attributes(attributes))
            )
            self.open.append(element)
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag == "span" and _is_hidden(_parse_attributes(attributes)):
            self.hidden_by = tag

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            self.in_link = False
            self._close_nearest(HEADINGS if tag in HEADINGS else {tag}, shields=set())
        elif tag == "a":
            self.in_link = False
        elif tag == self.hidden_by:
            self.hidden_by = None

    def finish(self) -> Node:
        root = self.open[0]
        self._end_block()
        self._close(0)
        return root

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            tag = LINKS if 2 * self.linked > len(text) else TEXT
            self.open[-1].children.append(
                Node(tag, text=text, linked=min(self.linked, len(text)))
            )
        self.pieces, self.linked, self.hidden_by = [], 0, None

    def _close_nearest(self, tags: set[str], shields: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self._close(depth)
                return
            if self.open[depth].tag in shields:
                return

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            element.adopt([] if _is_hidden(element.attributes) else element.children)
