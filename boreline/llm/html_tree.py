"""A lenient HTML parser that builds a tree of block elements in linear time, without recursion."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML elements grouped by layout and parsing behaviour.
PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th".split()
)
GROUP_TAGS = frozenset(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_SECTION_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | GROUP_TAGS | _SECTION_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_ROOT_TAGS = frozenset("body head html".split())

# Optional end tags: start tag -> (open tags it implicitly closes, tags that bound the search scope).
_IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}

_TAG = r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\Z))"
_DECLARATION = r"<[!?/][^>]*+>?"
_MARKUP = re.compile(f"{_TAG}|{_COMMENT}|{_DECLARATION}", re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and thousands would hit Python's int conversion limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Node:
    """A block element or, if ``tag`` is empty, a text block with its inline markup removed."""

    tag: str
    parent: "Node | None"
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    link_chars: int = 0
    links: int = 0


def parse(page: str) -> list[Node]:
    """Return the visible nodes of a page in document order, starting with the body."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            builder.add_text(page[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag and tag.lower() in _RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END_PATTERNS[tag.lower()].search(page, pos).start()
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(page[pos:])
    builder.finish_text()
    return builder.nodes


class _TreeBuilder:
    """Builds the node tree, tracking the stack of open elements and buffering the current text block."""

    def __init__(self) -> None:
        self.nodes = [Node("body", None)]
        self._open: list[tuple[str, Node | None]] = [("", self.nodes[0])]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._counts: Counter[str] = Counter()

    def start(self, tag: str, source: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.finish_text()
        if (
            tag in _VOID_TAGS
            or tag in _ROOT_TAGS
            or (tag in _NON_TEXT_TAGS and source.endswith("/"))
        ):
            return
        self._end_implied(tag)
        attributes = (
            {
                name.lower(): "".join(values)
                for name, *values in _ATTRIBUTE.findall(source)
            }
            if source
            else {}
        )
        container = self._open[-1][1]
        if (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            container = None
        elif container and tag in _BLOCK_TAGS:
            self.finish_text()
            container = Node(tag, container, attributes)
            self.nodes.append(container)
        if tag != "a" or "href" in attributes:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append((tag, container))

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block element."""
        depth = self._depth(tag)
        if not depth:
            return
        container = self._open[depth][1]
        if tag in _BLOCK_TAGS and container:
            self.finish_text()
        elif container and container is not self._open[-1][1]:
            self._open[self._depths[tag].pop()] = ("", container)
            return
        while len(self._open) > depth:
            if closed_tag := self._open.pop()[0]:
                self._depths[closed_tag].pop()

    def add_text(self, source: str) -> None:
        if self._open[-1][1]:
            text = (
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", source))
                if "&" in source
                else source
            )
            self._pieces.append(text)
            if self._depth("a"):
                self._counts["link_chars"] += len(" ".join(text.split()))
                self._counts["links"] += 1

    def finish_text(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            container = next(node for _, node in reversed(self._open) if node)
            self.nodes.append(Node("", container, text=text, **self._counts))
        self._pieces.clear()
        self._counts.clear()

    def _end_implied(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end("p")
        elif tag == "a":
            self.end("a")
        if tag in _IMPLIED_END_TAG_RULES:
            sibling_tags, scope_tags = _IMPLIED_END_TAG_RULES[tag]
            sibling_tag = max(sibling_tags, key=self._depth)
            if self._depth(sibling_tag) > max(map(self._depth, scope_tags)):
                self.end(sibling_tag)

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0
