"""Parse HTML into a tree of block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import groupby
from typing import NamedTuple


class Region(IntEnum):
    """Page region inferred from markup. `FURNITURE` is boilerplate; higher values are more likely main content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


# Block-level tags, tags that only end the current text block, and void or root tags.
_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_BREAK_TAGS = {"br", "hr"}
_VOID_OR_ROOT_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form iframe menu nav noscript object select svg template".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_MAIN_CONTENT_KEYWORDS = {"article", "content", "entry", "main", "post", "story"}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?![^\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# Deeper elements keep their text and region but share their ancestor's node, as they do in browsers.
_MAX_DEPTH = 100


@dataclass(slots=True)
class Node:
    """A block element. Consecutive siblings with the same `shape` share a `slot`."""

    label: str
    children: list["Node"] = field(default_factory=list)
    shape: str = ""
    slot: int = 0


class Block(NamedTuple):
    """A text block with whitespace collapsed and character references decoded."""

    node: Node
    text: str
    region: Region
    mostly_links: bool


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    node: Node
    region: Region
    in_link: bool


def parse_page(html: str) -> tuple[str, list[Block]]:
    """Return the page's tree shape and text blocks in document order. Accepts any string and runs in linear time."""
    builder = _PageTreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    for text, closing_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=False
    ):
        if text:
            builder.add_text(text)
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(parts[-1])
    builder.end_block()
    _compute_shape(builder.root)
    _assign_slots(builder.root, 0)
    return builder.root.shape, builder.blocks


class _PageTreeBuilder:
    """Builds the tree from tag and text events, discarding boilerplate text during parsing."""

    def __init__(self) -> None:
        self.root = Node("page")
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", "", self.root, Region.UNMARKED, False)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._text_owner = self._stack[0]
        self._link_lead = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.region != Region.FURNITURE:
            self._texts.append(
                unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._text_owner = element
            self._link_lead += len(text.strip()) * (1 if element.in_link else -1)

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(
                        self._text_owner.node,
                        text,
                        self._text_owner.region,
                        self._link_lead > 0,
                    )
                )
            self._texts, self._link_lead = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag == "a" or not (tag in _VOID_OR_ROOT_TAGS or attributes.endswith("/")):
            _, block_tag, node, region, in_link = self._stack[-1]
            if (
                region != Region.FURNITURE
                and _classify_element(tag, attributes, region)[1] == Region.FURNITURE
            ):
                region = Region.FURNITURE
            elif tag != "a" and not self._open_tags[tag]:
                return
            self._push(
                _OpenElement(tag, block_tag, node, region, in_link or tag == "a")
            )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
            if closed_tag in _BLOCK_TAGS:
                self.end_block()

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while (
            open_tag := self._stack[-1].block_tag
        ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.end(open_tag)
        _, _, node, region, in_link = self._stack[-1]
        label, region = _classify_element(tag, attributes, region)
        if len(self._stack) < _MAX_DEPTH:
            node.children.append(node := Node(label))
        self._push(_OpenElement(tag, tag, node, region, in_link))

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str, around: Region) -> tuple[str, Region]:
    """Return an element's label (tag and first class) and region, given its parent's region `around`."""
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    # Ignore names such as `has-sidebar`, which describe the element's context rather than the element itself.
    names = [
        name
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    ]
    keywords = set(re.findall("[a-z]+", " ".join(names)))
    label = ".".join([tag, *re.findall("[a-z-]+", attrs.get("class", ""))[:1]])
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_page_header = (
        tag == "header" or "header" in keywords
    ) and around != Region.ARTICLE
    if tag == "main" and not is_hidden:
        return label, max(around, Region.MAIN)
    if (
        around == Region.FURNITURE
        or is_hidden
        or is_page_header
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        return label, Region.FURNITURE
    if tag == "article" or attrs.get("itemprop") == "articlebody":
        return label, Region.ARTICLE
    return label, (
        max(around, Region.MAIN) if keywords & _MAIN_CONTENT_KEYWORDS else around
    )


def _compute_shape(node: Node) -> str:
    """Set and return the node's shape: a JSON array of its label and child shapes, without consecutive duplicates."""
    child_shapes = [shape for shape, _ in groupby(map(_compute_shape, node.children))]
    node.shape = ",".join([f'["{node.label}"', *child_shapes]) + "]"
    return node.shape


def _assign_slots(node: Node, slot: int) -> int:
    """Assign slot numbers in preorder starting at `slot`, and return the next unused number."""
    node.slot, next_slot, previous = slot, slot + 1, None
    for child in node.children:
        next_slot = _assign_slots(
            child,
            previous.slot if previous and previous.shape == child.shape else next_slot,
        )
        previous = child
    return next_slot
