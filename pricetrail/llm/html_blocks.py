"""Parse an HTML page into leaf blocks: the runs of text between block element boundaries.

The parser makes a single linear-time pass and accepts any input. As in a browser, unmatched end
tags are ignored, and unclosed elements are closed with their parent or at the end of the page.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# A tag path is a bitmask: one bit per tag below, plus three flags inferred from tags or attributes.
_FEATURE_TAGS = """article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl table td blockquote pre figure
    nav aside header footer form""".split()
_TAG_BITS = {name: 1 << i for i, name in enumerate(_FEATURE_TAGS)}
FURNITURE, LANDMARK, CONTENT_NAME = (
    1 << i for i in range(len(_FEATURE_TAGS), len(_FEATURE_TAGS) + 3)
)
PATH_BITS = len(_FEATURE_TAGS) + 3
ARTICLE = _TAG_BITS["article"]
HEADER = _TAG_BITS["header"]
HEADING_MASK = sum(_TAG_BITS[f"h{level}"] for level in range(1, 7))

# Elements grouped by how the HTML standard treats them.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
_IMPLICITLY_CLOSED_BY = dict(
    li="li", dt="dt dd", dd="dt dd", td="td th tr", th="td th tr", tr="tr"
)

# Tags and class, id or role keywords that commonly indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Skip classes like `has-sidebar`, which describe an element's context rather than the element.
_NAME_WORD = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*|([a-z]+)")


class Block(NamedTuple):
    """A text block. `path` is the bitmask of all enclosing elements, `own` that of the innermost.

    `climbed` and `descended` count the DOM levels up and down from the previous block. Blocks with
    the same `container` are siblings.
    """

    text: str
    path: int
    own: int
    link_share: float
    climbed: int
    descended: int
    container: int


def _element_bits(name: str, attributes: str) -> int:
    attr_values = (
        dict(_ATTRIBUTE.findall(attributes.lower()))
        if name not in ("html", "body")
        else {}
    )
    identifiers = " ".join(attr_values.get(key, "") for key in ("class", "id", "role"))
    words = set(_NAME_WORD.findall(identifiers))
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    bits = _TAG_BITS.get(name, 0) | HEADER * ("header" in words)
    if name == "main" or attr_values.get("role", "").strip("\"'") == "main":
        return bits | LANDMARK
    if is_hidden or name in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return bits | FURNITURE
    return bits | CONTENT_NAME * bool(words & _CONTENT_WORDS)


class _Element(NamedTuple):
    name: str
    path: int
    own: int
    position: int


class _BlockParser:
    """Tracks the stack of open elements and the text buffered since the last block boundary."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, 0, -1)] * 2
        self._open_names = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0
        self._last_depth = self._least_depth = len(self._open)

    def text(self, raw: str) -> None:
        self._pieces.append(text := _unescape(raw))
        if self._in_link:
            self._linked += len(text.strip())

    def start(self, name: str, attributes: str, position: int) -> None:
        bits = _TAG_BITS.get(name, 0)
        if attributes or name in _BOILERPLATE_TAGS or name == "main":
            bits = _element_bits(name, attributes)
        if name in _INLINE_TAGS and (
            name in _VOID_TAGS or not (bits & FURNITURE or self._open_names[name])
        ):
            self._in_link |= name == "a"
            return
        self.edge()
        if name in _VOID_TAGS or attributes.endswith("/") and name not in _TAG_BITS:
            return
        while name not in _INLINE_TAGS and self._ends_at(name):
            self._close()
        inherited_bits = self._open[-1].path & ~(FURNITURE if bits & LANDMARK else 0)
        self._open.append(_Element(name, inherited_bits | bits, bits, position))
        self._open_names[name] += 1

    def end(self, name: str) -> None:
        if self._open_names[name] or name not in _INLINE_TAGS:
            self.edge()
        if name == "a" or name not in _INLINE_TAGS:
            self._in_link = False
        if self._open_names[name]:
            while self._close() != name:
                pass

    def edge(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            (parent, element), depth = self._open[-2:], len(self._open)
            depth_changes = (
                self._last_depth - self._least_depth,
                depth - self._least_depth,
            )
            link_density = min(1.0, self._linked / len(text))
            block = Block(
                text,
                element.path,
                element.own,
                link_density,
                *depth_changes,
                parent.position,
            )
            self.blocks.append(block)
            self._last_depth = self._least_depth = depth
        self._pieces, self._linked = [], 0

    def _ends_at(self, start_tag: str) -> bool:
        name = self._open[-1].name
        return (
            name == "p"
            or name in _IMPLICITLY_CLOSED_BY
            and start_tag in _IMPLICITLY_CLOSED_BY[name].split()
        )

    def _close(self) -> str:
        name = self._open.pop().name
        self._open_names[name] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        return name


def _unescape(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        # Python rejects integers with thousands of digits. Eight significant digits decode the same.
        return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw))


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            parser.text(html[pos : markup.start()])
        closing, name, attributes = markup.groups("")
        pos, name = markup.end(), name.lower()
        if name in _HIDDEN_END_PATTERNS:
            if not (closing or attributes.endswith("/")):
                pos = _HIDDEN_END_PATTERNS[name].search(html, pos).start()
        elif closing:
            parser.end(name)
        elif name:
            parser.start(name, attributes, pos)
    parser.text(html[pos:])
    parser.edge()
    return parser.blocks
