"""Parse HTML pages into product cards and the raw text of their fields.

This is the only step that Spark expressions can't handle, because finding an element's end requires
tracking nested tags. Cleaning, casting and validation are column expressions in `cards`.
"""

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache

# CSS selectors for a card and its fields. Heading selectors are listed in priority order.
CARD_SELECTOR = "div[data-component-type=s-search-result]"
HEADING_SELECTORS = (
    "h2.a-size-mini",
    "h2.a-size-medium",
    "span.a-size-medium",
    "span.a-size-base-plus",
)
LINK_SELECTOR = "a.a-link-normal"
NUMERIC_SELECTORS = {
    "price_whole": "span.a-price-whole",
    "price_fraction": "span.a-price-fraction",
    "rating": "span.a-icon-alt",
    "reviews": "span.a-size-base[dir=auto]",
}
CARD_FIELDS = ("asin", "heading", "link_label", "link_text", *NUMERIC_SELECTORS)
Card = tuple[str | None, ...]

_ALL_SELECTORS = frozenset(
    [CARD_SELECTOR, *HEADING_SELECTORS, LINK_SELECTOR, *NUMERIC_SELECTORS.values(), "a"]
)

# HTML elements that never have an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\Z)"""
_HIDDEN_CONTENT_PATTERN = "|".join(
    [
        r"<!--.*?(?:-->|\Z)",
        *(rf"<{t}(?=[\s/>]).*?(?:</{t}\s*>|\Z)" for t in ("script", "style")),
    ]
)
_MARKUP = re.compile(
    rf"{_HIDDEN_CONTENT_PATTERN}|(</?[a-z]{_TAG_REST})|<[!?][^>]*+>?",
    re.I | re.S | re.A,
)
# A trailing slash in an unquoted attribute value, as in <a href=/>, is part of the value.
_SELF_CLOSING = re.compile(r"""(?:\A<\w+|[\s"'])/>\Z""")
_NAME = re.compile(r"</?([^\s/>]+)")
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.A
)


class _Element:
    """An HTML element with its range of text segments and its first descendant per selector."""

    def __init__(self, attributes: dict[str, str], start: int):
        self.attributes = attributes
        self.start = start
        self.end: int | None = None
        self.first: dict[str, _Element] = {}


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Raised for a numeric entity with thousands of digits.
        return text


def _parse_tag(tag: str) -> tuple[str, bool, bool, frozenset[str], dict[str, str]]:
    """Parse a tag into (name, is_opening, is_closing, matched selectors, attributes)."""
    name_match = _NAME.match(tag)
    name = name_match[1].lower()
    is_opening = tag[1] != "/"
    attributes = {}
    if name not in _VOID_TAGS:
        for key, *value in _ATTRIBUTE.findall(tag, name_match.end()):
            attributes.setdefault(key.lower(), "".join(value))
    selectors = [
        f"{name}.{css_class}" for css_class in attributes.get("class", "").split()
    ]
    selectors += [f"{selector}[dir={attributes.get('dir')}]" for selector in selectors]
    selectors += [
        name,
        f"{name}[data-component-type={attributes.get('data-component-type')}]",
    ]
    is_closing = not is_opening or name in _VOID_TAGS or bool(_SELF_CLOSING.search(tag))
    return (
        name,
        is_opening,
        is_closing,
        _ALL_SELECTORS.intersection(selectors),
        attributes,
    )


def _locate_cards(
    tags: list[str | None], parse_tag: Callable[[str], tuple]
) -> list[_Element]:
    """Find the card elements by tracking tag nesting.

    An end tag also closes any open descendants; unmatched end tags are ignored. Cards and headings
    are queued per required selector and dequeued once, so the run time is linear in the number of
    tags, even if many are never closed.
    """
    cards: list[_Element] = []
    open_elements: list[tuple[str, _Element | None]] = []
    open_counts: dict[str, int] = defaultdict(int)
    pending: dict[str, list[_Element]] = defaultdict(list)
    for position, tag in enumerate(tags, start=1):
        if tag is None:
            continue
        name, is_opening, is_closing, selectors, attributes = parse_tag(tag)
        if is_opening:
            element = None
            if selectors:
                element = _Element(attributes, position)
                _match_selectors(element, selectors, pending)
                if CARD_SELECTOR in selectors:
                    cards.append(element)
            open_elements.append((name, element))
            open_counts[name] += 1
        while is_closing and open_counts[name]:
            closed_name, element = open_elements.pop()
            open_counts[closed_name] -= 1
            is_closing = closed_name != name
            if element:
                element.end = position
    return cards


def _match_selectors(
    element: _Element, selectors: frozenset[str], pending: dict[str, list]
) -> None:
    """Set `element` as the first match of pending ancestors, then queue it for its own matches."""
    for selector in selectors:
        for candidate in pending.pop(selector, ()):
            if candidate.end is None:
                candidate.first[selector] = element
    if CARD_SELECTOR in selectors:
        for descendant_selector in _ALL_SELECTORS:
            pending[descendant_selector].append(element)
    elif not selectors.isdisjoint(HEADING_SELECTORS):
        pending["a"].append(element)


def _extract_card_fields(card: _Element, texts: list[str]) -> Card:
    def get_text(element: _Element | None) -> str | None:
        return element and "".join(
            map(_unescape_html, texts[element.start : element.end])
        )

    def get_attribute(element: _Element | None, name: str) -> str | None:
        value = element and element.attributes.get(name)
        return value and _unescape_html(value)

    heading = next(
        (
            card.first[selector]
            for selector in HEADING_SELECTORS
            if selector in card.first
        ),
        None,
    )
    link = card.first.get(LINK_SELECTOR)
    return (
        get_attribute(card, "data-asin"),
        get_text(heading and heading.first.get("a", heading)),
        get_attribute(link, "aria-label"),
        get_text(link),
        *(
            get_text(card.first.get(selector))
            for selector in NUMERIC_SELECTORS.values()
        ),
    )


def find_cards(pages: Iterable[str]) -> list[list[Card]]:
    """Return each page's cards in order as untrimmed `CARD_FIELDS`. Missing fields are None."""
    # Cache parsed tags, since nearly all tags on a site repeat verbatim.
    parse_tag = lru_cache(maxsize=4096)(_parse_tag)
    cards_per_page = []
    for tokens in map(_MARKUP.split, pages):
        texts, tags = tokens[::2], tokens[1::2]
        cards_per_page.append(
            [
                _extract_card_fields(card, texts)
                for card in _locate_cards(tags, parse_tag)
            ]
        )
    return cards_per_page
