"""Reference implementation of card extraction, using a full element tree built with html.parser."""

import math
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.building import read_input_rows


class _HTMLTreeParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.root = Element("page")
        self.path = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("img", "br", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "text").text = data


def _find_elements(
    card: Element, tag: str, css_class: str, **attributes: str
) -> list[Element]:
    return [
        element
        for element in card.iter(tag)
        if css_class in element.get("class", "").split()
        and attributes.items() <= element.attrib.items()
    ]


def _text(elements: list[Element]) -> str:
    return "".join(elements[0].itertext()).strip() if elements else ""


def _none_if_missing(text: str | None) -> str | None:
    return None if text in ("", "N/A") else text


def _parse_number(number_type: type, text: str) -> float | None:
    try:
        number = number_type(text)
    except ValueError:
        return None
    return number if number and math.isfinite(number) else None


def _parse_card(card: Element) -> dict:
    headings = _find_elements(card, "h2", "a-size-mini") + _find_elements(
        card, "h2", "a-size-medium"
    )
    headings += _find_elements(card, "span", "a-size-medium") + _find_elements(
        card, "span", "a-size-base-plus"
    )
    titles = [_text([*heading.iter("a"), heading]) for heading in headings[:1]]
    links = _find_elements(card, "a", "a-link-normal")
    titles += [link.get("aria-label", _text([link])) for link in links[:1]]
    whole_spans = _find_elements(card, "span", "a-price-whole")
    whole_part = "".join(char for char in _text(whole_spans) if char not in ",$")
    price_text = (
        whole_part + _text(_find_elements(card, "span", "a-price-fraction"))
        if whole_spans
        else ""
    )
    rating_text = "".join(_text(_find_elements(card, "span", "a-icon-alt")).split()[:1])
    review_count_text = _text(_find_elements(card, "span", "a-size-base", dir="auto"))
    asin = _none_if_missing(card.get("data-asin"))
    title = next(filter(_none_if_missing, titles), None)
    return {
        "reason": "no_id" if not asin else "no_title" if not title else None,
        "asin": asin,
        "title": title,
        "price": _parse_number(float, price_text),
        "rating": _parse_number(float, rating_text),
        "review_count": _parse_number(int, review_count_text.replace(",", "")),
    }


def expected_cards(data_dir: str) -> list[dict]:
    """Return one row per card and one per page without cards, including the page's columns."""
    rows = []
    for page in read_input_rows(data_dir, "search_pages"):
        page |= {"scraped_at": page["fetched_at"], "source": "marketplace"}
        root = _HTMLTreeParser(page["html"] or "").root
        cards = root.findall(".//div[@data-component-type='s-search-result']")
        rows += [
            {**page, "card_no": n, **_parse_card(card)}
            for n, card in enumerate(cards, start=1)
        ]
        if not cards:
            reason = "fetch_failed" if page["html"] is None else "no_cards"
            rows.append(
                {**page, "card_no": 0, "reason": reason, "asin": None, "title": None}
            )
    return rows


def expected_records(data_dir: str) -> list[dict]:
    return [card for card in expected_cards(data_dir) if card["reason"] is None]


def expected_search_results(data_dir: str, term: str, max_pages: int) -> list[dict]:
    """Return a term's records from each page's latest successful fetch, in page and card order."""
    pages = read_input_rows(data_dir, "search_pages")
    records = expected_records(data_dir)
    results = []
    for page_no in range(1, max_pages + 1):
        url = f"https://shop.example/s?k={term.replace(' ', '+')}&page={page_no}"
        fetched_pages = [
            page for page in pages if page["url"] == url and page["html"] is not None
        ]
        if fetched_pages:
            latest = max(
                fetched_pages, key=lambda page: (page["fetched_at"], page["page_id"])
            )
            page_records = [
                record for record in records if record["page_id"] == latest["page_id"]
            ]
            results += [
                record | {"page_no": page_no, "search_term": term}
                for record in page_records
            ]
    return results


def expected_listing_states(data_dir: str) -> list[dict]:
    """Return the latest record per listing, with its first and last seen times and record count."""
    states = {}
    records = expected_records(data_dir)
    for record in sorted(
        records, key=lambda r: (r["scraped_at"], r["page_id"], -r["card_no"])
    ):
        prev_state = states.get(record["asin"], {})
        states[record["asin"]] = record | {
            "first_seen": prev_state.get("first_seen", record["scraped_at"]),
            "last_seen": record["scraped_at"],
            "record_count": prev_state.get("record_count", 0) + 1,
        }
    return list(states.values())
