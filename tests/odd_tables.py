"""Small test tables for every input, with many nulls, ties, duplicates and edge-case strings.

All data is synthetic, including the intentionally malformed CSV and HTML.
"""

import math
import random
from datetime import datetime, timedelta

from pricetrail.schemas import OBSERVATION_COLUMNS
from tests.building import CSV_HEADER

IDS = [
    None,
    "",
    "A",
    "a",
    "B",
    "É",
    "HOT",
    "HOT",
    "HOT",
    "HOT",
    *(f"P{n}" for n in range(8)),
]
NAMES = [
    None,
    "",
    " ",
    "NA",
    "Café Kettle",
    "Cafe\N{COMBINING ACUTE ACCENT} Kettle",
    " café\N{NO-BREAK SPACE} kettle ",
    "Café Kettle XL",
    'Wide 34", black',
    'two\nlines "quoted"\r\n',
    "back\\slash\\",
    "\U0001f331 Eco",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A} wide letter",
]
CATEGORIES = [None, "TV", "tv", "Kettles", "Kettlebells", "étagères"]
SOURCES = [None, "north", "North", "south", "west"]
PRICES = [
    None,
    math.nan,
    math.inf,
    -1.0,
    0.0,
    0.1,
    0.2,
    0.3,
    0.125,
    2.0,
    10.0,
    10.0,
    50.0,
    50.01,
]
PRICES += [67.86, 9999.99, 12_345_678.9]
DAYS = [
    "2023-11-01",
    "2023-12-31",
    "2024-01-01",
    "2024-02-09",
    "2024-02-28",
    "2024-02-29",
]
DAYS += ["2024-03-03", "2024-03-04", "2024-03-09", "2024-03-10"]
TIME_SUFFIXES = [
    "",
    " 00:00:00",
    " 02:30:00",
    "T02:30:00.0",
    " 02:30:20.5",
    " 23:59:59.999999",
]
SELECTION_OFFSETS = [timedelta(seconds=seconds) for seconds in (-10, 0, 10)]
WORDS = "red blue green kettle tea urn steel mini 2 XL Café 軽量 AB123 CD456".split()

FEED_FIELDS = {
    "price": ["", *'9.5 -1 1e2 .5 7. "12" NaN "N/A" $5 1d inf 1e999'.split()],
    "review_count": [
        "3",
        "12.0",
        "-4",
        "1e3",
        "None",
        "",
        "9007199254740992",
        "12.5",
        "1.2K",
    ],
    "scraped_at": [
        "2024-02-29",
        "2024-03-10T02:30:00",
        "2024-03-01 10:00:00.123456",
        "null",
        "",
    ],
    "product_name": 'plain| padded |"a,b"|"say ""hi"""|"two\nlines"|"\n"|a\\|""'.split(
        "|"
    ),
}
INVALID_TIMESTAMPS = [
    "pending",
    "2024-02-30",
    "2024-1-5",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:00.1234567",
]
MALFORMED_CSV_LINES = [
    'x,"never closed,1',
    'x,12" speaker',
    'x,"closed"late',
    'x,27",y',
    'x,"open\nstill',
    " ",
]

CARD_TEMPLATE = (
    '<div data-component-type="s-search-result" data-asin="{asin}">{body}</div>'
)
CARD_FRAGMENTS = [
    '<h2 class="a-size-mini"><a href="/x"><span> Tea &amp; Caf&eacute;&nbsp;</span></a>more</h2>',
    '<H2 CLASS="x a-size-medium">Upper <b>case</b> &#39;tag&#x27;</H2>',
    "<h2 class=a-size-mini>N/A</h2>",
    '<h2 class="a-size-mini"><a></a>beside the link</h2>',
    "<span class='a-size-medium'>NA</span>",
    '<span class="a-size-base-plus">a <span>nested</span> "title",\r\nback\\ 1 < 2</span>',
    '<span class="a-size-medium-not">look-alike</span>',
    '<a title="a > b" class="a-link-normal" aria-label="By &quot;label&quot;">text</a>',
    '<a class="a-link-normal" href=/> by text </a>',
    '<a class="a-link-normal" aria-label="">empty label</a>',
    '<span class="a-price-whole">$1,299<span>.</span></span>'
    + '<span class="a-price-fraction">49</span>',
    '<span class="a-price-whole">12</span>',
    '<span class="a-price-fraction">50</span>',
    '<span class="a-price-whole">0.</span>',
    '<span class="a-price-whole">inf</span>',
    '<i><span class="a-icon-alt">\N{NO-BREAK SPACE}4.5\N{NO-BREAK SPACE}of 5</i> outside',
    '<span class="a-icon-alt"></span>',
    '<span class="a-size-base">3</span><span dir=auto class="a-size-base"> 1,024 </span>',
    '<span class="a-size-base" dir="auto">12.0</span>',
    f"<!-- </div>{CARD_TEMPLATE.format(asin='COMMENT', body='')} -->",
    f"<script>'</div>{CARD_TEMPLATE.format(asin='SCRIPT', body='')}'</script>",
    CARD_TEMPLATE.format(
        asin="INNER", body='<h2 class="a-size-medium">inner card</h2>'
    ),
    '<div><img src="x"><br/></p></div>',
]
AD_HTML = '<div data-asin="AD"><span class="a-price-whole">1.</span><h2 class="a-size-mini">Ad</h2></div>'


def _generate_timestamp(rng: random.Random) -> str:
    return rng.choice(DAYS) + rng.choice(TIME_SUFFIXES)


def _generate_title(rng: random.Random) -> str:
    return rng.choice([" ", "-", ", "]).join(rng.sample(WORDS, rng.randrange(7))) + "!"


def _generate_observation(rng: random.Random) -> dict:
    product_id = rng.choice(IDS)
    is_plain = product_id is not None and product_id.startswith("P")
    return {
        "product_id": product_id,
        "product_name": (
            f"Plain {int(product_id[1]) // 3}" if is_plain else rng.choice(NAMES)
        ),
        "category": "TV" if is_plain else rng.choice(CATEGORIES),
        "price": rng.choice(PRICES),
        "base_price": rng.choice([None, 0.0, -math.inf, 10.0, 80.0, 80.0]),
        "rating": rng.choice([None, math.nan, -1.0, 0.0, 4.1, 5.0, 5.1]),
        "review_count": rng.choice([None, -3, 0, 7, 12]),
        "scraped_at": None if rng.random() < 0.08 else _generate_timestamp(rng),
        "source": rng.choice(SOURCES),
    }


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    headers = [
        CSV_HEADER,
        ",".join(f'"{name}"' for name in OBSERVATION_COLUMNS),
        "scraped_at,extra,price,product_name,Price, source,extra,product_id",
        "",
        None,
    ]
    rows = [(99, 1, CSV_HEADER), (98, 2, "")]
    for file_id, header in enumerate(headers):
        columns = (header or CSV_HEADER).replace('"', "").split(",")
        lines = [
            "",
            CSV_HEADER,
            *MALFORMED_CSV_LINES,
            *(f"x,,,,,,,{ts}" for ts in INVALID_TIMESTAMPS),
        ]
        for _ in range(60):
            fields = [
                rng.choice(FEED_FIELDS.get(name, ["1", "2", "<NA>"]))
                for name in columns
            ]
            lines.append(
                ",".join([*fields, ""][: rng.choice([3, *[len(columns)] * 8, 99])])
            )
        rng.shuffle(lines)
        numbered_lines = enumerate([header, *lines], start=1)
        rows += [
            (file_id, line_no, line)
            for line_no, line in numbered_lines
            if line is not None
        ]
    return [dict(zip(("file_id", "line_no", "line"), row, strict=True)) for row in rows]


def generate_page_html(rng: random.Random) -> str:
    cards = (
        CARD_TEMPLATE.format(
            asin=rng.choice(["", "N/A", "NA", "L1", "L2", "l2", "L3", "L&amp;4"]),
            body="".join(rng.sample(CARD_FRAGMENTS, rng.randrange(9))),
        )
        for _ in range(rng.randrange(8))
    )
    html = f"<!DOCTYPE html><html><body>{AD_HTML.join(cards)}{AD_HTML}</body></html>"
    is_truncated = rng.random() < 0.3 and "</span></" in html
    return html[: html.rindex("</span></")] if is_truncated else html


def _generate_page(rng: random.Random, page_id: int) -> dict:
    term = rng.choice(["", "tea  urn", "a&b", "unasked", "blocked"])
    page_no = rng.randint(1, 3)
    return {
        "page_id": page_id,
        "url": f"https://shop.example/s?k={term.replace(' ', '+')}&page={page_no}",
        "html": (
            None
            if term == "blocked"
            else rng.choice([None, "", *[generate_page_html(rng)] * 8])
        ),
        "search_term": term,
        "page_no": page_no,
        "fetched_at": datetime.fromisoformat(
            rng.choice(DAYS[-3:]) + rng.choice(TIME_SUFFIXES[2:])
        ),
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_products = [_generate_observation(rng) for _ in range(700)]
    updates = [
        {**_generate_observation(rng), "update_id": n, "batch_no": rng.randint(1, 3)}
        for n in range(150)
    ]
    for update in updates[::3]:
        update["scraped_at"] = rng.choice(
            ["2023-10-01", "2024-01-15", "2024-03-11", "2024-03-12"]
        )
    tracked_products = [
        {**_generate_observation(rng), "product_name": _generate_title(rng)}
        for _ in range(150)
    ]
    # These two names collide on the same short key.
    tracked_products += [
        {"product_name": name, "category": "TV"} for name in ("Set 99", "Set 255")
    ]
    terms = [
        (None, 2),
        ("", 1),
        ("tea  urn", None),
        ("tea  urn", 5),
        ("a&b", 2),
        ("blocked", 1),
    ]
    terms += [("unasked", 0), ("unasked", -1)]
    return {
        "raw_products": raw_products + raw_products[:40] + [{"source": "timeless"}],
        "product_updates": updates,
        "feed_lines": _generate_feed_lines(rng),
        "tracked_products": tracked_products + raw_products[:25],
        "product_selections": [
            {
                "selection_id": n,
                "selected_at": datetime.fromisoformat(_generate_timestamp(rng))
                + SELECTION_OFFSETS[n % 3],
                "product_names": rng.choices([*NAMES, "unknown"], k=rng.randrange(5)),
            }
            for n in range(60)
        ],
        "search_terms": [
            {"term_id": n, "search_term": term, "max_pages": max_pages}
            for n, (term, max_pages) in enumerate(terms)
        ],
        "search_pages": [_generate_page(rng, page_id) for page_id in range(90)],
        "scraped_listings": [
            {
                **_generate_observation(rng),
                "asin": rng.choice([None, "", *(f"L{n}" for n in range(90))]),
                "title": _generate_title(rng),
                "search_term": rng.choice(["", "tea", "Tea", "tea", f"rare {n}"]),
                "scraped_at": datetime.fromisoformat(rng.choice(DAYS[:3])),
                "source": "marketplace",
            }
            for n in range(300)
        ]
        * 2,
    }
