"""Generate training labels for main-text extraction without manual annotation.

Some pages mark up their article, so labels can be derived from the markup. A model trained only on
those would overfit to it, so their words are also used to generate synthetic pages. These have
varied layouts, often without semantic markup, forcing the model to use structure and context.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from pricetrail.llm.html_blocks import (
    ARTICLE,
    CONTENT_NAME,
    FURNITURE,
    HEADER,
    HEADING_MASK,
    LANDMARK,
    Block,
    extract_leaf_blocks,
)

LabelledPage = tuple[list[Block], list[bool]]

# Prefixes each article block in a synthetic page. Removed once the page is parsed into blocks.
_LABEL_MARKER = "\ue000"


def labels_from_markup(blocks: Sequence[Block]) -> list[bool] | None:
    """Label blocks using the page's most specific content markup. Return None if there is none."""
    eligible = [
        not block.path & FURNITURE
        and (not block.path & HEADER or bool(block.path & HEADING_MASK))
        for block in blocks
    ]
    for flag in (ARTICLE, LANDMARK, CONTENT_NAME):
        labels = [
            is_eligible and bool(block.path & flag)
            for is_eligible, block in zip(eligible, blocks)
        ]
        if any(labels):
            return labels
    return None


def _render_element(start_tag: str, *children: str) -> str:
    return f"<{start_tag}>{''.join(children)}</{start_tag.split()[0]}>"


class _SyntheticLayout:
    """Generates a random page. Plain pages have no semantic markup but a longer article."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._plain = rng.random() < 0.4

    def _text(self, min_words: int, max_words: int, suffix: str = "") -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return escape(" ".join(words)) + (suffix if self._random.random() < 0.9 else "")

    def _some(self, render, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, *renderers) -> str:
        return "".join(render() for render in renderers if self._random.random() < 0.5)

    def _part(self, tags: Sequence[str], *children: str) -> str:
        return _render_element(
            "div" if self._plain else self._random.choice(tags), *children
        )

    def _links(self, max_words: int = 2) -> str:
        list_tag, item_tag = self._random.choice(
            [("ul", "li"), ("div", "div"), ("div", "span")]
        )

        def render_link() -> str:
            return _render_element(
                item_tag, _render_element("a", self._text(1, max_words)), " "
            )

        return _render_element(list_tag, self._some(render_link, 2, 6))

    def _header(self) -> str:
        site_name = _render_element(
            self._random.choice(["h1", "div", "p"]), self._text(1, 5)
        )
        return self._part(
            ["header", "div id=header"], site_name, self._maybe(self._menu)
        )

    def _menu(self) -> str:
        return self._part(["nav", "div class=menu", "div"], self._links())

    def _advert(
        self, tags=("div class=ad", "aside", "div"), max_words: int = 25
    ) -> str:
        text = self._text(3, max_words, ".")
        inner_html = self._random.choice(
            [text, _render_element("p", text), _render_element("a", text)]
        )
        return self._part(tags, inner_html)

    def _form(self) -> str:
        prompt = _render_element("p", self._text(3, 15))
        return _render_element(
            "form", prompt, _render_element("button", self._text(1, 2))
        )

    def _sidebar(self) -> str:
        blurb = self._maybe(lambda: _render_element("p", self._text(8, 30, ".")))
        heading = _render_element(
            self._random.choice(["h2", "h3", "h4"]), self._text(1, 3)
        )
        return self._part(
            ["aside", "div class=sidebar", "div"], heading, blurb, self._links(8)
        )

    def _comments(self) -> str:
        comment_tag = (
            "div" if self._plain else self._random.choice(["div", "li", "article"])
        )

        def render_comment() -> str:
            has_author = self._plain or self._random.random() < 0.5
            author = _render_element("div", self._text(1, 3)) if has_author else ""
            return _render_element(
                comment_tag, author, _render_element("p", self._text(4, 80, "."))
            )

        heading = self._maybe(lambda: _render_element("h3", self._text(1, 2)))
        tags = ["section id=comments", "div class=comments"]
        return self._part(tags, heading, self._some(render_comment, 1, 4))

    def _footer(self) -> str:
        text = self._text(3, 25, ".")
        line = self._random.choice([text, _render_element("p", text)])
        return self._part(
            ["footer", "div class=footer", "div"], line, self._maybe(self._links)
        )

    def _article(self) -> str:
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])

        def render_content(
            tag: str, min_words: int, max_words: int, suffix: str = ""
        ) -> str:
            return _render_element(
                tag, _LABEL_MARKER, self._text(min_words, max_words, suffix)
            )

        def render_paragraph() -> str:
            return render_content(paragraph_tag, 15 if self._plain else 1, 80, ".")

        renderers = [
            lambda: render_content(paragraph_tag, 1, 6, "."),
            lambda: _render_element(
                paragraph_tag,
                _LABEL_MARKER,
                self._text(1, 30),
                " ",
                render_content("a", 1, 6),
            ),
            lambda: render_content(self._random.choice(["h2", "h3", "h4"]), 1, 8)
            + render_paragraph(),
            lambda: render_content(self._random.choice(["blockquote", "pre"]), 4, 40),
            lambda: _render_element(
                "ul", self._some(lambda: render_content("li", 2, 20), 2, 4)
            ),
            lambda: _render_element(
                "table",
                _render_element(
                    "tr", self._some(lambda: render_content("td", 1, 4), 2, 4)
                ),
            ),
        ]
        if not self._plain:
            advert_tags = ["div class=ad", "aside", "section class=related"]
            renderers += [lambda: self._advert(advert_tags, 80), self._form]
            renderers += [
                lambda: _render_element("p class=notice", self._text(3, 80, "."))
            ]
        renderers += [render_paragraph] * 12
        body = render_paragraph() + self._some(
            lambda: self._random.choice(renderers)(), 2 * self._plain, 12
        )
        title = render_content("h1", 1, 12)
        title = self._random.choice(
            [title, title, title, "", self._part(["header"], title)]
        )
        body = self._random.choice([body, body, self._part(["div", "section"], body)])
        comments = (
            "" if self._plain or self._random.random() < 0.8 else self._comments()
        )
        return self._part(
            ["article", "article", "main", "div id=content"], title, body, comments
        )

    def page(self) -> str:
        preamble = self._maybe(self._advert, self._header, self._menu, self._advert)
        middle = [
            self._article() + self._maybe(self._comments),
            self._maybe(self._sidebar),
        ]
        self._random.shuffle(middle)
        middle = self._random.choice(
            ["".join(middle), self._part(["div", "main"], *middle)]
        )
        body = preamble + middle + self._maybe(self._form, self._footer)
        return _render_element(
            "body", self._random.choice([body, _render_element("div", body)])
        )


def generate_synthetic_pages(
    words: Sequence[str], num_pages: int
) -> list[LabelledPage]:
    """Deterministically generate `num_pages` labelled pages from `words`."""
    rng, pages = Random(0), []
    words = [word for word in words if _LABEL_MARKER not in word] or ["word"]
    for _ in range(num_pages):
        marked_blocks = extract_leaf_blocks(_SyntheticLayout(words, rng).page())
        blocks = [
            block._replace(text=block.text.replace(_LABEL_MARKER, ""))
            for block in marked_blocks
        ]
        pages.append(
            (blocks, [block.text.startswith(_LABEL_MARKER) for block in marked_blocks])
        )
    return pages
