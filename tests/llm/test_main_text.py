"""Test HTML block parsing, LSTM gradients and main text extraction on unseen layouts."""

import numpy as np
import pyarrow as pa
import pytest

from pricetrail.llm import queries
from pricetrail.llm.html_blocks import extract_leaf_blocks
from pricetrail.llm.lstm import SequenceLabeller
from pricetrail.llm.main_text import (
    extract_main_text,
    fit_labeller,
    predict_main_texts,
    train_labeller,
)
from tests.llm.texts import assert_same_rows, write_data_dir, generate_prose, table


def line(seed: int, num_words: int) -> str:
    return " ".join(generate_prose(seed, num_words).split())


# All pages, including their ads and reader comments, are synthetic.
TITLE = line(1, 5)
FIRST = line(2, 40)
SECOND = line(3, 60)
THIRD = line(4, 30)
OTHER = line(5, 20)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE_TEXT = f"{TITLE} {FIRST} {SECOND} {THIRD}"
MENU_HTML = "<ul>" + "<li><a href='/x'>kilo</a>" * 5 + "</ul>"
TYPICAL_PAGE = f"<nav>{MENU_HTML}</nav><div class=ad>{OTHER}</div><article>{ARTICLE_HTML}</article><footer>{OTHER}"
UNSEEN_LAYOUTS = [
    f"<body class=has-sidebar><div id=cookie-notice><p>{OTHER}</p><button>ok</button></div>"
    f"<header><h1>site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}</article>"
    f"<section class=comments><article><p>{SECOND}</p></article></section></main>"
    f"<aside><h3>more</h3><p>{FIRST}</p></aside>",
    f"<article><h1>{TITLE}</h1><p>{FIRST}</p><div class='box sponsored'>{OTHER}</div><p>{SECOND}"
    f"</p><form><label>mail</label><input></form><p>{THIRD}</p><p hidden>{OTHER}</p></article>",
    f"<body><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>talk</h3><div><div>kilo</div><p>{OTHER}</p>"
    f"</div></div><div>{OTHER}</div></body>",
]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "a<b>b</b>c<br>d\n &nbsp;e<P>&lt;&amp;amp; &#x41;&am",
            ["abc", "d e", "<&amp; A&am"],
        ),
        ("<title>t</title><script>'</p><p>x'</SCRIPT >a<!-- <p>b -->c<style>d", ["ac"]),
        (
            "<p title='a > b'>1 < 2 </i></div>and</p>after<a href='cut",
            ["1 < 2", "and", "after"],
        ),
        ("<p>a<span class=ad>b<span>c</span></span>d", ["a", "b", "c", "d"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
        ("<div><a>" * 50_000 + "deep" + "</p>" * 50_000, ["deep"]),
    ],
    ids=["references", "unshown", "broken", "inline", "huge number", "unclosed"],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = SequenceLabeller(3, 2, np.float64)
    for param in model.parameters:
        param += rng.normal(0, 0.5, param.shape)
    features = rng.normal(size=(8, 3))
    offsets = np.array([0, 2, 2, 7, 8])
    labels = rng.random(8) < 0.5

    def compute_loss() -> float:
        return -np.log(abs(model.probabilities(features, offsets) - ~labels)).mean()

    for param, gradient in zip(
        model.parameters, model.gradients(features, offsets, labels)
    ):
        for idx in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-5
            )


def test_labeller_uses_bidirectional_context():
    features = np.zeros((4, 7, 1), np.float32)
    offsets = np.arange(0, 29, 7)
    features[[1, 3], 0] = features[[2, 3], -1] = 1
    features = features.reshape(28, 1)
    labels = np.repeat([False, False, False, True], 7)
    model = SequenceLabeller(1, 4)
    model.fit([(features, offsets, labels)], 150, 0.05)
    assert ((model.probabilities(features, offsets) > 0.5) == labels).all()


def test_extracts_main_text_from_unseen_layouts():
    assert predict_main_texts(UNSEEN_LAYOUTS, fit_labeller([TYPICAL_PAGE] * 400)) == [
        ARTICLE_TEXT
    ] * len(UNSEEN_LAYOUTS)


def test_extracts_main_text_from_edge_case_pages(spark, tmp_path):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (TYPICAL_PAGE, ARTICLE_TEXT),
        (TYPICAL_PAGE, ARTICLE_TEXT),
        (TYPICAL_PAGE.replace(ARTICLE_HTML, "<p>😀</p>"), "😀"),
        (
            TYPICAL_PAGE.replace(ARTICLE_HTML, ARTICLE_HTML * 1_000),
            " ".join([ARTICLE_TEXT] * 1_000),
        ),
    ]
    columns = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "text": pa.string(),
    }
    pages = table([(None, None, html, "mine") for html, _ in cases], **columns)
    result = queries.page_main_text(spark, write_data_dir(tmp_path, pages=pages))
    assert_same_rows(result, [(None, None, text, len(text)) for _, text in cases])


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame(table([], html=pa.string()))
    assert extract_main_text(pages_df, train_labeller(pages_df)).collect() == []
