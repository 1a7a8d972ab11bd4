"""Tests for HTML text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import PAGES_SCHEMA, table
from tests.rows import values
from viewtrail.llm import lstm, queries
from viewtrail.llm.html_extraction import extract_text, fit_labeller
from viewtrail.llm.page_blocks import parse_page

ARTICLE_BLOCKS = [
    "The bridge reopens",
    "After two years of repairs the old bridge carries traffic again, the council said on Monday.",
    "Few expected it.",
    "Engineers replaced every cable and widened the footpath, which was closed since the flood.",
]
ARTICLE = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE_BLOCKS[1:]
)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{name}>{name}</a>" for name in ("Home", "News", "Sport"))
    + "</ul>"
)
ASIDE = "<p>Our readers have told us many times that they would not start a day without us.</p>"

LAYOUTS = [
    f"<header><h1>Daily</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>"
    f"<section id=comments><h2>2 comments</h2><article>{ASIDE}</article></section></main>"
    f"<aside>{ASIDE}</aside><footer>{ASIDE}</footer>",
    f"<body class=has-sidebar><div id=cookieBanner>{ASIDE}</div><div class=top-menu>{LINKS}</div>"
    f"<div class=post-body>{ARTICLE}<div class=ad-slot>{ASIDE}</div></div>"
    f"<form><p>Get our letter.</p><button>Go</button></form><div class=site-footer>© Daily</div>",
    f"<div class=x1>{LINKS}</div><div class=x2>{ARTICLE}</div>"
    f"<div class=x3><h3>More</h3>{LINKS}</div><div class=x4>© Daily <a href=/terms>Terms</a></div>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE}</table>",
    ARTICLE,
]


def steps(dense: np.ndarray) -> lstm.SequenceFeatures:
    """Build sequence features from `dense`, using the indices of positive values as row keys."""
    return lstm.SequenceFeatures(
        dense, [np.flatnonzero(row > 0).tolist() for row in dense]
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_labeller(table(spark, PAGES_SCHEMA, []))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>bo</b>ld&nbsp;\n &amp;lt; &#233;<br>end<p>next",
            ["a bold &lt; é end", "next"],
        ),
        (
            "<title>t</title><script>a='</p>x'</script><style>p{}</style><!-- <p>c -->y",
            ["y"],
        ),
        ("<div>a<p>b</p>c</div></div></p>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<p hidden>a<p>b<span style='display: none'>c</span><![if x]>d", ["bd"]),
        (
            "<head><meta charset=utf-8><body><ul><li>a<li>b<ul><li>c</ul></ul>",
            ["a", "b", "c"],
        ),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
    ],
    ids=range(6),
)
def test_parse_page_extracts_visible_text(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!&#;[]'\"= x", "<p", "<a>", "</a>", "<li>", "<svg>", "--"]
        )
    )
)
def test_parse_page_handles_arbitrary_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_page("".join(fragments)).blocks
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = lstm.initial_weights(5, 5, 3, rng)
    weights = {name: value.astype(float) for name, value in initial_weights.items()}
    examples = [
        (steps(rng.normal(size=(n, 5))), rng.integers(-1, 2, n))
        for n in (2, 6, 0, 1, 6)
    ]
    _, gradients = lstm.loss_and_gradients(weights, examples)
    for name, value in weights.items():
        step = 1e-6 * rng.normal(size=value.shape)
        loss_plus, loss_minus = (
            lstm.loss_and_gradients(weights | {name: perturbed}, examples)[0]
            for perturbed in (value + step, value - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        )


def test_prediction_uses_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(1)
    weights = lstm.initial_weights(5, 5, 3, rng)
    page = rng.normal(size=(5, 5))
    other_page = rng.normal(size=(9, 5))
    (baseline,) = lstm.log_odds(weights, [steps(page)])
    batch = list(map(steps, (other_page, page, other_page[:2])))
    assert lstm.log_odds(weights, batch)[1] == pytest.approx(baseline)
    for perturbed in (
        np.vstack([other_page[:1], page[1:]]),
        np.vstack([page[:-1], other_page[:1]]),
    ):
        assert lstm.log_odds(weights, [steps(perturbed)])[0][2] != pytest.approx(
            baseline[2]
        )


def test_extracts_article_from_unseen_layouts(spark, labeller):
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, None, layout) for n, layout in enumerate(LAYOUTS)]
    )
    actual = values(extract_text(pages_df, labeller), "page_id", "text")
    assert actual == [(n, "\n\n".join(ARTICLE_BLOCKS)) for n in range(len(LAYOUTS))]


def test_keeps_content_with_misleading_attributes_and_drops_comments(spark, sample_dir):
    paragraphs = "".join(f"<p>{text}</p>" for text in ARTICLE_BLOCKS[1:])
    articles = [
        f"<article class='post comments-open'>{paragraphs * 2}</article>",
        f"<article class='post legal-news'>{paragraphs * 2}</article>",
        f"<article>{paragraphs}<section id=discussion>{paragraphs}</section></article>",
        f"<article>{paragraphs}<section id=related-work>{paragraphs}</section></article>",
        f"<article>{paragraphs * 2}<section id=comments><div>{ASIDE}</div></section></article>",
        f"<article>{paragraphs * 2}</article><div id=discussion><div class=reply>{ASIDE}</div></div>",
        f"<article>{paragraphs}<div class=ad>{ASIDE}</div>{paragraphs}</article><div id=sidebar>{ASIDE}</div>",
    ]
    pages = [
        f"<nav>{LINKS}</nav>{article}<footer>© Daily</footer>" for article in articles
    ]
    trained_labeller = fit_labeller(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, None, page) for n, page in enumerate(pages)]
    )
    actual = values(extract_text(pages_df, trained_labeller), "page_id", "text")
    assert actual == [
        (n, "\n\n".join(ARTICLE_BLOCKS[1:] * 2)) for n in range(len(pages))
    ]


def test_handles_edge_case_rows(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{ARTICLE * 2_000}</article>"
    rows = [
        (0, "u", None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", "<p> </p>"),
        (None, None, long_page),
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows).withColumn("TEXT", lit("old"))
    assert values(extract_text(pages_df, labeller), "text") == [""] * 4 + [
        "\n\n".join(ARTICLE_BLOCKS * 2_000)
    ]
    assert extract_text(table(spark, PAGES_SCHEMA, []), labeller).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, larger_dir):
    def extract_article(page: str) -> str:
        fragments = re.split(
            r"<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(s).split()) for s in fragments))
        )

    pages = pq.read_table(f"{larger_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], extract_article(page["html"])) for page in pages
    ]
    actual = values(
        queries.page_texts(spark, larger_dir), "page_id", "url", "text", "n_chars"
    )
    assert actual == sorted((*row, len(row[2])) for row in expected)
