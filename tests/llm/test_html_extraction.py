"""Test main text extraction on synthetic pages, and the minimum cut against brute force."""

from __future__ import annotations

import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aneroid.llm import html_extraction, queries
from aneroid.llm.html_extraction import extract_page_text, minimum_cut
from tests.llm.corpora import to_sorted_tuples

LONG_SENTENCE = "The river rose through the night, and by morning the lower meadows lay under water."
STORY = f"<h1>Flood &amp; thaw</h1><p>{LONG_SENTENCE}<p>It\n  fell.<p><b>{LONG_SENTENCE}</b> See <a href=/m>the map</a>."
EXPECTED = (
    f"Flood & thaw\n\n{LONG_SENTENCE}\n\nIt fell.\n\n{LONG_SENTENCE} See the map."
)
LINKS = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About us</a></ul>"
)
COMMENT_HTML = "<p>I have lived beside this river for years and have never seen anything like it.</p>"
LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS}</header><article>{STORY}</article><footer>{COMMENT_HTML}</footer>",
    f"<main><article>{STORY}<div class='ad-slot'>{LONG_SENTENCE}</div></article><section id=comments>"
    f"<article>{COMMENT_HTML * 9}</article></section></main><aside>{COMMENT_HTML}</aside>",
    f"<div id=cookieBanner>{COMMENT_HTML}</div><div class='page has-sidebar'><div class=post>{STORY}</div>"
    f"<div class=sidebar>{LINKS}</div></div>",
    f"<div>{LINKS}</div><div>{STORY}</div><div>{LINKS}<div>© 2020 Example</div></div>",
    f"<table><tr><td>{LINKS}<td>{STORY}<td>{LINKS}</table>",
    f"<head><title>T</title><script>var p = '<p>{LONG_SENTENCE}</p>'</script><body><form>{STORY}"
    f"<p hidden>{LONG_SENTENCE}</p><!-- <p>{LONG_SENTENCE} --><![odd]><button>Send</button>",
]


@pytest.fixture(scope="module")
def weights(spark, sample_dir) -> tuple[float, ...]:
    return html_extraction.fit(queries.read(spark, sample_dir, "pages"))


@pytest.mark.parametrize("page", LAYOUTS)
def test_extracts_main_text_from_each_layout(page, weights):
    assert extract_page_text(page) == extract_page_text(page, weights) == EXPECTED


BODY = f"<p>{LONG_SENTENCE} {LONG_SENTENCE}</p>" * 4
ADVERTS = f"<span class=advert>{LONG_SENTENCE}</span><cookie-banner>{COMMENT_HTML}</cookie-banner>"


@pytest.mark.parametrize(
    "page",
    [
        f"<h1>Flood</h1><article class='post tag-social'>{BODY}</article>",
        f"<article class='post has-comments'><h2>Flood</h2>{BODY}</article>",
        f"<main><h1>Flood</h1><div class='content with-sidebar'>{BODY}</div></main>",
        f"<div class='post social'>{BODY}</div><div id=comments>{COMMENT_HTML}</div><div>{LINKS}{COMMENT_HTML}</div>",
        f"<nav>{LINKS}</nav><div class=widget>{BODY}</div><div class=widget>{COMMENT_HTML}</div>",
        f"<article><p>{LONG_SENTENCE} <span class=ad>Buy <b>now</b>!</span> {LONG_SENTENCE}</p>{ADVERTS}{BODY[len(BODY) // 4 :]}",
        f"<article>{BODY[:-4]}<ins class=ads>never closed",
    ],
)
def test_class_name_hints_keep_article_and_exclude_ads(page, weights):
    for text in (extract_page_text(page), extract_page_text(page, weights)):
        assert text.removeprefix("Flood\n\n") == "\n\n".join(
            [f"{LONG_SENTENCE} {LONG_SENTENCE}"] * 4
        )


def test_text_features_and_neighbours_outweigh_boilerplate_class_name(weights):
    page = f"<article>{BODY}<p class=social>{LONG_SENTENCE * 6}</p>{BODY}</article>"
    assert LONG_SENTENCE * 6 in extract_page_text(page, weights)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    pages_df = queries.read(spark, sample_dir, "pages")
    for page in (
        queries.page_texts(spark, sample_dir).join(pages_df, "page_id").collect()
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        assert page.text == "\n\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 6)), max_size=12
    ),
)
def test_minimum_cut_finds_lowest_cost_labelling(scores, edges):
    def cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(score)
            for score, is_content in zip(scores, labels)
            if (score > 0) != is_content
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert cost(minimum_cut(scores, edges)) == min(
        map(cost, product([False, True], repeat=6))
    )


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "</b></p><a href=x>"),
        (4, "<div>" * 5000 + LONG_SENTENCE),
        (4, "<div>" * 5000 + LONG_SENTENCE),
    ]
    rows += [
        (None, f"<article>{f'<p>{LONG_SENTENCE}<p>Yes.' * 10_000}</article>"),
        (5, f"<nav>{LINKS}</nav>"),
    ]
    pages_df = spark.createDataFrame(
        [(*row, 0) for row in rows], "page_id LONG, html STRING, text INT"
    )
    result_df = html_extraction.extract_main_text(
        pages_df, html_extraction.fit(pages_df)
    ).select("page_id", "text")
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, LONG_SENTENCE),
        (4, LONG_SENTENCE),
        (5, ""),
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        [*expected, (None, "\n\n".join([LONG_SENTENCE, "Yes."] * 10_000))]
    )
    assert (
        html_extraction.extract_main_text(
            pages_df.limit(0), html_extraction.fit(pages_df.limit(0))
        ).collect()
        == []
    )
