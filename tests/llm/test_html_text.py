"""Tests for main text extraction from HTML. All pages defined in this file are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cabinpulse.llm import queries
from cabinpulse.llm.html_text import (
    TokenWeights,
    find_best_region,
    extract_main_text,
    fit_token_weights,
    main_text,
)
from tests.helpers import assert_rows, make_df, read_rows
from tests.llm.samples import generate_prose

MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("home", "news", "sport", "about")
    )
    + "</ul>"
)


def words(num_words, seed):
    return " ".join(generate_prose(num_words, seed).split())


def unmarked_page(seed):
    """Generate (HTML, article text) for a page with no semantic markup separating the article from boilerplate."""
    rng = random.Random(seed)
    blocks = [
        words(rng.randrange(5, 70), seed * 9 + index)
        for index in range(rng.randrange(4, 9))
    ]
    body = "".join(f"<p>{block}</p>" for block in blocks)
    before, after = (
        f"<div><div>{words(rng.randrange(40, 70), -seed - offset)}</div></div>"
        for offset in (1, 2)
    )
    return f"<div>{MENU}</div>{before}<div>{body}</div>{after}", "\n\n".join(blocks)


def test_extracts_exact_article_text_from_every_page(spark, medium_dir):
    expected = []
    for page in read_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_main_texts(spark, medium_dir), expected)


def test_fitted_weights_outperform_prior_on_held_out_pages(spark):
    train_df = make_df(
        spark,
        [*map(unmarked_page, range(200)), ("<p>unlabelled</p>", None)],
        "html string, gold string",
    )
    weights = fit_token_weights(train_df, "gold", max_pages=150)
    held_out = list(map(unmarked_page, range(200, 300)))
    fitted_matches = sum(main_text(page, weights) == gold for page, gold in held_out)
    prior_matches = sum(
        main_text(page, TokenWeights()) == gold for page, gold in held_out
    )
    assert fitted_matches >= 95 > prior_matches
    assert all(
        (weights.score(feature) > 0) == (feature[-1] == "word")
        for feature in weights.counts
    )


LONG_TEXT = words(60, 1)
COMMENT_HTML = f"<div><p>{words(20, 2)}</div>"
CASES = {
    "<p>a&nbsp;\n b &lt;p&gt; &amp;amp; &#x1F600;": "a b <p> &amp; \U0001f600",
    "un<i>cut</i><br>on<br> <br>next": "uncut on\n\nnext",
    '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept': "kept",
    f"<header>{LONG_TEXT}</header><article><header><h1>Hi</h1></header><p>Short.</article><p>{LONG_TEXT}": "Hi\n\nShort.",
    f'<article><p>{LONG_TEXT}<div class="ad-slot">buy</div>{MENU}<form>mail</form><p hidden>no<p>End.': f"{LONG_TEXT}\n\nEnd.",
    f'<div class="post"><p>{LONG_TEXT}</div><div id="userComments"><article><p>{LONG_TEXT} {LONG_TEXT}</article></div>': LONG_TEXT,
    f'<form><div class="has-sidebar"><h1>Title</h1><p>{LONG_TEXT}</p><aside>{LONG_TEXT}</aside></div></form>': f"Title\n\n{LONG_TEXT}",
    f'<main><p>{LONG_TEXT} <a href="/">a link</a><span class="share">share</span>.</main><p>{LONG_TEXT}': f"{LONG_TEXT} a link.",
    f'<div><h1>Hi</h1><h2 id="social">Us</h2>{LONG_TEXT}</div><div>{COMMENT_HTML * 4}': f"Hi\n\nUs\n\n{LONG_TEXT}",
    f"<nav>{MENU}</nav><footer>{LONG_TEXT}</footer>": "",
    f"<p>one two</p>{'<div></div>' * 9}<p>six ten</p>": "one two",
    "</div></p><b><p>left open <![bad <": "left open",
}


@pytest.mark.parametrize("page", CASES, ids=range(len(CASES)))
def test_removes_only_boilerplate_and_markup(page):
    assert main_text(page, TokenWeights()) == CASES[page]


FRAGMENTS = [
    *"<>/&#;\"'= x\x00",
    "<p>",
    "</p>",
    "<a href",
    "<nav>",
    "<li>",
    "<![",
    "<!--",
    "<script>",
]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments), TokenWeights())
    assert text == text.strip()


def test_handles_edge_case_pages_and_empty_input(spark):
    expected = {
        None: "",
        "": "",
        "plain": "plain",
        "<div>" * 20_000 + "deep": "deep",
        "&#" + "9" * 5000 + ";": "\ufffd",
    }
    expected[f"<p>{LONG_TEXT}" * 5000] = "\n\n".join([LONG_TEXT] * 5000)
    pages_df = make_df(
        spark, [(page,) for page in expected] * 2, "html string"
    ).withColumn("text", lit(0))
    extracted_df = extract_main_text(pages_df, fit_token_weights(pages_df))
    assert_rows(
        extracted_df, [(page, text, len(text)) for page, text in expected.items()] * 2
    )
    assert (
        extract_main_text(
            pages_df.limit(0), fit_token_weights(pages_df.limit(0))
        ).collect()
        == []
    )


@given(st.lists(st.tuples(st.integers(-3, 9), st.integers(-9, 0)), max_size=9))
def test_find_best_region_matches_brute_force(blocks):
    gains = [gain for gain, _ in blocks]
    costs = [cost for _, cost in blocks]

    def score_region(start, stop):
        return sum(gains[start:stop]) + sum(costs[start + 1 : stop])

    best = find_best_region(gains, costs)
    assert score_region(best.start, best.stop) == max(
        score_region(a, b) for b in range(len(blocks) + 1) for a in range(b + 1)
    )
