"""Test block parsing, the CRF algorithms, and text extraction from hand-written synthetic pages."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from tests.llm.corpus import LONG_TEXT, prose, add_conflicting_columns
from tests.support import to_multiset, read_table
from yearloom.frames import create_small_df
from yearloom.llm import extraction, queries
from yearloom.llm.blocks import parse_leaf_blocks
from yearloom.llm.crf import (
    LinearChainCRF,
    PositionFeatures,
    fit_crf,
    compute_marginals,
)
from yearloom.llm.layouts import RandomLayout

ONE, TWO, ASIDE, REMARK = (" ".join(prose(seed, 45).split()) for seed in range(4))
NAV_LINKS_HTML = '<a href="/a">Home</a> <a href="/b">News</a> <a href="/c">About us</a>'
ARTICLE_HTML = f"<h1>A title</h1><p>{ONE}</p><p>Quite so.</p><h2>Next</h2><p>{TWO}</p>"
ARTICLE_TEXT = "\n".join(["A title", ONE, "Quite so.", "Next", TWO])

PAGES = {
    "semantic tags": f"""<header><h1>The site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{REMARK} {REMARK} {REMARK}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><footer>&copy; The site</footer>""",
    "class names": f"""<div class="cookie-bar">We use cookies. <button>OK</button></div>
        <div id="topNav">{NAV_LINKS_HTML}</div><div class="page has-sidebar"><div class="story">{ARTICLE_HTML}</div>
        <div class="side-rail"><p>{ASIDE}</p></div></div>
        <ol class="commentlist"><li>{REMARK}</ol><div class="site-footer">Imprint</div>""",
    "noise inside the article": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>A title</h1><p>{ONE}
        <div class="ad">{ASIDE}</div><p>Quite so.<script>show("<p>advert</p>")</script>
        <h2>Next</h2><p hidden>{ASIDE}</p><p>{TWO}</p>
        <form><p>Get our letter</p><input><button>Send</button></form></article>""",
    "bare blocks": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div>&copy; 2020 The site. All rights reserved.</div>""",
    "a layout table": f"""<table><tr><td colspan=2>{NAV_LINKS_HTML}<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}
        <td><p>{ASIDE}<tr><td>Made by the site</table>""",
    "teasers marked as articles": f"""<div class="a">{ARTICLE_HTML}</div><div class="b">
        {f'<article><h3><a href="/d">Other news</a></h3><p>{ASIDE}</p></article>' * 3}</div>""",
    "unnamed comments": f"""<article>{ARTICLE_HTML}</article>
        <section>{f"<div><b>A reader</b><p>{REMARK}</p></div>" * 4}</section>""",
    "a box around each paragraph": f"""<nav>{NAV_LINKS_HTML}</nav>
        <div>{ARTICLE_HTML.replace("<p>", "<div><p>").replace("</p>", "</p></div>")}</div>
        <footer>{ASIDE}</footer>""",
    "nothing but the article": ARTICLE_HTML,
}


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.fixture(scope="module")
def model(spark, small_dir):
    pages_df = queries.read_table(spark, small_dir, "pages")
    return extraction.fit_extractor(extraction.generate_weak_labels(pages_df))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a &amp;amp;\n\t<b>b</b>c &#233;&lt;p&gt;<p>d", ["a &amp; bc é<p>", "d"]),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<title>t</title><SCRIPT>"</p>"</script ><style>p{}</style><!-- <p>x -->a',
            ["a"],
        ),
        ('<p title="a > b">1 < 2</div></p></p><li>c<li>d <i', ["1 < 2", "c", "d"]),
        ("<div>a<div>b</div>c</div><!-- never closed <p>d", ["a", "b", "c"]),
    ],
)
def test_parses_leaf_blocks(html, texts):
    assert [block.text for block in parse_leaf_blocks(html)[1]] == texts


def test_viterbi_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    for _ in range(20):
        scores = rng.normal(size=6)
        transitions = rng.normal(size=(6, 2, 2))
        label_sequences = np.array(list(itertools.product((0, 1), repeat=6)))
        transition_scores = transitions[
            np.arange(1, 6), label_sequences[:, :-1], label_sequences[:, 1:]
        ]
        weights = np.exp(label_sequences @ scores + transition_scores.sum(axis=1))

        crf = LinearChainCRF(dict(zip("abcdef", scores.tolist())), transitions.tolist())
        sequence = [
            PositionFeatures([name], transition_type)
            for transition_type, name in enumerate("abcdef")
        ]
        assert crf.decode(sequence) == label_sequences[weights.argmax()].tolist()
        unary_marginals, _ = compute_marginals(scores[:, None], transitions[:, None])
        assert unary_marginals[:, 0] == pytest.approx(
            weights @ label_sequences / weights.sum()
        )


def test_crf_learns_label_that_depends_only_on_neighbour():
    sequences = [
        [PositionFeatures([first_feature], 0), PositionFeatures(["same"], 0)]
        for first_feature in ("yes", "no")
    ]
    labels = [[True, True], [False, False]]
    crf = fit_crf(sequences * 20, labels * 20, links=1)
    assert list(map(crf.decode, sequences)) == labels


@pytest.mark.parametrize("design", PAGES)
def test_extracts_article_from_hand_written_layouts(model, design):
    assert (
        extraction.extract_page_text(
            f"<html><body>{PAGES[design]}</body></html>", model
        )
        == ARTICLE_TEXT
    )


def test_accuracy_on_unseen_layouts_and_vocabulary(model):
    paragraphs = [" ".join(prose(seed, 5 + seed % 70).split()) for seed in range(300)]
    num_correct = 0
    for i in range(200):
        html, expected = RandomLayout(paragraphs, seed=10_000 + i).page(
            paragraphs[i::40]
        )
        num_correct += extraction.extract_page_text(html, model) == expected
    assert num_correct >= 180


def test_extractor_learns_from_custom_labels(spark):
    rows = [
        (f"<nav>menu {i}</nav><article>{ONE}</article>", f"menu {i}") for i in range(30)
    ]
    rows += [(None, None), ("", None)]
    labelled_df = create_small_df(spark, rows, "html string, main_text string")
    assert (
        extraction.extract_page_text(rows[0][0], extraction.fit_extractor(labelled_df))
        == "menu 0"
    )


def test_returns_one_row_per_edge_case_page(spark, model):
    long_page = "<article><p>" + LONG_TEXT.replace("\n", "<p>")
    deep_page = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}"
    expected = [(None, ""), ("", ""), ("<", ""), (f"<nav>{NAV_LINKS_HTML}</nav>", "")]
    expected += [
        (long_page, LONG_TEXT),
        (deep_page, ARTICLE_TEXT),
        (deep_page, ARTICLE_TEXT),
    ]
    pages_df = make_pages_df(spark, [(None, None, html) for html, _ in expected])
    result_df = extraction.extract_main_text(pages_df, model)
    assert to_multiset(result_df) == to_multiset(
        (None, None, text) for _, text in expected
    )


def test_extractor_trained_on_empty_crawl_handles_common_layouts(spark):
    model = extraction.fit_extractor(
        extraction.generate_weak_labels(make_pages_df(spark, []))
    )
    assert extraction.extract_main_text(make_pages_df(spark, []), model).collect() == []
    assert extraction.extract_page_text(PAGES["semantic tags"], model) == ARTICLE_TEXT


def test_extracts_article_element_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page in read_table(medium_dir, "pages"):
        article = re.search("<article>.*</article>|$", page["html"], re.DOTALL)[0]
        text = "\n".join(block.text for block in parse_leaf_blocks(article)[1])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(queries.page_main_texts(spark, medium_dir)) == to_multiset(
        expected
    )
