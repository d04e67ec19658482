"""Tests for main text extraction on hand-written and sample pages, and for marginals against brute force."""

from __future__ import annotations

import re
from html import unescape
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from binderlake.llm.content_model import sum_product
from binderlake.llm.dom import parse_pages
from binderlake.llm.extraction import extract_main_text, main_texts, train_content_model
from binderlake.llm.layouts import generate_page, generate_pages
from tests.llm.corpora import prose, collect_checked_rows, table

ONE, TWO, OTHER = (prose(seed, 50) for seed in range(3))
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in prose(9, 8).split()
)
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\n{TWO}"

# Synthetic pages and their expected main text. Some have deliberately malformed markup.
PAGES = {
    None: "",
    "": "",
    f"<nav><ul>{LINKS}</ul></nav><footer>{OTHER}</footer>": "",
    f"<body><p>{ONE}</p><p>{TWO}</p>": f"{ONE}\n{TWO}",
    f"""<header><h1>Site</h1><ul>{LINKS}</ul></header><div id="cookie-banner"><p>{OTHER}</p></div>
    <main><article>{ARTICLE}<div class="ad-slot">{OTHER}</div><p>All rights reserved.</p></article>
    <section class="comments">{f"<article><p>{OTHER}</p></article>" * 40}</section></main>
    <aside><p>{OTHER}</p></aside><form><label>Mail</label><input></form>""": f"{TEXT}\nAll rights reserved.",
    f"""<div class="page has-sidebar"><div class="mainMenu"><ul>{LINKS}</ul></div><div class="post">{ARTICLE}</div>
    <div class="sidebar"><p>{OTHER}</p></div><div id="footer">Imprint</div></div>""": TEXT,
    f'<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{ARTICLE}</div><div class="x3">Imprint</div>': TEXT,
    f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>Imprint</table>": TEXT,
    f"""<TITLE>No</TITLE><ARTICLE data-x="a>b"><P>1 < 2 &amp;&#x41;&nbsp; b<i>c</i><br>d<!-- <p>no -->
    <script>"</p>"</script><span hidden>no</span></b></div><p>{ONE}<style>p {{""": f"1 < 2 &A bc d\n{ONE}",
    f"<article>{'<p>Of.</p>' * 20_000}</article>": "\n".join(["Of."] * 20_000),
    f"{'<div>' * 3_000}{ARTICLE}<a href='": TEXT,
}


@pytest.fixture(scope="module")
def weights(spark) -> np.ndarray:
    return train_content_model(generate_pages(spark))


def test_extracts_main_text_from_hand_written_and_edge_case_pages(spark, weights):
    pages_df = table(spark, "html string", list(zip(PAGES)) * 2).withColumn(
        "text", lit("old")
    )
    assert [
        row["text"]
        for row in collect_checked_rows(extract_main_text(pages_df, weights))
    ] == list(PAGES.values()) * 2
    assert collect_checked_rows(extract_main_text(pages_df.limit(0), weights)) == []


@pytest.mark.parametrize(
    "name",
    [
        'id="binary-search"',
        'id="side-effects"',
        'id="thread-safety"',
        'id="adHocRules"',
        'class="social-history"',
    ],
)
def test_keeps_content_with_boilerplate_like_id_or_class(weights, name):
    sections = (
        f"<section {name}><h2>Part</h2><p>{OTHER}</p></section>",
        f"<div {name}><h2>Part</h2><p>{OTHER}</p></div>",
        f"<h2 {name}>Part</h2><section {name}><p>{OTHER}</p></section>",
        f'<section id="search"><h2>Part</h2><p {name}>{OTHER}</p></section>',
        f'<h2>P<span id="year-AD">ar</span><a {name}>t</a></h2><p>{OTHER}</p>',
    )
    template = f'<nav><ul>{LINKS}</ul></nav><article>{{}}</article><div id="acme-comments"><p>{TWO}</p></div>'
    pages = [
        template.format(article)
        for section in sections
        for article in (ARTICLE + section, f"<h1>Title</h1>{section * 2}")
    ]
    expected = [f"{TEXT}\nPart\n{OTHER}", "Title" + f"\nPart\n{OTHER}" * 2]
    assert main_texts(weights, pa.array(pages)).to_pylist() == expected * len(sections)


@pytest.mark.parametrize("wrapper", ["<div>", "<div><section>", "<div><p></p>"])
def test_nesting_depth_does_not_affect_extraction(weights, wrapper):
    page = f"""<nav><ul>{LINKS}</ul></nav><article>{ARTICLE}</article><div class="comments"><p>{OTHER}</p></div>
    <aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>"""
    pages = [wrapper * depth + page for depth in (0, 10, 260, 3_000)]
    assert main_texts(weights, pa.array(pages)).to_pylist() == [TEXT] * 4


def article_in(html: str) -> str:
    """Return the expected main text of a sample page, taken from its ``<article>`` element."""
    blocks = html.partition("<article>")[2].partition("</article>")[0].split("<p>")
    return "\n".join(
        filter(
            None,
            (
                " ".join(unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_extracts_exact_article_text_from_sample_pages(weights, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].combine_chunks()
    assert main_texts(weights, pages).to_pylist() == list(
        map(article_in, pages.to_pylist())
    )


def test_accuracy_on_held_out_layouts(weights):
    pages = [generate_page(seed) for seed in range(10_000, 10_300)]
    texts = main_texts(weights, pa.array([page["html"] for page in pages])).to_pylist()
    actual = {block for text in texts for block in text.splitlines()}
    expected = {block for page in pages for block in page["main_text"].splitlines()}
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


def test_training_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_content_model(
            table(spark, "html string, main_text string", [("<p>a", None)])
        )


def test_marginals_match_brute_force():
    forest = parse_pages(["<div><p>a</p>b</div><p>c", "d"])
    nodes = np.arange(len(forest.kind))
    rng = np.random.default_rng(0)
    edge_scores = rng.normal(size=(2, 2, len(nodes)))
    node_scores = rng.normal(size=len(nodes))
    states = np.array(list(product((0, 1), repeat=len(nodes))))
    parent_states = np.where(forest.depth == 0, 1, states[:, forest.parent])
    potentials = np.exp(
        edge_scores[parent_states, states, nodes].sum(axis=1) + states @ node_scores
    )
    beliefs = sum_product(forest, edge_scores, node_scores)
    assert beliefs.content == pytest.approx(potentials @ states / potentials.sum())
    assert beliefs.log_partition == pytest.approx(np.log(potentials.sum()))
