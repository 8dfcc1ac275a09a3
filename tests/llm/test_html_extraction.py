"""Tests for HTML block splitting, BiLSTM gradients and main text extraction on unseen layouts."""

import html
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyweir.llm.corpus import PAGES
from tallyweir.llm.html_blocks import split_blocks
from tallyweir.llm.html_examples import generate_training_examples
from tallyweir.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    train_block_labeller,
)
from tallyweir.llm.lstm import Batch, BiLstm
from tests.llm.support import collect_by_id, random_text, with_conflicting_columns
from tests.support import rows_of

# All pages in this file are synthetic.
ONE, TWO, THREE, OTHER = (random_text(seed, 45, 45) for seed in range(4))
LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
BODY = f"<h1>The title</h1><p>{ONE}<p>{TWO}<h2>More</h2><p>Yes.</p><p>{THREE}</p>"
MAIN_TEXT = "\n".join(["The title", ONE, TWO, "More", "Yes.", THREE])
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<section id=comments><article><p>{OTHER} {OTHER} {OTHER} {OTHER}</article></section></main>"
    f"<aside><p>{OTHER}</aside><footer><p>{OTHER}</footer>",
    "class names": f"<div class=cookie-bar><p>{OTHER}</div><div id=topMenu>{LINKS}</div>"
    f"<div class='page has-sidebar'><div class=post-body>{BODY}</div>"
    f"<div class=sidebar><p>{OTHER}</div></div><div class=comment><div class=content>{OTHER}",
    "furniture inside": f"<article><div class=share>{LINKS}</div>"
    + BODY.replace("<h2>", f"<div class=ad>{OTHER}</div><h2>")
    + "<form><label>Name</label><textarea>Write</textarea><button>Go</button></form></article>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div id=content>{BODY}</div><p>Bye</form>",
    "no content mark": f"<nav>{LINKS}</nav><div>{BODY}</div><footer>{OTHER}</footer>",
    "no marks": f"<div class=x1>{LINKS}</div><div class=x2>{BODY}</div><div>(c) 2024 us</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a>Imprint</a> <a>Contact</a></table>",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(PAGES.read(spark, sample_dir), max_pages=100)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t move<p>next<br>line", ["a bold move", "next", "line"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&eacute; AT&T",
            ["<p> &amp; 😀 é AT&T"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script>a<!-- <p>c -->b<style>p{}</style>",
            ["ab"],
        ),
        (
            "<div hidden><p>x</div><p style='display: none'>y</p>1 < 2</span></div>",
            ["1 < 2"],
        ),
        (
            "<div>before<p>inner</p>after</div><![odd[ x ]]>",
            ["before", "inner", "after"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("", []),
    ],
    ids=range(7),
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = BiLstm.new(5, 3, rng).weights
    network = BiLstm(
        {name: 10 * value.astype(float) for name, value in weights.items()}
    )
    batch = Batch(rng.normal(size=(9, 5)), rng.integers(2, size=9), [2, 0, 4, 3])

    def compute_loss():
        logits = network.logits(batch.inputs, batch.lengths)
        return np.mean(np.logaddexp(0, logits) - batch.labels * logits)

    for name, gradient in network.gradients(batch).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * delta), rel=1e-3
        )


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(0)
    network = BiLstm.new(5, 3, rng)
    inputs = rng.normal(size=(5, 5))
    for step in (0, 2):
        perturbed = inputs + 3 * (np.arange(5) == step)[:, None]
        logits_changed = network.logits(perturbed, [3, 2]) != network.logits(
            inputs, [3, 2]
        )
        assert logits_changed.tolist() == [True, True, True, False, False]


def test_extracts_main_text_from_mostly_held_out_sample_pages(
    spark, sample_dir, labeller
):
    results = collect_by_id(
        extract_main_text(PAGES.read(spark, sample_dir), labeller), "page_id"
    )
    for page in pq.read_table(PAGES.path(sample_dir)).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, parts))
        assert tuple(results[page["page_id"]].values())[1:] == (
            page["url"],
            text,
            len(text),
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(labeller, layout):
    assert labeller.extract([LAYOUTS[layout].encode()]).to_pylist() == [MAIN_TEXT]


def test_separates_article_from_text_heavy_boilerplate_without_semantic_markup(
    labeller,
):
    rng, pages, articles = Random(1), [], []

    def random_lines(min_lines, max_lines):
        seeds = rng.sample(range(10**6), rng.randint(min_lines, max_lines))
        return [random_text(seed, rng.randint(8, 70), 70) for seed in seeds]

    for _ in range(100):
        (notice, blurb), article = random_lines(2, 2), random_lines(2, 9)
        comments = "".join(
            f"<div><b>A reader</b><p>{line}</div>" for line in random_lines(0, 9)
        )
        pages.append(
            f"<div><p>{notice}</p><a>Agree</a></div><div>{LINKS}</div><div>"
            f"<div><h1>A title</h1><p>{'<p>'.join(article)}</div><div><h3>Talk</h3>{comments}</div>"
            f"</div><div>{LINKS}<p>{blurb}</div>".encode()
        )
        articles.append("\n".join(["A title", *article]))
    assert np.mean(np.equal(labeller.extract(pages).to_pylist(), articles)) >= 0.9


@pytest.mark.parametrize("menus", [11, 50])
def test_learns_article_in_middle_of_long_page(menus):
    page = f"<nav>{LINKS * menus}</nav><article>{BODY}</article><footer>{LINKS * menus}</footer>"
    labeller = train_block_labeller(
        list(generate_training_examples([page], 0, 0)), steps=60
    )
    assert labeller.extract([page.encode()]).to_pylist() == [MAIN_TEXT]


def test_handles_edge_case_rows_after_training_on_empty_table(spark):
    empty_df = spark.createDataFrame([], PAGES.schema)
    labeller = fit_block_labeller(empty_df)
    assert extract_main_text(empty_df, labeller).collect() == []
    long_text = random_text(9, 200_000, 20)
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(long_text.splitlines())}</article><footer>x"
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{LINKS}</nav><article></article><footer>{OTHER}", ""),
        (None, "u", "<article>😀</article>", "😀"),
        *[(5, "u", LAYOUTS["semantic"], MAIN_TEXT)] * 2,
        (6, "u", long_page, long_text),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([c[:3] for c in cases], PAGES.schema)
    )
    actual = rows_of(extract_main_text(pages.withColumn("text", pages.url), labeller))
    assert actual == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
