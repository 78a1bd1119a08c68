"""Main text of pages: exact texts of made-up pages, layouts kept out of training, and the trees themselves."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillbook.llm import boosted_trees
from tillbook.llm.html_blocks import Blocks
from tillbook.llm.page_text import _MARK, _Layouts, extract_main_text, fit_layouts, main_texts

_WORDS = [f"word{i}{'.' * (i % 7 == 0)}" for i in range(500)]


@pytest.fixture(scope="module")
def model():
    return fit_layouts(["<p>" + " ".join(_WORDS) + "</p>"], 600)


def test_new_layouts_are_mostly_read_right(model):
    build = _Layouts(random.Random(99), _WORDS)
    pages = [build.page() for _ in range(300)]
    right = total = wrong = 0
    for page, text in zip(pages, main_texts(pages, model), strict=True):
        blocks = Blocks()
        blocks.add(page)
        holds = np.array([False] * len(blocks.page))
        for block, parts in blocks.segments:
            holds[block] |= any(_MARK in p for p in parts)
        expected, got = blocks.texts(holds)[0].split(), text.split()
        total += len(expected)
        common = len(expected) if expected == got else sum(w in set(got) for w in expected)
        right += common
        wrong += max(0, len(got) - len(expected))
    assert right / total > 0.97 and wrong / total < 0.05


def test_exact_texts(model):
    article = "<article><h1>A &amp; B</h1><p>One  <b>bo</b>ld\n&lt;word&gt; and more text here.<br>Next line<p>Last &eacute;&#33;</article>"
    page = (
        "<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t='<p>no</p>';</script></head><body>"
        '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About</a></li></ul></nav><!-- no --><div class="ad">Buy this now.</div>'
        f"{article}<section class='comments'><h3>Comments</h3><div class='comment'><p>First!</p></div></section><footer>&copy; us</footer>"
    )
    expected = "A & B One bold <word> and more text here. Next line Last é!"
    assert main_texts([page, page + "</body></html>", None, "", "<", "<p", "</div></p>"], model)[:4] == [expected, expected, "", ""]


def test_nothing_is_kept_below_a_dropped_block():
    blocks = Blocks()
    blocks.add("<div><p>a</p><div><p>b</p><p>c</p></div></div>")
    draw = np.random.default_rng(1)
    for _ in range(200):
        margins = draw.normal(0, 3, len(blocks.page))
        kept = blocks.chosen(margins)
        score = lambda choice: -np.logaddexp(0, np.where(choice, -margins, margins))[1:].sum()
        options = [np.array([True, *map(bool, bits)]) for bits in np.ndindex(*[2] * (len(margins) - 1))]
        allowed = [o for o in options if all(o[p] or not o[i] for i, p in enumerate(blocks.parent) if p >= 0)]
        assert score(kept) == pytest.approx(max(map(score, allowed)))
        assert any((kept == o).all() for o in allowed)


def test_trees_learn_an_interaction():
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(4000, 4))
    yes = (rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)
    model = boosted_trees.fit(rows[:3000], yes[:3000].astype(float))
    assert ((model.margins(rows[3000:]) > 0) == yes[3000:]).mean() > 0.95
    assert len(model.margins(rows[:0])) == 0


def test_elements_without_an_end_tag_do_not_take_the_page():
    blocks = Blocks()
    for tag in ("button", "label", "select"):
        blocks.add(f"<div><{tag}>Go<input></div><p>one</p><{tag}><div>no</div> no</{tag}><p>two</p><{tag}>three &amp")
    texts = blocks.texts(np.ones(len(blocks.page), bool))
    assert texts == ["one two three &"] * 3


def test_pages_as_a_table(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    odd = spark.createDataFrame([(None, None, None), (1, "u", "")], "page_id long, url string, html string")
    got = extract_main_text(pages.unionByName(odd).selectExpr("*", "7 n_chars", "'x' other"))
    assert got.columns == ["page_id", "url", "other", "text", "n_chars"]
    rows = got.collect()
    assert len(rows) == pages.count() + 2 and all(r.n_chars == len(r.text) for r in rows)
    assert sum(r.n_chars > 0 for r in rows) == pages.count()
    assert extract_main_text(pages.limit(0)).count() == 0
