"""Extract the main text of web pages: boosted trees judge blocks, a tree-wide choice keeps them consistent.

No page comes with a mark of its main text, so the trees learn from pages laid out here: sentences from
a bounded sample of the real pages are put into articles, menus, sidebars, notices, forms and reader
comments of many layouts, and each block is labelled by what it was built for.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.boosted_trees import BoostedTrees, fit
from tillbook.llm.html_blocks import Blocks

#: Marks main text in the pages built for training; a private code point that no page means as text.
_MARK = "\ue000"
_ADDED = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
Batches = Iterator[pa.RecordBatch]


def extract_main_text(pages: DataFrame, sample: int = 200, layouts: int = 600) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to pages, in place of ``html``.

    The text is the article alone, with character references decoded, white space in single spaces and
    blocks joined by one. A null or empty page gives an empty text. Input columns named like the new ones
    are replaced; other columns and repeated rows stay. ``sample`` bounds the pages whose words the
    training pages use, and ``layouts`` is the number of those.
    """
    known = pages.where("html is not null").select("html", F.xxhash64("html").alias("place"))
    chosen = [row.place for row in known.select("place").distinct().orderBy("place").limit(sample).collect()]
    words = known.where(F.col("place") <= max(chosen, default=0)).distinct().limit(sample).collect()
    model = fit_layouts(sorted(row.html for row in words), layouts)
    others = [c for c in pages.columns if c not in ("html", *_ADDED.fieldNames())]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "html")
    return rows.mapInArrow(_extract(model), T.StructType([rows.schema["row"], *_ADDED])).select("row.*", *_ADDED.fieldNames())


def main_texts(html: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of every page."""
    blocks = Blocks()
    for page in html:
        blocks.add(page or "")
    return blocks.texts(blocks.chosen(model.margins(blocks.features())))


def _extract(model: BoostedTrees) -> Callable[[Batches], Batches]:
    def extract(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = main_texts(part.column(1).to_pylist(), model)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["row", *_ADDED.fieldNames()],
                )

    return extract


def fit_layouts(pages: list[str], layouts: int, seed: int = 0) -> BoostedTrees:
    """Learn which blocks hold main text from training pages made of the words of ``pages``."""
    found = Blocks()
    for page in pages:
        found.add(page)
    words = [w for text in found.texts(np.ones(len(found.page), bool)) for w in text.replace(_MARK, "").split()] or ["word"]
    blocks = Blocks()
    build = _Layouts(random.Random(seed), words)
    for _ in range(layouts):
        blocks.add(build.page())
    holds = np.zeros(len(blocks.page), bool)
    for block, parts in blocks.segments:
        holds[block] |= any(_MARK in part for part in parts)
    for block in range(len(holds) - 1, 0, -1):
        if holds[block] and blocks.parent[block] >= 0:
            holds[blocks.parent[block]] = True
    return fit(blocks.features(), holds.astype(float))


class _Layouts:
    """Builds training pages: an article with other blocks before, beside, in and after it."""

    def __init__(self, draw: random.Random, words: list[str]):
        self.draw, self.words = draw, words

    def say(self, least: int, most: int, mark: str = "") -> str:
        at = self.draw.randrange(len(self.words))
        return escape(mark + " ".join(self.words[at : at + self.draw.randint(least, most)]) or "word")

    def element(self, tag: str, names: str, inner: str) -> str:
        name = self.draw.choice(names.split("|")) if names else ""
        attribute = f' {self.draw.choice(["class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def links(self) -> str:
        items = [f'<a href="/x">{self.say(1, 4)}</a>' for _ in range(self.draw.randint(2, 12))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.draw.random() < 0.7 else " ".join(items)

    def paragraphs(self, most: int, mark: str = "") -> str:
        out = []
        for _ in range(self.draw.randint(1, most)):
            text = self.say(1, self.draw.choice([3, 12, 60, 200]), mark)
            shape = self.draw.random()
            if shape < 0.75:
                out.append(f"<p>{text}</p>")
            elif shape < 0.85:
                out.append(f"<p><b>{text}<br>")
            elif shape < 0.9:
                out.append(f"<blockquote>{text}</blockquote>")
            elif shape < 0.95:
                out.append("<ul>" + "".join(f"<li>{self.say(2, 15, mark)}</li>" for _ in range(4)) + "</ul>")
            else:
                out.append(f'<h2>{self.say(1, 8, mark)}</h2><p>{text} <a href="/y">{self.say(1, 3, mark)}</a></p>')
        return "".join(out)

    def other(self) -> str:
        """Something that is not the article."""
        draw = self.draw
        return draw.choice([
            lambda: self.element(draw.choice(["nav", "div"]), "nav|menu|navbar|navigation|breadcrumb", self.links()),
            lambda: self.element("nav", "", self.links()),
            lambda: self.element("header", "|masthead|header", f"<h1>{self.say(1, 4)}</h1>" + draw.choice(["", self.links()])),
            lambda: self.element("footer", "|footer", "&copy; " + self.say(1, 30) + draw.choice(["", self.links()])),
            lambda: self.element("aside", "|sidebar|related", draw.choice([self.links(), self.paragraphs(3)])),
            lambda: self.element("div", "sidebar|widget|related|promo|social share|toolbar", draw.choice([self.links(), self.paragraphs(3)])),
            lambda: self.element("div", "ad|ads|advert|banner ad|sponsored", draw.choice([self.say(1, 40), self.paragraphs(2)])),
            lambda: self.element("div", "cookie|cookie-notice|consent|notice|popup|modal", draw.choice([self.say(4, 50), self.paragraphs(2)])),
            lambda: self.element("form", "|search|newsletter|login", self.say(1, 12) + "<input>" + draw.choice(["", self.paragraphs(1)])),
            self.comments,
        ])()

    def comments(self) -> str:
        each = [self.element(self.draw.choice(["div", "li", "article"]), "comment|reply|", self.paragraphs(2)) for _ in range(self.draw.randint(1, 6))]
        return self.element(self.draw.choice(["section", "div"]), "comments|comments-area|replies|disqus", "<h3>" + self.say(1, 3) + "</h3>" + "".join(each))

    def page(self) -> str:
        draw = self.draw
        title = f"<h1>{self.say(1, 12, _MARK)}</h1>"
        title = self.element("header", "", title) if draw.random() < 0.15 else title * (draw.random() < 0.9)
        inner = title + self.paragraphs(12, _MARK)
        if draw.random() < 0.25:
            inner += self.other() + self.paragraphs(4, _MARK) * (draw.random() < 0.5)
        shape = draw.random()
        if shape < 0.6:
            article = self.element("article", "|post|entry", inner)
        elif shape < 0.8:
            article = self.element("main", "|content", inner)
        else:
            article = self.element("div", "content|article-body|post|entry-content|story|main", inner)
        before, after = ("".join(self.other() for _ in range(draw.randint(0, 4))) for _ in range(2))
        body = before + article + after
        if draw.random() < 0.3:
            body = self.element("div", "|wrapper|page|container", body)
        return f"<html><head><title>{self.say(1, 9)}</title></head><body>{body}" + "</body></html>" * (draw.random() < 0.9)
