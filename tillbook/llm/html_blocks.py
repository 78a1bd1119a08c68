"""Block elements of HTML pages: their text, features, and a consistent choice among them."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from html.parser import HTMLParser

import numpy as np

_KINDS = {
    "article": 0, "main": 0, "section": 1, "div": 2, "p": 3, "blockquote": 3, "pre": 3, "figure": 3, "figcaption": 3,
    "h1": 4, "h2": 4, "h3": 4, "h4": 4, "h5": 4, "h6": 4, "ul": 5, "ol": 5, "dl": 5, "menu": 5, "li": 6, "dt": 6, "dd": 6,
    "nav": 7, "header": 8, "footer": 9, "aside": 10, "dialog": 10, "form": 11, "fieldset": 11, "table": 12, "tr": 12, "td": 12,
    "th": 12, "body": 13, "html": 13, "address": 13, "details": 13,
}
_N_KINDS = 14
#: Elements whose content is never text of the page.
_SILENT = {"script", "style", "template", "noscript", "title", "textarea", "select", "button", "svg", "iframe", "object", "label"}
_BREAKS = {"br", "hr", "img", "input", "wbr"}
#: An opening tag on the left ends an open element on the right.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_CONTENT_NAMES = {"article", "content", "post", "entry", "story", "main", "body", "text", "prose"}
_OTHER_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "cookie", "consent", "disqus",
    "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "reply", "replies", "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
_NAME = re.compile("[a-z]+")


class Blocks(HTMLParser):
    """Collects the block elements of any number of pages; inline elements belong to their block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.parent, self.kind, self.content_name, self.other_name = [], [], [], [], []
        self.text, self.linked = [], []  # characters in the block itself, and those of them in links
        self.segments: list[tuple[int, list[str]]] = []  # runs of text in page order
        self._n_pages = 0

    def add(self, html: str) -> None:
        """Parse one page. Whatever is wrong with it, what can be read is kept."""
        self.reset()
        self._open: list[tuple[str, int]] = []
        self._silent: str | None = None
        self._inner = 0  # blocks open inside the silent element
        self._ends = Counter(re.findall(r"</([a-z]+)", html.lower()))  # end tags still to come
        self._link = False
        self._last = -1
        self._start("html", ())
        self.feed(html)
        if self.rawdata and not self.rawdata.startswith("<"):
            self.handle_data(unescape(self.rawdata))
        self._n_pages += 1

    def _start(self, tag: str, attrs) -> None:
        names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in _NAME.findall(v.lower())}
        self.parent.append(self._open[-1][1] if self._open else -1)
        self._open.append((tag, len(self.page)))
        self.page.append(self._n_pages)
        self.kind.append(_KINDS[tag])
        self.content_name.append(bool(names & _CONTENT_NAMES))
        self.other_name.append(bool(names & _OTHER_NAMES))
        self.text.append(0)
        self.linked.append(0)
        self._last, self._link = -1, False

    def handle_starttag(self, tag, attrs):
        if self._silent:
            self._inner += tag in _KINDS
        elif tag in _SILENT:
            # One that never ends would take the rest of the page with it.
            if self._ends[tag] > 0:
                self._silent, self._inner = tag, 0
        elif tag in _BREAKS:
            self._append(" ")
        elif tag == "a":
            self._link = True
        elif tag in _KINDS and tag not in ("html", "body"):
            while len(self._open) > 1 and (self._open[-1][0] == "p" or self._open[-1][0] in _ENDS.get(tag, ())):
                self._open.pop()
            self._start(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        if tag in _BREAKS and not self._silent:
            self._append(" ")

    def handle_endtag(self, tag):
        self._ends[tag] -= 1
        if self._silent:
            if tag == self._silent:
                self._silent = None
                return
            if tag not in _KINDS or self._inner:
                self._inner -= tag in _KINDS
                return
            self._silent = None  # the block around it ends
        if tag == "a":
            self._link = False
        elif any(tag == name for name, _ in self._open[1:]):
            while self._open.pop()[0] != tag:
                pass
            self._last, self._link = -1, False

    def handle_data(self, data):
        if not self._silent:
            self._append(data)
            size = len(data) - data.count(" ") - data.count("\n")
            self.text[self._open[-1][1]] += size
            if self._link:
                self.linked[self._open[-1][1]] += size

    def _append(self, data: str) -> None:
        block = self._open[-1][1]
        if self._last != block:
            self.segments.append((block, []))
            self._last = block
        self.segments[-1][1].append(data)

    def features(self) -> np.ndarray:
        """One row per block: its kind and names, those around it, and how its text compares."""
        n = len(self.page)
        parent, kind = np.array(self.parent), np.array(self.kind)
        own, linked = np.array(self.text, float), np.array(self.linked, float)
        roots = parent < 0
        above = np.where(roots, np.arange(n), parent)
        depth = self._depth()
        text, links, size = own.copy(), linked.copy(), np.ones(n)
        for level in range(depth.max(initial=0), 0, -1):
            at = np.flatnonzero(depth == level)
            for total in (text, links, size):
                np.add.at(total, parent[at], total[at])
        inside = np.column_stack([np.eye(_N_KINDS)[kind][:, [0, 7, 8, 9, 10, 11]], self.content_name, self.other_name]).astype(float)
        names = inside[:, -2:].copy()
        for level in range(1, depth.max(initial=0) + 1):
            at = np.flatnonzero(depth == level)
            inside[at] += inside[parent[at]]
        page_text = text[np.flatnonzero(roots)[np.array(self.page)]] if n else text
        siblings = np.bincount(above[~roots], minlength=n)[above]
        order = np.arange(n) - above
        return np.column_stack([
            np.eye(_N_KINDS)[kind], names, inside, depth, np.log1p(text), np.log1p(own), links / (text + 1), np.log1p(text / size),
            text / (page_text + 1), text / (text[above] + 1), siblings, order / (size[above] + 1),
            text * siblings / (text[above] + 1),
        ])

    def _depth(self) -> np.ndarray:
        depth = [0] * len(self.parent)
        for i, p in enumerate(self.parent):
            if p >= 0:
                depth[i] = depth[p] + 1
        return np.array(depth, int)

    def chosen(self, margins: np.ndarray) -> np.ndarray:
        """The likeliest choice of blocks in which nothing is kept below a dropped block.

        ``margins`` are log odds that a block holds main text. A dropped block takes all blocks in it
        along; a kept one leaves each of its children the better of the two.
        """
        parent, depth = np.array(self.parent), self._depth()
        keep, drop = -np.logaddexp(0, -margins), -np.logaddexp(0, margins)
        best = np.empty(len(parent))
        for level in range(depth.max(initial=0), -1, -1):
            at = np.flatnonzero(depth == level)
            best[at] = np.maximum(keep[at], drop[at])
            if level:
                np.add.at(keep, parent[at], best[at])
                np.add.at(drop, parent[at], drop[at])
        kept = (keep >= drop) | (parent < 0)
        for level in range(1, depth.max(initial=0) + 1):
            at = np.flatnonzero(depth == level)
            kept[at] &= kept[parent[at]]
        return kept

    def texts(self, kept: np.ndarray) -> list[str]:
        """The text of the kept blocks of each page, with single spaces."""
        out: list[list[str]] = [[] for _ in range(self._n_pages)]
        for block, parts in self.segments:
            if kept[block]:
                out[self.page[block]].extend("".join(parts).split())
        return [" ".join(words) for words in out]
