"""Find personal data in texts: fixed patterns, and boosted trees that judge looser candidates.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their usual form.
Generators then propose everything that might be one in another form, with overlaps: written-out or masked
addresses, numbers without a country code, other groupings. Trees judge each candidate by its format and by the
words around it, and a threshold for each kind, set on examples that the trees have not seen, selects.

No text comes with marks of personal data, so the trees learn from made-up items and look-alikes (dates, prices,
order numbers, versions), put between words of a bounded sample of the texts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.boosted_trees import BoostedTrees, fit

KINDS = ["email", "ip", "card", "phone"]
_SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
]))
_ADDED = {"base_spans": _SPANS, "spans": _SPANS, "redacted": T.StringType()}
Span = tuple[str, int, int]
Batches = Iterator[pa.RecordBatch]

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_QUAD = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Repeats are bounded, so the time for a text is in proportion to its length.
_CANDIDATES = {
    "email": re.compile(
        r"(?<![\w.%+-])[\w.%+-]{1,64}(?:"
        r" at [\w-]{1,63}(?: dot [\w-]{2,63}){1,4}"
        r"|\s{0,2}(?:@|[(\[{<]\s?at\s?[)\]}>])\s{0,2}[\w-]{1,63}(?:(?:\.|\s?[(\[{<]\s?dot\s?[)\]}>]\s?| dot )[\w-]{2,63}){1,4})", re.I),
    "ip": re.compile(
        r"(?<![\w:.])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{0,4}(?![\w:])"
        r"|(?<![\w.])[0-9]{1,3}(?:\s?[(\[{]?\.[)\]}]?\s?[0-9]{1,3}){3}(?![\w.])", re.I),
}
#: Groups of digits, with up to two signs between them, of which cards and phone numbers are made.
_GROUPS = re.compile(r"(?<!\w)(?:\+?\(?[0-9]++\)?[ ./_-]{0,2}+)++")
_GROUP = re.compile(r"\+?\(?([0-9]+)\)?")
_MOST_GROUPS = 7
_MASKED = re.compile(r"@|[(\[{<]\s?at\s?[)\]}>]|\bdot\b", re.I)
_DIGIT = re.compile("[0-9]")
#: Words that announce each kind, and words that announce other numbers.
_CUES = {
    "email": {"mail", "email", "e-mail", "contact", "write", "address"},
    "ip": {"ip", "host", "server", "address", "client", "login", "from"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "paid", "payment"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "dial", "whatsapp", "text"},
}
_OTHER_CUES = {"order", "isbn", "version", "v", "total", "date", "on", "page", "invoice", "price", "usd", "id", "no", "at", "between", "born"}


def find_personal_data(documents: DataFrame, sample: int = 200, examples: int = 6000, precision: float = 0.99) -> DataFrame:
    """Add ``base_spans``, ``spans`` and ``redacted`` to every document; all other columns stay.

    ``base_spans`` are matches of the fixed patterns: per kind leftmost and without overlap. ``spans`` has these
    and what the trees select beside them. Both are sorted by kind (email, ip, card, phone) and start, and count
    code points, the end excluded. In ``redacted`` each span is replaced by its kind in brackets.

    ``sample`` bounds the documents whose words the examples use, ``examples`` is their number, and ``precision``
    is what a threshold must reach on held-out ones. Texts are searched whole, however long; a null text has no
    spans and stays null. Repeated rows are searched each. Input columns of the new names are replaced.
    """
    known = documents.where("text is not null").select("text", F.xxhash64("text").alias("place"))
    chosen = [row.place for row in known.select("place").distinct().orderBy("place").limit(sample).collect()]
    near = known.where(F.col("place") <= max(chosen, default=0)).select(F.substring("text", 1, 2000).alias("words"))
    words = " ".join(sorted(row.words for row in near.distinct().limit(sample).collect())).split()
    judge = fit_judge(words, examples, precision)
    others = [F.col(f"`{c}`") for c in documents.columns if c not in _ADDED]
    rows = documents.select(F.struct(*others).alias("row"), "text")
    schema = T.StructType([rows.schema["row"], *[T.StructField(name, kind) for name, kind in _ADDED.items()]])
    return rows.mapInArrow(_find(judge), schema).select("row.*", *_ADDED)


def span_digest(documents: DataFrame) -> DataFrame:
    """Counts of the base spans by kind and all spans as text: ``kind:start:end``, joined by commas."""
    def text(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return documents.select("doc_id", *map(count, KINDS), F.sha2(text("base_spans"), 256).alias("base_sha256"), text("spans").alias("spans"))


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, sorted by kind and start."""
    found: list[Span] = []
    free = 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        at = domain.start()
        free = max(free, text.rfind("@", free, at) + 1)
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        if start < at:
            found.append(("email", start, domain.end()))
            free = domain.end()
    if not _DIGIT.search(text):
        return found
    for match in _QUAD.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if len(match[0]) >= 16 else ""
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def candidates(text: str, taken: list[Span]) -> list[Span]:
    """Everything that might be personal data and does not overlap what is taken; candidates may overlap each other."""
    found: list[Span] = []
    if _MASKED.search(text):
        found += [("email", *match.span()) for match in _CANDIDATES["email"].finditer(text)]
    if _DIGIT.search(text):
        found += [("ip", *match.span()) for match in _CANDIDATES["ip"].finditer(text)]
        for run in _GROUPS.finditer(text):
            if run.end() - run.start() >= 7:
                found += _numbers(text, *run.span())
    taken = sorted(span[1:] for span in taken)
    starts = np.array([start for start, _ in taken])
    ends = np.maximum.accumulate([end for _, end in taken]) if taken else starts
    before = np.searchsorted(starts, [end for *_, end in found]) - 1
    return [span for span, at in zip(found, before, strict=True) if at < 0 or ends[at] <= span[1]]


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Neighbouring groups of digits that together have as many as a phone number or a card."""
    groups = [(*match.span(), len(match[1])) for match in _GROUP.finditer(text, start, end)]
    for first, (begin, *_) in enumerate(groups):
        digits = 0
        for _, stop, length in groups[first : first + _MOST_GROUPS]:
            digits += length
            if digits > 19:
                break
            if text[stop : stop + 1].isalnum():
                continue
            if 7 <= digits <= 15:
                yield "phone", begin, stop
            if digits >= 13:
                yield "card", begin, stop


def _features(text: str, span: Span) -> list[float]:
    kind, start, end = span
    item = text[start:end]
    groups = [len(g) for g in re.findall("[0-9]+", item)] or [0]
    digits = "".join(re.findall("[0-9]", item))
    before = [w.strip(".,:;()#").lower() for w in text[max(0, start - 40) : start].split()[-3:]]
    return [
        KINDS.index(kind), len(item), len(digits), len(groups), max(groups), min(groups), groups[0], groups[-1],
        sum(c.isalpha() for c in item), *[item.count(c) for c in " .-:/()@+"],
        item.startswith("0"), len(digits) >= 12 and _passes_luhn(digits), sum(g == groups[0] for g in groups),
        bool(re.search(r"\bdot\b|[(\[{<]\s?at", item, re.I)), int(digits[:4] or 0) if groups[0] == 4 else 0,
        text[max(0, start - 1) : start].isspace(), text[end : end + 1].isalnum(),
        any(w in _CUES[kind] for w in before), any(w in _OTHER_CUES for w in before),
    ]


class Judge:
    """Selects candidates by their odds: those over the threshold of their kind, the best first."""

    def __init__(self, trees: BoostedTrees, thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def select(self, texts: list[str], taken: list[list[Span]]) -> list[list[Span]]:
        proposed = [(i, span) for i, text in enumerate(texts) for span in candidates(text, taken[i])]
        chosen: list[list[Span]] = [[] for _ in texts]
        if not proposed:
            return chosen
        odds = self.trees.margins(np.array([_features(texts[i], span) for i, span in proposed], float))
        occupied: dict[int, set[int]] = {}
        for at in np.argsort(-odds, kind="stable"):
            i, (kind, start, end) = proposed[at]
            places = occupied.setdefault(i, set())
            if odds[at] >= self.thresholds[kind] and places.isdisjoint(range(start, end)):
                chosen[i].append((kind, start, end))
                places.update(range(start, end))
        return chosen


def fit_judge(words: list[str], examples: int, precision: float, seed: int = 0) -> Judge:
    """Fit trees on three quarters of the examples and set the thresholds on the others."""
    draw = random.Random(seed)
    words = words or ["word"]
    rows, yes, kinds, held_out = [], [], [], []
    for n in range(examples):
        items, cue = _example(draw)
        at = draw.randrange(len(words))
        front = " ".join([*words[at : at + draw.randint(0, 8)], *([cue] if draw.random() < 0.6 else [])])
        text, wanted = front, set()
        for kind, item in items:
            wanted.add((kind, len(text) + 1, len(text) + 1 + len(item)))
            text += f" {item}"
        text += f"{draw.choice(['', '.', ','])} {' '.join(words[at + 8 : at + 12])}"
        for span in candidates(text, base_spans(text)):
            rows.append(_features(text, span))
            yes.append(span in wanted)
            kinds.append(span[0])
            held_out.append(n % 4 == 0)
    x, y, kind_of, held = np.array(rows, float), np.array(yes, float), np.array(kinds), np.array(held_out)
    trees = fit(x[~held], y[~held], trees=60, depth=5)
    thresholds = {}
    for kind in KINDS:
        own = held & (kind_of == kind)
        odds = trees.margins(x[own])
        order = np.argsort(-odds)
        right = np.cumsum(y[own][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.0, float(odds[order][good[-1]])) if len(good) else float("inf")
    return Judge(trees, thresholds)


def _example(draw: random.Random) -> tuple[list[tuple[str | None, str]], str]:
    """Made-up items, each with its kind (none for a look-alike), and a word that may announce them.

    Numbers in their usual form run into each other, so that no fixed pattern finds them.
    """
    def n(length: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(length))

    def name() -> str:
        return "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(3, 9)))

    if draw.random() < 0.45:
        look_alike = draw.choice([
            lambda: f"{draw.randint(1900, 2100)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}",
            lambda: f"{draw.randint(1, 28):02}{draw.choice('./-')}{draw.randint(1, 12):02}{draw.choice('./-')}{draw.randint(1900, 2100)}",
            lambda: f"{draw.randint(0, 23):02}:{n(2)}:{n(2)}", lambda: f"{draw.randint(1800, 2100)}-{draw.randint(1800, 2100)}",
            lambda: f"978-{n(1)}-{n(2)}-{n(6)}-{n(1)}", lambda: f"{n(3)},{n(3)}.{n(2)}", lambda: f"{n(2)} {n(2)} {n(2)}", lambda: f"{n(2)} {n(3)}",
            lambda: n(draw.randint(5, 18)), lambda: f"{n(1)}.{n(2)}.{n(2)}", lambda: f"{n(3)}.{n(3)}.{n(3)}", lambda: f"{n(4)} {n(4)}",
            lambda: f"{name()} at {name()}. {name()}", lambda: f"{name()} @ {n(2)}.{n(2)}", lambda: f"{n(3)}.{n(3)}.{n(3)}.{n(3)}.{n(2)}",
            lambda: ":".join(f"{draw.randrange(256):02x}" for _ in range(6)), lambda: f"{n(4)}-{n(4)}-{n(4)}-{n(4)}",
            lambda: f"{n(3)} {n(3)} {n(3)} {n(3)} {n(3)}",
        ])()
        return [(None, look_alike)], draw.choice(sorted(_OTHER_CUES))
    def card(length: int) -> str:
        digits = draw.choice("3456") + n(length - 2)
        return digits + next(d for d in "0123456789" if _passes_luhn(digits + d))

    if draw.random() < 0.25:
        phone = lambda: ("phone", f"+{draw.randint(1, 99)} {draw.choice([f'({n(3)}) {n(3)}-{n(4)}', f'{n(3)} {n(3)} {n(4)}', f'{n(2)} {n(7)}'])}")
        whole = lambda: ("card", card(16))
        items = [draw.choice([phone, whole])() for _ in range(draw.randint(2, 3))]
        return items, draw.choice(sorted(_CUES[items[0][0]]))
    kind = draw.choice(KINDS)
    if kind == "email":
        at = draw.choice([" at ", " (at) ", "[at]", " [at] ", "(at)", " @ "])
        dot = "." if at == " @ " else draw.choice([" dot ", "[dot]", " (dot) ", "."] if at != " at " else [" dot "])
        item = name() + draw.choice(["", ".", "_"]) + name() + at + name() + dot + draw.choice(["com", "org", "net", "de", "fr", "example"])
    elif kind == "ip":
        part = lambda: str(draw.randrange(256))
        item = draw.choice([
            lambda: draw.choice(["[.]", "(.)", " . "]).join(part() for _ in range(4)),
            lambda: ":".join(f"{draw.randrange(65536):x}" for _ in range(8)),
            lambda: f"2001:{draw.randrange(65536):x}::{draw.randrange(65536):x}", lambda: f"fe80::{':'.join(f'{draw.randrange(65536):x}' for _ in range(4))}",
        ])()
    elif kind == "card":
        digits = card(15 if (short := draw.random() < 0.4) else 16)
        parts = [digits[:4], digits[4:10], digits[10:]] if short else [digits[i : i + 4] for i in range(0, 16, 4)]
        item = (draw.choice([" ", "-", ""]) if short else draw.choice([".", "/", "  ", "_"])).join(parts)
    else:
        item = draw.choice([
            lambda: f"({n(3)}) {n(3)}-{n(4)}", lambda: f"{n(3)}-{n(3)}-{n(4)}", lambda: f"{n(3)}.{n(3)}.{n(4)}", lambda: f"0{n(3)} {n(7)}",
            lambda: f"00{n(2)} {n(2)} {n(4)} {n(4)}", lambda: f"0{n(1)} {n(2)} {n(2)} {n(2)} {n(2)}", lambda: f"0{n(2)}/{n(7)}", lambda: f"({n(3)}){n(3)}-{n(4)}",
        ])()
    return [(kind, item)], draw.choice(sorted(_CUES[kind]))


def _find(judge: Judge) -> Callable[[Batches], Batches]:
    def column(spans: list[list[Span]], kind: pa.DataType) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in row] for row in spans], kind)

    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                given = part.column(1).to_pylist()
                texts = [text or "" for text in given]
                base = [base_spans(text) for text in texts]
                every = [
                    sorted(own + more, key=lambda span: (KINDS.index(span[0]), *span[1:]))
                    for own, more in zip(base, judge.select(texts, base), strict=True)
                ]
                redacted = [None if text is None else _redacted(text, spans) for text, spans in zip(given, every, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), column(base, span_type), column(every, span_type), pa.array(redacted, pa.string())], ["row", *_ADDED]
                )

    return find


def _redacted(text: str, spans: list[Span]) -> str:
    """The text with each stretch of spans replaced; where kinds overlap, by the one that starts first."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
