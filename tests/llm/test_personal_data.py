"""Personal data: fixed patterns against plain regular expressions, other forms, look-alikes and odd rows.

All names, numbers and addresses are made up for the test.
"""

from __future__ import annotations

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.personal_data import base_spans, find_personal_data, fit_judge, span_digest

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]:
                out.append((kind, *match.span()))
    return out


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "1", "0255", "4111 1111 1111 1111", "+1", " ", "-", "(", "é", "12.3.4.5", "\n", "x@y.z", "256"]), max_size=14))
def test_fixed_patterns_equal_plain_ones(pieces):
    text = "".join(pieces)
    assert base_spans(text) == plain_spans(text)


@pytest.fixture(scope="module")
def judge():
    return fit_judge("the cat sat on a mat and then it went home for tea".split(), 6000, 0.99)


def test_other_forms_are_found_and_look_alikes_left(judge):
    found = {
        "call (555) 010-4477 now": ("phone", "(555) 010-4477"), "tel 020 7946 0958": None,
        "mail jo.doe (at) example (dot) org today": ("email", "jo.doe (at) example (dot) org"),
        "host 10[.]0[.]12[.]7 is down": ("ip", "10[.]0[.]12[.]7"), "card 4111.1111.1111.1111 was used": ("card", "4111.1111.1111.1111"),
    }
    texts = [*found, "on 2024-05-17 we met", "version 1.22.13 of it", "between 1990-2005 they", "total 123,456.78 for all", "she sat at home. then tea", "order 12345678"]
    chosen = judge.select(texts, [base_spans(t) for t in texts])
    for text, spans in zip(texts, chosen, strict=True):
        if (wanted := found.get(text)) is not None:
            assert [(kind, text[start:end]) for kind, start, end in spans] == [wanted]
        elif text not in found:
            assert not spans, text


def test_numbers_that_run_into_each_other(judge):
    text = "then +1 (605) 555-9305 4111111111111111 went"
    assert base_spans(text) == []
    assert sorted(judge.select([text], [[]])[0]) == [("card", 23, 39), ("phone", 5, 22)]


def test_rows_and_digest(spark):
    long_text = "x" * 300_000 + " a@b.co " + "1" * 300_000 + "x " + "1 2-" * 50_000 + "x +1 (555) 010-4477"
    rows = [(1, "é ann@mail.example.com, 10.0.0.1", "s"), (1, "é ann@mail.example.com, 10.0.0.1", "s"), (2, None, None), (3, "", "t"), (None, long_text, "u")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    started = time.monotonic()
    full = find_personal_data(documents, examples=2000)
    found = full.collect()
    assert time.monotonic() - started < 60
    assert full.columns == ["doc_id", "text", "base_spans", "spans", "redacted"] and len(found) == 5
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].redacted == "é [email], [ip]" and by_id[2].redacted is None and by_id[3].redacted == ""
    assert [s.kind for s in by_id[None].base_spans] == ["email", "phone"]
    digest = {r.doc_id: r for r in span_digest(full).collect()}
    text = "email:2:22,ip:24:32"
    assert digest[1].spans == text and digest[1].base_sha256 == sha256(text.encode()).hexdigest() and digest[1].n_email == digest[1].n_ip == 1
    assert digest[3].base_sha256 == digest[2].base_sha256 == sha256(b"").hexdigest() and digest[2].n_card == 0
    assert find_personal_data(documents.limit(0), examples=500).count() == 0
