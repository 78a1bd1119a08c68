"""The Merkle manifest against a plain recursive one, and what changed texts do to it."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillbook.llm.merkle import folded_root, merkle_manifest, record_digest, verify_received


def joined(hashes):
    return sha256("".join(hashes).encode()).hexdigest()


def digest(*values):
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return joined(texts)


def plain_tree(leaves, arity=3):
    """The root, and for every leaf the other hashes of its runs."""
    proofs, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(at, min(at + arity, len(nodes))) for at in range(0, len(nodes), arity)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    proofs[leaf] += [nodes[other] for other in run if other != node]
        members = [[leaf for node in run for leaf in members[node]] for run in runs]
        nodes = [joined(nodes[node] for node in run) for run in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 2, "": 1, "b": 28, "a": 9, "é": 1, "z": 10}
    made, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            made.append((n * 37 % 101, source, [None, "en"][n % 2], n, [None, "", "plain", "two\nlines é\n", "x\n" * 20_000][n % 5]))
            n += 1
    return made


def test_equals_a_plain_tree(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    documents = spark.createDataFrame(rows, schema).repartition(5)
    found = {r.doc_id: r for r in verify_received(documents.withColumn("received", F.replace("text", F.lit("\n"), F.lit("")))).collect()}
    leaves = {r[0]: digest(*r) for r in rows}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (ids := sorted(r[0] for r in rows if r[1] == s), *plain_tree([leaves[i] for i in ids])) for s in sources}
    root, above = plain_tree([trees[s][1] for s in sources])
    for source, top in zip(sources, above, strict=True):
        ids, subroot, proofs = trees[source]
        for doc_id, proof in zip(ids, proofs, strict=True):
            row = found.pop(doc_id)
            assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (leaves[doc_id], subroot, root, joined(proof + top))
            text = next(r[4] for r in rows if r[0] == doc_id)
            assert row.verified == ("\n" not in (text or "")) == (row.folded_root == root)
    assert not found


@pytest.mark.parametrize("arity", [2, 4])
def test_other_runs_and_repeated_rows(spark, arity):
    rows = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (2, "b", "s"), (None, "c", "s"), (3, None, "s")], "id long, value string, proof string")
    found = merkle_manifest(rows.withColumn("g", F.lit(1)), record_digest(F.col("value")), ["id"], group="g", order="id", arity=arity)
    out = found.withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    root, _ = plain_tree([digest(v) for v in ("c", "a", "a", "b", None)], arity)
    assert len(out) == 5 and {r.folded for r in out} == {r.root for r in out} == {root}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string, received string")
    assert verify_received(empty).count() == 0
