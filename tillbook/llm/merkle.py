"""A Merkle manifest of a table: one root hash for all rows, and for every row the proof that it belongs.

The rows of each group, in order, are the leaves of a tree, and the roots of these trees are the leaves of
a tree above them. At every level each node finds the others of its run by computing their places and
joining the level with itself; the first node of a run then has all it needs to make the parent. The work
adds up to one and a half times the leaves for runs of three, whatever the size of a group.

Proofs are put together from the top down. A node's proof is its own siblings and then its parent's proof,
so nothing is joined to the rows until the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillbook.session import scratch_path

_PROOF = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """Lower-case hex SHA-256 of some values: each as ``-`` if null, else its UTF-8 length, ``:`` and its text."""
    texts = [field.cast("string") for field in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root only for an unchanged leaf."""
    return F.aggregate(proof, leaf, lambda below, run: F.sha2(F.concat(run["before"], below, run["after"]), 256))


def merkle_manifest(
    rows: DataFrame, leaf: Column, keep: list[str], group: str = "source", order: str = "doc_id", arity: int = 3
) -> DataFrame:
    """The columns ``keep`` of every row, with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the row's hash, as of ``record_digest``. In each group, leaves ascend by ``order``, null first and
    ties by hash. While a level has several nodes, every ``arity`` consecutive ones, the last run perhaps fewer,
    become the hash of their concatenated hashes; the last node left is the group's ``subroot``. The subroots,
    by group with null first, give the ``root`` in the same way. ``proof`` has one pair for every level up to the
    root: the other hashes of the run before and after the node's own.

    Repeated rows are leaves of their own. A null group is a group. Without rows the result is empty.
    """
    leaves = rows.select(
        # Groups as text that is never null and sorts null first.
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{order}`").alias("key"),
        leaf.alias("node"),
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.monotonically_increasing_id().alias("tie"),
    ).transform(_stored)
    levels, tops = _tree(_placed(leaves, ["key", "node", "tie"]), arity)
    above, root = _tree(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", "height"), ["key"], "key", "height"), arity)
    over_all = root.select("tree", "height", F.col("node").alias("root"), F.lit(None).cast("string").alias("subroot"), F.array().cast(_PROOF).alias("proof"))
    subroots = _proofs(above, over_all, arity, "key", "height")
    of_group = subroots.select(F.col("key").alias("tree"), "height", "root", F.col("node").alias("subroot"), "proof").transform(_stored)
    return _proofs(levels, of_group, arity, "row").select("row.*", F.col("node").alias("leaf"), "subroot", "root", "proof")


def verify_received(documents: DataFrame, received: str = "received") -> DataFrame:
    """Check the texts that came back from a copy of ``documents`` against the manifest of the originals.

    ``received`` names the column with the text that came back; the other fields, ``doc_id``, ``source``, ``lang``
    and ``n_chars``, are taken as sent. One row per document: ``leaf``, ``subroot`` and ``root`` of the originals,
    ``proof_sha256`` of its proof, ``folded_root``, which the received text and that proof lead to, and
    ``verified``, whether this is the root. Any changed byte gives another root; null differs from an empty text.
    """
    def digest(text: str) -> Column:
        return record_digest(*[F.col(f"`{c}`") for c in ("doc_id", "source", "lang", "n_chars", text)])

    manifest = merkle_manifest(documents.withColumn("_received", digest(received)), digest("text"), keep=["doc_id", "_received"])
    return manifest.select(
        "doc_id", "leaf", "subroot", "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        folded_root(F.col("_received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the session's shared folder and read from there.

    Unlike a checkpoint, a table that is read has its true size for the planner. Estimates for a level joined
    with itself are products of sizes, and carried from level to level they would grow without bound.
    """
    path = scratch_path(rows.sparkSession, "merkle")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _placed(nodes: DataFrame, order: list[str], *keep: str) -> DataFrame:
    """Number the nodes of every tree from 0 (``place``) and add the tree's ``size``.

    Nodes are sorted into ranges, so a large tree spreads over many tasks, and counts of each range give the
    place at which it starts.
    """
    keep = keep or ("row",)
    by_range = (
        nodes.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .select("tree", "node", *keep, F.monotonically_increasing_id().alias("at"))
        .withColumn("range", F.shiftright("at", 33))
        .transform(_stored)
    )
    every = Window.partitionBy("of")
    ranges = by_range.groupBy(F.col("tree").alias("of"), F.col("range").alias("of_range")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    starts = ranges.withColumns({
        "shift": F.sum("n").over(every.orderBy("of_range")) - F.col("n") - F.col("first"),
        "size": F.sum("n").over(every),
    }).drop("n", "first")
    return by_range.join(starts, (F.col("tree") == F.col("of")) & (F.col("range") == F.col("of_range"))).select(
        "tree", (F.col("at") + F.col("shift")).alias("place"), "size", "node", *keep
    )


def _tree(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels, each node with the hashes before and after it in its run, and the top node of every tree.

    Level 0 has the columns of ``nodes``, the others only what makes the tree.
    """
    levels, tops = [], []
    while True:
        level = _with_siblings(nodes, arity).transform(_stored)
        levels.append(level)
        tops.append(level.where("size = 1").withColumn("_height", F.lit(len(levels) - 1)))
        if level.where("size > 1").isEmpty():
            break
        nodes = level.where((F.col("size") > 1) & (F.col("place") % arity == 0)).select(
            "tree",
            F.expr(f"place div {arity}").alias("place"),
            F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
            F.sha2(F.concat("node", "after"), 256).alias("node"),
        )
    top = tops[0].select("tree", "node", "_height")
    for other in tops[1:]:
        top = top.unionByName(other.select("tree", "node", "_height"))
    return levels, top.withColumnRenamed("_height", "height").transform(_stored)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Join the level with itself, once for every distance between two nodes of a run."""
    slot = F.col("place") % arity
    joined = nodes
    for step in range(1, arity):
        sibling = F.col("place") - slot + (slot + step) % arity
        other = nodes.select(F.col("tree").alias("of"), F.col("place").alias("at"), F.col("node").alias(f"node_{step}"))
        joined = joined.join(other, (F.col("tree") == F.col("of")) & (sibling == F.col("at")), "left").drop("of", "at")
    found = F.array(*[F.coalesce(f"node_{step}", F.lit("")) for step in range(1, arity)])

    def run(wanted) -> Column:
        return F.concat(*[F.when(wanted(other), F.get(found, F.pmod(other - slot, F.lit(arity)) - 1)).otherwise("") for other in map(F.lit, range(arity))])

    return joined.select(*nodes.columns, run(lambda other: other < slot).alias("before"), run(lambda other: other > slot).alias("after"))


def _proofs(levels: list[DataFrame], tops: DataFrame, arity: int, *keep: str) -> DataFrame:
    """The nodes of the lowest level with what ``tops`` has for their tree, and their proof in front of the tree's own.

    The upper levels, which are many but small, are each computed once and stored, which keeps plans short.
    """
    own = ["root", "subroot", "proof"]
    above = None
    for height in reversed(range(len(levels))):
        columns = ["tree", "place", "node", *(keep if height == 0 else [])]
        top = tops.where(F.col("height") == height).select(F.col("tree").alias("of"), *own)
        found = levels[height].where("size = 1").join(top, F.col("tree") == F.col("of")).select(*columns, *own)
        if above is not None:
            parent = above.select(F.col("tree").alias("of"), F.col("place").alias("at"), *own)
            run = F.array(F.struct("before", "after"))
            below = levels[height].where("size > 1").join(parent, (F.col("tree") == F.col("of")) & (F.expr(f"place div {arity}") == F.col("at")))
            found = found.unionByName(below.withColumn("proof", F.concat(run, "proof")).select(*columns, *own))
        above = found.transform(_stored) if height > 2 else found
    return above
