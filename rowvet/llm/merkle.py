"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every group of rows, such as a source, has a tree of its own.  Its leaves are the rows'
digests in order; every ``FANOUT`` consecutive nodes become the digest of their joined hex
texts, until one node is left.  These subroots, ordered by group, are in turn the leaves
of the tree above them, whose top is the root.

Blocks of ``BLOCK`` nodes are rolled up as nested structs: a node's place is written in
digits, and grouping by all but the last digit nests the nodes of one run in a struct, then
the runs in their block.  A block thus holds all its digests, and its rows' proofs
come from unfolding it.  Only blocks, one row for ``BLOCK`` nodes, are joined with the
proofs of the levels above.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvet.session import checkpoint_root

FANOUT = 16
BLOCK = FANOUT * FANOUT
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as ``-`` if null, else as its bytes' number, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds ``rank``, from 0 within each tree, and ``n``, the nodes of the tree.

    The nodes are sorted over all partitions; each one's place in its partition plus the
    nodes in earlier partitions is its rank.  No tree has to fit into one task.
    """
    ranged = (
        nodes.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", 33))
        .checkpoint()
    )
    parts = ranged.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_nodes"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "tree",
        "_part",
        (F.coalesce(F.sum("_nodes").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_nodes").over(whole).alias("n"),
    )
    placed = ranged.join(starts, ["tree", "_part"])
    return placed.select("tree", (F.col("_at") + F.col("_shift")).alias("rank"), "n", "hash", "item")


def _joined(hashes: Column, more: Column) -> Column:
    """The digest above a run of nodes; a tree's only node stays as it is."""
    return F.when(more, F.sha2(F.array_join(hashes, ""), 256)).otherwise(hashes[0])


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per ``BLOCK`` nodes, which it nests: ``tree``, ``n``, ``block``, ``runs``, ``hash``."""
    digits = nodes.select(
        "tree",
        "n",
        F.expr(f"rank div {BLOCK}").alias("block"),
        F.expr(f"int(rank div {FANOUT} % {FANOUT})").alias("run"),
        F.struct(F.expr(f"int(rank % {FANOUT})").alias("slot"), "hash", "item").alias("node"),
    )
    runs = (
        digits.repartition("tree", "block")
        .groupBy("tree", "n", "block", "run")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .withColumn("hash", _joined(F.col("nodes.hash"), F.col("n") > 1))
    )
    return (
        runs.groupBy("tree", "n", "block")
        .agg(F.sort_array(F.collect_list(F.struct("run", "hash", "nodes"))).alias("runs"))
        .withColumn("hash", _joined(F.col("runs.hash"), F.col("n") > FANOUT))
    )


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every level, and the top ``hash`` of each ``tree``."""
    levels = []
    while True:
        blocks = _blocks(nodes).checkpoint()
        levels.append(blocks)
        if blocks.where(F.col("n") > BLOCK).isEmpty():
            return levels, blocks.select("tree", "hash")
        nodes = blocks.select(
            "tree", F.col("block").alias("rank"), F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("n"), "hash",
            F.lit(None).cast("boolean").alias("item"),
        )


def _siblings(hashes: str, place: str) -> Column:
    """A proof's step: the joined digests before and after a place in its run."""
    at = F.col(place)
    return F.array(
        F.struct(
            F.array_join(F.slice(hashes, F.lit(1), at), "").alias("before"),
            F.array_join(F.slice(hashes, at + 2, F.lit(FANOUT)), "").alias("after"),
        )
    )


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Unfolds the blocks from the top: ``hash``, ``item``, ``proof`` and ``above`` of every lowest node.

    ``tops`` has for each ``tree`` the ``proof`` of its top and any struct ``above``.
    """
    found = tops.withColumn("rank", F.lit(0).cast("long"))
    for blocks in reversed(levels):
        upper = found.select("tree", F.col("rank").alias("block"), "proof", "above")
        runs = blocks.join(upper, ["tree", "block"]).select(
            "tree", "n", "block", "proof", "above", F.col("runs.hash").alias("hashes"), F.explode("runs").alias("run")
        )
        step = F.when(F.col("n") > FANOUT, _siblings("hashes", "run.run")).otherwise(F.array().cast(STEPS))
        nodes = runs.select(
            "tree", "n", "block", "above", F.concat(step, "proof").alias("proof"), F.col("run.run").alias("run"),
            F.col("run.nodes.hash").alias("hashes"), F.explode("run.nodes").alias("node"),
        )
        step = F.when(F.col("n") > 1, _siblings("hashes", "node.slot")).otherwise(F.array().cast(STEPS))
        found = nodes.select(
            "tree",
            (F.col("block") * BLOCK + F.col("run") * FANOUT + F.col("node.slot")).alias("rank"),
            "node.hash", "node.item", F.concat(step, "proof").alias("proof"), "above",
        )
    return found


def merkle_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id",
    group_col: str = "source",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per input row: ``id_col``, ``leaf``, ``subroot``, ``root``, ``proof``, and ``carry``.

    ``leaf`` is the digest of ``columns``.  A group's leaves are ordered by ``id_col``, null
    first, then by digest, so repeated ids and rows have a place each.  Groups are
    ordered by the bytes of their names; a null group is one of its own and the first.
    ``proof`` holds one step for each level from the leaf to the root: the joined siblings
    before and after the node (see ``fold``).  Null values and empty texts have different
    digests.  Columns not named are ignored.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    # A letter before the name keeps the order and leaves "" to the null group.
    tree = F.coalesce(F.concat(F.lit("g"), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"),
        F.col(id_col).alias("_id"),
        row_digest(*map(F.col, columns)).alias("hash"),
        F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)]).alias("item"),
    ).checkpoint()
    levels, subroots = _climb(_ranked(leaves, "_id", "hash"))

    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "hash")
    upper, root = _climb(_ranked(groups, "item"))
    top = root.select("tree", F.array().cast(STEPS).alias("proof"), F.col("hash").alias("above"))
    tops = _descend(upper, top).select(
        F.col("item").alias("tree"), "proof", F.struct(F.col("hash").alias("subroot"), F.col("above").alias("root")).alias("above")
    )
    return _descend(levels, tops).select(
        F.col("item.id").alias(id_col),
        F.col("hash").alias("leaf"),
        "above.subroot",
        "above.root",
        "proof",
        *[F.col(f"item.carry_{i}").alias(c) for i, c in enumerate(carry)],
    )
