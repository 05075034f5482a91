"""A hash tree over a dataset: one root that vouches for every row, and a short proof for each.

The rows of a group are the leaves of its tree, in the order of their ids; the groups' roots are the leaves
of one more tree.  Trees are computed by time-forward processing: nodes are taken in the order
of their labels (level, number), and a priority queue delivers each digest to the parent that needs it.  Inside a
block of neighbouring leaves that queue is in memory; between blocks it is Spark's sorted shuffle, which
keeps on disk what later nodes need.  A reversed sweep then hands each node's proof to its children.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.groups import map_groups
from marketspark.plans.ordered import running_total
from marketspark.plans.storage import cut_lineage

#: Levels that one block computes; it holds two to this power leaves.
LEVELS = 12

PROOF = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over ``values``, each as ``-`` if null, else its UTF-8 length, ``:`` and itself."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _sweep(digests: list[str], height: int) -> dict[tuple[int, int], str]:
    """The digest of every node of a block by its label (level, number)."""
    queue = [(0, i, i, digest) for i, digest in enumerate(digests)]
    nodes = {}
    while queue:
        level, number, _, digest = heappop(queue)
        if level:
            received = [digest]
            while queue and queue[0][:2] == (level, number):
                received.append(heappop(queue)[3])
            digest = sha256("".join(received).encode()).hexdigest()
        nodes[level, number] = digest
        if level < height:
            heappush(queue, (level + 1, number // 2, number, digest))
    return nodes


def _up(table: pa.Table, levels: int) -> pa.RecordBatch:
    """The topmost node of a block."""
    table = table.sort_by("position")
    size = table.column("size")[0].as_py()
    height = min(levels, (size - 1).bit_length())
    top = _sweep(table.column("digest").to_pylist(), height)[height, 0]
    return pa.RecordBatch.from_pydict({
        "tree": table.column("tree")[:1].combine_chunks(), "position": table.column("block")[:1].combine_chunks(),
        "digest": [top], "size": [-(-size // 2**levels)]})


def _down(table: pa.Table, levels: int) -> pa.RecordBatch:
    """Every node of a block with its proof; the row without a position brings that of the block's top."""
    table = table.sort_by("position")
    table, top = table.slice(0, table.num_rows - 1), table.slice(table.num_rows - 1)
    height = min(levels, (table.column("size")[0].as_py() - 1).bit_length())
    nodes = _sweep(table.column("digest").to_pylist(), height)
    proofs = {(height, 0): [(s["left"], s["right"]) for s in top.column("proof")[0].as_py()]}
    for level, number in sorted(nodes, reverse=True):
        if level:
            above = proofs.pop((level, number))
            left, right = (nodes.get((level - 1, 2 * number + side), "") for side in (0, 1))
            proofs[level - 1, 2 * number] = [("", right), *above]
            if right:
                proofs[level - 1, 2 * number + 1] = [(left, ""), *above]
    steps = [proofs[0, i] for i in range(table.num_rows)]
    sides = pa.StructArray.from_arrays([pa.array([step[side] for proof in steps for step in proof], pa.string())
                                        for side in (0, 1)], names=["left", "right"])
    ends = pa.array(np.cumsum([0] + [len(proof) for proof in steps]), pa.int32())
    kept = {c: table.column(c).combine_chunks() for c in ("tree", "position", "row")}
    roots = {c: pa.repeat(top.column(c)[0], table.num_rows) for c in ("tree_root", "root")}
    return pa.RecordBatch.from_pydict(kept | {"proof": pa.ListArray.from_arrays(ends, sides)} | roots)


def _climb(nodes: DataFrame, levels: int) -> tuple[DataFrame, list[DataFrame]]:
    """The root of every tree, and the nodes that each round of blocks started from."""
    rounds = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        nodes = nodes.withColumn("block", F.shiftright("position", levels))
        rounds.append(nodes)
        nodes = cut_lineage(map_groups(nodes.drop("row"), ["tree", "block"], partial(_up, levels=levels),
                                       "tree string, position long, digest string, size long"), "manifest")
        largest = -(-largest // 2**levels)
    return nodes, rounds


def _descend(tops: DataFrame, rounds: list[DataFrame], levels: int) -> DataFrame:
    """Every node that the first round started from, with its proof and the roots above it."""
    for at, nodes in reversed(list(enumerate(rounds))):
        if "row" not in nodes.columns:
            nodes = nodes.withColumn("row", F.lit(None).cast("string"))
        kind = nodes.schema["row"].dataType.simpleString()
        messages = tops.select("tree", F.col("position").alias("block"), "proof", "tree_root", "root")
        tops = map_groups(nodes.unionByName(messages, allowMissingColumns=True), ["tree", "block"],
                          partial(_down, levels=levels),
                          f"tree string, position long, row {kind}, proof {PROOF}, tree_root string, root string")
        tops = cut_lineage(tops, "manifest") if at else tops
    return tops


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their position in their tree, from 0, and the tree's size."""
    placed = running_total(nodes, F.lit(1).cast("long"), order, keys=["tree"], out="position")
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    return cut_lineage(placed.withColumn("position", F.col("position") - 1).join(sizes, "tree"), "manifest")


def hash_tree(leaves: DataFrame, group: str, order: str, digest: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """``leaves`` with ``proof``, ``tree_root`` (of their group) and ``root`` (of the whole dataset).

    ``digest`` names the column that holds each row's digest.  Groups ascend by the bytes of their
    name, null first; rows ascend by ``order`` and then by their digest, so repeated rows are leaves of their own.
    Every two consecutive nodes become one, the last one alone if it has no partner, until one is left.
    A proof lists what stands left and right of a row's node on each level, from its leaf to the
    root; see :func:`folded`.  An empty dataset gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = cut_lineage(leaves.select(tree.alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"),
                                     F.struct(*leaves.columns).alias("row")), "manifest")
    tree_roots, rounds = _climb(_numbered(rows, ["place", "digest"]).drop("place"), levels)
    whole = tree_roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    tops, upper = _climb(_numbered(whole, ["of"]).withColumn("row", F.struct("of", "digest")).drop("of"), levels)
    none = F.array().cast(PROOF)
    if not upper:
        upper_leaves = tree_roots.select("tree", none.alias("proof"), F.col("digest").alias("tree_root"),
                                         F.col("digest").alias("root"))
    else:
        above = tops.select("tree", "position", none.alias("proof"), F.lit("").alias("tree_root"), F.col("digest").alias("root"))
        upper_leaves = _descend(above, upper, levels).select(
            F.col("row.of").alias("tree"), "proof", F.col("row.digest").alias("tree_root"), "root")
    if not rounds:
        return rows.join(upper_leaves, "tree").select("row.*", "proof", "tree_root", "root")
    return _descend(upper_leaves.withColumn("position", F.lit(0).cast("long")), rounds, levels).select(
        "row.*", "proof", "tree_root", "root")


def folded(digest: str, proof: str = "proof") -> Column:
    """The root that a row's digest leads to by its proof: the dataset's root if the row is unchanged."""
    return F.aggregate(proof, F.col(digest), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 over all siblings in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
