"""Hash trees against a plain level-by-level version, on rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketspark.llm import manifest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """The root over a list of digests and each one's siblings."""
    proofs, at = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, leaves in enumerate(at):
            for leaf in leaves:
                proofs[leaf] += [n for j, n in enumerate(pairs[i // 2]) if j != i % 2]
        at = [sum(at[i:i + 2], []) for i in range(0, len(at), 2)]
        nodes = [digest(*pair) for pair in pairs]
    return nodes[0], proofs


def plain(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    found, roots = [], []
    for group in order:
        leaves = sorted(trees[group], key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        root, proofs = climb([r[2] for r in leaves])
        roots.append(root)
        found += [(r, root, proof) for r, proof in zip(leaves, proofs)]
    top, above = climb(roots)
    return sorted((str(r[0]), str(r[1]), r[2], root, top, digest(*proof, *above[roots.index(root)]))
                  for r, root, proof in found)


def tree(spark, rows, levels=12):
    leaves = spark.createDataFrame(rows, "id long, team string, leaf string, position string, root_of string")
    built = manifest.hash_tree(leaves, group="team", order="id", levels=levels)
    return built.withColumn("proof_digest", manifest.proof_digest()).withColumn("folded", manifest.folded("leaf")).collect()


@pytest.mark.parametrize("levels", [2, 12])
def test_equals_level_by_level(spark, levels):
    sizes = {"es": 37, None: 1, "": 5, "d": 8, "ñ": 16, "zz": 2}
    rows = [(i * 3 % n, group, digest(str(group), str(i)), "x", None) for group, n in sizes.items() for i in range(n)]
    rows += [rows[3], (None, "es", digest("no id"), None, None)]
    got = tree(spark, rows, levels)
    assert sorted((str(r.id), str(r.team), r.leaf, r.tree_root, r.root, r.proof_digest) for r in got) == plain(rows)
    assert all(r.folded == r.root for r in got)


def test_small_trees(spark):
    one = digest("one")
    assert [(r.tree_root, r.root, r.proof, r.folded) for r in tree(spark, [(1, None, one, None, None)])] == [(one, one, [], one)]
    two = tree(spark, [(1, "a", one, None, None), (2, "b", digest("two"), None, None)])
    assert {r.root for r in two} == {r.folded for r in two} == {digest(one, digest("two"))}
    assert tree(spark, []) == []


def test_a_changed_row_does_not_verify(spark):
    rows = [(i, "a", digest(str(i)), None, None) for i in range(9)]
    leaves = spark.createDataFrame(rows, "id long, team string, leaf string, a string, b string").withColumn(
        "received", F.when(F.col("id") == 4, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf")))
    built = manifest.hash_tree(leaves, group="team", order="id").withColumn("folded", manifest.folded("received"))
    assert [r.id for r in built.where("folded <> root").collect()] == [4]


def test_row_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("ñ", "-")], "a string, b string")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got[0] == digest("1:a1:b") and got[2] == digest("2:ab-") and got[4] == digest("2:ñ1:-")
    assert len(set(got)) == 5
