"""Near-duplicate documents by word shingles.

Each document's set of shingles gets a SetSketch: every register holds the exponentially spaced
level of the smallest of one random order's values, cut off at both ends.  Sketches of two sets merge by
the larger register, and the more two sets share, the more registers agree.  Groups of registers
(bands) gather documents that may be alike.  Inside each gathered cluster only documents that share one of their
rarest shingles meet, as any two that reach the limit do, so pages of one template with different contents
cost little.  Their similarity is estimated from how many registers are larger, equal and smaller, by maximum
likelihood, and pairs whose estimate comes near the limit are confirmed on their full sets.

Equal sets are compared once, by one representative.  A link can be lost in two ways: two sets at the limit share no
band (with the default 24 bands of 6 registers, once in 80,000 pairs at a similarity of 0.85), or their estimate
falls short of the limit by more than four standard errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.groups import map_groups, meeting_blocks
from marketspark.llm.tables import texts
from marketspark.llm.words import WHITE_SPACE, mix, slices, word_hashes
from marketspark.operators.graph import connected_components
from marketspark.plans.storage import cut_lineage

BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
#: Base of the register levels, rate of the exponential values, and the highest level.
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 2
#: Shingles that the sets of one block hold in all, 8 bytes each; a short text counts as so many.
BLOCK_SHINGLES, SHORT_TEXT = 4_000_000, 200


@lru_cache(maxsize=1)
def _orders() -> np.ndarray:
    return (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1))[:, None]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts count as one shingle."""
    hashes, _, first, _ = word_hashes(column, WHITE_SPACE)
    for begin, end in zip(first[:-1], first[1:]):
        words = hashes[begin:end]
        n = min(width, len(words))
        if not n:
            yield words
            continue
        shingles = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for k in range(n):
            shingles = mix(shingles + words[k:len(words) - n + 1 + k])
        yield np.unique(shingles)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a set that is not empty."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[None, at:at + 2048] * _orders()).min(axis=1))
    value = -np.log1p(-np.minimum(least / 2.0**64, 1 - 2.0**-53)) / RATE
    level = np.floor(1 - np.log(np.maximum(value, 1e-300)) / np.log(BASE))
    return np.clip(level, 0, TOP + 1).astype(np.uint16)


def estimated_similarity(larger: np.ndarray, smaller: np.ndarray, n_own: int, n_other: np.ndarray) -> np.ndarray:
    """Most likely similarity, to 1/64, given how many registers are larger and smaller than the others'."""
    own = n_own / (n_own + n_other)
    other = 1 - own
    equal = REGISTERS - larger - smaller
    best, value = np.full(len(larger), -np.inf), np.zeros(len(larger))
    for j in np.arange(32, 65) / 64:
        p = np.clip(-np.log1p(-(own - other * j) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
        q = np.clip(-np.log1p(-(other - own * j) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
        fit = larger * np.log(p) + smaller * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-9, 1))
        value = np.where(fit > best, j, value)
        best = np.maximum(fit, best)
    return value


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set and its bands (null for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                sizes, digests, bands = [], [], []
                for shingles in shingle_sets(batch.column("text").slice(begin, end - begin), width):
                    sizes.append(len(shingles))
                    digests.append(np.array([shingles.sum(), mix(~shingles).sum()], dtype=np.uint64).tobytes())
                    if len(shingles):
                        rows = registers(shingles).reshape(BANDS, ROWS).astype(np.uint64)
                        key = np.arange(BANDS, dtype=np.uint64)
                        for r in range(ROWS):
                            key = mix(key + rows[:, r])
                        bands.append(key.view(np.int64))
                    else:
                        bands.append(None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "bands"])

    return texts(documents).mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _shared_rare_shingles(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Which earlier sets each set has to be compared with.

    With shingles ordered from rare to common, two sets that reach the limit share one among the first of either, so
    only these are listed.  Returns the numbers of sets, listed by shingle, and for each set
    the ranges of that list which hold the earlier sets that share one of its rare shingles, the rarest first.
    """
    size = np.array([len(s) for s in sets])
    _, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(count), dtype=np.int64)
    rarity[np.argsort(count, kind="stable")] = np.arange(len(count))
    owner, rank = np.repeat(np.arange(len(sets)), size), rarity[which]
    order = np.lexsort((rank, owner))
    place = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
    early = order[place < np.repeat(size - -(-percent * size // 100) + 1, size)]
    owner, rank = owner[early], rank[early]
    order = np.lexsort((owner, rank))
    owner, rank = owner[order], rank[order]
    begin = np.searchsorted(rank, rank)
    ranges: list[list[tuple[int, int]]] = [[] for _ in sets]
    for at in np.flatnonzero(begin < np.arange(len(rank))):
        ranges[owner[at]].append((begin[at], at))
    return owner, ranges


def _links_in_cluster(width: int, percent: int):
    margin = 4 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5

    def links(table: pa.Table) -> pa.RecordBatch | None:
        """Confirmed links that join all documents which any chain of links joins."""
        ids = table.column("doc_id").to_numpy()
        block = table.column("block").to_numpy()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        sets: list[np.ndarray] = []
        for chunk in table.column("text").chunks:
            for begin, end in slices(chunk):
                sets += shingle_sets(chunk.slice(begin, end - begin), width)
        size = np.array([len(s) for s in sets])
        sketch, sketched = np.zeros((len(ids), REGISTERS), dtype=np.uint16), np.zeros(len(ids), dtype=bool)
        listed, ranges = _shared_rare_shingles(sets, percent)
        group = np.arange(len(ids))
        found = []
        for i, sharing in enumerate(ranges):
            if not sharing:
                continue
            open_ = ((group[:i] != group[i]) & ((block[:i] != block[i]) | (low == high))
                     & (100 * np.minimum(size[:i], size[i]) >= percent * np.maximum(size[:i], size[i])))
            for begin, end in sharing:
                others = listed[begin:end]
                others = others[open_[others]]
                if not len(others):
                    continue
                open_[others] = False
                for j in [i, *others[~sketched[others]]]:
                    sketch[j], sketched[j] = registers(sets[j]), True
                larger = (sketch[i] > sketch[others]).sum(axis=1)
                smaller = (sketch[i] < sketch[others]).sum(axis=1)
                alike = estimated_similarity(larger, smaller, size[i], size[others])
                near = others[alike >= percent / 100 - margin][np.argsort(-alike[alike >= percent / 100 - margin])]
                for j in near:
                    if group[j] == group[i]:
                        continue
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (size[i] + size[j] - both):
                        found.append((ids[i], ids[j]))
                        group[group == group[i]] = group[j]
                        open_ &= group[:i] != group[i]
                if not open_.any():
                    break
        if not found:
            return None
        a, b = np.array(found, dtype=np.int64).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return links


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked when ``100 * common >= percent * all`` distinct shingles of ``width``
    white-space separated words.  Returns doc_id, n_shingles, component_id (the smallest doc_id that
    links reach) and kept (whether that is the document itself).  Null, empty and blank texts have
    no shingles and no links.  Rows that repeat a doc_id are returned as often, with the same group.
    """
    sketched = cut_lineage(sketches(documents, width), "near-text")
    leaders = cut_lineage(sketched.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("leader"), F.min_by(F.struct("bands", "n_shingles"), "doc_id").alias("s"))
        .select("digest", "leader", "s.*"), "near-text")
    banded = leaders.select("leader", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("leader").alias("a"), F.max("leader").alias("last")).where("a < last")
    gathered = connected_components(
        banded.join(first, "band").where("a <> leader").select("a", F.col("leader").alias("b")).distinct())
    members = gathered.join(leaders.select(F.col("leader").alias("node"), "n_shingles"), "node")
    weighed = members.withColumn("weight", F.greatest("n_shingles", F.lit(SHORT_TEXT)))
    blocks = meeting_blocks(weighed, "label", "node", "weight", BLOCK_SHINGLES).withColumnRenamed("node", "doc_id")
    whole = texts(documents).join(blocks, "doc_id").dropDuplicates(["doc_id", "low", "high"])
    links = map_groups(whole, ["label", "low", "high"], _links_in_cluster(width, percent), "a long, b long")
    joined = connected_components(links)
    groups = leaders.join(joined.withColumnRenamed("node", "leader"), "leader", "left").select(
        "digest", F.coalesce("label", "leader").alias("component_id"))
    return sketched.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))
