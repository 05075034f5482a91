"""Documents packed into training sequences of one length, best fit first.

Bins are ordered by the room left in them.  Each carries a bitmap of sources that have their share
of it and one of duplicate clusters that it holds; a document takes the fullest bin that has
room, and the search goes on to the next fuller bin until none of its bits is set.  Documents are cut into
pieces, which are dealt with their text by hash into lots of about the same size and packed lot by lot; what a
lot's last bins waste is small against the lot.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.groups import map_groups

#: Pieces and characters that one lot has at most on average.
LOT, LOT_CHARS = 4000, 1 << 24
#: The share of a bin from which on a source may add no more to it.
SOURCE_SHARE = 0.5
#: Pieces in a block of a long text, which is cut into blocks first: each cut reads its text from the start.
BLOCK = 64


def pack(pieces: list[tuple[int, int, int]], capacity: int) -> list[list[int]]:
    """Bins of piece numbers for pieces given as length, source and cluster numbers.

    No bin holds two pieces of one cluster, nor more of a source once that has its share.  A piece that fills
    a bin has it for itself.
    """
    full = [[i] for i, piece in enumerate(pieces) if piece[0] >= capacity]
    room: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    clusters: list[int] = []
    sources: list[int] = []
    given: list[dict[int, int]] = []
    for i in sorted((i for i, piece in enumerate(pieces) if piece[0] < capacity), key=lambda i: (-pieces[i][0], i)):
        length, source, cluster = pieces[i]
        at = bisect_left(room, (length, -1))
        while at < len(room) and (clusters[room[at][1]] >> cluster & 1 or sources[room[at][1]] >> source & 1):
            at += 1
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(bins)
            bins.append([])
            clusters.append(0)
            sources.append(0)
            given.append({})
        bins[b].append(i)
        clusters[b] |= 1 << cluster
        given[b][source] = given[b].get(source, 0) + length
        if given[b][source] >= SOURCE_SHARE * capacity:
            sources[b] |= 1 << source
        if left > length:
            insort(room, (left - length, b))
    return full + bins


def _pack_lot(capacity: int):
    def run(table: pa.Table) -> pa.RecordBatch | None:
        table = table.sort_by([(name, "ascending") for name in ("doc_id", "first", "length", "cluster")])
        lengths, firsts = table.column("length").to_pylist(), table.column("first").to_pylist()
        number: dict = {}
        pieces = [(length, number.setdefault(("source", source), len(number)),
                   number.setdefault(("cluster", cluster, first), len(number)))
                  for length, first, source, cluster in zip(
                      lengths, firsts, table.column("source").to_pylist(), table.column("cluster").to_pylist())]
        lot, bins = table.column("lot")[0].as_py(), pack(pieces, capacity)
        ends = pa.array(np.cumsum([0, *map(len, bins)]), pa.int32())
        placed = table.select(["doc_id", "first", "length", "piece"]).take(pa.array([i for b in bins for i in b], pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array([f"{lot}-{b}" for b in range(len(bins))]),
             pa.array([sum(lengths[i] for i in b) for b in bins], pa.int64()),
             *(pa.ListArray.from_arrays(ends, column.combine_chunks()) for column in placed.columns)],
            names=["bin", "filled", "doc_ids", "firsts", "lengths", "texts"])

    return run


def _cut(text: Column, size: int) -> Column:
    """``text`` in pieces of ``size`` characters and a rest; an empty text is one piece."""
    firsts = F.sequence(F.lit(0), F.greatest(F.char_length(text) - 1, F.lit(0)), F.lit(size))
    return F.transform(firsts, lambda first: F.substring(text, first + 1, F.lit(size)))


def pack_documents(documents: DataFrame, capacity: int = 16_384) -> DataFrame:
    """Sequences of at most ``capacity`` characters that hold every character of every text once.

    Returns bin, filled (characters in it) and, in the order in which they follow each other,
    doc_ids, firsts (each piece's first character, from 0), lengths and texts; the texts put together are
    the sequence.  A longer text is cut into pieces of full length and a rest.  Null and empty texts take a
    place of length 0.  Repeated rows and texts that differ only in case or white space are duplicates and lie
    in different bins.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.char_length(text).cast("long")
    total = documents.agg(F.sum(F.greatest(F.ceil(chars / F.lit(capacity)), F.lit(1))).alias("pieces"),
                          F.sum(chars).alias("chars")).first()
    lots = max(1, -(-(total.pieces or 0) // LOT), -(-(total.chars or 0) // LOT_CHARS))
    cut = F.when(chars <= capacity, F.array(text)).otherwise(
        F.flatten(F.transform(_cut(text, BLOCK * capacity), lambda block: _cut(block, capacity))))
    pieces = documents.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.xxhash64(F.lower(F.regexp_replace(text, r"\s+", " "))).alias("cluster"), cut.alias("cut")).select(
        "doc_id", "source", "cluster", F.posexplode_outer("cut").alias("at", "piece")).withColumn(
        "first", F.col("at").cast("long") * capacity)
    return map_groups(
        pieces.select(F.pmod(F.xxhash64("doc_id", "first", "cluster"), F.lit(lots)).alias("lot"), "doc_id", "first",
                      "source", "cluster", F.char_length("piece").cast("long").alias("length"), "piece"),
        ["lot"], _pack_lot(capacity),
        "bin string, filled long, doc_ids array<long>, firsts array<long>, lengths array<long>, texts array<string>")
