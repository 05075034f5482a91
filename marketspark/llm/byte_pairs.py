"""Byte-level BPE over a whole corpus: every distinct word of a block is sent once, encoded once, and put back.

Texts are split into words by the tokenizer's pattern in Spark.  Each block of documents lists its
distinct words with all their positions.  The lists are dealt by a hash of the word, so that all
occurrences of a word meet where it is encoded; then they return to their block, where the ids are laid out by
position.  Texts themselves never move, and lists travel packed, a few bytes a word.
Words that fill more than a thousandth of a block are encoded once a block instead of once in all,
so that no task gathers the positions of a very common word.  There are as many parts as shuffle partitions, so
the words that a task holds stay few where those are chosen by the size of the corpus.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.groups import map_groups
from marketspark.llm.tables import texts
from marketspark.llm.words import word_hashes

#: How the vocabulary's texts are split into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Parts into which all distinct words are dealt, at least; each part's words are known to one task at a time.
PARTS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**28 as bytes, seven bits each, the last of a number below 128."""
    numbers = numbers.astype(np.int32)
    size = 1 + (numbers >= 1 << 7).astype(np.int32) + (numbers >= 1 << 14) + (numbers >= 1 << 21)
    begin = np.cumsum(size, dtype=np.int32) - size
    packed = np.empty(size.sum(), dtype=np.uint8)
    for k in range(4):
        some = size > k
        packed[begin[some] + k] = (numbers[some] >> (7 * k)) & 127 | np.where(size[some] > k + 1, 128, 0)
    return packed.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The numbers of :func:`pack`, also of several packings in a row."""
    data = np.frombuffer(packed, dtype=np.uint8)
    ends = np.flatnonzero(data < 128)
    if not len(ends):
        return ends
    begins = np.append(0, ends[:-1] + 1)
    numbers = (data[begins] & 127).astype(np.int64)
    for k in range(1, 4):
        some = np.flatnonzero(ends - begins >= k)
        numbers[some] |= (data[begins[some] + k] & 127).astype(np.int64) << (7 * k)
    return numbers


def _cut(data: np.ndarray, ends: np.ndarray, form: Callable[[np.ndarray], bytes]) -> list[bytes]:
    """Compressed pieces of ``data``, each brought into its form on its own."""
    return [zstandard.compress(form(data[a:b]), 3) for a, b in zip(np.append(0, ends[:-1]), ends)]


def _distinct_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The distinct words of a block by part, with their times and positions; part -1 names the documents."""
    for number, batch in enumerate(batches):
        block = (TaskContext.get().partitionId() << 32) + number
        words = batch.column("words")
        layout = np.concatenate([batch.column("doc_id").to_numpy(), words.value_lengths().to_numpy()]).astype(np.int64)
        rows = [(block, -1, block, layout.tobytes(), b"", b"", b"")]
        coded = words.flatten().dictionary_encode()
        if len(coded.dictionary):
            codes = coded.indices.to_numpy()
            times = np.bincount(codes)
            part = (word_hashes(coded.dictionary, np.zeros(256, dtype=bool))[0] % np.uint64(parts)).astype(np.int64)
            part[times * 1000 > len(codes)] = parts
            # Words in order share their beginnings, so lists of them compress well.
            in_order = pc.sort_indices(coded.dictionary).to_numpy()
            by_part = in_order[np.argsort(part[in_order], kind="stable")]
            place = np.empty(len(by_part), dtype=np.int32)
            place[by_part] = np.arange(len(by_part))
            order, times = np.argsort(place[codes], kind="stable").astype(np.int32), times[by_part]
            first = np.cumsum(times) - times
            gaps = np.diff(order, prepend=np.int32(0))
            gaps[first] = order[first]
            dictionary = coded.dictionary.take(pa.array(by_part)).cast(pa.large_binary())
            _, offsets, data = dictionary.buffers()
            edges = np.frombuffer(offsets, dtype=np.int64)[:len(dictionary) + 1]
            used, begins = np.unique(part[by_part], return_index=True)
            ends = np.append(begins[1:], len(dictionary))
            columns = [_cut(np.frombuffer(data, dtype=np.uint8), edges[ends], np.ndarray.tobytes)]
            for numbers, upto in ((np.diff(edges), ends), (times, ends), (gaps, np.append(first, len(gaps))[ends])):
                columns.append(_cut(numbers, upto, pack))
            rows += [(block, p, block if p == parts else -1, *lists) for p, *lists in zip(used.tolist(), *columns)]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)],
                                         names=["block", "part", "apart", "words", "sizes", "times", "positions"])


def _lay_out(table: pa.Table) -> pa.RecordBatch:
    """The ids of a block's documents from its words' ids and positions."""
    rows = table.to_pylist()
    layout = np.frombuffer(next(r["ids"] for r in rows if r["part"] == -1), dtype=np.int64)
    doc_ids, lengths = layout[:len(layout) // 2], layout[len(layout) // 2:]
    kind = np.uint16 if table.column("narrow")[0].as_py() else np.uint32
    word_at, known = np.empty(lengths.sum(), dtype=np.int32), 0
    tokens, sizes = [np.zeros(0, dtype=kind)], [np.zeros(0, dtype=np.int32)]
    # One list is unpacked at a time, so that little more than the places of the words is held.
    for row in (r for r in rows if r["part"] != -1):
        n_tokens, times, gaps = (unpack(zstandard.decompress(row[name])) for name in ("sizes", "times", "positions"))
        first, place = np.cumsum(times) - times, np.cumsum(gaps)
        place -= np.repeat(place[first] - gaps[first], times)
        word_at[place] = np.repeat(np.arange(known, known + len(times), dtype=np.int32), times)
        tokens.append(np.frombuffer(zstandard.decompress(row["ids"]), dtype=kind))
        sizes.append(n_tokens)
        known += len(times)
    tokens, n_tokens = np.concatenate(tokens), np.concatenate(sizes, dtype=np.int32)
    begin = np.cumsum(n_tokens, dtype=np.int32) - n_tokens
    upto = np.append(0, np.cumsum(n_tokens[word_at], dtype=np.int32))
    flat = np.empty(upto[-1], dtype=np.int32)
    for at in range(0, len(word_at), 1 << 17):
        some = word_at[at:at + (1 << 17)]
        n = n_tokens[some]
        flat[upto[at]:upto[at + len(some)]] = tokens[np.repeat(begin[some] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    edges = upto[np.append(0, np.cumsum(lengths))]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(flat))],
        names=["doc_id", "ids"])


def encode(documents: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """doc_id and the token ids (array<int>) of every whole text; none for a null or empty text.

    Strings of special tokens inside a text are ordinary text.  Repeated rows are returned as often.
    """

    narrow = max(ranks.values()) < 1 << 16
    parts = max(PARTS, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        last, known = None, {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            if (row["part"], row["apart"]) != last:
                last, known = (row["part"], row["apart"]), {}
            ids, sizes = row["words"], b""
            if row["part"] != -1:
                at, lists, words = 0, [], zstandard.decompress(row["words"])
                for size in unpack(zstandard.decompress(row["sizes"])).tolist():
                    word = words[at:at + size]
                    at += size
                    if word not in known:
                        known[word] = np.array(encoder.encode_ordinary(word.decode()),
                                               dtype=np.uint16 if narrow else np.uint32).tobytes()
                    lists.append(known[word])
                ids = zstandard.compress(b"".join(lists), 3)
                sizes = zstandard.compress(pack(np.array([len(x) for x in lists]) // (2 if narrow else 4)), 3)
            yield pa.RecordBatch.from_pylist([{
                "block": row["block"], "part": row["part"], "narrow": narrow, "ids": ids, "sizes": sizes,
                "times": row["times"], "positions": row["positions"]}])

    # Unicode white space and letters, as the tokenizer's own pattern library has them.
    words = F.regexp_extract_all("text", F.lit("(?U)" + pattern), F.lit(0))
    distinct = texts(documents).select("doc_id", words.alias("words")).mapInArrow(
        lambda batches: _distinct_words(batches, parts), "block long, part long, apart long, words binary, sizes binary, times binary, positions binary")
    encoded = distinct.repartition("part", "apart").sortWithinPartitions("part", "apart").mapInArrow(
        encode_words, "block long, part long, narrow boolean, ids binary, sizes binary, times binary, positions binary")
    return map_groups(encoded, ["block"], _lay_out, "doc_id long, ids array<int>")


def _joined(table: pa.Array, ids: pa.Array) -> tuple[np.ndarray, memoryview]:
    """The table's bytes for all ids in a row, and where each id's bytes begin."""
    taken = table.take(ids)
    _, offsets, data = taken.buffers()
    return np.frombuffer(offsets, dtype=np.int64)[:len(taken) + 1], memoryview(data or b"")


def decode_and_digest(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the comma-joined ids and of the decoded bytes.

    Each id is joined with the table of the tokens' bytes; a document's bytes follow each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(ranks.values()) + 1
        token_bytes, decimals = [b""] * size, pa.array([b"%d," % i for i in range(size)], pa.large_binary())
        for token, rank in ranks.items():
            token_bytes[rank] = token
        token_table = pa.array(token_bytes, pa.large_binary())
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                n = rows.column("ids").value_lengths().to_numpy()
                edges = np.append(0, np.cumsum(n))
                digests = []
                for table, cut in ((decimals, 1), (token_table, 0)):
                    offsets, data = _joined(table, rows.column("ids").flatten())
                    digests.append([hashlib.sha256(data[offsets[a]:offsets[b] - cut * (b > a)]).hexdigest()
                                    for a, b in zip(edges[:-1], edges[1:])])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(n.astype(np.int64)), *map(pa.array, digests)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
