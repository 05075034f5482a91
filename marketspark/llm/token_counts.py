"""Token counts of whole texts, for budgets and length limits, without keeping the tokens.

Texts arrive as Arrow columns and are counted in slices of about equal bytes.  Each text is split
before every run of spaces, which no piece of the vocabulary crosses, so the counts of the parts
add up to the count of the text; a short part that comes again is not encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import texts
from marketspark.llm.words import slices

#: How sentencepiece writes a space.
SPACE = "▁"
#: Parts whose counts a task remembers, and the characters of the longest of them.
KNOWN_PARTS, KNOWN_LENGTH = 500_000, 40


class PartCounter:
    """Counts tokens as sentencepiece does for the whole text, without begin and end marks."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size()))
        separate = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        marks_start = self.encoder.encode(" ") and self.encoder.encode("a  b") == self.encoder.encode("a") + self.encoder.encode(" b")
        self.part = re.compile(r" *[^ ]+| +" if separate and marks_start else r"(?s).+")
        self.known: dict[str, int] = {}

    def __call__(self, batch: list[str]) -> list[int]:
        parts = [self.part.findall(" " + text.replace(SPACE, " ")) if text else [] for text in batch]
        if len(self.known) > KNOWN_PARTS:
            self.known = {}
        new = list(set().union(*parts) - self.known.keys())
        # The encoder puts one space before what it is given; a lone space is left of a part of just that.
        tokens = self.encoder.encode([part[1:] for part in new], num_threads=1)
        self.known.update((part, len(ids) or 1) for part, ids in zip(new, tokens))
        counts = [sum(map(self.known.__getitem__, p)) for p in parts]
        for part in new:
            if len(part) > KNOWN_LENGTH:
                del self.known[part]
        return counts


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document.

    ``model_path`` names a sentencepiece model on the machine that starts the job; its bytes go to
    the tasks.  A null or empty text has no tokens.  Repeated rows are counted each.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PartCounter(model)
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                rows = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("n_bytes"),
                     pa.array(count(rows.column("text").to_pylist()), pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"])

    sized = texts(documents).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
