"""Spelling variants: words that differ by one character, grouped under the most frequent spelling.

If two words differ by one character, the first or the last half of either stands unchanged in the other.  So a
word meets only the words that share a half with it.  Where they meet, an FM-index over the words, each between two
delimiters, is searched for all of them at once: the half is matched exactly, then the
other one character by character with one error allowed, as intervals of suffix ranks.  Halves at the
end of a word are searched the same way on reversed words, so the index is read in both directions.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.groups import map_groups
from marketspark.llm.tables import texts
from marketspark.plans.storage import cut_lineage

#: A word is a run of Latin letters, accented ones included.
LETTERS = "A-Za-zÀ-ÿ"
#: Words that one index holds.
INDEX_WORDS = 20_000


def word_runs(documents: DataFrame) -> DataFrame:
    """doc_id and ``word``, one row for each run of letters in the whole texts, with A-Z in lower case."""
    runs = texts(documents).select("doc_id", F.explode(F.split("text", f"[^{LETTERS}]+")).alias("word")).where("word <> ''")
    plain = F.octet_length("word") == F.char_length("word")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return runs.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", upper, upper.lower())))


class _Index:
    """An FM-index over distinct words, read from their first character on."""

    def __init__(self, words: list[str]):
        # Backward search reads a text from its end, so the words are stored reversed; 0 delimits them.
        codes = [np.frombuffer(("\0" + w[::-1]).encode("utf-32-le"), dtype=np.uint32) for w in words]
        self.starts = np.cumsum([0] + [len(c) for c in codes[:-1]])
        self.letters, text = np.unique(np.concatenate(codes), return_inverse=True)
        self.size = n = len(text)
        rank, step = text.astype(np.int64), 1
        while True:
            pairs = rank * (n + 1) + np.roll(rank, -step)
            self.suffixes = np.argsort(pairs, kind="stable")
            ordered = pairs[self.suffixes]
            rank = np.empty(n, np.int64)
            rank[self.suffixes] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
            if rank[self.suffixes[-1]] == n - 1:
                break
            step *= 2
        # The characters before the suffixes, sorted with their ranks: a place in this list is the rank of
        # the suffix that is longer by that character.
        self.before = np.sort(text[self.suffixes - 1].astype(np.int64) * (n + 1) + np.arange(n))

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of suffixes that have one more character each; empty for a letter below 0."""
        at = letter * (self.size + 1)
        return np.searchsorted(self.before, at + low), np.searchsorted(self.before, at + np.where(letter < 0, low, high))

    def codes(self, word: str) -> np.ndarray:
        found = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.letters, found), len(self.letters) - 1)
        return np.where(self.letters[at] == found, at, -1)

    def one_error(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of a given word, number of an indexed word) with exactly one error after the first half."""
        size = np.array([len(w) for w in words])
        codes = np.full((len(words), size.max() + 1), -1)
        for i, word in enumerate(words):
            codes[i, :len(word)] = self.codes(word)
        word = np.arange(len(words))
        low, high = self.extend(np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.full(len(words), self.size))
        changed = [np.zeros(0, np.int64)] * 3
        found = []
        for at in range(size.max() + 1):
            after, now = [], [changed]
            open_ = (size[word] >= at) & (size[word] // 2 <= at)
            w, lo, hi = word[open_], low[open_], high[open_]
            if len(w):
                # One more character in the indexed word, or another one in place of the next.
                every = np.arange(1, len(self.letters))
                many, letter = np.repeat(w, len(every)), np.tile(every, len(w))
                l, h = self.extend(letter, np.repeat(lo, len(every)), np.repeat(hi, len(every)))
                real = h > l
                many, letter, l, h = many[real], letter[real], l[real], h[real]
                now.append([many, l, h])
                other = (letter != codes[many, at]) & (size[many] > at)
                after.append([many[other], l[other], h[other]])
                # The next character is missing in the indexed word.
                shorter = size[w] > at
                after.append([w[shorter], lo[shorter], hi[shorter]])
            w, lo, hi = (np.concatenate(c) for c in zip(*now))
            # A word that is read to its end must end in the index too.
            lo, hi = self.extend(np.where(size[w] == at, 0, codes[w, at]), lo, hi)
            real = hi > lo
            w, lo, hi = w[real], lo[real], hi[real]
            ended = size[w] == at
            found.append((w[ended], np.searchsorted(self.starts, self.suffixes[lo[ended]])))
            after.append([w[~ended], lo[~ended], hi[~ended]])
            changed = [np.concatenate(c) for c in zip(*after)]
            going = size[word] > at
            word, low, high = word[going], low[going], high[going]
            low, high = self.extend(codes[word, at], low, high)
            word, low, high = word[high > low], low[high > low], high[high > low]
        return tuple(np.concatenate(c) for c in zip(*found))


def _search(table: pa.Table) -> pa.RecordBatch | None:
    held, asked = table.filter(table.column("held")), table.filter(table.column("asked"))
    held = held.group_by("turned").aggregate([("n", "min")])
    words, n = held.column("turned").to_pylist(), held.column("n_min").to_numpy()
    given = asked.column("turned").to_pylist()
    if not words or not given:
        return None
    index, pairs = _Index(words), []
    for at in range(0, len(given), 4096):
        a, b = index.one_error(given[at:at + 4096])
        pairs.append(np.unique((a + at) * len(words) + b))
    a, b = np.divmod(np.concatenate(pairs), len(words))
    turn = -1 if table.column("backward")[0].as_py() else 1
    return pa.RecordBatch.from_pydict({
        "word": pa.array([given[i][::turn] for i in a], pa.string()),
        "near": pa.array([words[i][::turn] for i in b], pa.string()), "near_n": n[b]})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced character.

    ``words`` has distinct ``word`` of two characters or more and ``n``.  Returns word, near and near_n, each pair both ways.
    """
    size = F.char_length("word")

    def half(length: Column | int) -> Column:
        return F.floor((size + length) / 2).cast("int")

    turned = words.select("n", size.alias("size"), half(0).alias("own"), F.array_distinct(
        F.array(half(-1), half(0), half(1))).alias("halves"), F.explode(F.array(
            F.struct(F.lit(False).alias("backward"), F.col("word").alias("turned")),
            F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("turned")))).alias("t")).select("*", "t.*").drop("t")
    held = turned.withColumn("half", F.explode("halves")).withColumn("half", F.expr("substring(turned, 1, half)"))
    # A half that very many words share is spread over several indexes, each searched for all words that ask for it.
    spread = (held.groupBy("backward", "half").agg(F.count(F.lit(1)).alias("sharing")).where(F.col("sharing") > INDEX_WORDS)
              .select("backward", "half", F.ceil(F.col("sharing") / INDEX_WORDS).cast("int").alias("indexes")))
    indexes = F.coalesce("indexes", F.lit(1))
    held = held.join(spread, ["backward", "half"], "left").select(
        "backward", "half", "turned", "n", F.pmod(F.xxhash64("turned"), indexes).cast("int").alias("at"),
        F.lit(True).alias("held"), F.lit(False).alias("asked"))
    asked = turned.withColumn("half", F.expr("substring(turned, 1, own)")).join(spread, ["backward", "half"], "left").select(
        "backward", "half", "turned", "n", F.explode(F.sequence(F.lit(0), indexes - 1)).alias("at"),
        F.lit(False).alias("held"), F.lit(True).alias("asked"))
    parts = ceil(words.count() / INDEX_WORDS) * 2
    rows = held.unionByName(asked).select(
        "backward", F.pmod(F.xxhash64("half", "at"), F.lit(parts)).alias("part"), "turned", "n", "held", "asked")
    return map_groups(rows, ["backward", "part"], _search, "word string, near string, near_n long").distinct()


def spelling_variants(runs: DataFrame, min_length: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """Every word of ``runs`` with its more frequent spelling.

    Takes ``word``, one row for each occurrence, and keeps words of ``min_length`` characters that occur ``min_count``
    times.  ``form`` is the most frequent word that differs by one character (of equal ones the first in code-point order), if it
    occurs at least ``factor`` (2 or more) times as often, else null.  ``root`` is where the forms end, the word itself without one.
    Returns word, form, root, n, n_near (words that differ by one character) and form_n.  Null words do not count.
    """
    words = cut_lineage(runs.where(F.char_length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "spelling")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best"))
    is_form = -F.col("best.fewer") >= F.col("n") * factor
    forms = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.fewer")).alias("form_n")), "spelling")
    # Each form occurs twice as often as its word, so the number of steps to the root has a bound, and every round doubles the step.
    steps = (forms.agg(F.max("n")).first()[0] or 1).bit_length()
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root").select("word", F.col("further").alias("root")), "spelling")
    return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
