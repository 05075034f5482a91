"""Toxic spans and document scores from a linear-chain conditional random field.

The model tags every word as toxic or not from its spelling (the word and its first letters) and
from its neighbour's tag.  It is trained on a bounded sample of labelled documents: words whose spelling occurs in
toxic documents far more than chance allows are the labelled toxic tokens.  A document's score is
the highest marginal probability of a toxic word, from the forward-backward recursion.

Words without a known spelling all look the same to the model, so the recursion passes a run of them by a power of
one matrix and a long document costs little more than its known words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import texts
from marketspark.llm.words import NOT_ALPHANUMERIC, slices, word_hashes

PREFIXES = (4, 5, 6)
#: Labelled documents of each kind that the model is trained on, and the longest text among them.
SAMPLE_PER_LABEL, SAMPLE_CHARS = 2000, 50_000
#: Share of its documents that are toxic where a spelling is toxic; clean texts may use it now and then.
MOSTLY = 0.94
#: Weight of the toxic tag before any training: without labels no text is toxic.
UNTRAINED = -5.0
#: Words that the training takes at a time as one chain, and chains with and without known words in all.
CHAIN, CHAINS = 32, 3000


def spellings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its spelling numbers (word and prefixes), its byte offset, and each text's first word."""
    whole, offsets, first, shorter = word_hashes(column, NOT_ALPHANUMERIC, PREFIXES)
    return np.stack([whole ^ np.uint64(1), *shorter], axis=1), offsets, first


def _known(keys: np.ndarray, spelled: np.ndarray) -> np.ndarray:
    """Position of each spelling in the sorted ``keys``, or their number where it is not among them."""
    at = np.searchsorted(keys, spelled)
    return np.where(np.append(keys, 0)[at] == spelled, at, len(keys)) if len(keys) else np.zeros(spelled.shape, int)


@dataclass
class ToxicWords:
    """A trained model: sorted spellings with weights, the weight of any word, and of each pair of tags."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    pairs: np.ndarray

    @classmethod
    def train(cls, rows: list[tuple[str, int]], steps: int = 150, rate: float = 0.15) -> ToxicWords:
        column = pa.array([text for text, _ in rows], pa.string())
        found = [spellings(column.slice(a, b - a)) for a, b in slices(column)]
        spelled = np.concatenate([np.zeros((0, 1 + len(PREFIXES)), dtype=np.uint64), *(f[0] for f in found)])
        n_words = np.concatenate([np.zeros(0, dtype=np.int64), *(np.diff(f[2]) for f in found)])
        label = np.array([toxic for _, toxic in rows], dtype=np.int64)
        doc = np.repeat(np.arange(len(rows)), n_words)
        share = (label.sum() + 1) / (len(rows) + 2)
        chosen = []
        for column in spelled.T:
            order = np.lexsort((doc, column))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (np.diff(column[order]) != 0) | (np.diff(doc[order]) != 0)
            key, at = np.unique(column[order][new], return_inverse=True)
            toxic = np.bincount(at, weights=label[doc[order][new]], minlength=len(key))
            rest = np.bincount(at, minlength=len(key)) - toxic
            rate_toxic = np.clip(toxic / np.maximum(toxic + rest, 1), 1e-9, 1 - 1e-9)
            # Log-likelihood against the share of toxic documents; chance alone passes it once in a hundred samples.
            gain = toxic * np.log(rate_toxic / share) + rest * np.log((1 - rate_toxic) / (1 - share))
            chosen.append(key[(rate_toxic > MOSTLY) & (gain > np.log(100 * max(len(key), 1)))])
        keys = np.unique(np.concatenate(chosen)) if chosen else np.zeros(0, dtype=np.uint64)
        known = _known(keys, spelled)
        tags = ((known < len(keys)).any(axis=1) & (label[doc] == 1)).astype(np.int64)
        n = len(tags) // CHAIN * CHAIN
        known, tags = known[:n].reshape(-1, CHAIN, known.shape[1]), tags[:n].reshape(-1, CHAIN)
        draw, some = np.random.default_rng(1).permutation(len(tags)), (known < len(keys)).any(axis=(1, 2))
        # Chains without known words are all alike, so one stands for them.
        plain = draw[~some[draw]][:CHAINS]
        taken = np.concatenate([draw[some[draw]][:CHAINS], plain[:1]])
        known, tags, times = known[taken], tags[taken], np.ones((len(taken), 1))
        times[len(taken) - len(plain[:1]):] = len(plain)
        seen = np.array([[(times * ((tags[:, :-1] == a) & (tags[:, 1:] == b))).sum() for b in (0, 1)] for a in (0, 1)])
        weights, pairs, bias = np.zeros(len(keys) + 1), np.zeros((2, 2)), UNTRAINED
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, pairs, np.zeros(()))]
        for step in range(1, steps + 1 if len(tags) else 1):
            marginal, both = _marginals(weights[known].sum(axis=2) + bias, pairs, times)
            miss = times * (tags - marginal)
            slopes = (np.bincount(known.ravel(), weights=np.repeat(miss.ravel(), known.shape[2]),
                                  minlength=len(keys) + 1) - 0.1 * weights, seen - both - 0.1 * pairs, miss.sum() - 0.1 * bias)
            moved = []
            for slope, m in zip(slopes, moments):
                m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.99 * m[1] + 0.01 * slope ** 2
                moved.append(rate * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8))
            weights, pairs, bias = weights + moved[0], pairs + moved[1], bias + float(moved[2])
            weights[-1] = 0
        return cls(keys, weights, bias, pairs)

    def runs(self) -> np.ndarray:
        """What 0, 1, 2, ... words of unknown spelling do to the two tags' shares, until nothing changes any more."""
        step = np.exp(self.pairs) * np.exp([0, self.bias])
        powers = [np.eye(2)]
        while len(powers) < 3 or np.abs(powers[-1] - powers[-2]).max() > 1e-15 and len(powers) < 10_000:
            following = powers[-1] @ step
            powers.append(following / following.sum())
        return np.array(powers)

    def mark(self, column: pa.Array) -> Iterator[tuple[float, list[int]]]:
        """Score and byte offsets of the toxic words of each text."""
        spelled, offsets, first = spellings(column)
        known = _known(self.keys, spelled)
        hits = np.flatnonzero((known < len(self.keys)).any(axis=1))
        strength = self.weights[known[hits]].sum(axis=1) + self.bias
        begin, runs, pairs = np.searchsorted(hits, first), self.runs(), np.exp(self.pairs)
        plain = runs[-1].sum(axis=0) * runs[-1].sum(axis=1)
        usual = float(plain[1] / plain.sum())
        for text, (a, b) in enumerate(zip(begin[:-1], begin[1:])):
            if a == b:
                yield usual, []
                continue
            gaps = np.diff(np.concatenate([[first[text] - 1], hits[a:b], [first[text + 1]]])) - 1
            steps = [runs[min(gap, len(runs) - 1)] for gap in gaps]
            tag = np.exp(np.stack([np.zeros(b - a), np.minimum(strength[a:b], 500)], axis=1))
            forward = [steps[0].sum(axis=0) @ (pairs if gaps[0] else np.eye(2)) * tag[0]]
            for i in range(1, b - a):
                share = forward[-1] / forward[-1].sum()
                forward.append(share @ steps[i] @ pairs * tag[i])
            backward, marginals = steps[-1].sum(axis=1), np.zeros(b - a)
            for i in range(b - a - 1, -1, -1):
                both = forward[i] / forward[i].sum() * backward
                marginals[i] = both[1] / both.sum()
                backward = steps[i] @ (pairs @ (tag[i] * backward))
                backward /= backward.sum()
            yield float(marginals.max()), offsets[hits[a:b][marginals >= 0.5]].tolist()


def _marginals(strength: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag at each place of equally long chains, and expected pairs of tags in all.

    The recursions carry the odds of the toxic tag.  ``times`` says how many chains each one stands for.
    """
    tag, move = np.exp(np.clip(strength, -50, 50)).T, np.exp(pairs)
    before, after = tag.copy(), np.ones_like(tag)
    for t in range(1, len(tag)):
        before[t] *= (move[0, 1] + move[1, 1] * before[t - 1]) / (move[0, 0] + move[1, 0] * before[t - 1])
    for t in range(len(tag) - 2, -1, -1):
        following = tag[t + 1] * after[t + 1]
        after[t] = (move[1, 0] + move[1, 1] * following) / (move[0, 0] + move[0, 1] * following)
    here, following = before[:-1], (tag * after)[1:]
    joint = np.array([np.full_like(here, move[0, 0]), move[0, 1] * following, move[1, 0] * here, move[1, 1] * here * following])
    both = (joint / joint.sum(axis=0) * times.T).sum(axis=(1, 2)).reshape(2, 2)
    odds = before * after
    return (odds / (1 + odds)).T, both


def held_out(doc_id: str = "doc_id"):
    """Whether a document is never trained on: a fifth of all, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicWords:
    """A model from ``per_label`` toxic and as many other labelled documents, none of them held out."""
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    sample = usable.where("toxic = 1").orderBy(order).limit(per_label).union(
        usable.where("toxic = 0").orderBy(order).limit(per_label))
    whole = texts(documents).where(F.char_length("text").between(1, SAMPLE_CHARS))
    return ToxicWords.train([(r.text, r.toxic) for r in whole.join(F.broadcast(sample), "doc_id")
                            .groupBy("text").agg(F.max("toxic").alias("toxic")).collect()])


def score_toxicity(documents: DataFrame, model: ToxicWords) -> DataFrame:
    """doc_id, held_out, score, predicted (1 from 0.5 on) and toxic_at, the byte offsets of toxic words.

    Only the text counts.  A null or empty text, like one without any known word, gets the low score of an
    ordinary word.  Repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                rows = batch.slice(begin, end - begin)
                scores, places = zip(*model.mark(rows.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(scores, pa.float64()), pa.array(places, pa.list_(pa.int64()))],
                    names=["doc_id", "score", "toxic_at"])

    return texts(documents).mapInArrow(run, "doc_id long, score double, toxic_at array<long>").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_at")
