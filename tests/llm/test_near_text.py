"""Near-duplicate documents against comparing every two texts, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pytest

from marketspark.llm import near_text
from marketspark.llm.tables import read_table


def plain_groups(texts, width, percent):
    sets = {}
    for doc_id, text in texts:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in lower.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ")
                 .replace("\x0c", " ").split(" ") if w]
        n = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if j >= i:
                break
            a, b = sets[i], sets[j]
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_equals_comparing_every_two_documents(spark, data_dir, width, percent):
    documents = read_table(spark, os.path.join(data_dir, "odd"), "documents").where("doc_id < 600")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_text.near_duplicates(documents, width, percent).collect()}
    assert got == plain_groups([(r.doc_id, r.text) for r in documents.collect()], width, percent)


def test_blocks_of_a_large_cluster_give_the_same_groups(spark, monkeypatch):
    draw = random.Random(3)
    common = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(draw.choice(["x", "y", "z"]) if draw.random() < 0.02 else w for w in common)) for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(map(tuple, near_text.near_duplicates(documents).collect()))
    monkeypatch.setattr(near_text, "BLOCK_SHINGLES", 4000)
    assert sorted(map(tuple, near_text.near_duplicates(documents).collect())) == whole


def test_pages_of_one_template_are_compared_in_time_close_to_their_number():
    def seconds(n):
        page = "all of these pages say the same thing about item {} and nothing else that differs from the other pages here"
        table = pa.table({"doc_id": range(n), "text": [page.format(f"number{i}") for i in range(n)],
                          "block": [0] * n, "low": [0] * n, "high": [0] * n})
        begin = time.perf_counter()
        assert near_text._links_in_cluster(5, 80)(table) is None
        return time.perf_counter() - begin

    seconds(100)
    assert seconds(16_000) < 16 * seconds(2000)
