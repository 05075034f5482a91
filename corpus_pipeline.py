"""Prepare a corpus for training: clean documents out of raw ones, packed into sequences.

Each stage takes the documents that the one before it kept and returns them with the same
columns; the last returns the packed sequences.  Every stage is written to the shared folder and read again,
so a run that loses executors repeats at most one stage.

Rows without a doc_id are documents too: they are judged by their text, and those with equal texts as one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import exact, near_text, packing, secrets, toxicity
from marketspark.llm.tables import read_table
from marketspark.plans.storage import cut_lineage


def _only(documents: DataFrame, keep: Callable[[DataFrame], DataFrame], once: bool = False) -> DataFrame:
    """The rows of ``documents`` whose doc_id ``keep`` returns, ``once`` for each document if so wanted.

    For rows without a doc_id, ``keep`` gets a hash of their text in its place; they are returned without one.
    """
    name = F.coalesce(F.col("doc_id"), F.xxhash64(F.coalesce(F.col("text"), F.lit(""))))
    kept = keep(documents.withColumn("doc_id", name)).select(F.col("doc_id").alias("name"))
    # The rows travel as one value, so that no column of theirs can clash with the name.
    named = documents.select(name.alias("name"), F.struct(*documents.columns).alias("row")).join(kept, "name", "left_semi")
    return (named.dropDuplicates(["name"]) if once else named).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic words."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return _only(docs, lambda named: toxicity.score_toxicity(named, model).where("predicted = 0"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text, and one row of every document."""
    return _only(docs, lambda named: exact.within(named).where("kept"), once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles."""
    return _only(docs, lambda named: near_text.near_duplicates(named).where("kept"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    masked = secrets.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 16,384 characters that hold all documents."""
    return packing.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("secrets", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), "corpus")
    return docs
