"""Ready-made runs of the operators over the text tables under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import (byte_pairs, exact, licenses, near_text, near_vectors, packing, secrets,
                             sharding, token_counts, toxicity, vector_search)
from marketspark.llm.tables import read_table


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that the documents name or quote."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and which are longer than 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, root, "documents"), model)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_text.near_duplicates(read_table(spark, root, "documents"), width=3, percent=85)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.98 or more."""
    return near_vectors.near_vectors(read_table(spark, root, "embeddings"), min_cosine=0.98)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.decode_and_digest(byte_pairs.encode(read_table(spark, root, "documents"), ranks), ranks)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 16,384 characters."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of even size."""
    return sharding.assign_shards(read_table(spark, root, "documents"), shards=8)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones that are not held out."""
    documents = read_table(spark, root, "documents")
    return toxicity.score_toxicity(documents, toxicity.train(documents, read_table(spark, root, "labels")))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays for each text, by a new index of digests."""
    return exact.within(read_table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the documents, with the parts of credentials linked."""
    return secrets.find_secrets(read_table(spark, root, "documents"))


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest whole-number inner product for every twentieth one."""
    vectors = vector_search.whole_components(read_table(spark, root, "embeddings"))
    return vector_search.highest_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
