"""Exact duplicates against a stored index of text digests.

The index is a table bucketed and sorted by digest, so new digests meet the stored ones in a
sort-merge join that leaves the stored side where it lies.  Each run appends only digests that the
index lacks, each with the document that stays for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.tables import texts
from marketspark.plans.storage import cut_lineage

#: Characters that do not count when texts are compared: space, tab, line feed, vertical tab, form feed, return.
IGNORED = r"[\x20\x09-\x0D]+"


class DigestIndex:
    """Digests of all texts seen so far, with the document that stays for each."""

    def __init__(self, spark: SparkSession, table: str | None = None, buckets: int = 16):
        """``table`` names a stored index to go on with; a new one is begun if there is none.

        Choose ``buckets`` so that a bucket of the whole index fits a task: about 100 bytes a digest.
        """
        self.spark, self.buckets = spark, buckets
        self.table = table or f"digests_{uuid.uuid4().hex}"

    def read(self) -> DataFrame | None:
        return self.spark.table(self.table) if self.spark.catalog.tableExists(self.table) else None

    def _store(self, groups: DataFrame) -> None:
        (groups.select("digest", "keep_id").repartition(self.buckets, "digest").write.mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))

    def add(self, documents: DataFrame) -> DataFrame:
        """Append the new digests among ``documents``; return every row with the document that stays for it.

        Texts are equal when they are the same without white space; null counts as empty.  Of equal
        new texts the longest stays (code points of the original), then the smallest doc_id; one
        that the index holds already stays before any new one.  Returns doc_id, keep_id, group_size
        (rows of this call with that text), kept and text_sha256.
        """
        digest = F.sha2(F.regexp_replace("text", IGNORED, ""), 256)
        rows = cut_lineage(texts(documents).select(
            "doc_id", F.unhex(digest).alias("digest"), F.char_length("text").cast("long").alias("length")), "exact")
        groups = rows.groupBy("digest").agg(
            F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id"))["doc_id"].alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"))
        if self.read() is None:
            self._store(groups.limit(0))
        self._store(groups.hint("merge").join(self.read().select("digest"), "digest", "left_anti"))
        # Stored apart, so that a text with a large share of all rows can be split in the last join.
        stays = cut_lineage(self.read().hint("merge").join(groups.select("digest", "group_size"), "digest"), "exact")
        return rows.join(stays, "digest").select(
            "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def within(documents: DataFrame) -> DataFrame:
    """What :meth:`DigestIndex.add` returns for ``documents`` alone, with an index that lasts only for this call."""
    index = DigestIndex(documents.sparkSession)
    found = index.add(documents)
    documents.sparkSession.sql(f"DROP TABLE {index.table}")
    return found
