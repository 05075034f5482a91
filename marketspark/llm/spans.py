"""Where regular expressions match, with DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keyed_texts(documents: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and text_key: repeated rows share their key, others do not."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))


def matches(rows: DataFrame, rule: list[str], measure: Callable[[Column], Column] = F.char_length) -> DataFrame:
    """A row for every match of ``pattern`` in ``text``: doc_id, text_key, ``rule`` columns, hit, start and end.

    ``rows`` has one row for each document and rule, ``pattern`` being the rule's.  Matches are
    leftmost and do not overlap.  ``measure`` gives the length of a piece of text in the unit that
    start and end count.  The text is cut at the matches, and the lengths of the pieces add up to
    the positions, so a document costs time in proportion to its length.
    """
    hits = rows.withColumn("hits", F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).where("size(hits) > 0")
    pieces = hits.select("doc_id", "text_key", *rule, F.posexplode(F.arrays_zip(
        "hits", F.split("text", F.col("pattern"), -1).alias("gaps"))).alias("at", "piece")).where("piece.hits is not null")
    sized = pieces.select("doc_id", "text_key", *rule, "at", F.col("piece.hits").alias("hit"),
                          measure(F.col("piece.gaps")).alias("gap"), measure(F.col("piece.hits")).alias("size"))
    before = Window.partitionBy("doc_id", "text_key", *rule).orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    return (sized.repartition("doc_id", "text_key").distinct().withColumn("end", end)
            .withColumn("start", F.col("end") - F.col("size")).drop("at", "gap", "size"))
