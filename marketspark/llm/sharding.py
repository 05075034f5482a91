"""Shards that are even in bytes, words and rows at once.

Equal texts stay together unless they are too many for that.  Texts are first gathered by hash into
a fixed number of parcels; vector bin packing then places the parcels, heaviest first, each in the
shard whose remaining room points most in the parcel's direction.  The number of parcels depends on the
number of shards alone, so the placement is small whatever the size of the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.tables import texts
from marketspark.plans.storage import cut_lineage

#: Parcels of small groups for each shard; a group heavier than such a parcel is a parcel of its own.
PARCELS = 512
#: A group heavier than this share of a shard, in bytes, words or rows, is cut into parcels of their own, by document.
WHOLE_SHARE = 0.25
#: How much bytes, words and rows count when a place is chosen.
WEIGHTS = np.array([8.0, 1.0, 1.0])


def place(parcels: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each parcel (bytes, words, rows), so that all three are even."""
    size = parcels / np.maximum(parcels.sum(axis=0), 1) * shards
    room = np.ones((shards, size.shape[1]))
    chosen = np.zeros(len(size), dtype=np.int64)
    for i in np.argsort(-size[:, 0], kind="stable"):
        chosen[i] = int(np.argmax((room * WEIGHTS) @ size[i]))
        room[chosen[i]] -= size[i]
    return chosen


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """A shard and a place in it for every document.

    Returns doc_id, size (bytes of the text, null as none, plus one), text_crc32, law ("bytes":
    what is even first of all), shard, slot (0, 1, ... in the shard) and grown_shard (null, as this
    law moves documents freely when shards are added).  Repeated rows are placed each.
    """
    spark = documents.sparkSession
    rows = cut_lineage(texts(documents).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("words"), F.unhex(F.md5("text")).alias("digest")), "shards")
    amounts = [F.sum("size"), F.sum("words"), F.count(F.lit(1))]
    totals = [max(total or 0, 1) for total in rows.agg(*amounts).first()]
    # At most PARCELS * shards groups can be this heavy in each of the three.
    heavy = rows.groupBy("digest").agg(F.greatest(*(
        amount / F.lit(total) for amount, total in zip(amounts, totals))).alias("share")).where(
        F.col("share") * F.lit(PARCELS * shards) > 1)
    cuts = F.when(F.col("share") > WHOLE_SHARE / shards,
                  F.ceil(F.col("share") * F.lit(PARCELS / 8 * shards))).otherwise(1)
    heavy = cut_lineage(heavy.select(F.col("digest").alias("heavy"), cuts.alias("cuts")), "shards")
    piece = F.pmod(F.xxhash64("doc_id", "heavy"), F.col("cuts"))
    small = F.pmod(F.xxhash64("digest"), F.lit(PARCELS * shards))
    in_parcels = rows.join(F.broadcast(heavy), F.col("digest") == F.col("heavy"), "left").withColumn(
        "parcel", F.when(F.col("heavy").isNull(), F.struct(F.lit(None).cast("binary").alias("group"), small.alias("part")))
        .otherwise(F.struct(F.col("heavy").alias("group"), piece.alias("part")))).drop("heavy", "cuts", "digest")
    parcels = in_parcels.groupBy("parcel").agg(*amounts).collect()
    parcels.sort(key=lambda r: (r[0].group or b"", r[0].part))
    sizes = np.array([r[1:] for r in parcels], dtype=np.float64).reshape(-1, 3)
    filled, placed = [0] * shards, []
    for row, shard in zip(parcels, place(sizes, shards).tolist()):
        placed.append((row[0], shard, filled[shard]))
        filled[shard] += row[3]
    places = spark.createDataFrame(placed, "parcel struct<group: binary, part: bigint>, shard int, before long")
    inside = F.row_number().over(Window.partitionBy("parcel").orderBy("doc_id", "text_crc32", "size")) - 1
    spot = F.col("parcel").eqNullSafe(F.col("at"))
    return in_parcels.withColumn("inside", inside).join(
        F.broadcast(places.withColumnRenamed("parcel", "at")), spot).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("inside")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
