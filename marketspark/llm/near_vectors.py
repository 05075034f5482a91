"""Near-duplicate vectors by Euclidean p-stable hashing.

A table projects every normalised vector on random normal directions, shifts and cuts each
projection into steps, and gathers the vectors whose steps all agree.  Cosine 0.98 is a distance
of 0.2 between normalised vectors, where one projection agrees with probability 0.89; with eight projections a
table and 28 tables, a pair at that limit is missed once in two million cases and a closer one less often.
Buckets are found from the keys alone; a vector is sent only to those that it shares, and every gathered pair is
compared by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from marketspark.llm.groups import map_groups, meeting_blocks
from marketspark.llm.words import mix
from marketspark.operators.graph import connected_components
from marketspark.plans.storage import cut_lineage

TABLES, PROJECTIONS, STEP = 28, 8, 1.5
#: Vectors that one block holds.
BLOCK_VECTORS = 4096


def _normalised(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the same length as unit vectors, in double precision."""
    rows = np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def bucket_keys(unit: np.ndarray, seed: int = 7) -> np.ndarray:
    """One bucket number for each vector and table."""
    draw = np.random.default_rng([seed, unit.shape[1]])
    directions = draw.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    shifts = draw.uniform(0, STEP, TABLES * PROJECTIONS)
    steps = np.floor((unit @ directions + shifts) / STEP).astype(np.int64).astype(np.uint64)
    steps = steps.reshape(len(unit), TABLES, PROJECTIONS)
    keys = np.broadcast_to(mix(np.arange(1, TABLES + 1, dtype=np.uint64)), steps.shape[:2])
    for p in range(PROJECTIONS):
        keys = mix(keys + steps[:, :, p])
    return keys.view(np.int64)


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("vector")
        for n in np.unique(column.value_lengths().to_numpy(zero_copy_only=False)):
            same = batch.filter(pa.array(column.value_lengths().to_numpy(zero_copy_only=False) == n))
            keys = bucket_keys(_normalised(same.column("vector")))
            yield pa.RecordBatch.from_arrays(
                [*same.columns, pa.array(list(keys), pa.list_(pa.int64()))], names=[*same.schema.names, "keys"])


def _links_in_bucket(min_cosine: float):
    def links(table: pa.Table) -> pa.RecordBatch | None:
        """How many others each vector links with here and in no earlier table, and links that join them all.

        A row (a, links, b) adds ``links`` to vector a; where b differs from a it also joins the two.
        """
        table = table.combine_chunks()
        ids, copies = table.column("leader").to_numpy(), table.column("copies").to_numpy()
        block, at = table.column("block").to_numpy(), table.column("at")[0].as_py()
        same_block = table.column("low")[0].as_py() == table.column("high")[0].as_py()
        unit = _normalised(table.column("vector").chunk(0))
        keys = table.column("keys").chunk(0).flatten().to_numpy().reshape(len(ids), at)
        group = np.arange(len(ids))
        found = []
        for begin in range(0, len(ids), 512):
            linked = unit[begin:begin + 512] @ unit.T >= min_cosine
            linked &= (block[begin:begin + 512, None] != block) | same_block
            linked[np.arange(len(linked)), np.arange(begin, begin + len(linked))] = False
            for i in np.flatnonzero(linked.any(axis=1)):
                mates, i = np.flatnonzero(linked[i]), i + begin
                fresh = ~(keys[mates] == keys[i]).any(axis=1)
                found.append((ids[i], copies[mates[fresh]].sum(), ids[i]))
                for j in mates[np.unique(group[mates], return_index=True)[1]]:
                    if group[j] != group[i]:
                        found.append((ids[i], 0, ids[j]))
                        group[group == group[j]] = group[i]
        if not found:
            return None
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(found, dtype=np.int64).T],
                                          names=["a", "links", "b"])

    return links


def near_vectors(embeddings: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """The vectors of the same label that each vector is nearly equal to.

    Takes vec_id, embedding and label; two vectors of one length and one label are linked when their cosine
    in double precision is ``min_cosine`` or more.  Returns vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id that links reach) and kept (whether that is the
    vector itself).  A vector that is null, empty or zero, or has a null or infinite component or no
    label, links with nothing.  Equal vectors are compared once and count as many times as they occur.
    """
    kind = "float" if embeddings.schema["embedding"].dataType == ArrayType(FloatType()) else "double"
    vector = F.col("embedding").cast(f"array<{kind}>")
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(whole & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = embeddings.select("vec_id", "label", vector.alias("vector")).withColumn("usable", usable)
    leaders = rows.where("usable").groupBy("label", "vector").agg(
        F.min("vec_id").alias("leader"), F.count(F.lit(1)).alias("copies"))
    hashed = cut_lineage(leaders.mapInArrow(
        _hash_vectors, f"label int, vector array<{kind}>, leader long, copies long, keys array<long>"), "near-vectors")
    # Ids may repeat, so a vector is found again by its id and its value.
    code = F.xxhash64("label", "vector").alias("code")
    buckets = hashed.select("leader", code, "label", F.size("vector").alias("length"), F.posexplode("keys").alias("at", "key")).select(
        "leader", "code", "at", F.xxhash64("label", "length", "key").alias("key"), F.lit(1).alias("weight"))
    shared = meeting_blocks(buckets, "key", "leader", "weight", BLOCK_VECTORS).drop("weight")
    met = shared.join(hashed.select("leader", code, "vector", "copies", F.col("keys").alias("all_keys")), ["leader", "code"]).withColumn(
        "keys", F.slice("all_keys", F.lit(1), F.col("at"))).drop("all_keys")
    links = cut_lineage(map_groups(met, ["key", "low", "high"], _links_in_bucket(min_cosine), "a long, links long, b long"),
                        "near-vectors")
    counts = links.groupBy(F.col("a").alias("leader")).agg(F.sum("links").alias("links"))
    joined = connected_components(links.select("a", "b")).toDF("leader", "smallest")
    found = (hashed.select("label", "vector", "leader", "copies").join(counts, "leader", "left")
             .join(joined, "leader", "left").select(
                 F.col("label").alias("of_label"), F.col("vector").alias("of_vector"),
                 (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                 F.coalesce("smallest", "leader").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, F.col("usable") & (F.col("label") == F.col("of_label"))
                     & (F.col("vector") == F.col("of_vector")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
