"""Exact search for the highest inner products, by histograms of all scores.

Every query is scored against every vector, block by block.  Each pass counts the scores of a query in
equal steps and narrows the range that holds its k-th highest score, until that score is known exactly; a last
pass picks the vectors above it and, of those that tie with it, the smallest ids.  Only counts and
the found vectors leave a block, so neither a query with many ties nor a popular vector burdens one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.plans.storage import cut_lineage

#: Queries and vectors that meet in one task; 64 components of 8 bytes make 32 and 8 MB of them.
BLOCK_QUERIES, BLOCK_VECTORS = 65_536, 16_384
#: Steps that one pass cuts a range of scores into.
STEPS = 256
#: Scores beyond this count as this.
HIGHEST = 2**61


def whole_components(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``vector``: every component times ``scale``, rounded down.

    Rows take no part whose id is null, or whose vector is null or empty or has a null or infinite
    component.  Of rows that repeat a vec_id the smallest vector counts.
    """
    vector = F.transform("embedding", lambda x: _floor(x.cast("double") * scale))
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.min(vector).alias("vector"))


def _floor(x: Column) -> Column:
    # floor() gives a long, which large doubles do not fit.
    return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scores(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Scores of some queries at a time with all vectors, and which of them count: not a query's own."""
    ids, asked = vectors.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
    a, b = _matrix(queries), _matrix(vectors)
    exact = a.shape[1] * np.abs(a).max() * np.abs(b).max() < 2.0**53
    if not exact:
        a, b = (np.frompyfunc(int, 1, 1)(m) for m in (a, b))
    step = max(1, 2**22 // len(b))
    for at in range(0, len(a), step):
        some = slice(at, at + step)
        found = a[some] @ b.T
        yield some, (found if exact else np.clip(found, -HIGHEST, HIGHEST)).astype(np.int64), asked[some, None] != ids


def _count_scores(width: int):
    def count(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """How many scores fall in each step, from the highest step down until ``need`` scores are counted."""
        ids, low, need = (queries.column(c).to_numpy() for c in ("query_id", "low", "need"))
        found = []
        for some, score, other in _scores(queries, vectors) if len(queries) and len(vectors) else ():
            step = (score - low[some, None]) // width
            row, column = np.nonzero(other & (step >= 0) & (step < STEPS))
            n = np.bincount(row * STEPS + step[row, column], minlength=len(score) * STEPS).reshape(-1, STEPS)
            above = n[:, ::-1].cumsum(axis=1)[:, ::-1] - n
            row, step = np.nonzero((n > 0) & (above < need[some, None]))
            found.append((ids[some][row], step, n[row, step]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "step", "n"])

    return count


def _pick(queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """Vectors above the k-th highest score, and the first ``need`` of those that tie with it."""
    vectors = vectors.sort_by("vec_id")
    ids, low, need = (queries.column(c).to_numpy() for c in ("query_id", "low", "need"))
    found = []
    for some, score, other in _scores(queries, vectors) if len(queries) and len(vectors) else ():
        ties = other & (score == low[some, None])
        row, column = np.nonzero((other & (score > low[some, None])) | (ties & (ties.cumsum(axis=1) <= need[some, None])))
        found.append((ids[some][row], vectors.column("vec_id").to_numpy()[column], score[row, column]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, all if there are fewer.

    ``vectors`` has vec_id and vector, ``queries`` the same columns; ids are unique and components whole
    numbers held as doubles.  A query is not compared with the vector of its own id, nor with vectors of another length.
    Returns query_id, rank (from 1), vec_id and score; of equal scores the smaller vec_id comes first.
    Without queries or vectors the result is empty.
    """
    vectors = cut_lineage(vectors.select("vec_id", "vector"), "vector-search")
    queries = cut_lineage(queries.select(F.col("vec_id").alias("query_id"), "vector"), "vector-search")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    (n, longest), (n_queries, longest_query) = (
        df.agg(F.count(F.lit(1)), F.coalesce(F.max(norm), F.lit(0.0))).first() for df in (vectors, queries))
    blocks, query_blocks = max(1, ceil(n / BLOCK_VECTORS)), max(1, ceil(n_queries / BLOCK_QUERIES))
    bound = int(min(longest * longest_query * 1.001 + 1, HIGHEST))
    width = 1
    while width * STEPS < 2 * bound + 1:
        width *= STEPS

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    held = vectors.select("*", F.size("vector").alias("size"), every(query_blocks).alias("asking"),
                          F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).groupBy("size", "asking", "block")

    def meet(state: DataFrame, work, schema: str) -> DataFrame:
        asked = queries.join(state, "query_id").select(
            "*", F.size("vector").alias("size"), F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).alias("asking"),
            every(blocks).alias("block"))
        return asked.groupBy("size", "asking", "block").cogroup(held).applyInArrow(work, schema)

    state = queries.select("query_id", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))
    while True:
        counts = meet(state, _count_scores(width), "query_id long, step long, n long").groupBy("query_id", "step").agg(
            F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("step"))
        placed = counts.join(state, "query_id").select(
            "query_id", "low", "step", "n", F.sum("n").over(down).alias("reached"),
            F.least("need", F.sum("n").over(Window.partitionBy("query_id"))).alias("need"))
        state = cut_lineage(placed.where((F.col("reached") >= F.col("need")) & (F.col("reached") - F.col("n") < F.col("need")))
                            .select("query_id", (F.col("low") + F.col("step") * width).alias("low"),
                                    (F.col("need") - F.col("reached") + F.col("n")).alias("need")), "vector-search")
        if width == 1:
            break
        width //= STEPS
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return meet(state, _pick, "query_id long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
