"""Comparing the rows of one group with each other, however large the group is.

A group that is too heavy for one task is cut into blocks, and every two blocks meet in one
task, so that each pair of rows is compared exactly once and no task holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_blocks(rows: DataFrame, group: str, row_id: str, weight: str, limit: int) -> DataFrame:
    """``rows`` of groups with two or more rows, repeated for every pair of blocks they belong to.

    Adds ``low`` and ``high`` (the two blocks that meet) and ``block`` (the row's own).  Blocks
    weigh about ``limit``.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("members"), F.sum(weight).alias("total"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(limit))).cast("int")
    wanted = sizes.where("members > 1").select(group, blocks.alias("blocks"))
    mine = F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int")
    return (rows.join(wanted, group).withColumn("block", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))


def map_groups(rows: DataFrame, keys: list[str], compare: Callable[[pa.Table], pa.RecordBatch | None],
               schema: str) -> DataFrame:
    """Run ``compare`` on the rows of each group of ``keys``; a task streams over many groups.

    Only one group is held at a time, so many small groups cost no Spark call each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        last = None

        def ready() -> Iterator[pa.RecordBatch]:
            out = compare(pa.concat_tables(held)) if held else None
            for at in range(0, out.num_rows if out is not None else 0, 1024):
                yield out.slice(at, 1024)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            names = list(zip(*(table.column(k).to_pylist() for k in keys)))
            begin = 0
            for i, name in enumerate(names):
                if name != last:
                    if i > begin:
                        held.append(table.slice(begin, i - begin))
                    yield from ready()
                    held, last, begin = [], name, i
            if len(names) > begin:
                held.append(table.slice(begin))
        yield from ready()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
