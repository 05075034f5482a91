"""Stream sources, idempotent sinks and result readers shared by the stream jobs.

Sinks written from ``foreachBatch`` put each micro-batch into its own
``batch_id=N`` folder and overwrite that folder, so a batch replayed after a
restart replaces its own output instead of adding rows twice.  Aggregating
streams run in update mode: each batch writes the keys it changed, and the
current result is the last written row of every key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketspark.sources.marketplace import table_path
from marketspark.sources.schemas import SCHEMAS

BATCH_COLUMN = "batch_id"


def _stream_path(spark: SparkSession, path: str) -> str:
    """A folder streams as is; a one-file dataset streams through a glob matching it.

    The file source needs a folder as its base path, but takes a glob pattern
    without one; ``name.parque[t]`` matches exactly the file ``name.parquet``.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream of ``table`` rows."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def stream_from_root(spark: SparkSession, root: str, table: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(root, table), table, max_files_per_trigger)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{BATCH_COLUMN}={batch_id}"))


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``.

    A folder that no batch has written yet reads as an empty table.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most recent row of every key from an update-mode change log."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (changes.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
            .drop("__rn", BATCH_COLUMN))


def _batches(spark: SparkSession, folder: str, complete: bool = False) -> list[int]:
    """Ids of the batches under ``folder``, if wanted only of those that were written to their end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
    named = [p for p in found if p.getName().startswith(f"{BATCH_COLUMN}=")]
    return sorted(int(p.getName().split("=")[1]) for p in named
                  if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def read_latest(spark: SparkSession, folder: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The current row of every key of a change log written by :func:`start_update_sink`.

    Reads the newest folded state and the batches after it, so the cost follows the number of keys.
    """
    folded = _folded(folder)
    states = _batches(spark, folded, complete=True)
    rows = spark.createDataFrame([], schema)
    newer = [b for b in _batches(spark, folder) if not states or b > states[-1]]
    for base, batches in ((folded, states[-1:]), (folder, newer)):
        if batches:
            paths = [os.path.join(base, f"{BATCH_COLUMN}={b}") for b in batches]
            rows = rows.unionByName(spark.read.schema(schema).option("basePath", base).parquet(*paths))
    return latest_per_key(rows, keys)


def _folded(folder: str) -> str:
    return folder.rstrip("/") + "-folded"


#: Batches after which the changes are folded into one state.
FOLD_EVERY = 50


def start_update_sink(df: DataFrame, folder: str, checkpoint: str, keys: Sequence[str],
                      trigger: dict | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode into a batch-keyed change log.

    Every :data:`FOLD_EVERY` batches the current row of each key is written as one new state beside the log.
    A state counts once it is complete; a crash on the way leaves the one before it in use.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder, batch_id)
        if (batch_id + 1) % FOLD_EVERY == 0:
            spark = batch.sparkSession
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema) + f", {BATCH_COLUMN} long"
            write_batch(read_latest(spark, folder, schema, keys), _folded(folder), batch_id)

    return _start(df.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def start_batch_sink(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Run an append-mode stream through ``handler(batch, batch_id)``."""
    return _start(df.writeStream.outputMode("append").foreachBatch(handler), checkpoint, trigger)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
