"""Stored tables: clustered layouts and all-or-nothing published versions.

Parquet has no transactions, so a change that touches several tables (a
sanction run changes sanctions and loans) writes every changed table into a
new version folder first, and publishes the version by writing its commit
marker last.  Readers only open committed versions; an interrupted run
leaves an uncommitted folder that nobody reads.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMMIT_MARKER = "_COMMITTED"


def write_clustered(df: DataFrame, name: str, path: str, bucket_by: str, sort_by: list[str],
                    buckets: int) -> DataFrame:
    """Store ``df`` bucketed by ``bucket_by`` and sorted by ``sort_by`` at ``path``.

    Bucketing lets later joins and aggregations on ``bucket_by`` skip the
    shuffle; sorting inside buckets gives tight Parquet min/max statistics for
    filters on the sort columns.  Rows are gathered by bucket first, so that a bucket is one file,
    or a few where one key fills it; an earlier table of that name is replaced.
    """
    (df.hint("rebalance", F.col(bucket_by)).write.mode("overwrite").format("parquet").bucketBy(buckets, bucket_by)
     .sortBy(*sort_by).option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def append_clustered(df: DataFrame, name: str) -> DataFrame:
    """Add rows to a table that :func:`write_clustered` stored, in its own buckets and order; return the table."""
    spark = df.sparkSession
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    (bucket_by,), sort_by = (described[c].strip("[]").replace("`", "").split(", ") for c in ("Bucket Columns", "Sort Columns"))
    (df.select(*spark.table(name).columns).hint("rebalance", F.col(bucket_by)).write.mode("append").format("parquet")
     .bucketBy(int(described["Num Buckets"]), bucket_by).sortBy(*sort_by).saveAsTable(name))
    return spark.table(name)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def publish_version(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as one new version under ``root``; return the version id.

    The commit marker is written after every table, so the version becomes
    visible all at once or not at all.
    """
    version = f"v-{uuid.uuid4().hex}"
    folder = os.path.join(root, version)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, name))
    fs, _, jvm = _hadoop_fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, COMMIT_MARKER))).close()
    return version


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    fs, p, jvm = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
        if name.startswith("v-") and fs.exists(marker):
            found.append((status.getModificationTime(), name))
    return [name for _, name in sorted(found)]


def read_version(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Read table ``name`` from ``version`` (default: the latest committed one)."""
    if version is None:
        versions = committed_versions(spark, root)
        if not versions:
            raise FileNotFoundError(f"no committed version under {root}")
        version = versions[-1]
    return spark.read.parquet(os.path.join(root, version, name))


RUNS_FOLDER = "_runs"


def append_run(spark: SparkSession, root: str, tables: dict[str, DataFrame],
               run_id: str | None = None) -> str:
    """Append ``tables`` to the append-only tables under ``root`` as one run.

    Each table's rows go to ``root/<table>/run_id=<id>``; the run counts only
    once its marker ``root/_runs/<id>`` exists, which is written last.  A
    failed run is never read, and rerunning it writes a new run id.
    """
    run_id = run_id or uuid.uuid4().hex
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(root, name, f"run_id={run_id}"))
    fs, _, jvm = _hadoop_fs(spark, root)
    fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(root, RUNS_FOLDER, run_id))).close()
    return run_id


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    fs, _, jvm = _hadoop_fs(spark, root)
    marker_dir = jvm.org.apache.hadoop.fs.Path(os.path.join(root, RUNS_FOLDER))
    if not fs.exists(marker_dir):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(marker_dir))


def read_appended(spark: SparkSession, root: str, name: str, schema: StructType | str,
                  only: Collection[str] | None = None) -> DataFrame:
    """Rows of the committed runs of append-only table ``name`` (empty when none), or of the runs ``only``.

    Adds ``run_id``.  The runs are listed once, however many there are, and Spark lists their files.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = StructType(schema.fields + [StructField("run_id", StringType())])
    folder = os.path.join(root, name)
    fs, path, _ = _hadoop_fs(spark, folder)
    runs = committed_runs(spark, root) if fs.exists(path) else []
    if only is not None:
        runs = [run for run in runs if run in only]
    if not runs:
        return spark.createDataFrame([], schema)
    committed = ", ".join("'" + run.replace("'", "\\'") + "'" for run in runs)
    return spark.read.schema(schema).parquet(folder).where(f"run_id IN ({committed})")


IDS_FOLDER = "_ids"


def _create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file that holds ``text`` at once; false if it exists, also if another writer was faster."""
    fs, target, jvm = _hadoop_fs(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(os.path.join(os.path.dirname(path), f".{uuid.uuid4().hex}"))
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getScheme() != "file":
            return fs.rename(draft, target)
        # Local file systems replace the target of a renaming, but not that of a link.
        os.link(draft.toUri().getPath(), target.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(draft, False)


def reserve_ids(spark: SparkSession, root: str, name: str, count: int, after: Callable[[], int] = lambda: 0) -> int:
    """The first of ``count`` ids of table ``name`` that no other run gets, also one that runs at the same time.

    The first reservation begins above ``after()``.  Ids that a failed run had reserved stay unused.
    On a file system other than local disks and HDFS, renaming must fail where the target exists.
    """
    folder = os.path.join(root, IDS_FOLDER, name)
    fs, path, jvm = _hadoop_fs(spark, folder)
    fs.mkdirs(path)
    while True:
        taken = [s.getPath().getName() for s in fs.listStatus(path)]
        latest = max((int(t) for t in taken if t.isdigit()), default=None)
        if latest is None:
            first = after() + 1
        else:
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(path, str(latest)))
            first = int(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
        if count < 1 or _create_once(spark, os.path.join(folder, str(first)), str(first + count)):
            return first
