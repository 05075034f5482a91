"""Where jobs keep intermediate and output data.

Jobs write only below the shared folder that the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder, so no earlier
output is overwritten or removed.  A local session without that setting
(tests, a laptop) gets a fresh temporary folder; a cluster session without
it is refused, since a machine-local folder would not survive a lost
executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for a local session when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_spark_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="marketspark-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return configured


def _is_spark_subdir(path: str) -> bool:
    # setCheckpointDir adds a per-application sub-folder named by a UUID.
    tail = os.path.basename(path.rstrip("/"))
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "marketspark", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame, job: str = "steps") -> DataFrame:
    """``df`` computed once, written to the shared folder and read back.

    A lost executor then costs a read of the stored files instead of a new run of all that came
    before; unlike a checkpoint of the rows in memory, the plan runs only once.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
