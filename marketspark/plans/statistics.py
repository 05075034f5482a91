"""Column statistics of append-only tables, kept up to date from new runs only.

The statistics are stored as sketches that can be merged, together with the runs that they cover.  A refresh reads the
runs that came since, merges their sketches into the stored ones and publishes both as one version.  If two
refreshes run at once, the later version counts; runs that it does not cover are read by the next refresh.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.profile import atomic_columns, column_sketches
from marketspark.sources import store
from marketspark.sources.schemas import SCHEMAS

#: Folder of the statistics under the root of the tables that they describe.
FOLDER = "_statistics"


def refresh_statistics(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Rows, nulls and approximate distinct values of every column of the appended tables under ``root``.

    Reads only runs that no earlier refresh covered.  Row and null counts are exact; distinct counts are within
    about 2% at ``lg_config_k`` 14, which must stay the same for one store.  A table without rows has a row of zeros for each column.
    """
    folder = os.path.join(root, FOLDER)
    latest = store.committed_versions(spark, folder)[-1:]
    covered = {r.run_id for v in latest for r in store.read_version(spark, folder, "runs", v).collect()}
    new = sorted(set(store.committed_runs(spark, root)) - covered)
    if new or not latest:
        parts = [store.read_version(spark, folder, "columns", v) for v in latest]
        for name, schema in SCHEMAS.items():
            parts.append(column_sketches(name, store.read_appended(spark, root, name, schema, only=new).drop("run_id"), lg_config_k))
        merged = reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name").agg(
            F.sum("row_count").alias("row_count"), F.sum("non_null").alias("non_null"), F.hll_union_agg("sketch").alias("sketch"))
        runs = spark.createDataFrame([(run,) for run in sorted(covered) + new], "run_id string")
        latest = [store.publish_version(spark, folder, {"columns": merged, "runs": runs})]
    known = store.read_version(spark, folder, "columns", latest[0])
    names = [(table, column) for table, schema in SCHEMAS.items()
             for column, _ in atomic_columns(spark.createDataFrame([], schema))]
    none = F.lit(0).cast("long")
    rows = F.coalesce("row_count", none)
    return spark.createDataFrame(names, "table_name string, column_name string").join(known, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", rows.alias("row_count"), (rows - F.coalesce("non_null", none)).alias("null_count"),
        F.coalesce(F.hll_sketch_estimate("sketch"), none).alias("distinct_count"))
