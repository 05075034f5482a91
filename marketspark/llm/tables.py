"""Reading the text tables.

Every operator returns one row per input row and leaves input columns that it
does not need behind, so extra columns cannot clash with its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the whole ``text``; a null text counts as empty."""
    return documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
