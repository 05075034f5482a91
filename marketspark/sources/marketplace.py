"""The marketplace bundle: one lazily read DataFrame per raw table.

Nothing is read until an action runs, and every query prunes the columns it
needs, so building the bundle costs only file listing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.time import effective_purchase_time
from marketspark.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset each)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Marketplace:
    """Immutable bundle of the marketplace tables as DataFrames."""

    universities: DataFrame
    courses: DataFrame
    users: DataFrame
    listings: DataFrame
    products: DataFrame
    services: DataFrame
    purchases: DataFrame
    offers: DataFrame
    loans: DataFrame
    barters: DataFrame
    sanctions: DataFrame
    sanction_requests: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Marketplace":
        """A new bundle with some tables replaced."""
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    # Role views: a user holds a role when the role's struct is not null.
    def sellers(self) -> DataFrame:
        return self.users.where(F.col("seller").isNotNull())

    def buyers(self) -> DataFrame:
        return self.users.where(F.col("buyer").isNotNull())

    def admins(self) -> DataFrame:
        return self.users.where(F.col("admin").isNotNull())

    def stored_purchases(self, *columns: str) -> DataFrame:
        """Purchases as stored: one row per purchase_id, time defaulted.

        With ``columns``, only those columns (purchase_id is always kept).
        """
        return distinct_purchases(self.purchases, columns or None)

    def register_views(self, prefix: str = "") -> None:
        """Expose every table as a temporary view for SQL users."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def read_marketplace(spark: SparkSession, root: str) -> Marketplace:
    """Bundle of the twelve raw tables stored under ``root``."""
    return Marketplace(**{name: read_table(spark, root, name) for name in SCHEMAS})


def distinct_purchases(purchases: DataFrame, columns=None) -> DataFrame:
    """One row per purchase_id; a missing purchase time takes the arrival time.

    The feed redelivers purchases as identical copies, so the distinct rows of
    the needed columns (purchase_id among them) are exactly one row per
    purchase.  Only those columns are read, and the hash aggregation that
    removes copies is keyed on them, purchase_id spreading it evenly even when
    a listing or buyer is hot.
    """
    cols = list(columns) if columns else list(purchases.columns)
    if "purchase_id" not in cols:
        cols = ["purchase_id"] + cols
    read = cols + (["ingested_at"] if "purchased_at" in cols and "ingested_at" not in cols else [])
    out = purchases.select(*read).distinct()
    if "purchased_at" in cols:
        out = out.withColumn("purchased_at", effective_purchase_time())
    return out.select(*cols)
