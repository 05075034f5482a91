"""Typed bulk loading: declared schemas, column defaults and redelivery removal.

A raw input may omit columns that have a declared default (times default to
the load time, statuses to their initial value, counters to zero); an
omitted column without a default becomes null.  A value that is present is
kept as given, also when it is null.  The one exception is the purchase
feed, whose null purchase time means "at arrival" and takes ingested_at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.time import DEFAULT_AS_OF, ts_literal
from marketspark.sources.marketplace import Marketplace, distinct_purchases, table_path
from marketspark.sources.schemas import SCHEMAS

#: Declared defaults of omitted columns: "now" stands for the load time,
#: "arrival" for the row's ingested_at where it has one.
DEFAULTS = {
    ("users", "registered_at"): "now",
    ("listings", "listed_at"): "now",
    ("listings", "status"): "Activa",
    ("offers", "offered_at"): "now",
    ("offers", "status"): "Pendiente",
    ("loans", "requested_at"): "now",
    ("loans", "status"): "Solicitado",
    ("purchases", "purchased_at"): "arrival",
    ("purchases", "ingested_at"): "now",
    ("barters", "proposed_at"): "now",
    ("barters", "status"): "Pendiente",
    ("sanctions", "started_at"): "now",
    ("sanctions", "status"): "Vigente",
    ("sanction_requests", "requested_at"): "now",
}
#: Defaults of omitted fields inside role structs.
STRUCT_DEFAULTS = {
    ("users", "admin", "assigned_at"): "now",
    ("users", "seller", "completed_sales"): 0,
}


def _default(value, dtype: T.DataType, as_of: str, present: set[str] = frozenset()) -> Column:
    if value == "arrival" and "ingested_at" in present:
        return F.coalesce(F.col("ingested_at").cast(dtype), ts_literal(as_of))
    if value in ("now", "arrival"):
        return ts_literal(as_of)
    if value is None:
        return F.lit(None).cast(dtype)
    return F.lit(value).cast(dtype)


def load_with_defaults(df: DataFrame, table: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``df`` shaped to the declared schema of ``table``, omitted columns defaulted."""
    schema = SCHEMAS[table]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present and isinstance(field.dataType, T.StructType):
            src_fields = {f.name for f in df.schema[field.name].dataType.fields}
            parts = []
            for sub in field.dataType.fields:
                if sub.name in src_fields:
                    parts.append(F.col(field.name).getField(sub.name).cast(sub.dataType).alias(sub.name))
                else:
                    dv = STRUCT_DEFAULTS.get((table, field.name, sub.name))
                    parts.append(_default(dv, sub.dataType, as_of).alias(sub.name))
            cols.append(F.when(F.col(field.name).isNull(), F.lit(None).cast(field.dataType))
                        .otherwise(F.struct(*parts)).alias(field.name))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            dv = DEFAULTS.get((table, field.name))
            cols.append(_default(dv, field.dataType, as_of, present).alias(field.name))
    out = df.select(*cols)
    if table == "purchases":
        out = distinct_purchases(out)
    return out


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
             as_of: str = DEFAULT_AS_OF, **options) -> DataFrame:
    """Read a raw export (Parquet, CSV or JSON) and load it as ``table``."""
    reader = spark.read.options(**options)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "csv":
        df = reader.option("header", "true").csv(path)
    elif fmt == "json":
        df = reader.json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return load_with_defaults(df, table, as_of)


def load_purchases(purchases: DataFrame) -> DataFrame:
    """Stored purchases: one row per purchase_id, time defaulted to arrival."""
    return load_with_defaults(purchases, "purchases")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_marketplace(spark: SparkSession, raw_root: str, out_root: str,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load every raw table under ``raw_root`` into stored tables under ``out_root``.

    Returns one row per table with the rows read and the rows stored (they
    differ only where redelivered purchases were removed).
    """
    rows = []
    for table in SCHEMAS:
        raw = spark.read.parquet(table_path(raw_root, table))
        stored = write_table(load_with_defaults(raw, table, as_of), table_path(out_root, table))
        rows_read = raw.agg(F.count(F.lit(1))).scalar()
        rows.append(stored.agg(F.count(F.lit(1)).alias("rows_stored")).select(
            F.lit(table).alias("table_name"), rows_read.alias("rows_read"), "rows_stored"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def stored_marketplace(m: Marketplace) -> Marketplace:
    """The bundle as stored: purchases reduced to one row per purchase_id."""
    return m.with_tables(purchases=m.stored_purchases())
