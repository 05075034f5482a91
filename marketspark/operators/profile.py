"""Column profiles of every table: row, null and distinct counts.

The exact profile counts distinct values with ``count(DISTINCT ...)``; the
fast profile builds one HyperLogLog sketch per column (``hll_sketch_agg``)
in a single pass, merging small binary sketches instead of shuffling values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.sources.marketplace import Marketplace


def atomic_columns(df: DataFrame) -> list[tuple[str, F.Column]]:
    """(name, column) of atomic columns; struct fields as parent.field; lists left out."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StructType):
            for sub in field.dataType.fields:
                if not isinstance(sub.dataType, (T.ArrayType, T.MapType, T.StructType)):
                    out.append((f"{field.name}.{sub.name}", F.col(field.name).getField(sub.name)))
        elif not isinstance(field.dataType, (T.ArrayType, T.MapType)):
            out.append((field.name, F.col(field.name)))
    return out


def _cells(df: DataFrame) -> DataFrame:
    """One (column_name, value) row per cell of the atomic columns, values as text.

    The text form is one-to-one for every atomic type in the tables (integers,
    decimals of one scale, timestamps, strings), so distinct counts are kept.
    Texts of more than 64 bytes are replaced by their SHA-256 digest, so that no long text moves.
    """
    schema = df.schema

    def short(column: str, value: F.Column) -> F.Column:
        parent, _, field = column.partition(".")
        kind = schema[parent].dataType[field].dataType if field else schema[parent].dataType
        if kind != T.StringType():
            return value.cast("string")
        return F.when(F.octet_length(value) > 64, F.sha2(value, 256)).otherwise(value)

    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), short(c, v).alias("value")) for c, v in atomic_columns(df)])
    return df.select(F.inline(cells))


def _finish(name: str, df: DataFrame, per_column: DataFrame) -> DataFrame:
    """One row for each column, also of an empty table."""
    rows = df.agg(F.count(F.lit(1))).scalar()
    columns = df.sparkSession.createDataFrame([(c,) for c, _ in atomic_columns(df)], "column_name string")
    count = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("non_null", "distinct_count")}
    return columns.join(per_column, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", rows.alias("row_count"),
        (rows - count["non_null"]).alias("null_count"), count["distinct_count"].alias("distinct_count"))


def table_statistics(m: Marketplace) -> DataFrame:
    """Exact profile: rows, nulls and distinct values per column of every table.

    Cells are first reduced to distinct (column, value) pairs by a partial and
    final aggregation, then counted per column.
    """
    parts = []
    for name, df in m.tables().items():
        values = (_cells(df).groupBy("column_name", "value")
                  .agg(F.count(F.lit(1)).alias("n")))
        per_column = values.groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
            F.count("value").alias("distinct_count"))
        parts.append(_finish(name, df, per_column))
    return _union(parts)


def approx_distinct(col: F.Column, lg_config_k: int = 14) -> F.Column:
    """HyperLogLog estimate of distinct non-null values (about 0.8% error at lgK 14).

    Sketches take integers and strings; other atomic values are hashed through
    their text form, which is one-to-one for decimals, dates and timestamps.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col.cast("string"), lg_config_k))


def column_sketches(name: str, df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Row and value counts and a HyperLogLog sketch of every atomic column; sketches of several parts can be merged.

    Sketches pass over empty strings, so every value is counted with a letter before it.
    """
    return _cells(df).groupBy(F.lit(name).alias("table_name"), "column_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("value").alias("non_null"),
        F.hll_sketch_agg(F.concat(F.lit("="), "value"), lg_config_k).alias("sketch"))


def approx_table_statistics(m: Marketplace, lg_config_k: int = 14) -> DataFrame:
    """Profile with approximate distinct counts from HyperLogLog sketches."""
    return _union([_finish(name, df, column_sketches(name, df, lg_config_k).select(
        "column_name", "non_null", F.hll_sketch_estimate("sketch").alias("distinct_count"))) for name, df in m.tables().items()])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql() -> str:
    from marketspark.sources.schemas import SCHEMAS

    parts = []
    for table, schema in SCHEMAS.items():
        for field in schema.fields:
            names = ([f"{field.name}.{s.name}" for s in field.dataType.fields]
                     if isinstance(field.dataType, T.StructType)
                     else [] if isinstance(field.dataType, T.ArrayType) else [field.name])
            for n in names:
                parts.append(
                    f"SELECT '{table}' AS table_name, '{n}' AS column_name, count(*) AS row_count, "
                    f"count(*) - count({n}) AS null_count, count(DISTINCT {n}) AS distinct_count "
                    f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


# Plain SQL statement of the exact profile, over views named like the tables;
# the test suite runs it in DuckDB to check table_statistics.
TABLE_STATISTICS_SQL = _profile_sql()
