"""Ordered computations that scale: running totals, ranks and sequence numbers.

A window with no partition key, or with a hot key, moves all of its rows into
one task.  The helpers here split the order instead:

* ``running_total`` deals the rows into even ranges of the order and stores
  them, so that the ranges stay fixed.  The ranges' sums (a small table) become
  offsets, and a window runs inside each range.  A hot key, hour or moment is
  spread over as many ranges as its rows fill.
* ``rank_desc`` ranks from a histogram of distinct values: the rank of a value
  is one plus the number of rows holding a larger value.  The window runs over
  the distinct values only, and the ranks are joined back on the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.plans.storage import cut_lineage

_RANGE = "__range"


def _prefix_sum(df: DataFrame, order: list[str], keys: list[str], out: str) -> DataFrame:
    """Add ``out``: the sum of ``__value`` over this row and all before it within ``keys``."""
    placed = cut_lineage(
        df.repartitionByRange(*keys, *order).withColumn(_RANGE, F.spark_partition_id()), "ranges")
    names = keys + [_RANGE]
    sums = placed.groupBy(*names).agg(F.sum("__value").alias("__sum"))
    before = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(c).alias("__o_" + c) for c in names],
                          F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    w = Window.partitionBy(*names).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.join(offsets, [F.col(c) == F.col("__o_" + c) for c in names])
            .withColumn(out, F.col("__offset") + F.sum("__value").over(w))
            .drop(_RANGE, "__offset", *["__o_" + c for c in names]))


def running_total(
    df: DataFrame,
    value: Column | str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    frame: str = "rows",
    out: str = "running_total",
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``keys`` in ``order``.

    Keys and order columns must not be null.  ``df`` is computed once.

    ``frame='rows'`` sums this row and all before it; ``order`` must be unique
    within a key.

    ``frame='range'`` gives rows with equal ``order`` values the same total:
    each distinct (keys, order) is summed first, so a tie group of any size is
    one row, and the running sum runs over those distinct values.
    """
    keys, order = list(keys), list(order)
    base = df.withColumn("__value", F.col(value) if isinstance(value, str) else value)
    if frame == "rows":
        return _prefix_sum(base, order, keys, out).drop("__value")
    rows = cut_lineage(base, "totals")
    ties = rows.groupBy(*keys, *order).agg(F.sum("__value").alias("__value"))
    sums = _prefix_sum(ties, order, keys, out).select(*[F.col(c).alias("__t_" + c) for c in keys + order], out)
    return (rows.drop("__value").join(sums, [F.col(c) == F.col("__t_" + c) for c in keys + order])
            .drop(*["__t_" + c for c in keys + order]))


def rank_desc(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    out: str = "rank",
    dense: bool = False,
    few_values: bool = False,
) -> DataFrame:
    """Add ``out``: ``rank()`` (or ``dense_rank()``) by ``value`` descending.

    Nulls rank after every other value, and equal values share a rank.  Groups
    and values are matched null-safely, so a null group is a group of its own.
    Set ``few_values`` only where the number of distinct values has a bound that fits every
    executor's memory: the ranks are then broadcast, and no row moves to meet them.
    """
    groups = list(groups)
    hist = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_last())
    if dense:
        r = F.dense_rank().over(w)
    else:
        r = F.lit(1) + F.coalesce(
            F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
    ranks = hist.select(*[F.col(c).alias("__r_" + c) for c in groups + [value]],
                        r.cast("int").alias(out))
    cond = [df[c].eqNullSafe(ranks["__r_" + c]) for c in groups + [value]]
    return df.join(F.broadcast(ranks) if few_values else ranks, cond, "inner").drop(
        *["__r_" + c for c in groups + [value]])


def sequence_numbers(
    df: DataFrame,
    order: Sequence[str],
    start: Column | int = 1,
    out: str = "seq",
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` (which must be unique)."""
    base = F.lit(start) if isinstance(start, int) else start
    numbered = running_total(df, F.lit(1).cast("long"), order, out="__rn")
    return numbered.withColumn(out, (base + F.col("__rn") - F.lit(1)).cast("long")).drop("__rn")


def assign_ids(df: DataFrame, id_col: str, order_by: Sequence[str], start: Column | int = 1) -> DataFrame:
    """Add increasing surrogate keys ``id_col`` in ``order_by`` order (which must be unique), from ``start``."""
    return sequence_numbers(df, order_by, start, id_col)


# Plain SQL statement of the arrival numbering job, over views named like the
# tables; the test suite runs it in DuckDB to check the numbering.
ARRIVAL_NUMBERS_SQL = """
SELECT purchase_id, ingested_at,
       row_number() OVER (ORDER BY ingested_at, purchase_id) AS arrival_seq
FROM (SELECT DISTINCT purchase_id, ingested_at FROM purchases)
"""
