"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records, columns, places: int):
    return sorted(
        (tuple(_norm(r[c], places) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def compare(spark_df, con, sql: str, places: int = 6) -> tuple[int, list]:
    """Return (row count, mismatching rows) between Spark and DuckDB results."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, places)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_raw = [dict(zip(names, r)) for r in res.fetchall()]
    exp = rows_of(exp_raw, columns, places)
    if got == exp:
        return len(got), []
    from collections import Counter
    g, e = Counter(got), Counter(exp)
    return len(got), [("extra", x) for x in (g - e)][:5] + [("missing", x) for x in (e - g)][:5]
