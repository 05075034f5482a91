"""Small hand-built marketplaces for unit tests.

Names, e-mails and other values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from marketspark.sources.marketplace import Marketplace
from marketspark.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def user(uid, name="Ana", university=1, email=None, admin=None, seller=None, buyer=None):
    """A users row; ``seller`` is (rating, sales), ``admin`` a support area, ``buyer`` True."""
    adm = None if admin is None else ("Moderador", T0, admin)
    sel = None if seller is None else (d(seller[0]), seller[1])
    buy = None if buyer is None else ("libros",)
    return (uid, university, name, email or f"u{uid}@campus.edu", "0" * 64, T0, adm, sel, buy)


def marketplace(spark: SparkSession, **rows) -> Marketplace:
    """A bundle from lists of row tuples; tables not given are empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    return Marketplace(**frames)


def collect(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))
