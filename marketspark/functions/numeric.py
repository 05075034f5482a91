"""Exact decimal helpers shared by the scoring operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column, places: int, precision: int = 10) -> Column:
    """Round a decimal half up to ``places`` and give it a fixed decimal type.

    Spark's ``round`` on decimals rounds half away from zero, which is the
    half-up rule of the stored routines.
    """
    return F.round(col, places).cast(f"decimal({precision},{places})")


def safe_average(total: Column, n: Column, places: int = 1, precision: int = 3) -> Column:
    """Total over count rounded to ``places``; 0 when the count is zero."""
    return F.when(n == 0, F.lit(0).cast(f"decimal({precision},{places})")).otherwise(
        half_up(total / n.cast("decimal(20,0)"), places, precision)
    )
