"""Reading, loading and storing the marketplace tables."""

from marketspark.sources.marketplace import (
    Marketplace,
    distinct_purchases,
    read_marketplace,
    read_table,
    table_path,
)
from marketspark.sources.schemas import SCHEMAS, TABLES

__all__ = [
    "Marketplace",
    "SCHEMAS",
    "TABLES",
    "distinct_purchases",
    "read_marketplace",
    "read_table",
    "table_path",
]
