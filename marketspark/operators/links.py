"""Bridge tables built from the products' category and course lists.

Appending links skips repeats and links already stored, like an
insert-ignore into a table with a composite key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import fold
from marketspark.sources.marketplace import Marketplace


def course_product_links(m: Marketplace) -> DataFrame:
    """Distinct (course_id, product_id) for listed courses that exist."""
    links = m.products.select(F.explode("course_ids").alias("course_id"), "product_id").where(
        F.col("course_id").isNotNull())
    return (links.join(m.courses.select("course_id"), "course_id", "left_semi")
            .distinct())


def category_product_links(m: Marketplace) -> DataFrame:
    """Distinct (category, product_id); names folded to lower case without accents."""
    links = m.products.select(F.explode("categories").alias("name"), "product_id").where(
        F.col("name").isNotNull())
    return links.select(fold("name").alias("category"), "product_id").distinct()


def append_new_links(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is neither repeated nor already stored."""
    keys = list(keys)
    return incoming.dropDuplicates(keys).join(existing.select(*keys), keys, "left_anti")


# Plain SQL statements of the same results, over views named like the tables;
# the test suite runs them in DuckDB to check the operators above.
COURSE_PRODUCT_LINKS_SQL = """
SELECT DISTINCT x.course_id, x.product_id
FROM (SELECT unnest(course_ids) AS course_id, product_id FROM products) x
WHERE x.course_id IN (SELECT course_id FROM courses)
"""

CATEGORY_PRODUCT_LINKS_SQL = """
SELECT DISTINCT strip_accents(lower(x.name)) AS category, x.product_id
FROM (SELECT unnest(categories) AS name, product_id FROM products) x
WHERE x.name IS NOT NULL
"""
