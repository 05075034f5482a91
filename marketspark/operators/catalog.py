"""Catalogue lookups: projections, filters and join chains over listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import fold, fold_literal, same_word
from marketspark.sources.marketplace import Marketplace


def products_for_course(m: Marketplace, course_id: int = 5) -> DataFrame:
    """Products whose course list names ``course_id`` (one row per product).

    The course itself is not looked up.  ``product_id`` is the table's key, so
    the filter alone yields one row per product without a shuffle.
    """
    return m.products.where(F.array_contains("course_ids", F.lit(course_id))).select("product_id")


def products_in_price_band(m: Marketplace, category: str = "Libros y Textos",
                           low: float = 20000, high: float = 80000) -> DataFrame:
    """Products of one category priced from ``low`` to ``high``, both included."""
    wanted = F.lit(fold_literal(category))
    return (
        m.products
        .where(F.col("price").between(F.lit(low), F.lit(high)))
        .where(F.exists("categories", lambda name: fold(name) == wanted))
        .select("product_id", "price", F.lit(category).alias("category"))
    )


def active_product_listings(m: Marketplace) -> DataFrame:
    """Active product listings, whatever their stock."""
    return (
        m.listings
        .where(same_word("status", "Activa") & same_word("item_type", "Producto"))
        .select("listing_id", "title", "description", "listed_at")
    )


def _admin_areas(m: Marketplace) -> DataFrame:
    return m.admins().select(F.col("user_id").alias("admin_id"),
                             F.col("admin.support_area").alias("support_area"))


def course_moderators(m: Marketplace) -> DataFrame:
    """Every course with the moderators of its linked products' listings.

    A course without links, a missing listing, a null moderator or a moderator
    who is not an admin gives nulls.  Duplicate paths are kept.
    """
    links = m.products.select(
        "listing_id", F.explode(F.array_distinct("course_ids")).alias("course_id")
    ).where(F.col("course_id").isNotNull())
    moderated = (
        links.join(m.listings.select("listing_id", "moderator_id"), "listing_id", "left")
        .join(_admin_areas(m), F.col("moderator_id") == F.col("admin_id"), "left")
        .select("course_id", "admin_id", "support_area")
    )
    courses = m.courses.select("course_id", "course_name")
    # The link paths stay the left (split-able) side; courses without any
    # link are added separately with nulls.
    linked = moderated.join(courses, "course_id").select("course_name", "admin_id", "support_area")
    unlinked = courses.join(links.select("course_id"), "course_id", "left_anti").select(
        "course_name", F.lit(None).cast("long").alias("admin_id"),
        F.lit(None).cast("string").alias("support_area"))
    return linked.unionByName(unlinked)


def seller_products_for_course(m: Marketplace, course_id: int = 1) -> DataFrame:
    """Sellers and their products linked to one existing course, any status."""
    course = m.courses.where(F.col("course_id") == F.lit(course_id)).select(
        "course_id", "course_name")
    linked = m.products.where(F.array_contains("course_ids", F.lit(course_id))).select(
        "product_id", "listing_id", F.lit(course_id).cast("long").alias("course_id"))
    sellers = m.sellers().select(F.col("user_id").alias("seller_id"), "full_name")
    return (
        linked.join(course, "course_id")
        .join(m.listings.select("listing_id", "seller_id", "title"), "listing_id")
        .join(sellers, "seller_id")
        .select("product_id", "seller_id", "full_name", "title", "course_name")
    )


def moderated_services(m: Marketplace) -> DataFrame:
    """Services with their seller's rating and their moderator's support area."""
    sellers = m.sellers().select(F.col("user_id").alias("seller_id"),
                                 F.col("seller.rating").alias("seller_rating"))
    return (
        m.services.select("service_id", "listing_id", "modality")
        .join(m.listings.select("listing_id", "seller_id", "moderator_id", "title"), "listing_id")
        .join(sellers, "seller_id")
        .join(_admin_areas(m), F.col("moderator_id") == F.col("admin_id"))
        .select("service_id", "title", "modality", "seller_rating", "support_area")
    )


def users_never_sellers(m: Marketplace) -> DataFrame:
    """Users without the seller role."""
    return m.users.where(F.col("seller").isNull()).select("user_id", "full_name", "email")


def self_purchases(m: Marketplace) -> DataFrame:
    """Users who bought a product from their own listing (services excluded).

    Purchases are first reduced to distinct (buyer, listing) pairs, which
    collapses redeliveries and a hot listing before any join.
    """
    pairs = m.purchases.select("buyer_id", "listing_id").distinct()
    both_roles = m.users.where(F.col("buyer").isNotNull() & F.col("seller").isNotNull()).select(
        F.col("user_id"), "full_name")
    own = (
        pairs.join(m.listings.select("listing_id", "seller_id", "title"), "listing_id")
        .where(F.col("buyer_id") == F.col("seller_id"))
        .join(both_roles, F.col("buyer_id") == F.col("user_id"))
    )
    return (
        own.join(m.products.select("product_id", "listing_id"), "listing_id")
        .select("user_id", "full_name", "product_id", "title")
        .distinct()
    )


# Plain SQL statements of the same results, over views named like the tables;
# the test suite runs them in DuckDB to check the operators above.
PRODUCTS_FOR_COURSE_SQL = """
SELECT DISTINCT product_id FROM products WHERE list_contains(course_ids, 5)
"""

PRODUCTS_IN_PRICE_BAND_SQL = """
SELECT product_id, price, 'Libros y Textos' AS category FROM products
WHERE price BETWEEN 20000 AND 80000
  AND EXISTS (SELECT 1 FROM (SELECT unnest(categories) AS c)
              WHERE strip_accents(lower(c)) = 'libros y textos')
"""

ACTIVE_PRODUCT_LISTINGS_SQL = """
SELECT listing_id, title, description, listed_at FROM listings
WHERE strip_accents(lower(status)) = 'activa' AND strip_accents(lower(item_type)) = 'producto'
"""

COURSE_MODERATORS_SQL = """
WITH links AS (SELECT DISTINCT c AS course_id, product_id
               FROM (SELECT unnest(course_ids) AS c, product_id FROM products) WHERE c IS NOT NULL)
SELECT c.course_name, u.user_id AS admin_id, u.admin.support_area AS support_area
FROM courses c
LEFT JOIN links k ON k.course_id = c.course_id
LEFT JOIN products p ON p.product_id = k.product_id
LEFT JOIN listings l ON l.listing_id = p.listing_id
LEFT JOIN users u ON u.user_id = l.moderator_id AND u.admin IS NOT NULL
"""

SELLER_PRODUCTS_FOR_COURSE_SQL = """
SELECT p.product_id, u.user_id AS seller_id, u.full_name, l.title, c.course_name
FROM products p JOIN listings l ON l.listing_id = p.listing_id
JOIN users u ON u.user_id = l.seller_id AND u.seller IS NOT NULL
JOIN courses c ON c.course_id = 1
WHERE list_contains(p.course_ids, 1)
"""

MODERATED_SERVICES_SQL = """
SELECT s.service_id, l.title, s.modality, u.seller.rating AS seller_rating,
       a.admin.support_area AS support_area
FROM services s JOIN listings l ON l.listing_id = s.listing_id
JOIN users u ON u.user_id = l.seller_id AND u.seller IS NOT NULL
JOIN users a ON a.user_id = l.moderator_id AND a.admin IS NOT NULL
"""

USERS_NEVER_SELLERS_SQL = """
SELECT u.user_id, u.full_name, u.email FROM users u WHERE u.seller IS NULL
"""

SELF_PURCHASES_SQL = """
SELECT DISTINCT u.user_id, u.full_name, pr.product_id, l.title
FROM purchases c
JOIN users u ON u.user_id = c.buyer_id AND u.buyer IS NOT NULL AND u.seller IS NOT NULL
JOIN listings l ON l.listing_id = c.listing_id AND l.seller_id = c.buyer_id
JOIN products pr ON pr.listing_id = l.listing_id
"""
