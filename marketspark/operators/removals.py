"""Deleting listings, products and courses, and archiving old transactions.

Offers, loans, barters and purchases forbid deleting the listing they name.  A deleted listing takes
its product or service along, and products and courses take their links.  Every change gives whole
new tables to publish together; nothing is changed in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import same_word
from marketspark.functions.time import effective_purchase_time, ts_literal
from marketspark.operators.links import (CATEGORY_PRODUCT_LINKS_SQL, COURSE_PRODUCT_LINKS_SQL, category_product_links,
                                         course_product_links)
from marketspark.plans.storage import cut_lineage
from marketspark.sources.marketplace import Marketplace


@dataclass(frozen=True)
class CatalogueRequest:
    """Distinct ids asked to be deleted: listing_id, product_id and course_id."""

    listings: DataFrame
    products: DataFrame
    courses: DataFrame


def catalogue_request(m: Marketplace, university_id: int = 3) -> CatalogueRequest:
    """Finished listings, products without a positive price, and the courses of one university."""
    return CatalogueRequest(
        m.listings.where(same_word("status", "Finalizada")).select("listing_id").distinct(),
        m.products.where("price <= 0").select("product_id").distinct(),
        m.courses.where(F.col("university_id") == university_id).select("course_id").distinct())


def _count(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def judge_catalogue_deletion(m: Marketplace, request: CatalogueRequest) -> DataFrame:
    """What blocks each requested item, and what goes with it; each is judged alone.

    Returns item_kind, item_id, blocking_rows, deleted, details_removed and links_removed.
    """
    # Only rows that name a requested listing are counted.
    sides = F.explode(F.array_distinct(F.array("wanted_listing_id", "offered_listing_id"))).alias("listing_id")
    naming = [m.offers.select("listing_id"), m.loans.select("listing_id"), m.barters.select(sides)]
    wanted = [rows.join(request.listings, "listing_id", "left_semi") for rows in naming]
    bought = m.purchases.select("purchase_id", "listing_id").join(request.listings, "listing_id", "left_semi").distinct()
    blocking = _count(wanted[0].unionAll(wanted[1]).unionAll(wanted[2]).unionAll(bought.select("listing_id")),
                      "listing_id", "blocking_rows")

    course_links = course_product_links(m)
    links = _count(course_links.select("product_id").unionAll(category_product_links(m).select("product_id")),
                   "product_id", "links")
    own = m.products.select("listing_id", "product_id").join(request.listings, "listing_id", "left_semi")
    offered = m.services.select("listing_id").join(request.listings, "listing_id", "left_semi")
    details = _count(own.select("listing_id").unionAll(offered), "listing_id", "details")
    own_links = own.distinct().join(links, "product_id").groupBy("listing_id").agg(F.sum("links").alias("links"))

    def judged(kind: str, rows: DataFrame, key: str) -> DataFrame:
        none = F.lit(0).cast("long")
        n = {c: F.coalesce(c, none) if c in rows.columns else none for c in ("blocking_rows", "details", "links")}
        free = n["blocking_rows"] == 0
        return rows.select(
            F.lit(kind).alias("item_kind"), F.col(key).alias("item_id"), n["blocking_rows"].alias("blocking_rows"),
            free.alias("deleted"), F.when(free, n["details"]).otherwise(none).alias("details_removed"),
            F.when(free, n["links"]).otherwise(none).alias("links_removed"))

    listings = request.listings.join(blocking, "listing_id", "left").join(details, "listing_id", "left").join(
        own_links, "listing_id", "left")
    return (judged("listing", listings, "listing_id")
            .unionAll(judged("product", request.products.join(links, "product_id", "left"), "product_id"))
            .unionAll(judged("course", request.courses.join(_count(course_links, "course_id", "links"), "course_id", "left"),
                             "course_id")))


def without_listed(rows: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``rows`` whose lists in ``column`` no longer hold the ids in ``gone`` (one column)."""
    named = rows.select(column).distinct().select(column, F.posexplode(column).alias("at", "listed"))
    gone = gone.select(F.col(gone.columns[0]).alias("listed"), F.lit(True).alias("gone"))
    stays = F.when(F.col("gone").isNull(), F.struct("at", "listed"))
    shorter = named.join(gone, "listed", "left").groupBy(column).agg(
        F.max("gone").alias("gone"), F.sort_array(F.collect_list(stays))["listed"].alias("left_over")).where("gone")
    left_over = F.coalesce("left_over", column).alias(column)
    return rows.join(shorter, column, "left").select(*(left_over if c == column else F.col(c) for c in rows.columns))


def apply_catalogue_deletion(m: Marketplace, judged: DataFrame) -> dict[str, DataFrame]:
    """The changed tables and link tables without all items that ``judged`` deletes; publish them as one version."""
    def gone(kind: str, key: str) -> DataFrame:
        return judged.where(F.col("deleted") & (F.col("item_kind") == kind)).select(F.col("item_id").alias(key))

    listings, products, courses = gone("listing", "listing_id"), gone("product", "product_id"), gone("course", "course_id")
    left = m.products.join(listings, "listing_id", "left_anti").join(products, "product_id", "left_anti")
    after = m.with_tables(
        listings=m.listings.join(listings, "listing_id", "left_anti").select(*m.listings.columns),
        products=without_listed(left.select(*m.products.columns), "course_ids", courses),
        services=m.services.join(listings, "listing_id", "left_anti").select(*m.services.columns),
        courses=m.courses.join(courses, "course_id", "left_anti").select(*m.courses.columns))
    return {"listings": after.listings, "products": after.products, "services": after.services, "courses": after.courses,
            "course_products": course_product_links(after), "category_products": category_product_links(after)}


#: Key column of each table that can be archived.
ARCHIVED_KEYS = {"purchases": "purchase_id", "barters": "barter_id", "loans": "loan_id"}


def archive_transactions(m: Marketplace, audit_log: DataFrame, before: str = "2025-01-01 00:00:00") -> dict[str, DataFrame]:
    """Move purchases, barters and returned loans from before a time to an archive.

    Loans that a sanction names stay.  Returns the remaining tables, the archived rows (as
    ``archived_`` tables) and the audit log with the keys of archived rows cleared; publish them as
    one version.  A run over the remaining tables finds nothing to archive again.
    """
    limit = ts_literal(before)
    named = m.sanctions.where("loan_id is not null").select("loan_id").distinct()
    old_loans = m.loans.where(F.col("returned_at") < limit).join(named, "loan_id", "left_anti").select(*m.loans.columns)
    old = {"purchases": m.purchases.where(effective_purchase_time() < limit),
           "barters": m.barters.where(F.col("proposed_at") < limit), "loans": old_loans}
    tables, log = {}, audit_log
    for name, key in ARCHIVED_KEYS.items():
        ids = cut_lineage(old[name].select(key).distinct(), "archive")
        tables[f"archived_{name}"] = old[name].dropDuplicates() if name == "purchases" else old[name]
        tables[name] = m.tables()[name].join(ids, key, "left_anti").select(*m.tables()[name].columns)
        hit = ids.select(F.col(key).alias("archived"))
        # Most events name one kind of row; those without this key are spread by their own id, not gathered under null.
        log = log.join(hit, (F.coalesce(key, "audit_id") == F.col("archived")) & (F.col(key) == F.col("archived")), "left").withColumn(
            key, F.when(F.col("archived").isNull(), F.col(key))).drop("archived")
    return tables | {"audit_log": log}


# Plain SQL statements of the same results, over views named like the tables;
# the test suite runs them in DuckDB to check the operators above.
CATALOGUE_DELETION_SQL = f"""
WITH course_links AS ({COURSE_PRODUCT_LINKS_SQL}), category_links AS ({CATEGORY_PRODUCT_LINKS_SQL}),
links AS (SELECT product_id FROM course_links UNION ALL SELECT product_id FROM category_links),
naming AS (
  SELECT listing_id FROM offers UNION ALL SELECT listing_id FROM loans
  UNION ALL SELECT wanted_listing_id FROM barters
  UNION ALL SELECT offered_listing_id FROM barters WHERE offered_listing_id IS DISTINCT FROM wanted_listing_id
  UNION ALL SELECT listing_id FROM (SELECT DISTINCT purchase_id, listing_id FROM purchases)),
asked AS (SELECT DISTINCT listing_id FROM listings WHERE strip_accents(lower(status)) = 'finalizada'),
counted AS (
  SELECT listing_id, (SELECT count(*) FROM naming n WHERE n.listing_id = a.listing_id) AS blocking,
         (SELECT count(*) FROM products p WHERE p.listing_id = a.listing_id)
         + (SELECT count(*) FROM services s WHERE s.listing_id = a.listing_id) AS details,
         (SELECT count(*) FROM links k JOIN (SELECT DISTINCT listing_id, product_id FROM products) p
          ON p.product_id = k.product_id WHERE p.listing_id = a.listing_id) AS links
  FROM asked a)
SELECT 'listing' AS item_kind, listing_id AS item_id, blocking AS blocking_rows, blocking = 0 AS deleted,
       CASE WHEN blocking = 0 THEN details ELSE 0 END AS details_removed,
       CASE WHEN blocking = 0 THEN links ELSE 0 END AS links_removed FROM counted
UNION ALL
SELECT 'product', product_id, 0, true, 0, (SELECT count(*) FROM links k WHERE k.product_id = p.product_id)
FROM (SELECT DISTINCT product_id FROM products WHERE price <= 0) p
UNION ALL
SELECT 'course', course_id, 0, true, 0, (SELECT count(*) FROM course_links k WHERE k.course_id = c.course_id)
FROM (SELECT DISTINCT course_id FROM courses WHERE university_id = 3) c
"""

ARCHIVED_AUDIT_KEYS_SQL = """
SELECT audit_id,
  CASE WHEN purchase_id NOT IN (SELECT purchase_id FROM purchases
       WHERE coalesce(purchased_at, ingested_at) < TIMESTAMP '2025-01-01' AND purchase_id IS NOT NULL) THEN purchase_id END AS purchase_id,
  CASE WHEN barter_id NOT IN (SELECT barter_id FROM barters
       WHERE proposed_at < TIMESTAMP '2025-01-01' AND barter_id IS NOT NULL) THEN barter_id END AS barter_id,
  CASE WHEN loan_id NOT IN (SELECT loan_id FROM loans WHERE returned_at < TIMESTAMP '2025-01-01' AND loan_id IS NOT NULL
       AND loan_id NOT IN (SELECT loan_id FROM sanctions WHERE loan_id IS NOT NULL)) THEN loan_id END AS loan_id
FROM audit_log
"""
