"""Purchase validation: the before-insert purchase trigger as a join plan.

A purchase is accepted when its buyer exists and its listing can be sold:
a product listing needs exactly one detail row with stock, a service listing
exactly one detail row with non-blank availability.  The verdict depends on
the (buyer, listing) pair only, so the pairs are judged first: partial
aggregation collapses a hot listing or buyer into a few pairs before any
shuffle, and the verdicts join back on the composite key, which spreads a
hot listing over its many buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import same_word
from marketspark.functions.time import effective_purchase_time
from marketspark.sources.marketplace import Marketplace

#: Reasons a purchase is refused, in the order they are checked.
PURCHASE_REJECT_REASONS = (
    "unknown_buyer", "unknown_listing", "ambiguous_detail", "out_of_stock", "service_unavailable",
)


def listing_verdicts(m: Marketplace) -> DataFrame:
    """One row per listing with the listing-level reason a purchase fails, if any."""
    prod = m.products.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("__np"), F.first("stock", ignorenulls=False).alias("__stock"))
    serv = m.services.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("__ns"), F.first("availability").alias("__avail"))
    j = (m.listings.select("listing_id", "item_type")
         .join(prod, "listing_id", "left").join(serv, "listing_id", "left"))
    is_product = F.coalesce(same_word("item_type", "Producto"), F.lit(False))
    is_service = F.coalesce(same_word("item_type", "Servicio"), F.lit(False))
    np_, ns_ = F.coalesce("__np", F.lit(0)), F.coalesce("__ns", F.lit(0))
    blank = F.col("__avail").isNull() | (F.trim(F.col("__avail")) == "")
    reason = (
        F.when(is_product & (np_ >= 2), "ambiguous_detail")
        .when(is_service & (ns_ >= 2), "ambiguous_detail")
        .when(is_product & ((np_ == 0) | F.col("__stock").isNull() | (F.col("__stock") <= 0)),
              "out_of_stock")
        .when(is_service & ((ns_ == 0) | blank), "service_unavailable")
    )
    return j.select(F.col("listing_id").alias("__listing"), reason.alias("__listing_reason"))


def pair_verdicts(m: Marketplace, pairs: DataFrame) -> DataFrame:
    """Reject reason (null when accepted) of each (buyer_id, listing_id) row of ``pairs``.

    Other columns of ``pairs`` are kept; buyer_id and listing_id come back as
    ``__b`` and ``__l``.
    """
    buyers = m.buyers().select(F.col("user_id").alias("__buyer"))
    j = (pairs
         .join(buyers, F.col("buyer_id") == F.col("__buyer"), "left")
         .join(listing_verdicts(m), F.col("listing_id") == F.col("__listing"), "left"))
    reason = (
        F.when(F.col("__buyer").isNull(), "unknown_buyer")
        .when(F.col("__listing").isNull(), "unknown_listing")
        .otherwise(F.col("__listing_reason"))
    )
    others = [c for c in pairs.columns if c not in ("buyer_id", "listing_id")]
    return j.select(*others, F.col("buyer_id").alias("__b"), F.col("listing_id").alias("__l"),
                    reason.alias("reject_reason"))


def validate_purchases(m: Marketplace, incoming: DataFrame) -> DataFrame:
    """``incoming`` purchases with ``reject_reason`` (null when accepted).

    A stream is judged row by row against the static tables (stream-static
    joins); a batch judges its distinct pairs first and joins them back.
    """
    if incoming.isStreaming:
        judged = pair_verdicts(m, incoming)
        return judged.select(*[F.col(c) for c in incoming.columns
                               if c not in ("buyer_id", "listing_id")],
                             F.col("__b").alias("buyer_id"), F.col("__l").alias("listing_id"),
                             "reject_reason").select(*incoming.columns, "reject_reason")
    pairs = incoming.select("buyer_id", "listing_id").distinct()
    verdicts = pair_verdicts(m, pairs)
    cond = incoming["buyer_id"].eqNullSafe(verdicts["__b"]) & incoming["listing_id"].eqNullSafe(
        verdicts["__l"])
    return incoming.join(verdicts, cond, "left").drop("__b", "__l")


def ingest_purchases(m: Marketplace) -> DataFrame:
    """Validation verdict for every distinct purchase of the feed.

    The feed is partitioned once by (buyer_id, listing_id): redelivered copies
    are identical, so they meet in one partition and are removed there, and
    the same partitioning serves the join with the pair verdicts.
    """
    feed = m.purchases.repartition("buyer_id", "listing_id")
    stored = feed.distinct().withColumn("purchased_at", effective_purchase_time())
    verdicts = pair_verdicts(m, m.purchases.select("buyer_id", "listing_id").distinct())
    j = stored.join(verdicts, (F.col("buyer_id") == F.col("__b"))
                    & (F.col("listing_id") == F.col("__l")), "left")
    return j.select("purchase_id", "buyer_id", "listing_id", "amount", "purchased_at",
                    "payment_method", "reject_reason")


# Plain SQL statement of the same result, over views named like the tables;
# the test suite runs it in DuckDB to check the operator above.
INGEST_PURCHASES_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, buyer_id, listing_id, amount,
                  coalesce(purchased_at, ingested_at) AS purchased_at, payment_method
           FROM purchases)
SELECT p.*,
  CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.buyer_id AND u.buyer IS NOT NULL)
         THEN 'unknown_buyer'
       WHEN l.listing_id IS NULL THEN 'unknown_listing'
       WHEN strip_accents(lower(l.item_type)) = 'producto'
            AND (SELECT count(*) FROM products x WHERE x.listing_id = l.listing_id) >= 2
         THEN 'ambiguous_detail'
       WHEN strip_accents(lower(l.item_type)) = 'servicio'
            AND (SELECT count(*) FROM services x WHERE x.listing_id = l.listing_id) >= 2
         THEN 'ambiguous_detail'
       WHEN strip_accents(lower(l.item_type)) = 'producto'
            AND coalesce((SELECT max(stock) FROM products x WHERE x.listing_id = l.listing_id), 0) <= 0
         THEN 'out_of_stock'
       WHEN strip_accents(lower(l.item_type)) = 'servicio'
            AND coalesce((SELECT max(length(trim(availability))) FROM services x
                          WHERE x.listing_id = l.listing_id), 0) = 0
         THEN 'service_unavailable'
  END AS reject_reason
FROM p LEFT JOIN listings l ON l.listing_id = p.listing_id
"""

LOAD_PURCHASES_SQL = """
SELECT DISTINCT purchase_id, buyer_id, listing_id, amount,
       coalesce(purchased_at, ingested_at) AS purchased_at, payment_method, ingested_at
FROM purchases
"""
