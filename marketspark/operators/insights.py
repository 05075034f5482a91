"""Marketplace insights: payment mix, loan punctuality and offer conversion.

Each is aggregated at the finest key first (listing, borrower, buyer and
listing pair) so that hot listings and buyers collapse map-side before the
joins that attach sellers and universities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.text import same_word
from marketspark.functions.time import DEFAULT_AS_OF, effective_purchase_time, months_before, ts_literal
from marketspark.sources.marketplace import Marketplace


def seller_payment_mix(m: Marketplace) -> DataFrame:
    """Each seller's revenue per payment method and its share of the seller's revenue.

    Methods are compared in lower case; purchases of unknown listings drop out.
    The share window runs per seller over that seller's few methods.
    """
    per_listing = (m.stored_purchases("listing_id", "payment_method", "amount")
                   .groupBy("listing_id", F.lower("payment_method").alias("payment_method"))
                   .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n")))
    per_seller = (per_listing.join(m.listings.select("listing_id", "seller_id"), "listing_id")
                  .groupBy("seller_id", "payment_method")
                  .agg(F.sum("revenue").cast("decimal(25,2)").alias("revenue"),
                       F.sum("n").alias("purchase_count")))
    total = F.sum("revenue").over(Window.partitionBy("seller_id"))
    return per_seller.withColumn(
        "share", F.when(total == 0, F.lit(None)).otherwise(
            F.round(F.col("revenue").cast("double") / total.cast("double"), 6)))


def loan_punctuality_by_university(m: Marketplace) -> DataFrame:
    """Late-return rate of returned loans per borrower university and due month.

    A returned loan is late when returned after its due time.  Loans of
    unknown borrowers drop out.
    """
    returned = m.loans.where(F.col("returned_at").isNotNull())
    per_borrower = returned.groupBy(
        "buyer_id", F.trunc(F.to_date("due_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum((F.col("returned_at") > F.col("due_at")).cast("long")).alias("late_loans"))
    users = m.users.select(F.col("user_id").alias("buyer_id"), "university_id")
    return (per_borrower.join(users, "buyer_id")
            .groupBy("university_id", "month")
            .agg(F.sum("loans").alias("returned_loans"), F.sum("late_loans").alias("late_loans"))
            .withColumn("late_rate",
                        F.round(F.col("late_loans") / F.col("returned_loans"), 6)))


def offer_conversion(m: Marketplace) -> DataFrame:
    """Per seller: accepted offers and how many the same buyer followed with a purchase.

    An accepted offer converts when its buyer bought its listing at or after
    the offer time (effective purchase time).  Purchases are reduced to the
    latest purchase time per (buyer, listing) before the join.
    """
    accepted = m.offers.where(F.coalesce(same_word("status", "Aceptada"), F.lit(False)))
    last_buy = (m.stored_purchases("buyer_id", "listing_id", "purchased_at")
                .groupBy("buyer_id", "listing_id").agg(F.max("purchased_at").alias("last_buy")))
    judged = (accepted.select("offer_id", "buyer_id", "listing_id", "offered_at")
              .join(last_buy, ["buyer_id", "listing_id"], "left")
              .withColumn("converted",
                          F.coalesce(F.col("last_buy") >= F.col("offered_at"), F.lit(False))))
    per_listing = judged.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("accepted_offers"),
        F.sum(F.col("converted").cast("long")).alias("converted_offers"))
    return (per_listing.join(m.listings.select("listing_id", "seller_id"), "listing_id")
            .groupBy("seller_id")
            .agg(F.sum("accepted_offers").alias("accepted_offers"),
                 F.sum("converted_offers").alias("converted_offers"))
            .withColumn("conversion_rate",
                        F.round(F.col("converted_offers") / F.col("accepted_offers"), 6)))


def course_material_gaps(m: Marketplace, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Material on offer for every course beside its purchases since ``months`` calendar months ago.

    Counts products in stock in active listings, and the purchases and buyers of any listing that holds one of
    the course's products.  A buyer of several listings counts once per course: buyers are collected in bitmaps
    of 32,768 ids, which tasks fill and merge, so that no list of buyers moves.
    """
    linked = m.products.select("listing_id", "stock", F.explode(F.array_distinct("course_ids")).alias("course_id"))
    active = m.listings.where(same_word("status", "Activa")).select("listing_id")
    offered = linked.where("stock > 0").join(active, "listing_id", "left_semi").groupBy("course_id").agg(
        F.count(F.lit(1)).alias("available_products"))
    recent = m.stored_purchases("purchase_id", "listing_id", "buyer_id", "purchased_at").where(
        F.col("purchased_at") >= months_before(ts_literal(as_of), months))
    buckets = (recent.join(linked.select("listing_id", "course_id").distinct(), "listing_id")
               .groupBy("course_id", F.bitmap_bucket_number("buyer_id").alias("bucket"))
               .agg(F.count(F.lit(1)).alias("purchases"), F.bitmap_construct_agg(F.bitmap_bit_position("buyer_id")).alias("buyers")))
    sold = buckets.groupBy("course_id").agg(F.sum("purchases").alias("recent_purchases"),
                                            F.sum(F.bitmap_count("buyers")).alias("recent_buyers"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("available_products", "recent_purchases", "recent_buyers")]
    return (m.courses.select("course_id", "course_name").join(offered, "course_id", "left").join(sold, "course_id", "left")
            .select("course_id", "course_name", *counts))


# Plain SQL statements of the same results, over views named like the tables;
# the test suite runs them in DuckDB to check the operators above.
SELLER_PAYMENT_MIX_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, listing_id, payment_method, amount FROM purchases),
s AS (SELECT l.seller_id, lower(p.payment_method) AS payment_method, sum(p.amount) AS revenue,
             count(*) AS purchase_count
      FROM p JOIN listings l ON l.listing_id = p.listing_id GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY seller_id) = 0 THEN NULL
               ELSE round(CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY seller_id), 6)
          END AS share
FROM s
"""

LOAN_PUNCTUALITY_BY_UNIVERSITY_SQL = """
SELECT u.university_id, CAST(date_trunc('month', l.due_at) AS DATE) AS month,
       count(*) AS returned_loans, sum(CASE WHEN l.returned_at > l.due_at THEN 1 ELSE 0 END)
         AS late_loans,
       round(sum(CASE WHEN l.returned_at > l.due_at THEN 1 ELSE 0 END) / count(*), 6) AS late_rate
FROM loans l JOIN users u ON u.user_id = l.buyer_id
WHERE l.returned_at IS NOT NULL
GROUP BY 1, 2
"""

OFFER_CONVERSION_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, buyer_id, listing_id,
                  coalesce(purchased_at, ingested_at) AS t FROM purchases),
a AS (SELECT o.offer_id, o.listing_id,
             EXISTS (SELECT 1 FROM p WHERE p.buyer_id = o.buyer_id AND p.listing_id = o.listing_id
                     AND p.t >= o.offered_at) AS converted
      FROM offers o WHERE strip_accents(lower(o.status)) = 'aceptada')
SELECT l.seller_id, count(*) AS accepted_offers, sum(CASE WHEN converted THEN 1 ELSE 0 END)
         AS converted_offers,
       round(sum(CASE WHEN converted THEN 1 ELSE 0 END) / count(*), 6) AS conversion_rate
FROM a JOIN listings l ON l.listing_id = a.listing_id
GROUP BY l.seller_id
"""


def seller_response_time(m: Marketplace, decisions: DataFrame) -> DataFrame:
    """How long sellers take to decide on offers: count, mean and exact median in hours.

    Decisions on unknown offers, or made before the offer, and offers on unknown listings drop out.
    """
    waits = (decisions.join(m.offers.select("offer_id", "listing_id", "offered_at"), "offer_id")
             .where("decided_at >= offered_at")
             .join(m.listings.select("listing_id", "seller_id"), "listing_id")
             .withColumn("hours", F.timestamp_diff("MICROSECOND", "offered_at", "decided_at") / 3.6e9))
    return waits.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("decided_offers"), F.avg("hours").alias("mean_hours"), F.median("hours").alias("median_hours"))


def repeat_buyer_share(m: Marketplace) -> DataFrame:
    """Per seller and quarter, the share of buyers who bought from that seller more than once."""
    quarter = F.to_date(F.trunc("purchased_at", "quarter")).alias("quarter")
    per_listing = m.stored_purchases("listing_id", "buyer_id", "purchased_at").groupBy(
        "listing_id", "buyer_id", quarter).agg(F.count(F.lit(1)).alias("n"))
    per_buyer = per_listing.join(m.listings.select("listing_id", "seller_id"), "listing_id").groupBy(
        "seller_id", "quarter", "buyer_id").agg(F.sum("n").alias("n"))
    return per_buyer.groupBy("seller_id", "quarter").agg(
        F.count("buyer_id").alias("buyers"), F.count_if((F.col("n") > 1) & F.col("buyer_id").isNotNull()).alias("repeat_buyers")
    ).withColumn("repeat_share", F.col("repeat_buyers") / F.nullif("buyers", F.lit(0)))


def buyer_retention(m: Marketplace) -> DataFrame:
    """How many of the buyers who first bought in a month buy again in each later month.

    A buyer's months are gathered in one row, which the time span bounds, so purchases are shuffled once.
    Months in which nobody of a cohort bought have no row.
    """
    month = F.to_date(F.trunc(effective_purchase_time(), "month"))
    buyers = m.purchases.groupBy("buyer_id").agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
    active = buyers.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_buyers"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    size = F.first("active_buyers").over(Window.partitionBy("cohort_month").orderBy("month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", since.alias("months_since"), "cohort_size", "active_buyers",
        (F.col("active_buyers") / F.col("cohort_size")).alias("retention"))


BUYER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT buyer_id, CAST(date_trunc('month', coalesce(purchased_at, ingested_at)) AS DATE) AS month
           FROM purchases),
f AS (SELECT buyer_id, min(month) AS cohort_month FROM a GROUP BY buyer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT s.cohort_month, date_diff('month', s.cohort_month, a.month) AS months_since, s.cohort_size,
       count(*) AS active_buyers, count(*) / s.cohort_size AS retention
FROM a JOIN f ON f.buyer_id = a.buyer_id JOIN s ON s.cohort_month = f.cohort_month
GROUP BY s.cohort_month, a.month, s.cohort_size
"""


def admin_workload(m: Marketplace, audit_log: DataFrame) -> DataFrame:
    """What each administrator did per month, from the audit log and the sanctions imposed."""
    kinds = {"user_blocks": "BLOQUEO_USUARIO", "dispute_approvals": "APROBACION_DISPUTA",
             "catalogue_reviews": "REVISION_CATALOGO"}
    month = lambda at: F.to_date(F.trunc(at, "month")).alias("month")
    logged = audit_log.select("admin_id", month("recorded_at"), *(
        F.coalesce(same_word("event_type", word), F.lit(False)).cast("long").alias(name) for name, word in kinds.items()),
        F.lit(0).cast("long").alias("sanctions_imposed")).where(" + ".join(kinds) + " > 0")
    imposed = m.sanctions.select("admin_id", month("started_at"), *(F.lit(0).cast("long").alias(name) for name in kinds),
                                 F.lit(1).cast("long").alias("sanctions_imposed"))
    counts = [*kinds, "sanctions_imposed"]
    return logged.unionByName(imposed).where("admin_id is not null").groupBy("admin_id", "month").agg(
        *(F.sum(name).alias(name) for name in counts))

COURSE_MATERIAL_GAPS_SQL = """
WITH linked AS (SELECT DISTINCT product_id, listing_id, stock, unnest(course_ids) AS course_id FROM products),
recent AS (SELECT DISTINCT purchase_id, buyer_id, listing_id FROM purchases
           WHERE coalesce(purchased_at, ingested_at) >= TIMESTAMP '2026-01-01 00:00:00'),
sold AS (SELECT course_id, count(DISTINCT purchase_id) AS purchases, count(DISTINCT buyer_id) AS buyers
         FROM linked JOIN recent USING (listing_id) GROUP BY course_id)
SELECT course_id, course_name,
       (SELECT count(*) FROM linked k JOIN listings l USING (listing_id)
        WHERE k.course_id = c.course_id AND k.stock > 0 AND strip_accents(lower(l.status)) = 'activa') AS available_products,
       coalesce(purchases, 0) AS recent_purchases, coalesce(buyers, 0) AS recent_buyers
FROM courses c LEFT JOIN sold USING (course_id)
"""
