"""Approximate aggregates: distinct buyers per seller, amount quantiles.

Distinct buyers are counted with mergeable HyperLogLog sketches: one sketch
per listing, merged per seller.  The listing sketches are small, so the join
to listings moves sketches instead of purchases, and a hot listing is one
sketch like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.sources.marketplace import Marketplace


def approx_distinct_buyers_per_seller(m: Marketplace, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per seller with at least one purchase."""
    per_listing = m.purchases.where(F.col("buyer_id").isNotNull()).groupBy("listing_id").agg(
        F.hll_sketch_agg("buyer_id", lg_config_k).alias("sketch"))
    return (
        per_listing.join(m.listings.select("listing_id", "seller_id"), "listing_id")
        .groupBy("seller_id").agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select("seller_id", F.hll_sketch_estimate("sketch").cast("long").alias("distinct_buyers"))
    )


def approx_purchase_amount_quantiles(m: Marketplace, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per payment method."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        m.stored_purchases("payment_method", "amount").where(F.col("amount").isNotNull())
        .groupBy(F.lower("payment_method").alias("payment_method")).agg(q.alias("q"))
        .select("payment_method",
                F.col("q")[0].cast("decimal(15,2)").alias("p50"),
                F.col("q")[1].cast("decimal(15,2)").alias("p90"),
                F.col("q")[2].cast("decimal(15,2)").alias("p99"))
    )
