"""Listings that the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.text import same_word
from marketspark.plans.storage import cut_lineage
from marketspark.sources.marketplace import Marketplace

#: Listings of one buyer that meet in one join key.
BUYER_LISTINGS = 1000
#: Buyers of one listing whose other listings are counted in one task.
LISTING_BUYERS = 100_000
#: Pairs of listings that one task counts, about 400 bytes of memory each.
TASK_PAIRS = 2_000_000


def also_bought(m: Marketplace, top: int = 10, buyer_listings: int = BUYER_LISTINGS,
                listing_buyers: int = LISTING_BUYERS) -> DataFrame:
    """For every listing the ``top`` active listings with the most similar buyers.

    Similarity is the number of shared buyers over the number of buyers of either listing; of equal ones the smaller
    listing_id comes first.  Every shared buyer counts, however popular the listing.  The pairs of a
    buyer with very many listings are spread over several join keys, and those of a popular listing are counted in several
    parts, so that neither burdens one task.  What a buyer bought moves to each of their listings as one list, which takes
    far less room than a row for each pair.
    """
    bought = cut_lineage(m.purchases.select("buyer_id", "listing_id").where("buyer_id is not null").distinct(), "also-bought")
    buyers = bought.groupBy("listing_id").agg(F.count(F.lit(1)).alias("buyers"))
    active = F.coalesce(same_word("status", "Activa"), F.lit(False)).alias("active")
    known = m.listings.select("listing_id", active).join(buyers, "listing_id")
    blocks = bought.groupBy("buyer_id").agg(F.ceil(F.count(F.lit(1)) / buyer_listings).cast("int").alias("blocks")).where("blocks > 1")
    rows = cut_lineage(bought.join(known, "listing_id").join(blocks, "buyer_id", "left").select(
        "buyer_id", "listing_id", "buyers", "active", F.coalesce("blocks", F.lit(1)).alias("blocks")), "also-bought")
    own, every = F.pmod(F.hash("listing_id"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = rows.select("buyer_id", "listing_id", "buyers", own.alias("one"), every.alias("other"))
    item = F.struct(F.col("listing_id").alias("recommended_id"), F.col("buyers").alias("other_buyers"))
    baskets = (rows.where("active").groupBy("buyer_id", "blocks", own.alias("other")).agg(F.collect_list(item).alias("items"))
               .select("buyer_id", every.alias("one"), "other", "items"))
    parts = F.ceil(F.col("buyers") / listing_buyers).cast("int")
    met = one.join(baskets, ["buyer_id", "one", "other"]).select(
        "listing_id", "buyers", "items", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    counted_here = F.filter("items", lambda x: F.pmod(F.hash(x["recommended_id"]), F.col("parts")) == F.col("part"))
    items = F.when(F.col("parts") == 1, F.col("items")).otherwise(counted_here)
    met_pairs = rows.groupBy("buyer_id").agg((F.count(F.lit(1)) * F.count_if("active")).alias("n")).agg(F.sum("n")).first()[0] or 0
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, met_pairs // TASK_PAIRS + 1)
    lists = met.select("listing_id", "buyers", "part", items["recommended_id"].alias("recommended_id"),
                       items["other_buyers"].cast("array<int>").alias("other_buyers")).repartition(tasks, "listing_id", "part")
    pairs = (lists.select("listing_id", "buyers", "part", F.inline(F.arrays_zip("recommended_id", "other_buyers")))
             .where("listing_id <> recommended_id").groupBy("listing_id", "part", "buyers", "recommended_id", "other_buyers")
             .agg(F.count(F.lit(1)).alias("common_buyers")))
    either = F.col("buyers") + F.col("other_buyers") - F.col("common_buyers")
    best = Window.partitionBy("listing_id").orderBy(F.desc("similarity"), "recommended_id")
    return (pairs.withColumn("similarity", F.col("common_buyers").cast("double") / either)
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
            .select("listing_id", "position", "recommended_id", "common_buyers", "similarity"))


# Plain SQL statement of the same result, over views named like the tables;
# the test suite runs it in DuckDB to check the operator above.
ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT buyer_id, listing_id FROM purchases WHERE listing_id IN (SELECT listing_id FROM listings)),
n AS (SELECT listing_id, count(*) AS buyers FROM b GROUP BY listing_id),
pairs AS (SELECT x.listing_id, y.listing_id AS recommended_id, count(*) AS common_buyers
          FROM b x JOIN b y ON x.buyer_id = y.buyer_id AND x.listing_id <> y.listing_id GROUP BY ALL),
scored AS (SELECT p.*, common_buyers::DOUBLE / (n1.buyers + n2.buyers - common_buyers) AS similarity
           FROM pairs p JOIN n n1 ON n1.listing_id = p.listing_id JOIN n n2 ON n2.listing_id = p.recommended_id
           JOIN listings l ON l.listing_id = p.recommended_id AND strip_accents(lower(l.status)) = 'activa')
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY similarity DESC, recommended_id) AS position,
       recommended_id, common_buyers, similarity
FROM scored QUALIFY position <= 10
"""
