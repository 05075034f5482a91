"""What comparable products sold for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.text import fold, same_word
from marketspark.functions.time import DEFAULT_AS_OF, months_before, ts_literal
from marketspark.plans.ordered import running_total
from marketspark.plans.storage import cut_lineage
from marketspark.sources.marketplace import Marketplace


def _band(amount: Column) -> Column:
    """A number that grows with the amount, eight steps for each doubling."""
    return (F.signum(amount) * F.floor(F.log2(F.abs(amount) + 1) * 8)).cast("int")


def price_guide(m: Marketplace, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """For every product on offer, how many comparable products sold lately, and their exact median amount.

    Products are comparable when their condition is the same and they share a category.  Products with the same
    condition and categories have the same answer, so sales are reduced to counts per such kind
    and amount before kinds meet; no purchase is repeated for every product that it is comparable to.
    """
    condition = fold("condition")
    labels = F.array_sort(F.array_distinct(F.transform(
        F.filter("categories", lambda c: c.isNotNull() & condition.isNotNull()),
        lambda c: F.struct(condition.alias("condition"), fold(c).alias("category")))))
    products = m.products.select("product_id", "listing_id", "price", labels.alias("labels"))
    active = m.listings.where(same_word("status", "Activa")).select("listing_id")
    offered = products.join(active, "listing_id", "left_semi")

    sold_as = (products.select("listing_id", F.explode("labels").alias("label"))
               .groupBy("listing_id").agg(F.array_sort(F.collect_set("label")).alias("sold_as")))
    recent = (m.stored_purchases("listing_id", "amount", "purchased_at")
              .where(F.col("purchased_at") >= months_before(ts_literal(as_of), months))
              .groupBy("listing_id", "amount").agg(F.count(F.lit(1)).alias("n")))
    sales = cut_lineage(recent.join(sold_as, "listing_id").groupBy("sold_as", "amount").agg(F.sum("n").alias("n"))
                        .withColumn("band", _band(F.col("amount").cast("double"))), "price-guide")

    wanted = offered.select("labels").distinct().select("labels", F.explode("labels").alias("label"))
    on_sale = sales.select("sold_as").distinct().select("sold_as", F.explode("sold_as").alias("label"))
    alike = cut_lineage(wanted.join(on_sale, "label").select("labels", "sold_as").distinct(), "price-guide")

    # Counts per band of amounts show in which one or two bands the middle lies; only their sales are put in order.
    by_band = sales.groupBy("sold_as", "band").agg(F.sum("n").alias("n"))
    bands = cut_lineage(alike.join(by_band, "sold_as").groupBy("labels", "band").agg(F.sum("n").alias("n")), "price-guide")
    known = F.coalesce(F.sum(F.when(F.col("band").isNotNull(), F.col("n"))), F.lit(0))
    counts = bands.groupBy("labels").agg(F.sum("n").alias("comparable_sales"), known.alias("known"))
    up_to_band = Window.partitionBy("labels").orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first, second = F.floor((F.col("known") + 1) / 2), F.floor(F.col("known") / 2) + 1

    def holds(place: Column) -> Column:
        return ((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)).cast("int")

    middle = (bands.where("band is not null").withColumn("upto", F.sum("n").over(up_to_band)).join(counts, "labels")
              .where(holds(first) + holds(second) > 0)
              .select("labels", "band", (F.col("upto") - F.col("n")).alias("below")))
    amounts = (middle.join(alike, "labels").join(sales, ["sold_as", "band"])
               .groupBy("labels", "band", "below", "amount").agg(F.sum("n").alias("n")))
    placed = (running_total(amounts, "n", ["amount"], ["labels", "band"], out="in_band").join(counts, "labels")
              .withColumn("upto", F.col("below") + F.col("in_band")))
    medians = placed.groupBy("labels").agg(
        (F.sum(F.col("amount") * (holds(first) + holds(second))).cast("double") / 2).alias("median_amount"))
    guide = counts.join(medians, "labels", "left")
    return offered.join(guide, "labels", "left").select(
        "product_id", "price", F.coalesce("comparable_sales", F.lit(0)).cast("long").alias("comparable_sales"), "median_amount")


# Plain SQL statement of the same result, over views named like the tables;
# the test suite runs it in DuckDB to check the operator above.
PRICE_GUIDE_SQL = """
WITH labels AS (SELECT DISTINCT product_id, listing_id, strip_accents(lower(condition)) AS condition,
                       strip_accents(lower(category)) AS category
                FROM (SELECT *, unnest(categories) AS category FROM products) WHERE category IS NOT NULL),
sales AS (SELECT DISTINCT purchase_id, listing_id, amount FROM purchases
          WHERE coalesce(purchased_at, ingested_at) >= TIMESTAMP '2026-01-01'),
alike AS (SELECT DISTINCT a.product_id, b.listing_id FROM labels a JOIN labels b USING (condition, category)),
guide AS (SELECT product_id, count(*) AS n, median(amount::DOUBLE) AS median_amount
          FROM alike JOIN sales USING (listing_id) GROUP BY product_id)
SELECT p.product_id, p.price, coalesce(g.n, 0) AS comparable_sales, g.median_amount
FROM products p LEFT JOIN guide g USING (product_id)
WHERE p.listing_id IN (SELECT listing_id FROM listings WHERE strip_accents(lower(status)) = 'activa')
"""
