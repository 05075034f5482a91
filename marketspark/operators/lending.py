"""How far a listing's loans overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.time import ts_literal
from marketspark.plans.ordered import running_total
from marketspark.sources.marketplace import Marketplace


def peak_concurrent_loans(m: Marketplace) -> DataFrame:
    """The most loans of each listing that ran at one time, the first moment of it, and the listing's stock.

    A loan runs from its start up to, but not including, its return; one that never came back runs on.
    Starts and returns are summed by moment, and a running total over even ranges counts the loans that are out,
    so that a much-lent listing does not burden one task.
    """
    ran = m.loans.where("started_at is not null and (returned_at is null or returned_at > started_at)")
    one = F.lit(1).cast("long")
    turns = F.inline(F.array(F.struct(F.col("started_at").alias("at"), one.alias("change")),
                             F.struct(F.col("returned_at").alias("at"), (-one).alias("change"))))
    changes = (ran.select("listing_id", turns).where("listing_id is not null and at is not null")
               .groupBy("listing_id", "at").agg(F.sum("change").alias("change")))
    out = running_total(changes, "change", ["at"], ["listing_id"], out="loans")
    # Of equal counts the earliest moment is the one with the most time left to a far date.
    far = ts_literal("9999-12-31 00:00:00")
    peak = out.groupBy("listing_id").agg(F.max(F.struct("loans", (far - F.col("at")).alias("left"))).alias("peak"))
    stock = m.products.groupBy("listing_id").agg(F.sum("stock").alias("stock"))
    return peak.join(stock, "listing_id", "left").select(
        "listing_id", F.col("peak.loans").alias("peak_loans"), (far - F.col("peak.left")).alias("peak_at"), "stock")


# Plain SQL statement of the same result, over views named like the tables;
# the test suite runs it in DuckDB to check the operator above.
PEAK_CONCURRENT_LOANS_SQL = """
WITH l AS (SELECT * FROM loans WHERE started_at IS NOT NULL AND (returned_at IS NULL OR returned_at > started_at)),
counted AS (SELECT a.listing_id, a.started_at AS peak_at, count(DISTINCT b.loan_id) AS peak_loans
            FROM l a JOIN l b ON b.listing_id = a.listing_id AND b.started_at <= a.started_at
                 AND (b.returned_at IS NULL OR b.returned_at > a.started_at)
            GROUP BY a.listing_id, a.started_at)
SELECT listing_id, peak_loans, peak_at, (SELECT sum(stock) FROM products p WHERE p.listing_id = c.listing_id)::BIGINT AS stock
FROM counted c QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY peak_loans DESC, peak_at) = 1
"""
