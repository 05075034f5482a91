"""Seller and product scores: safe averages, Bayesian reliability, re-rating.

All scores are exact decimals.  The mean rating of all sellers is one scalar
aggregate, computed once per query and attached as a scalar subquery, instead
of once per seller as a per-row routine would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.numeric import half_up, safe_average
from marketspark.sources.marketplace import Marketplace


def safe_average_by(df: DataFrame, keys: Sequence[str], value: str, places: int = 1) -> DataFrame:
    """Per-key total, count of non-null values and average rounded to ``places``.

    The average is 0 when a key has no non-null value.
    """
    agg = df.groupBy(*keys).agg(F.sum(value).alias("total"), F.count(value).alias("n"))
    return agg.withColumn("average", safe_average(F.col("total"), F.col("n"), places, 10))


def mean_seller_rating(m: Marketplace) -> Column:
    """mu: the mean seller rating, half up to four places, as a scalar column."""
    stats = m.sellers().where(F.col("seller.rating").isNotNull()).agg(
        F.sum("seller.rating").alias("s"), F.count(F.lit(1)).alias("n"))
    mu = stats.select(half_up(F.col("s") / F.col("n").cast("decimal(20,0)"), 4)).scalar()
    return mu


def reliability_expr(n: Column, r: Column, mu: Column, k: int) -> Column:
    """(n*r + k*mu) / (n + k) half up to four places; mu when n or r is null."""
    kk = F.lit(k).cast("decimal(10,0)")
    nn = n.cast("decimal(10,0)")
    num = nn * r + kk * mu
    den = nn + kk
    score = F.when(den == 0, F.lit(0).cast("decimal(10,4)")).otherwise(half_up(num / den, 4))
    return F.when(n.isNull() | r.isNull(), mu).otherwise(score).cast("decimal(10,4)")


def seller_reliability(m: Marketplace, k: int = 10, ids: Sequence[int] | DataFrame | None = None,
                       spark: SparkSession | None = None) -> DataFrame:
    """Bayesian average of each seller's rating, pulled toward mu by ``k`` sales.

    With ``ids`` (a list or a one-column DataFrame of seller ids) one row per
    distinct id; an id that is no seller scores mu.
    """
    mu = mean_seller_rating(m)
    sellers = m.sellers().select(
        F.col("user_id").alias("seller_id"),
        F.col("seller.completed_sales").alias("completed_sales"),
        F.col("seller.rating").alias("rating"),
    )
    if ids is not None:
        if not isinstance(ids, DataFrame):
            session = spark or m.users.sparkSession
            ids = session.createDataFrame([(int(i),) for i in ids], "seller_id long")
        wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("seller_id")).distinct()
        sellers = wanted.join(sellers, "seller_id", "left")
    return sellers.withColumn(
        "reliability", reliability_expr(F.col("completed_sales"), F.col("rating"), mu, k))


def product_sale_score(m: Marketplace, k: int = 10, ids: Sequence[int] | DataFrame | None = None) -> DataFrame:
    """Each product's sale score: the reliability of its listing's seller, or the mean rating if it has none.

    With ``ids`` (a list or a one-column DataFrame of product ids) one row per distinct id; an id that is no
    product scores the mean rating.
    """
    mu = mean_seller_rating(m)
    products = m.products.select("product_id", "listing_id")
    if ids is not None:
        if not isinstance(ids, DataFrame):
            ids = m.users.sparkSession.createDataFrame([(int(i),) for i in ids], "product_id long")
        wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("product_id")).distinct()
        products = wanted.join(products, "product_id", "left")
    rel = seller_reliability(m, k).select("seller_id", "reliability")
    return (
        products.join(m.listings.select("listing_id", "seller_id"), "listing_id", "left")
        .join(rel, "seller_id", "left")
        .select("product_id", "seller_id",
                F.coalesce("reliability", mu).cast("decimal(10,4)").alias("score"))
    )


def product_score_outliers(m: Marketplace, k: int = 10, sigmas: float = 2.0) -> DataFrame:
    """Chebyshev test of product scores against the catalogue mean.

    'high' above mean + sigmas*sigma, 'low' below mean - sigmas*sigma, else
    'normal'; sigma is the population deviation.
    """
    scores = product_sale_score(m, k).withColumn("unit", (F.col("score") * 10000).cast("decimal(19,0)"))
    stats = scores.agg(F.struct(
        F.count(F.lit(1)).cast("decimal(19,0)").alias("n"), F.sum("unit").cast("decimal(19,0)").alias("total"),
        F.sum(F.col("unit") * F.col("unit")).cast("decimal(38,0)").alias("squares"),
        F.avg(F.col("score").cast("double")).alias("mean"),
        F.stddev_pop(F.col("score").cast("double")).alias("sigma")).alias("st")).select("st").scalar()
    n, total, mean, sigma = (stats.getField(f) for f in ("n", "total", "mean", "sigma"))
    # n times the distance to the mean against n times sigma, both squared: exact, so equal scores are never outliers.
    apart = (n * F.col("unit") - total).cast("decimal(19,0)")
    spread = n * stats.getField("squares") - total * total
    outside = (apart * apart).cast("double") > F.lit(sigmas * sigmas) * spread.cast("double")
    return scores.select(
        "product_id", "score",
        F.round(mean, 6).alias("mean"), F.round(sigma, 6).alias("sigma"),
        F.round(mean + F.lit(sigmas) * sigma, 6).alias("upper_bound"),
        F.when(outside & (apart > 0), "high").when(outside & (apart < 0), "low").otherwise("normal").alias("diagnosis"),
    )


def recompute_seller_ratings(m: Marketplace, ids: DataFrame | None = None) -> DataFrame:
    """Every seller's rating recomputed from their rated products, or that of the sellers in ``ids`` (one column).

    new_rating is the average of the non-null ratings of products in the
    seller's listings, half up to one place, or 0.0 with none; services never
    count.  Ratings are aggregated per listing first, then per seller.
    """
    sellers = m.sellers().select(F.col("user_id").alias("seller_id"), F.col("seller.rating").alias("old_rating"))
    listings, products = m.listings.select("listing_id", "seller_id"), m.products.where(F.col("rating").isNotNull())
    if ids is not None:
        wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("seller_id")).distinct()
        sellers, listings = (rows.join(wanted, "seller_id", "left_semi") for rows in (sellers, listings))
        products = products.join(listings, "listing_id", "left_semi")
    per_listing = products.groupBy("listing_id").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    per_seller = (per_listing.join(listings, "listing_id")
                  .groupBy("seller_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    return (
        sellers.join(per_seller, "seller_id", "left")
        .select(
            "seller_id", "old_rating",
            F.coalesce("n", F.lit(0)).cast("long").alias("rated_products"),
            safe_average(F.coalesce("s", F.lit(0)), F.coalesce("n", F.lit(0)), 1, 3)
            .alias("new_rating"),
        )
    )


def _differing(before: DataFrame, after: DataFrame, keys: Sequence[str], value: str | None = None) -> DataFrame:
    """The distinct ``keys`` whose number of rows, or sum of ``value``, is not the same in both tables."""
    amount = F.lit(0).cast("decimal(3,1)") if value is None else F.col(value)
    signed = [rows.select(*keys, F.lit(sign).alias("rows"), (amount * sign).alias("amount")) for rows, sign in ((before, -1), (after, 1))]
    return (signed[0].unionAll(signed[1]).groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
            .where("rows <> 0 or amount <> 0").select(*keys))


def changed_sellers(before: Marketplace, after: Marketplace) -> DataFrame:
    """Sellers whose rating may differ after a change from ``before``, in which all ratings are right.

    Those are the sellers of listings whose rated products are other ones, of listings that came, went or changed
    hands, and users whose own stored rating changed or who became sellers.  Both versions are reduced to sums by
    listing before they meet, so an unchanged row never joins anything.
    """
    listings = [m.listings.select("listing_id", "seller_id") for m in (before, after)]
    rated = [m.products.where("rating is not null").select("listing_id", "rating") for m in (before, after)]
    stored = [m.sellers().select(F.col("user_id").alias("seller_id"), F.coalesce(F.col("seller.rating").cast("string"), F.lit("")).alias("rating"))
              for m in (before, after)]
    of_products = listings[1].join(_differing(*rated, ["listing_id"], "rating"), "listing_id", "left_semi")
    return (of_products.select("seller_id").unionAll(_differing(*listings, ["listing_id", "seller_id"]).select("seller_id"))
            .unionAll(_differing(*stored, ["seller_id", "rating"]).select("seller_id")).distinct())


def unknown_sellers(m: Marketplace, ids: DataFrame) -> DataFrame:
    """Requested seller ids that name no seller, with reason ``unknown_seller``."""
    wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("seller_id")).distinct()
    known = m.sellers().select(F.col("user_id").alias("seller_id"))
    return wanted.join(known, "seller_id", "left_anti").withColumn(
        "reject_reason", F.lit("unknown_seller"))


def rerated_users(m: Marketplace, ids: DataFrame | None = None) -> DataFrame:
    """The users table with recomputed seller ratings (all sellers or ``ids``)."""
    new = recompute_seller_ratings(m, ids).select("seller_id", "new_rating")
    joined = m.users.join(new, m.users["user_id"] == new["seller_id"], "left")
    seller = F.when(
        F.col("seller").isNull(), F.col("seller")
    ).otherwise(F.struct(
        F.coalesce("new_rating", F.col("seller.rating")).cast("decimal(3,1)").alias("rating"),
        F.col("seller.completed_sales").alias("completed_sales"),
    ))
    return joined.select(*[seller.alias("seller") if c == "seller" else F.col(c)
                           for c in m.users.columns])


# Plain SQL statements of the same results, over views named like the tables;
# the test suite runs them in DuckDB to check the operators above.
_MU = """
mu AS (SELECT round(CAST(sum(seller.rating) / count(*) AS DECIMAL(38,10)), 4) AS mu FROM users
       WHERE seller IS NOT NULL AND seller.rating IS NOT NULL)
"""

SELLER_RELIABILITY_SQL = f"""
WITH {_MU}
SELECT u.user_id AS seller_id, u.seller.completed_sales AS completed_sales,
       u.seller.rating AS rating,
       CASE WHEN u.seller.completed_sales IS NULL OR u.seller.rating IS NULL THEN mu.mu
            ELSE round(CAST((u.seller.completed_sales * u.seller.rating + 10 * mu.mu)
                       / (u.seller.completed_sales + 10) AS DECIMAL(38,10)), 4) END AS reliability
FROM users u, mu WHERE u.seller IS NOT NULL
"""

PRODUCT_SALE_SCORE_SQL = f"""
WITH {_MU},
r AS (SELECT u.user_id AS seller_id,
             CASE WHEN u.seller.completed_sales IS NULL OR u.seller.rating IS NULL THEN mu.mu
                  ELSE round(CAST((u.seller.completed_sales * u.seller.rating + 10 * mu.mu)
                             / (u.seller.completed_sales + 10) AS DECIMAL(38,10)), 4) END AS reliability
      FROM users u, mu WHERE u.seller IS NOT NULL)
SELECT p.product_id, l.seller_id, coalesce(r.reliability, mu.mu) AS score
FROM products p CROSS JOIN mu LEFT JOIN listings l ON l.listing_id = p.listing_id
LEFT JOIN r ON r.seller_id = l.seller_id
"""

PRODUCT_SCORE_OUTLIERS_SQL = f"""
WITH s AS ({PRODUCT_SALE_SCORE_SQL}),
st AS (SELECT avg(CAST(score AS DOUBLE)) AS m, stddev_pop(CAST(score AS DOUBLE)) AS sd FROM s)
SELECT s.product_id, s.score, round(st.m, 6) AS mean, round(st.sd, 6) AS sigma,
       round(st.m + 2 * st.sd, 6) AS upper_bound,
       CASE WHEN s.score > st.m + 2 * st.sd THEN 'high'
            WHEN s.score < st.m - 2 * st.sd THEN 'low' ELSE 'normal' END AS diagnosis
FROM s, st
"""

RECOMPUTE_SELLER_RATINGS_SQL = """
SELECT u.user_id AS seller_id, u.seller.rating AS old_rating,
       count(p.rating) AS rated_products,
       CASE WHEN count(p.rating) = 0 THEN 0.0
            ELSE round(sum(p.rating) / count(p.rating), 1) END AS new_rating
FROM users u LEFT JOIN listings l ON l.seller_id = u.user_id
LEFT JOIN products p ON p.listing_id = l.listing_id AND p.rating IS NOT NULL
WHERE u.seller IS NOT NULL
GROUP BY u.user_id, u.seller.rating
"""

SAFE_AVERAGE_SQL = """
SELECT listing_id, sum(rating) AS total, count(rating) AS n,
       CASE WHEN count(rating) = 0 THEN 0.0
            ELSE round(CAST(sum(rating) / count(rating) AS DECIMAL(38,10)), 1) END AS average
FROM products GROUP BY listing_id
"""
