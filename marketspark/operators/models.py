"""Learned scores: late returns of loans and the likelihood that a listing sells.

Features are per-key aggregates and joins computed by Spark; the models are
Spark ML logistic regressions trained with distributed tree aggregation, so
no data is collected to the driver.  Rows are split into training and
held-out sets by a hash of their key, which is stable across runs and
cluster sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.text import same_word
from marketspark.functions.time import DEFAULT_AS_OF, ts_literal
from marketspark.operators.metrics import listing_revenue
from marketspark.operators.scoring import seller_reliability
from marketspark.sources.marketplace import Marketplace

HELD_OUT_SHARE = 5  # one row in five is held out


def held_out(key: str) -> Column:
    """True for the held-out fifth of rows, chosen by a hash of ``key``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(HELD_OUT_SHARE)) == 0


def _fit(train: DataFrame, features: list[str], label: str):
    """Standardise the features and fit a regularised logistic regression."""
    assembler = VectorAssembler(inputCols=features, outputCol="__raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="__features", labelCol=label, regParam=0.01,
                            maxIter=50, probabilityCol="__prob")
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def _score(model, rows: DataFrame, out: str) -> DataFrame:
    return model.transform(rows).withColumn(out, vector_to_array("__prob")[1]).drop(
        "__raw", "__features", "__prob", "rawPrediction", "prediction")


@dataclass(frozen=True)
class ModelResult:
    """Scores of the rows a model is meant for, and its held-out evaluation rows."""

    scores: DataFrame
    evaluation: DataFrame


def _hours(later: Column, earlier: Column) -> Column:
    return (F.unix_timestamp(later) - F.unix_timestamp(earlier)) / F.lit(3600.0)


def _log_positive(name: str) -> Column:
    """log(1 + x) of a non-negative amount; nulls and negatives count as 0."""
    return F.log1p(F.greatest(F.coalesce(F.col(name), F.lit(0.0)), F.lit(0.0)))


def loan_features(m: Marketplace, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per loan with borrower, item and loan-shape features."""
    now = ts_literal(as_of)
    loans = m.loans
    # What was known of the borrower when the loan was requested: earlier loans and sanctions only.
    history = loans.select("loan_id", "buyer_id", F.unix_timestamp("requested_at").alias("at"), F.lit(0).alias("sanction")).unionByName(
        m.sanctions.select(F.lit(None).cast("long").alias("loan_id"), F.col("user_id").alias("buyer_id"),
                           F.unix_timestamp("started_at").alias("at"), F.lit(1).alias("sanction")))
    earlier = Window.partitionBy("buyer_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    borrower = history.select("loan_id", F.sum(1 - F.col("sanction")).over(earlier).alias("borrower_loans"),
                              F.sum("sanction").over(earlier).alias("borrower_sanctions")).where("loan_id is not null").distinct()
    item_loans = loans.groupBy("listing_id").agg(F.count(F.lit(1)).alias("item_loans"))
    borrowers = m.users.select(
        F.col("user_id").alias("buyer_id"),
        F.col("seller").isNotNull().cast("double").alias("borrower_sells"),
        F.datediff(now, F.col("registered_at")).cast("double").alias("borrower_age_days"))
    items = (m.listings.select("listing_id", "seller_id", "item_type")
             .join(m.users.select(F.col("user_id").alias("seller_id"),
                                  F.col("seller.rating").cast("double").alias("owner_rating"),
                                  F.col("seller.completed_sales").cast("double")
                                  .alias("owner_sales")), "seller_id", "left")
             .select("listing_id", "owner_rating", "owner_sales",
                     F.coalesce(same_word("item_type", "Producto"), F.lit(False)).cast("double")
                     .alias("item_is_product")))
    return (
        loans
        .join(borrower, "loan_id", "left").join(item_loans, "listing_id", "left")
        .join(borrowers, "buyer_id", "left")
        .join(items, "listing_id", "left")
        .select(
            "loan_id", "buyer_id", "listing_id", "due_at", "status", "returned_at",
            F.coalesce("borrower_loans", F.lit(0)).cast("double").alias("borrower_loans"),
            F.coalesce("item_loans", F.lit(0)).cast("double").alias("item_loans"),
            F.coalesce("borrower_sanctions", F.lit(0)).cast("double").alias("borrower_sanctions"),
            F.coalesce("borrower_sells", F.lit(0.0)).alias("borrower_sells"),
            F.coalesce("borrower_age_days", F.lit(0.0)).alias("borrower_age_days"),
            F.coalesce("owner_rating", F.lit(0.0)).alias("owner_rating"),
            F.log1p(F.greatest(F.coalesce("owner_sales", F.lit(0.0)), F.lit(0.0)))
            .alias("owner_log_sales"),
            F.coalesce("item_is_product", F.lit(0.0)).alias("item_is_product"),
            F.coalesce(_hours(F.col("due_at"), F.col("requested_at")) / 24, F.lit(0.0))
            .alias("planned_days"),
            F.coalesce(_hours(F.col("started_at"), F.col("requested_at")), F.lit(-1.0))
            .alias("start_delay_hours"),
        )
    )


LOAN_FEATURES = ["borrower_loans", "item_loans", "borrower_sanctions", "borrower_sells",
                 "borrower_age_days", "owner_rating", "owner_log_sales", "item_is_product",
                 "planned_days", "start_delay_hours"]


def late_return_model(m: Marketplace, as_of: str = DEFAULT_AS_OF) -> ModelResult:
    """Learn lateness from finished loans and score the active ones.

    A loan is labelled when it was returned (late when after its due time) or
    is already marked Demorado (late).  The model is trained on the labelled
    loans outside the held-out fifth; ``scores`` holds every Activo loan with
    its late_probability, ``evaluation`` the held-out labelled loans.
    """
    feats = loan_features(m, as_of)
    demorado = F.coalesce(same_word("status", "Demorado"), F.lit(False))
    labelled = (feats.where(F.col("returned_at").isNotNull() | demorado)
                .withColumn("late", F.coalesce(F.col("returned_at") > F.col("due_at"), demorado)
                            .cast("double")))
    train = labelled.where(~held_out("loan_id"))
    active = feats.where(F.coalesce(same_word("status", "Activo"), F.lit(False)))
    model = _fit(train, LOAN_FEATURES, "late")
    scores = _score(model, active, "late_probability")
    evaluation = _score(model, labelled.where(held_out("loan_id")), "late_probability")
    return ModelResult(
        scores.select("loan_id", "buyer_id", "listing_id", "due_at", "late_probability"),
        evaluation.select("loan_id", "late", "late_probability"),
    )


def listing_features(m: Marketplace, as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """One row per listing with seller, detail, offer and text features, and ``bought``."""
    now = ts_literal(as_of)
    sold = listing_revenue(m).select("listing_id", F.lit(1.0).alias("bought"))
    offers = m.offers.groupBy("listing_id").agg(
        F.count(F.lit(1)).cast("double").alias("offers"),
        F.max("amount").cast("double").alias("top_offer"))
    prod = m.products.groupBy("listing_id").agg(
        F.max("price").cast("double").alias("price"), F.max("rating").cast("double")
        .alias("product_rating"), F.max("stock").cast("double").alias("stock"))
    serv = m.services.groupBy("listing_id").agg(
        F.max("hourly_rate").cast("double").alias("rate"),
        F.max("rating").cast("double").alias("service_rating"))
    rel = seller_reliability(m, k).select(
        "seller_id", F.col("reliability").cast("double").alias("seller_score"),
        F.col("completed_sales").cast("double").alias("seller_sales"))
    return (
        m.listings.join(sold, "listing_id", "left").join(offers, "listing_id", "left")
        .join(prod, "listing_id", "left").join(serv, "listing_id", "left")
        .join(rel, "seller_id", "left")
        .select(
            "listing_id", "seller_id",
            F.coalesce("bought", F.lit(0.0)).alias("bought"),
            F.coalesce(same_word("item_type", "Producto"), F.lit(False)).cast("double")
            .alias("is_product"),
            F.coalesce(same_word("status", "Activa"), F.lit(False)).cast("double")
            .alias("is_active"),
            F.col("moderator_id").isNotNull().cast("double").alias("moderated"),
            F.log1p(F.coalesce(F.length("description"), F.lit(0)).cast("double"))
            .alias("log_description"),
            F.coalesce(F.length("title"), F.lit(0)).cast("double").alias("title_length"),
            F.coalesce(F.datediff(now, F.col("listed_at")), F.lit(0)).cast("double")
            .alias("age_days"),
            F.coalesce("seller_score", F.lit(0.0)).alias("seller_score"),
            _log_positive("seller_sales").alias("log_seller_sales"),
            _log_positive("offers").alias("log_offers"),
            _log_positive("top_offer").alias("log_top_offer"),
            _log_positive("price").alias("log_price"),
            _log_positive("rate").alias("log_rate"),
            F.coalesce("product_rating", "service_rating", F.lit(0.0)).alias("detail_rating"),
            _log_positive("stock").alias("log_stock"),
        )
    )


LISTING_FEATURES = ["is_product", "is_active", "moderated", "log_description", "title_length",
                    "age_days", "seller_score", "log_seller_sales", "log_offers", "log_top_offer",
                    "log_price", "log_rate", "detail_rating", "log_stock"]


def sale_likelihood_model(m: Marketplace, as_of: str = DEFAULT_AS_OF) -> ModelResult:
    """Probability that a listing is bought, learned from which listings were bought.

    ``scores`` holds every listing with ``sale_probability`` and whether it is
    held out; ``evaluation`` the held-out listings with their label.
    """
    feats = listing_features(m, as_of)
    train = feats.where(~held_out("listing_id"))
    scored = _score(_fit(train, LISTING_FEATURES, "bought"), feats, "sale_probability")
    scores = scored.select("listing_id", "seller_id", "bought", "sale_probability",
                           held_out("listing_id").alias("held_out"))
    evaluation = scores.where("held_out").select("listing_id", F.col("bought").alias("label"),
                                                 "sale_probability")
    return ModelResult(scores, evaluation)
