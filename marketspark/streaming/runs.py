"""Stream jobs run to the end of their input, returning the final result.

Each job reads the tables under ``root`` as streams (the static tables as
plain reads), drains them with an ``availableNow`` trigger into a new run
folder under the shared checkpoint root, and returns the result read back
from its sinks.  The same ``start_*`` queries keep running with a
processing-time trigger in production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.time import DEFAULT_AS_OF, ts_literal
from marketspark.plans.storage import run_folder
from marketspark.sources.marketplace import read_marketplace
from marketspark.streaming import due_loans, jobs as sj
from marketspark.streaming.common import read_latest, run_to_end, stream_from_root

SELLER_REVENUE_SCHEMA = "seller_id long, revenue decimal(25,2), purchase_count long, batch_id long"
HIGHEST_OFFER_SCHEMA = ("listing_id long, highest_offer decimal(15,2), offer_count long, "
                        "batch_id long")
PAYMENT_VOLUME_SCHEMA = ("month date, payment_method string, volume decimal(25,2), "
                         "purchase_count long, batch_id long")


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_folder(spark, job)
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def stream_validate_purchases(spark: SparkSession, root: str) -> DataFrame:
    m = read_marketplace(spark, root)
    sink, ckpt = _folders(spark, "stream_validate_purchases")
    run_to_end(sj.start_validate_purchases(m, stream_from_root(spark, root, "purchases"), sink, ckpt))
    return sj.read_validated(spark, sink)


def stream_audit_log(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _folders(spark, "stream_audit_log")
    q = sj.start_audit_log(stream_from_root(spark, root, "purchases"),
                           stream_from_root(spark, root, "barters"),
                           stream_from_root(spark, root, "loans"), sink, ckpt)
    run_to_end(q)
    return spark.read.parquet(sink)


def stream_seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = read_marketplace(spark, root)
    sink, ckpt = _folders(spark, "stream_seller_revenue")
    run_to_end(sj.start_seller_revenue(m, stream_from_root(spark, root, "purchases"), sink, ckpt))
    latest = read_latest(spark, sink, SELLER_REVENUE_SCHEMA, ["seller_id"])
    return latest.select("seller_id", F.col("revenue").cast("decimal(25,2)").alias("revenue"),
                         "purchase_count")


def stream_highest_offer(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _folders(spark, "stream_highest_offer")
    run_to_end(sj.start_highest_offer(stream_from_root(spark, root, "offers"), sink, ckpt))
    return read_latest(spark, sink, HIGHEST_OFFER_SCHEMA, ["listing_id"])


def stream_payment_method_volume(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _folders(spark, "stream_payment_method_volume")
    run_to_end(sj.start_payment_method_volume(stream_from_root(spark, root, "purchases"), sink, ckpt))
    latest = read_latest(spark, sink, PAYMENT_VOLUME_SCHEMA, ["month", "payment_method"])
    return latest.select("month", "payment_method",
                         F.col("volume").cast("decimal(25,2)").alias("volume"), "purchase_count")


def stream_sanction_requests(spark: SparkSession, root: str) -> DataFrame:
    m = read_marketplace(spark, root)
    sink, ckpt = _folders(spark, "stream_sanction_requests")
    run_to_end(sj.start_sanction_requests(m, stream_from_root(spark, root, "sanction_requests"),
                                          sink, ckpt))
    return sj.read_sanction_decisions(spark, sink)


def stream_due_loans(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Loans whose item was still out when they fell due before ``as_of``."""
    sink, ckpt = _folders(spark, "stream_due_loans")
    clock = os.path.join(os.path.dirname(sink), "clock")
    spark.range(1).select(ts_literal(as_of).alias("now")).write.parquet(clock)
    ticks = spark.readStream.schema("now timestamp_ntz").parquet(clock)
    run_to_end(due_loans.start_due_loans(stream_from_root(spark, root, "loans"), ticks, sink, ckpt))
    return spark.read.schema(due_loans.EVENT_SCHEMA).parquet(sink)
