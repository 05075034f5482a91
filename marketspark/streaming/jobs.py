"""Streaming forms of purchase validation, auditing, revenue and sanctions.

Each ``start_*`` function builds and starts one streaming query over files
arriving under a source folder, with its state and progress in
``checkpoint``; restarting with the same checkpoint resumes without loss or
duplicates.  Redelivered purchases are removed with streaming deduplication
on purchase_id, whose state keeps every id seen.  Validation and sanction
decisions run inside ``foreachBatch`` on each micro-batch as ordinary batch
plans against the static tables, so adaptive execution re-plans their joins;
the aggregating streams join listings as stream-static joins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketspark.functions.time import DEFAULT_AS_OF, effective_purchase_time
from marketspark.operators.audit import audit_barters, audit_loans, audit_purchases
from marketspark.operators.sanctions import decide_sanction_requests
from marketspark.operators.validation import validate_purchases
from marketspark.plans.ordered import sequence_numbers
from marketspark.sources.marketplace import Marketplace
from marketspark.streaming.common import (
    BATCH_COLUMN,
    read_batches,
    start_batch_sink,
    start_update_sink,
    write_batch,
)

PURCHASE_COLUMNS = ("purchase_id", "buyer_id", "listing_id", "amount", "purchased_at",
                    "payment_method")


def distinct_purchase_stream(purchases: DataFrame) -> DataFrame:
    """Arriving purchases once per purchase_id, time defaulted to arrival.

    Every id seen stays in the deduplication state, which is exact whatever the delay of a copy.
    """
    distinct = purchases.dropDuplicates(["purchase_id"])
    return distinct.withColumn("purchased_at", effective_purchase_time())


def start_validate_purchases(m: Marketplace, purchases: DataFrame, sink: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Validate arriving purchases; accepted to ``sink/accepted``, rejected to ``sink/rejected``.

    Redelivered ids are removed by the stream's deduplication state; each
    micro-batch is then judged as a batch (distinct buyer-listing pairs joined
    back), so adaptive execution can split a hot listing inside a batch.
    """
    fresh = distinct_purchase_stream(purchases).select(*PURCHASE_COLUMNS)

    def route(rows: DataFrame, batch_id: int) -> None:
        batch = validate_purchases(m, rows).select(*PURCHASE_COLUMNS, "reject_reason").persist()
        write_batch(batch.where(F.col("reject_reason").isNull()).drop("reject_reason"),
                    os.path.join(sink, "accepted"), batch_id)
        write_batch(batch.where(F.col("reject_reason").isNotNull()),
                    os.path.join(sink, "rejected"), batch_id)
        batch.unpersist()

    return start_batch_sink(fresh, route, checkpoint, trigger)


ACCEPTED_SCHEMA = ("purchase_id long, buyer_id long, listing_id long, amount decimal(15,2), "
                   "purchased_at timestamp_ntz, payment_method string, batch_id long")
REJECTED_SCHEMA = ACCEPTED_SCHEMA + ", reject_reason string"
SANCTION_SINK_SCHEMA = ("sanction_id long, request_id long, user_id long, loan_id long, "
                        "admin_id long, reason string, fine decimal(10,2), "
                        "started_at timestamp_ntz, ended_at timestamp_ntz, status string, "
                        "batch_id long")
QUARANTINE_SCHEMA = ("request_id long, loan_id long, admin_id long, user_id long, "
                     "reject_reason string, batch_id long")


def read_validated(spark: SparkSession, sink: str) -> DataFrame:
    """Accepted and rejected purchases written by :func:`start_validate_purchases`."""
    accepted = read_batches(spark, os.path.join(sink, "accepted"), ACCEPTED_SCHEMA).withColumn(
        "reject_reason", F.lit(None).cast("string"))
    rejected = read_batches(spark, os.path.join(sink, "rejected"), REJECTED_SCHEMA)
    return accepted.unionByName(rejected).select(*PURCHASE_COLUMNS, "reject_reason")


def start_audit_log(purchases: DataFrame, barters: DataFrame, loans: DataFrame, sink: str,
                    checkpoint: str, actor: str = "etl", recorded_at: str = DEFAULT_AS_OF,
                    trigger: dict | None = None) -> StreamingQuery:
    """Merge the three trigger event streams into one exactly-once Parquet file sink."""
    events = (audit_purchases(distinct_purchase_stream(purchases), actor, recorded_at)
              .unionByName(audit_barters(barters, actor, recorded_at))
              .unionByName(audit_loans(loans, actor, recorded_at)))
    writer = (events.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_seller_revenue(m: Marketplace, purchases: DataFrame, sink: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running revenue and purchase count per seller, updated per micro-batch."""
    sellers = m.listings.select("listing_id", "seller_id")
    per_seller = (distinct_purchase_stream(purchases).join(sellers, "listing_id")
                  .groupBy("seller_id").agg(F.sum("amount").alias("revenue"),
                                            F.count(F.lit(1)).alias("purchase_count")))
    return start_update_sink(per_seller, sink, checkpoint, ["seller_id"], trigger)


def start_highest_offer(offers: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Highest offer and offer count per listing, updated per micro-batch."""
    per_listing = offers.groupBy("listing_id").agg(F.max("amount").alias("highest_offer"),
                                                   F.count(F.lit(1)).alias("offer_count"))
    return start_update_sink(per_listing, sink, checkpoint, ["listing_id"], trigger)


def start_payment_method_volume(purchases: DataFrame, sink: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Volume and count per (calendar month, payment method); late rows count in their month."""
    monthly = (distinct_purchase_stream(purchases)
               .groupBy(F.trunc(F.to_date("purchased_at"), "month").alias("month"),
                        F.lower("payment_method").alias("payment_method"))
               .agg(F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("purchase_count")))
    return start_update_sink(monthly, sink, checkpoint, ["month", "payment_method"], trigger)


def start_sanction_requests(m: Marketplace, requests: DataFrame, sink: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Decide arriving sanction requests; accepted become sanction rows, rejected are quarantined.

    New sanction ids continue after the existing sanctions and after the
    sanctions written by earlier batches, in (requested_at, request_id) order.
    """
    base = m.sanctions.agg(F.coalesce(F.max("sanction_id"), F.lit(0))).first()[0]
    sanctions_folder = os.path.join(sink, "sanctions")
    spark = m.sanctions.sparkSession

    def route(arrived: DataFrame, batch_id: int) -> None:
        batch = decide_sanction_requests(m, arrived).persist()
        prior = read_batches(spark, sanctions_folder, SANCTION_SINK_SCHEMA)
        earlier = prior.where(F.col(BATCH_COLUMN) < batch_id).agg(F.count(F.lit(1))).first()[0]
        accepted = batch.where(F.col("reject_reason").isNull())
        numbered = sequence_numbers(accepted, ["requested_at", "request_id"],
                                    start=base + earlier + 1, out="sanction_id")
        new_rows = numbered.select(
            "sanction_id", "request_id", "user_id", "loan_id", "admin_id", "reason", "fine",
            F.col("requested_at").alias("started_at"),
            F.lit(None).cast("timestamp_ntz").alias("ended_at"), F.lit("Vigente").alias("status"))
        write_batch(new_rows, sanctions_folder, batch_id)
        write_batch(batch.where(F.col("reject_reason").isNotNull()).select(
            "request_id", "loan_id", "admin_id", "user_id", "reject_reason"),
            os.path.join(sink, "rejected"), batch_id)
        batch.unpersist()

    return start_batch_sink(requests, route, checkpoint, trigger)


def read_sanction_decisions(spark: SparkSession, sink: str) -> DataFrame:
    """Decisions of every streamed request: accepted (reason null) and rejected."""
    accepted = read_batches(spark, os.path.join(sink, "sanctions"), SANCTION_SINK_SCHEMA).select(
        "request_id", "loan_id", "admin_id", "user_id",
        F.lit(None).cast("string").alias("reject_reason"))
    rejected = read_batches(spark, os.path.join(sink, "rejected"), QUARANTINE_SCHEMA).select(
        "request_id", "loan_id", "admin_id", "user_id", "reject_reason")
    return accepted.unionByName(rejected)
