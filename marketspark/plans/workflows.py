"""Jobs that change stored tables: ingest, audit, sanction runs, re-rating, links.

Appends go through :func:`~marketspark.sources.store.append_run` (visible
only once committed) and replacements through
:func:`~marketspark.sources.store.publish_version` (several tables at once
or not at all).  Ingest and link appends skip keys that are already stored,
so a rerun after a failure adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.time import DEFAULT_AS_OF
from marketspark.operators import audit, links, sanctions, scoring, validation
from marketspark.plans.ordered import sequence_numbers
from marketspark.plans.storage import cut_lineage
from marketspark.sources import store
from marketspark.sources.marketplace import Marketplace, distinct_purchases
from marketspark.sources.schemas import AUDIT_SCHEMA, SCHEMAS
from marketspark.streaming.jobs import PURCHASE_COLUMNS

QUARANTINE_SCHEMA = (
    "purchase_id long, buyer_id long, listing_id long, amount decimal(15,2), "
    "purchased_at timestamp_ntz, payment_method string, reject_reason string")


def stored_purchase_schema():
    return SCHEMAS["purchases"]


def number_audit_events(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    """Give audit events ids in (event type, source id) order that no other run gets."""
    src = F.coalesce("purchase_id", "barter_id", "loan_id", "admin_id")
    numbered = sequence_numbers(events.withColumn("__src", src), ["event_type", "__src"], out="audit_id")

    def largest_stored() -> int:
        stored = store.read_appended(spark, root, "audit_log", AUDIT_SCHEMA)
        return stored.agg(F.coalesce(F.max("audit_id"), F.lit(0))).first()[0]

    first = store.reserve_ids(spark, root, "audit_log", numbered.count(), largest_stored)
    return numbered.withColumn("audit_id", F.col("audit_id") + (first - 1)).select(*[f.name for f in AUDIT_SCHEMA.fields])


def append_audit_events(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    """Append events to the audit log under ``root`` and return the whole log."""
    store.append_run(spark, root, {"audit_log": number_audit_events(spark, root, events)})
    return store.read_appended(spark, root, "audit_log", AUDIT_SCHEMA)


def ingest_purchases_into(spark: SparkSession, m: Marketplace, incoming: DataFrame, root: str,
                          actor: str = "etl", recorded_at: str = DEFAULT_AS_OF) -> DataFrame:
    """Validate ``incoming`` purchases and store them under ``root`` in one run.

    Accepted rows are appended to ``purchases``, rejected rows with their
    reason to ``quarantine``, and one audit event per accepted purchase to
    ``audit_log``.  Purchase ids already stored or quarantined are skipped.
    Returns the verdicts of the rows this run took.
    """
    stored = store.read_appended(spark, root, "purchases", stored_purchase_schema())
    held = store.read_appended(spark, root, "quarantine", QUARANTINE_SCHEMA)
    seen = stored.select("purchase_id").unionByName(held.select("purchase_id"))
    fresh = distinct_purchases(incoming).join(seen, "purchase_id", "left_anti")
    verdicts = cut_lineage(validation.validate_purchases(m, fresh), "verdicts")
    accepted = verdicts.where(F.col("reject_reason").isNull())
    events = number_audit_events(spark, root, audit.audit_purchases(accepted, actor, recorded_at))
    run = store.append_run(spark, root, {
        "purchases": accepted.select(*[f.name for f in SCHEMAS["purchases"].fields]),
        "quarantine": verdicts.where(F.col("reject_reason").isNotNull()).select(
            *PURCHASE_COLUMNS, "reject_reason"),
        "audit_log": events,
    })
    return read_ingest_run(spark, root, run)


def read_ingest_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Verdicts stored by ingest runs (one run, or all committed runs)."""
    def one(name, schema):
        df = store.read_appended(spark, root, name, schema)
        return df if run_id is None else df.where(F.col("run_id") == F.lit(run_id))

    accepted = one("purchases", stored_purchase_schema()).select(
        *PURCHASE_COLUMNS, F.lit(None).cast("string").alias("reject_reason"))
    rejected = one("quarantine", QUARANTINE_SCHEMA).select(*PURCHASE_COLUMNS, "reject_reason")
    return accepted.unionByName(rejected)


def run_sanctions(spark: SparkSession, m: Marketplace, root: str) -> str:
    """Decide the stored requests and publish the outcome as one new version.

    The version holds the decisions split into accepted and rejected
    requests, the sanctions table with the new rows appended and the loans
    table with sanctioned loans set to Demorado; it becomes visible all at
    once or not at all.
    """
    decisions = sanctions.decide_sanction_requests(m, m.sanction_requests).persist()
    new = sanctions.new_sanctions(m, decisions)
    all_sanctions = m.sanctions.unionByName(new.drop("request_id"))
    version = store.publish_version(spark, root, {
        "accepted_requests": decisions.where(F.col("reject_reason").isNull()),
        "rejected_requests": decisions.where(F.col("reject_reason").isNotNull()),
        "new_sanctions": new,
        "sanctions": all_sanctions,
        "loans": sanctions.sanctioned_loans(m, decisions),
    })
    decisions.unpersist()
    return version


def rerate_sellers(spark: SparkSession, m: Marketplace, root: str,
                   ids: DataFrame | None = None) -> str:
    """Publish the users table with recomputed seller ratings.

    With ``ids``, only those sellers are re-rated; ids naming no seller are
    published as ``rejected`` with reason ``unknown_seller``.
    """
    tables = {"users": scoring.rerated_users(m, ids)}
    if ids is not None:
        tables["rejected"] = scoring.unknown_sellers(m, ids)
    return store.publish_version(spark, root, tables)


def rerate_changed_sellers(spark: SparkSession, before: Marketplace, after: Marketplace, root: str) -> DataFrame:
    """Publish the users of ``after`` with ratings renewed for the sellers whose products changed since ``before``.

    With right ratings in ``before``, the table equals that of :func:`rerate_sellers` over ``after``.  Returns
    the ratings that were computed (seller_id, old_rating, rated_products, new_rating).
    """
    changed = cut_lineage(scoring.changed_sellers(before, after), "changed-sellers")
    version = store.publish_version(spark, root, {
        "users": scoring.rerated_users(after, changed), "ratings": scoring.recompute_seller_ratings(after, changed)})
    return store.read_version(spark, root, "ratings", version)


def append_links(spark: SparkSession, root: str, name: str, incoming: DataFrame,
                 keys: list[str]) -> DataFrame:
    """Append links not yet stored to link table ``name``; return the whole table."""
    schema = incoming.schema
    existing = store.read_appended(spark, root, name, schema)
    store.append_run(spark, root, {name: links.append_new_links(existing, incoming, keys)})
    return store.read_appended(spark, root, name, schema).select(*incoming.columns)


def over_clustered_tables(spark: SparkSession, m: Marketplace) -> Marketplace:
    """``m`` with purchases and listings read from the tables that ``store_clustered_tables`` stored.

    Purchases then lie together by listing, so that sums per listing move none of them.
    """
    return m.with_tables(purchases=spark.table("purchases_by_listing"), listings=spark.table("listings_by_seller"))
