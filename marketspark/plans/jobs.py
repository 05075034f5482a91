"""Named batch jobs: each reads the marketplace under ``root`` and returns a result.

Every job takes ``(spark, root)`` where ``root`` is the folder holding one
Parquet dataset per table, applies the documented defaults and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.time import months_before, ts_literal
from marketspark.operators import accounts, approx, audit, catalog, deletes, graph, insights, links, metrics
from marketspark.operators import key_graph, lending, pricing, profile, recommend
from marketspark.operators import models, quality, rankings, removals, sanctions, scoring, validation
from marketspark.plans import ordered, statistics, views, workflows
from marketspark.plans.storage import cut_lineage, run_folder
from marketspark.sources import generate, loading, store
from marketspark.sources.marketplace import read_marketplace, read_table


def _m(spark: SparkSession, root: str):
    return read_marketplace(spark, root)


# Catalogue lookups
def products_for_course(spark: SparkSession, root: str) -> DataFrame:
    return catalog.products_for_course(_m(spark, root))


def products_in_price_band(spark: SparkSession, root: str) -> DataFrame:
    return catalog.products_in_price_band(_m(spark, root))


def active_product_listings(spark: SparkSession, root: str) -> DataFrame:
    return catalog.active_product_listings(_m(spark, root))


def course_moderators(spark: SparkSession, root: str) -> DataFrame:
    return catalog.course_moderators(_m(spark, root))


def seller_products_for_course(spark: SparkSession, root: str) -> DataFrame:
    return catalog.seller_products_for_course(_m(spark, root))


def moderated_services(spark: SparkSession, root: str) -> DataFrame:
    return catalog.moderated_services(_m(spark, root))


def users_never_sellers(spark: SparkSession, root: str) -> DataFrame:
    return catalog.users_never_sellers(_m(spark, root))


def self_purchases(spark: SparkSession, root: str) -> DataFrame:
    return catalog.self_purchases(_m(spark, root))


# Metrics
def seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    return metrics.seller_revenue(_m(spark, root))


def highest_offer_per_listing(spark: SparkSession, root: str) -> DataFrame:
    return metrics.highest_offer_per_listing(_m(spark, root))


def frequent_borrowers(spark: SparkSession, root: str) -> DataFrame:
    return metrics.frequent_borrowers(_m(spark, root))


def payment_method_volume(spark: SparkSession, root: str) -> DataFrame:
    return metrics.payment_method_volume(_m(spark, root))


def products_without_active_listing(spark: SparkSession, root: str) -> DataFrame:
    return metrics.products_without_active_listing(_m(spark, root))


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_spenders(_m(spark, root))


def sellers_covering_all_courses(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sellers_covering_all_courses(_m(spark, root))


def sellers_without_active_listing(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sellers_without_active_listing(_m(spark, root))


def users_per_university(spark: SparkSession, root: str) -> DataFrame:
    return metrics.users_per_university(_m(spark, root))


# Rankings and running totals
def product_price_rank(spark: SparkSession, root: str) -> DataFrame:
    return rankings.product_price_rank(_m(spark, root))


def buyer_running_spend(spark: SparkSession, root: str) -> DataFrame:
    return rankings.buyer_running_spend(_m(spark, root))


def service_rate_rank(spark: SparkSession, root: str) -> DataFrame:
    return rankings.service_rate_rank(_m(spark, root))


def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rankings.cumulative_revenue(_m(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rankings.daily_revenue(_m(spark, root))


def overdue_loans(spark: SparkSession, root: str) -> DataFrame:
    return rankings.overdue_loans(_m(spark, root))


def buyer_activity(spark: SparkSession, root: str) -> DataFrame:
    return rankings.buyer_activity(_m(spark, root))


def seller_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return rankings.seller_leaderboard(_m(spark, root))


# Scores
def seller_reliability(spark: SparkSession, root: str) -> DataFrame:
    return scoring.seller_reliability(_m(spark, root)).select(
        "seller_id", "completed_sales", "rating", "reliability")


def product_sale_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.product_sale_score(_m(spark, root))


def product_score_outliers(spark: SparkSession, root: str) -> DataFrame:
    return scoring.product_score_outliers(_m(spark, root))


def recompute_seller_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Publish users with recomputed ratings; return old and new rating per seller."""
    m = _m(spark, root)
    folder = run_folder(spark, "recompute_seller_ratings")
    version = workflows.rerate_sellers(spark, m, folder)
    users = store.read_version(spark, folder, "users", version)
    stored = users.where(users["seller"].isNotNull()).select(
        users["user_id"].alias("seller_id"), users["seller.rating"].alias("stored_rating"))
    return (scoring.recompute_seller_ratings(m).join(stored, "seller_id")
            .withColumn("new_rating", F.col("stored_rating")).drop("stored_rating"))


# Sanctions: one run publishes decisions, new sanctions and loans together.
def _sanction_run(spark: SparkSession, root: str, table: str) -> DataFrame:
    folder = run_folder(spark, "sanction_run")
    version = workflows.run_sanctions(spark, _m(spark, root), folder)
    return store.read_version(spark, folder, table, version)


def sanction_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decide every request; accepted and rejected requests are stored apart."""
    folder = run_folder(spark, "sanction_run")
    version = workflows.run_sanctions(spark, _m(spark, root), folder)
    cols = ["request_id", "loan_id", "admin_id", "user_id", "reject_reason"]
    return (store.read_version(spark, folder, "accepted_requests", version).select(*cols)
            .unionByName(store.read_version(spark, folder, "rejected_requests", version)
                         .select(*cols)))


def new_sanctions(spark: SparkSession, root: str) -> DataFrame:
    return _sanction_run(spark, root, "new_sanctions")


def sanctioned_loans(spark: SparkSession, root: str) -> DataFrame:
    return _sanction_run(spark, root, "loans")


def sanction_candidates(spark: SparkSession, root: str) -> DataFrame:
    return sanctions.sanction_candidates(_m(spark, root))


# Purchases, audit and links
def ingest_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the purchase feed into a new store; verdicts of every distinct purchase."""
    m = _m(spark, root)
    return workflows.ingest_purchases_into(spark, m, m.purchases,
                                           run_folder(spark, "ingest_purchases"))


def build_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Append the trigger events to a new audit log; return the events without ids."""
    log = workflows.append_audit_events(spark, run_folder(spark, "build_audit_log"),
                                        audit.build_audit_log(_m(spark, root)))
    return log.select(*audit.AUDIT_COLUMNS)


def course_product_links(spark: SparkSession, root: str) -> DataFrame:
    """Append course-product links to a new link table and return it."""
    return workflows.append_links(spark, run_folder(spark, "links"), "course_products",
                                  links.course_product_links(_m(spark, root)),
                                  ["course_id", "product_id"])


def category_product_links(spark: SparkSession, root: str) -> DataFrame:
    """Append category-product links to a new link table and return it."""
    return workflows.append_links(spark, run_folder(spark, "links"), "category_products",
                                  links.category_product_links(_m(spark, root)),
                                  ["category", "product_id"])


# Data quality
def check_required(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_required(_m(spark, root))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rules(_m(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_m(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_references(_m(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the violation table to a new folder and return it read back."""
    report = quality.data_quality_report(_m(spark, root))
    return loading.write_table(report, os.path.join(run_folder(spark, "data_quality_report"),
                                                    "violations"))


# Deleting users
def delete_blockers(spark: SparkSession, root: str) -> DataFrame:
    return deletes.delete_blockers(_m(spark, root))


def _user_deletion_run(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Publish users without the deleted ones and listings without their moderation as one version."""
    after = deletes.apply_user_deletion(_m(spark, root))
    folder = run_folder(spark, "delete_users")
    version = store.publish_version(spark, folder, {"users": after.users, "listings": after.listings})
    return store.read_version(spark, folder, table, version)


def delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete users; return user_id and university_id of those who are left."""
    return _user_deletion_run(spark, root, "users").select("user_id", "university_id")


def delete_set_null(spark: SparkSession, root: str) -> DataFrame:
    """Delete users; return listing_id and moderator_id of all listings, deleted moderators cleared."""
    return _user_deletion_run(spark, root, "listings").select("listing_id", "moderator_id")


def delete_catalogue_items(spark: SparkSession, root: str) -> DataFrame:
    """Delete listings, products and courses as one version; return what blocked each or went with it."""
    m = _m(spark, root)
    judged = cut_lineage(removals.judge_catalogue_deletion(m, removals.catalogue_request(m)), "delete_catalogue_items")
    store.publish_version(spark, run_folder(spark, "delete_catalogue_items"), removals.apply_catalogue_deletion(m, judged))
    return judged


def archive_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Archive old transactions as one version; return the audit log's keys after it."""
    log = spark.read.parquet(os.path.join(root, "audit_log.parquet"))
    folder = run_folder(spark, "archive_transactions")
    version = store.publish_version(spark, folder, removals.archive_transactions(_m(spark, root), log))
    return store.read_version(spark, folder, "audit_log", version).select(
        "audit_id", *removals.ARCHIVED_KEYS.values())


def rerate_changed_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Rate all sellers, delete catalogue items, then rate again only the sellers who lost some; return those ratings."""
    m, folder = _m(spark, root), run_folder(spark, "rerate_changed_sellers")
    first = workflows.rerate_sellers(spark, m, folder)
    before = m.with_tables(users=store.read_version(spark, folder, "users", first))
    judged = cut_lineage(removals.judge_catalogue_deletion(before, removals.catalogue_request(before)), "delete_catalogue_items")
    changed = removals.apply_catalogue_deletion(before, judged)
    second = store.publish_version(spark, folder, {name: changed[name] for name in ("listings", "products")})
    after = before.with_tables(**{name: store.read_version(spark, folder, name, second) for name in ("listings", "products")})
    return workflows.rerate_changed_sellers(spark, before, after, folder)


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts with one e-mail address, publishing all changed tables as one version; return who was merged."""
    log = spark.read.parquet(os.path.join(root, "audit_log.parquet"))
    merged, changed = accounts.merge_duplicate_accounts(_m(spark, root), log)
    store.publish_version(spark, run_folder(spark, "merge_duplicate_accounts"), changed)
    return merged


def close_universities(spark: SparkSession, root: str) -> DataFrame:
    """Close a university, publishing all changed tables as one version; return what was deleted and what blocked the rest."""
    log = spark.read.parquet(os.path.join(root, "audit_log.parquet"))
    judged, changed = key_graph.close_universities(_m(spark, root), log)
    store.publish_version(spark, run_folder(spark, "close_universities"), changed)
    return judged


# Profiles and approximate aggregates
def table_statistics(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_statistics(_m(spark, root))


def approx_table_statistics(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_table_statistics(_m(spark, root))


def refresh_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables, then the purchases that arrived in the last month, with a statistics refresh after each load."""
    m, folder = _m(spark, root), run_folder(spark, "refresh_statistics")
    late = F.coalesce(F.col("ingested_at") >= months_before(ts_literal(), 1), F.lit(False))
    store.append_run(spark, folder, m.tables() | {"purchases": m.purchases.where(~late)})
    statistics.refresh_statistics(spark, folder)
    store.append_run(spark, folder, {"purchases": m.purchases.where(late)})
    return statistics.refresh_statistics(spark, folder)


def approx_distinct_buyers_per_seller(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_buyers_per_seller(_m(spark, root))


def approx_purchase_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_purchase_amount_quantiles(_m(spark, root))


def barter_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.barter_components(_m(spark, root))


# Loading and storing
def load_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Load raw purchases with the declared schema into a new stored table."""
    raw = read_table(spark, root, "purchases")
    out = os.path.join(run_folder(spark, "load_purchases"), "purchases")
    return loading.write_table(loading.load_purchases(raw), out)


def load_marketplace(spark: SparkSession, root: str) -> DataFrame:
    """Load all twelve raw tables into a new stored copy; rows read and stored per table."""
    return loading.load_marketplace(spark, root, run_folder(spark, "load_marketplace"))


def store_clustered_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store purchases by listing and listings by seller then status; return purchases."""
    m = _m(spark, root)
    folder = run_folder(spark, "store_clustered_tables")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store.write_clustered(m.listings, "listings_by_seller", os.path.join(folder, "listings"),
                          "seller_id", ["seller_id", "status"], buckets)
    return store.write_clustered(m.stored_purchases(), "purchases_by_listing",
                                 os.path.join(folder, "purchases"), "listing_id", ["listing_id"],
                                 buckets)


# Learned scores
def late_return_model(spark: SparkSession, root: str) -> DataFrame:
    """Late-return probability of every active loan."""
    return models.late_return_model(_m(spark, root)).scores


def sale_likelihood_model(spark: SparkSession, root: str) -> DataFrame:
    """Sale probability of every listing, with its label and held-out flag."""
    return models.sale_likelihood_model(_m(spark, root)).scores


def generate_marketplace(spark: SparkSession, root: str) -> DataFrame:
    """Generate and store a load-test marketplace as large as the users table under ``root``.

    Returns, per generated table, its rows and the violations the integrity
    checks find in it (none are expected).
    """
    users = read_table(spark, root, "users").count()
    folder = run_folder(spark, "generate_marketplace")
    made = generate.store_marketplace(generate.generate_marketplace(spark, max(users, 1) / 10000), folder)
    return generate.generated_quality(spark, made)


# Insights
def seller_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return insights.seller_payment_mix(_m(spark, root))


def loan_punctuality_by_university(spark: SparkSession, root: str) -> DataFrame:
    return insights.loan_punctuality_by_university(_m(spark, root))


def offer_conversion(spark: SparkSession, root: str) -> DataFrame:
    return insights.offer_conversion(_m(spark, root))


def seller_response_time(spark: SparkSession, root: str) -> DataFrame:
    decisions = spark.read.parquet(os.path.join(root, "offer_decisions.parquet"))
    return insights.seller_response_time(_m(spark, root), decisions)


def repeat_buyer_share(spark: SparkSession, root: str) -> DataFrame:
    return insights.repeat_buyer_share(_m(spark, root))


def buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    return insights.buyer_retention(_m(spark, root))


def reconcile_audit_log(spark: SparkSession, root: str) -> DataFrame:
    return audit.reconcile_audit_log(_m(spark, root), spark.read.parquet(os.path.join(root, "audit_log.parquet")))


def admin_workload(spark: SparkSession, root: str) -> DataFrame:
    return insights.admin_workload(_m(spark, root), spark.read.parquet(os.path.join(root, "audit_log.parquet")))


def also_bought(spark: SparkSession, root: str) -> DataFrame:
    return recommend.also_bought(_m(spark, root))


def course_material_gaps(spark: SparkSession, root: str) -> DataFrame:
    return insights.course_material_gaps(_m(spark, root))


def peak_concurrent_loans(spark: SparkSession, root: str) -> DataFrame:
    return lending.peak_concurrent_loans(_m(spark, root))


def price_guide(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_guide(_m(spark, root))


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five stored views for this session; rows of each."""
    return views.publish_views(spark, root)


# Building blocks over the stored tables
def safe_average(spark: SparkSession, root: str) -> DataFrame:
    """Average non-null product rating per listing (0.0 with none), one place."""
    m = _m(spark, root)
    return scoring.safe_average_by(m.products, ["listing_id"], "rating").select(
        "listing_id", "total", "n", F.col("average").cast("decimal(3,1)").alias("average"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number the distinct purchases 1, 2, ... in arrival order (ingested_at, purchase_id)."""
    stored = _m(spark, root).stored_purchases("ingested_at")
    return ordered.assign_ids(stored, "arrival_seq", ["ingested_at", "purchase_id"])
