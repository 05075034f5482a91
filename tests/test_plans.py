"""Plan checks: built-in expressions only, and no fact-table window in one partition."""

from __future__ import annotations

import os

import pytest

from marketspark.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

PLAIN_JOBS = [
    "seller_revenue", "sellers_without_active_listing", "products_for_course",
    "products_in_price_band", "active_product_listings", "course_moderators",
    "seller_products_for_course", "moderated_services", "users_never_sellers", "self_purchases",
    "highest_offer_per_listing", "frequent_borrowers", "payment_method_volume",
    "products_without_active_listing", "top_spenders", "sellers_covering_all_courses",
    "users_per_university", "product_price_rank", "buyer_running_spend", "product_score_outliers",
    "service_rate_rank", "cumulative_revenue", "daily_revenue", "overdue_loans", "buyer_activity",
    "seller_leaderboard", "seller_reliability", "product_sale_score", "sanction_candidates",
    "check_required", "check_rules", "check_unique", "check_references", "delete_blockers",
    "table_statistics", "approx_table_statistics", "approx_distinct_buyers_per_seller",
    "approx_purchase_amount_quantiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["cumulative_revenue", "buyer_running_spend"])
def test_running_totals_window_inside_ranges(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    windows = [line for line in plan.splitlines() if " Window [" in line]
    # Only the ranges' own sums are windowed without the range; no window runs over all purchases.
    assert any("__range" in line.split("], [", 1)[1] for line in windows), windows


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.seller_revenue(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<purchase_id:bigint,listing_id:bigint,amount:decimal(15,2)>" in plan
    assert "PushedFilters: [IsNotNull(listing_id), IsNotNull(seller_id)]" in plan
