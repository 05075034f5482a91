"""Hand-built edge cases: ties, nulls, boundaries and the order of checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketspark.functions.text import fold
from marketspark.operators import (
    catalog, deletes, quality, sanctions, scoring, validation,
)
from tests.builders import T0, collect, d, marketplace, user

NOW = "2026-07-01 00:00:00"
AS_OF = dt.datetime(2026, 7, 1)


def listing(lid, seller, status="Activa", item_type="Producto", moderator=None, title=None):
    return (lid, seller, moderator, item_type, title or f"item {lid}", None, T0, status)


def product(pid, lid, price=10, rating=None, condition="NUEVO", stock=1, categories=(),
            courses=()):
    return (pid, lid, d(price), d(rating), condition, stock, list(categories), list(courses))


def purchase(pid, buyer, lid, amount, at=T0, method="Efectivo"):
    return (pid, buyer, lid, d(amount), at, method, at)


def test_fold_ignores_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame([("ACTIVA",), ("Activa ",), ("Actíva",), ("Electrónica",)],
                               "s string")
    assert [r[0] for r in df.select(fold("s")).collect()] == [
        "activa", "activa ", "activa", "electronica"]


def test_price_band_includes_both_ends(spark):
    m = marketplace(spark, products=[
        product(1, 1, 19999.99, categories=["Libros y Textos"]),
        product(2, 2, 20000, categories=["LIBROS Y TEXTOS", "libros y textos"]),
        product(3, 3, 80000, categories=["Libros y Textos"]),
        product(4, 4, 80000.01, categories=["Libros y Textos"]),
        product(5, 5, 30000, categories=["Libros y Textos "]),
    ])
    assert collect(catalog.products_in_price_band(m), "product_id") == [(2,), (3,)]


def test_course_moderators_keeps_empty_courses_and_duplicates(spark):
    m = marketplace(
        spark,
        courses=[(1, 1, "Algebra", 3), (2, 1, "Quimica", 3)],
        users=[user(9, admin="ventas")],
        listings=[listing(1, 5, moderator=9), listing(2, 5, moderator=9)],
        products=[product(1, 1, courses=[1]), product(2, 2, courses=[1, 1])],
    )
    assert collect(catalog.course_moderators(m)) == [
        ("Algebra", 9, "ventas"), ("Algebra", 9, "ventas"), ("Quimica", None, None)]


def test_outliers_use_population_deviation(spark):
    # So many sales that each score equals its seller's rating: nine 5s and one 10.
    users = [user(i, seller=(5, 10**6)) for i in range(1, 10)] + [user(10, seller=(10, 10**6))]
    m = marketplace(spark, users=users, listings=[listing(i, i) for i in range(1, 11)],
                    products=[product(i, i) for i in range(1, 11)])
    out = {r["product_id"]: r for r in scoring.product_score_outliers(m).collect()}
    assert out[10]["diagnosis"] == "high" and out[1]["diagnosis"] == "normal"
    assert abs(out[1]["mean"] - 5.5) < 1e-9 and abs(out[1]["sigma"] - 1.5) < 1e-9
    assert abs(out[1]["upper_bound"] - 8.5) < 1e-9


def test_reliability_of_known_and_unknown_sellers(spark):
    m = marketplace(spark, users=[user(1, seller=(8, 10)), user(2, seller=(0, 0))])
    out = collect(scoring.seller_reliability(m, ids=[1, 2, 3]), "seller_id", "reliability")
    assert out == [(1, Decimal("6.0000")), (2, Decimal("4.0000")), (3, Decimal("4.0000"))]


def test_recomputed_ratings(spark):
    m = marketplace(
        spark, users=[user(1, seller=(1, 0)), user(2, seller=(1, 0)), user(3, seller=(1, 0))],
        listings=[listing(1, 1), listing(2, 1), listing(3, 1), listing(4, 2, item_type="Servicio"),
                  listing(5, 3)],
        products=[product(1, 1, rating=4.0), product(2, 2, rating=4.5), product(3, 3, rating=None),
                  product(5, 5, rating=10.0)],
        services=[(1, 4, "Virtual", d(10), "Lunes", d(9))])
    out = collect(scoring.recompute_seller_ratings(m), "seller_id", "new_rating")
    assert out == [(1, Decimal("4.3")), (2, Decimal("0.0")), (3, Decimal("10.0"))]


def test_sanction_checks_in_order(spark):
    due = AS_OF
    loans = [(1, 5, 1, T0, T0, due, due - dt.timedelta(days=1), "Devuelto")]
    users = [user(5, buyer=True), user(9, admin="soporte")]
    reqs = [(1, 99, 77, "late", d(10), due + dt.timedelta(days=1)),
            (2, 1, 9, "late", d(10), due),
            (3, 1, 9, "late", d(10), due + dt.timedelta(seconds=1)),
            (4, 1, 9, None, d(10), due + dt.timedelta(days=1)),
            (5, 1, 9, "late", d(-1), due + dt.timedelta(days=1)),
            (6, 1, 9, "late", None, due + dt.timedelta(days=2))]
    m = marketplace(spark, users=users, loans=loans, sanction_requests=reqs,
                    sanctions=[(40, 5, None, 9, "x", d(1), T0, None, "Vigente")])
    out = collect(sanctions.sanction_decisions(m), "request_id", "reject_reason")
    assert out == [(1, "unknown_admin"), (2, "not_yet_due"), (3, None), (4, "invalid_sanction"),
                   (5, "invalid_sanction"), (6, None)]
    new = collect(sanctions.new_sanctions(m), "request_id", "sanction_id", "user_id", "status")
    assert new == [(3, 41, 5, "Vigente"), (6, 42, 5, "Vigente")]
    assert collect(sanctions.sanctioned_loans(m), "loan_id", "status") == [(1, "Demorado")]


def test_purchase_checks_in_order(spark):
    users = [user(1, buyer=True), user(2)]
    listings = [listing(1, 9), listing(2, 9, item_type="Servicio"),
                listing(3, 9, item_type="Servicio"), listing(4, 9), listing(5, 9),
                listing(6, 9, item_type="Otro")]
    products = [product(1, 1, stock=1), product(5, 5, stock=1), product(6, 5, stock=1)]
    services = [(1, 2, "Virtual", d(5), "   ", None)]
    m = marketplace(spark, users=users, listings=listings, products=products, services=services)
    incoming = marketplace(spark, purchases=[
        purchase(1, 1, 1, 5), purchase(2, 1, 1, 5), purchase(3, 2, 1, 5), purchase(4, 1, 99, 5),
        purchase(5, 1, 2, 5), purchase(6, 1, 3, 5), purchase(7, 1, 4, 5), purchase(8, 1, 5, 5),
        purchase(9, 1, 6, 5)]).purchases
    out = collect(validation.validate_purchases(m, incoming), "purchase_id", "reject_reason")
    assert out == [(1, None), (2, None), (3, "unknown_buyer"), (4, "unknown_listing"),
                   (5, "service_unavailable"), (6, "service_unavailable"), (7, "out_of_stock"),
                   (8, "ambiguous_detail"), (9, None)]


def test_rules_pass_on_null_and_fail_on_equal_start(spark):
    loans = [(1, 5, 1, T0, None, T0, None, "Solicitado"), (2, 5, 1, T0, T0, T0, None, "Activo")]
    m = marketplace(spark, loans=loans)
    assert collect(quality.check_rules(m), "table_name", "column_name", "row_key") == [
        ("loans", "started_at", 2)]


def test_emails_differing_in_case_are_duplicates(spark):
    m = marketplace(spark, users=[user(1, email="ana@u.edu"), user(2, email="ANA@U.EDU"),
                                  user(3, email="luz@u.edu")])
    assert collect(quality.check_unique(m), "row_key", "key_value") == [
        (1, "ana@u.edu"), (2, "ana@u.edu")]


def test_blocked_seller_stays_and_deleted_moderator_is_cleared(spark):
    m = marketplace(spark, users=[user(1, university=3, seller=(1, 1)),
                                  user(2, university=3, admin="soporte"), user(3, university=1)],
                    listings=[listing(1, 1, moderator=2)])
    blockers = collect(deletes.delete_blockers(m), "user_id", "child_table", "n")
    assert blockers == [(1, "listings", 1)]
    after = deletes.apply_user_deletion(m)
    assert collect(after.users, "user_id") == [(1,), (3,)]
    assert collect(after.listings, "listing_id", "moderator_id") == [(1, None)]


def test_self_purchases_need_both_roles_and_a_product(spark):
    m = marketplace(spark, users=[user(1, buyer=True, seller=(1, 1)), user(2, buyer=True)],
                    listings=[listing(1, 1), listing(2, 1, item_type="Servicio"), listing(3, 2)],
                    products=[product(1, 1), product(2, 1)],
                    purchases=[purchase(1, 1, 1, 5), purchase(2, 1, 1, 5), purchase(3, 1, 2, 5),
                               purchase(4, 2, 3, 5)])
    assert collect(catalog.self_purchases(m), "user_id", "product_id") == [(1, 1), (1, 2)]
