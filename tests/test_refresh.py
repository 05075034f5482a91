"""Results that are renewed from what changed only, and merged accounts; all rows are made up for the tests."""

from __future__ import annotations

from marketspark.operators import accounts, lending, pricing, profile, scoring
from marketspark.plans import statistics, workflows
from marketspark.sources import store
from marketspark.sources.schemas import AUDIT_SCHEMA
from tests.builders import T0, collect, d, marketplace, user


def listing(lid, seller=1, status="Activa"):
    return (lid, seller, None, "Producto", f"item {lid}", None, T0, status)


def product(pid, lid, rating=None, categories=(), condition="NUEVO"):
    return (pid, lid, d(5), d(rating), condition, 1, list(categories), [])


def purchase(pid, lid, amount, buyer=1):
    return (pid, buyer, lid, d(amount), T0, "Efectivo", T0)


def test_a_refresh_reads_only_new_runs_and_equals_a_full_profile(spark, scratch, monkeypatch):
    m = marketplace(spark, purchases=[purchase(i, i % 7, i % 5) for i in range(200)], users=[user(1), user(2, seller=(None, 3))])
    store.append_run(spark, scratch, {"purchases": m.purchases.where("purchase_id < 150"), "users": m.users})
    statistics.refresh_statistics(spark, scratch)
    last = store.append_run(spark, scratch, {"purchases": m.purchases.where("purchase_id >= 150")})
    read, asked = store.read_appended, []
    monkeypatch.setattr(store, "read_appended", lambda *args, only: asked.append(only) or read(*args, only=only))
    refreshed = collect(statistics.refresh_statistics(spark, scratch))
    assert asked and all(only == [last] for only in asked)
    exact = collect(profile.table_statistics(m))
    assert [r[:4] for r in refreshed] == [r[:4] for r in exact]
    assert all(abs(a[4] - b[4]) <= 0.02 * b[4] for a, b in zip(refreshed, exact))
    asked.clear()
    assert collect(statistics.refresh_statistics(spark, scratch)) == refreshed and not asked


def test_rating_changed_sellers_equals_rating_all(spark, scratch):
    people = [user(i, seller=(0, 1)) for i in range(1, 7)] + [user(9)]
    old = marketplace(spark, users=people, listings=[listing(i, i) for i in range(1, 7)],
                      products=[product(i, i, 4 + i / 2) for i in range(1, 7)])
    before = old.with_tables(users=scoring.rerated_users(old))
    new = marketplace(
        spark, users=[user(9, seller=(3, 1))],
        # Listing 2 goes to seller 3, 5 is gone; of the products, 1 gets another rating and 6 an unrated neighbour.
        listings=[listing(1, 1), listing(2, 3), listing(3, 3), listing(4, 4), listing(6, 6)],
        products=[product(1, 1, 9), product(2, 2, 5), product(3, 3, 5.5), product(4, 4, 6), product(6, 6, 7), product(7, 6)])
    after = before.with_tables(users=before.users.where("user_id <> 9").unionAll(new.users), listings=new.listings, products=new.products)
    ratings = workflows.rerate_changed_sellers(spark, before, after, scratch)
    assert [r[0] for r in collect(ratings)] == [1, 2, 3, 5, 9]
    assert collect(store.read_version(spark, scratch, "users")) == collect(scoring.rerated_users(after))


def test_merged_accounts_leave_no_key_behind_and_merge_once(spark):
    m = marketplace(
        spark, users=[user(1, email="Ána@x.edu", buyer=True), user(2, email="ana@X.edu", admin="a", buyer=True),
                      user(3, email="ANA@x.edu", admin="b", seller=(5, 1)), user(4, email="none"), user(5, email="none")],
        listings=[listing(1, 3), listing(2, 4)], purchases=[purchase(1, 2, 5, buyer=2), purchase(1, 2, 5, buyer=2)],
        sanctions=[(1, 2, None, 2, "late", None, T0, None, "Activa")])
    log = spark.createDataFrame([(1, "x", None, None, None, 3, "", T0, "")], AUDIT_SCHEMA)
    report, changed = accounts.merge_duplicate_accounts(m, log)
    assert collect(report) == [(2, 1, 3, 1), (3, 1, 2, 1)]
    stays = changed["users"].where("user_id = 1").first()
    assert stays.admin.support_area == "a" and stays.seller.completed_sales == 1 and changed["users"].count() == 3
    for key in accounts.USER_KEYS:
        assert not changed[key.table].where(f"{key.column} in (2, 3)").count(), key
    again = m.with_tables(**{name: df for name, df in changed.items() if name != "audit_log"})
    assert not accounts.merge_duplicate_accounts(again, changed["audit_log"])[0].count()


def test_a_loan_that_starts_at_a_return_does_not_overlap(spark):
    def loan(lid, start, end):
        day = [None if x is None else T0.replace(day=x) for x in (start, end)]
        return (lid, 1, 7, T0, day[0], T0, day[1], "Activo")

    m = marketplace(spark, loans=[loan(1, 1, 5), loan(2, 3, 8), loan(3, 5, 9), loan(4, None, 9), loan(5, 6, 6), loan(6, 20, None)])
    assert collect(lending.peak_concurrent_loans(m)) == [(7, 2, T0.replace(day=3), None)]


def test_a_purchase_counts_once_for_products_that_share_several_categories(spark):
    m = marketplace(
        spark, listings=[listing(1), listing(2, status="Vendida"), listing(3)],
        products=[product(1, 1, categories=["Libros", "Física", None]), product(2, 2, categories=["fisica", "libros"], condition="nuevo"),
                  product(3, 3, categories=["Libros"], condition="USADO"), product(4, 3, categories=[None])],
        purchases=[purchase(1, 1, 10), purchase(2, 2, 20), purchase(2, 2, 20), purchase(3, 2, 40), purchase(4, 2, 41)])
    assert collect(pricing.price_guide(m), "product_id", "comparable_sales", "median_amount") == [
        (1, 4, 30.0), (3, 0, None), (4, 0, None)]
