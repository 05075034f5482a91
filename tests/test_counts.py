"""Counts and listings of users and products on small made-up tables."""

from __future__ import annotations

from marketspark.operators import  recommend, scoring
from tests.builders import T0, collect, d, marketplace, user


def listing(lid, status="Activa", seller=1):
    return (lid, seller, None, "Producto", f"item {lid}", None, T0, status)


def purchase(pid, buyer, lid):
    return (pid, buyer, lid, d(5), T0, "Efectivo", T0)


def test_busy_buyers_count_for_every_pair_of_listings(spark):
    m = marketplace(spark, listings=[listing(i, "Pausada" if i == 3 else "Activa") for i in range(1, 8)],
                    purchases=[purchase(i, 1, i) for i in range(1, 8)] + [purchase(10, 2, 1), purchase(11, 2, 2), purchase(12, 2, 99)])
    whole = collect(recommend.also_bought(m))
    assert collect(recommend.also_bought(m, buyer_listings=2)) == whole
    assert collect(recommend.also_bought(m, buyer_listings=2, listing_buyers=1)) == whole
    assert [r for r in whole if r[0] == 1][0] == (1, 1, 2, 2, 1.0) and {r[2] for r in whole} == {1, 2, 4, 5, 6, 7}
    assert [r[2] for r in collect(recommend.also_bought(m, top=2)) if r[0] == 3] == [4, 5]


def test_pairs_of_listings_are_counted_without_moving_each_pair(spark):
    m = marketplace(spark, listings=[listing(1), listing(2)], purchases=[purchase(1, 1, 1), purchase(2, 1, 2)])
    plan = recommend.also_bought(m)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert moved and not any("recommended_id" in line.partition("hashpartitioning")[2] for line in moved)


def test_chosen_products_are_scored_and_unknown_ones_get_the_mean(spark):
    m = marketplace(spark, users=[user(1, seller=(8, 10)), user(2, seller=(4, 10))], listings=[listing(1), listing(2, seller=2)],
                    products=[(i, i, d(5), None, "NUEVO", 1, [], []) for i in (1, 2)])
    assert collect(scoring.product_sale_score(m, ids=[1, 1, 77])) == [(1, 1, d("7.0000")), (77, None, d("6.0000"))]
