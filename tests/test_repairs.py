"""Cases at the edges of comparison, statistics and grouping."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from tests.builders import T0, d, marketplace, user
from marketspark.functions.text import fold, fold_literal
from marketspark.operators import insights, profile, scoring
from marketspark.operators.graph import connected_components
from marketspark.sources.loading import load_with_defaults


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(2, 300).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 300L, 1L"))
    for one_task_links in (100, 10_000):
        labels = connected_components(edges, one_task_links).collect()
        assert len(labels) == 300 and {r.label for r in labels} == {1}


def test_letters_of_many_alphabets_lose_their_accents(spark):
    words = ["Šport", "şőā", "İstanbul", "CAFÉ", "ñandú"]
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string").select(fold("w")).collect()]
    assert got == ["sport", "soa", "istanbul", "cafe", "nandu"] == [fold_literal(w) for w in words]


@pytest.mark.parametrize("rating", ["7.1", "8.3", "4.7"])
def test_equal_scores_are_normal(spark, rating):
    m = marketplace(spark, users=[user(1, seller=(rating, 5))],
                    listings=[(i, 1, None, "Producto", "t", None, T0, "Activa") for i in range(1, 301)],
                    products=[(i, i, d("5.00"), None, "NUEVO", 1, [], []) for i in range(1, 301)])
    assert {r.diagnosis for r in scoring.product_score_outliers(m).collect()} == {"normal"}


def test_empty_tables_have_a_profile(spark):
    m = marketplace(spark)
    for rows in (profile.table_statistics(m).collect(), profile.approx_table_statistics(m).collect()):
        assert {"purchases", "users"} <= {r.table_name for r in rows}
        assert {(r.row_count, r.null_count, r.distinct_count) for r in rows} == {(0, 0, 0)}


def test_an_omitted_purchase_time_is_the_arrival(spark):
    rows = spark.createDataFrame([(1, T0)], "purchase_id long, ingested_at timestamp_ntz")
    assert load_with_defaults(rows, "purchases").first().purchased_at == T0


def test_median_of_an_even_number_of_waits(spark):
    offers = spark.createDataFrame([(i, 1, T0) for i in range(5)], "offer_id long, listing_id long, offered_at timestamp_ntz")
    listings = spark.createDataFrame([(1, 9)], "listing_id long, seller_id long")
    decided = spark.createDataFrame([(i, T0 + dt.timedelta(hours=h)) for i, h in enumerate([1, 2, 4, 9, -1])],
                                    "offer_id long, decided_at timestamp_ntz")
    row = insights.seller_response_time(SimpleNamespace(offers=offers, listings=listings), decided).collect()
    assert [tuple(r) for r in row] == [(9, 4, 4.0, 3.0)]
