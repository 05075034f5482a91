"""The ranged running totals and histogram ranks equal plain window functions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketspark.plans.ordered import rank_desc, running_total, sequence_numbers

T0 = dt.datetime(2026, 1, 1)

rows = st.lists(
    st.tuples(
        st.integers(0, 3),                       # key, few values so keys repeat
        st.integers(0, 50),                      # minutes after T0 (ties and shared hours)
        st.integers(-5, 20),                     # value
    ),
    min_size=0, max_size=40,
)


def _frame(spark, data):
    return spark.createDataFrame(
        [(i, k, T0 + dt.timedelta(minutes=37 * mins), v) for i, (k, mins, v) in enumerate(data)],
        "id long, k long, ts timestamp_ntz, v long")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_running_total_matches_window(spark, data):
    df = _frame(spark, data)
    got = running_total(df, "v", ["ts"], keys=["k"], frame="range", out="r")
    w = Window.partitionBy("k").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("r", F.sum("v").over(w))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())
    got_rows = running_total(df, "v", ["ts", "id"], frame="rows", out="r")
    w2 = Window.orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want_rows = df.withColumn("r", F.sum("v").over(w2))
    assert sorted(got_rows.select("id", "r").collect()) == sorted(
        want_rows.select("id", "r").collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                               st.one_of(st.none(), st.integers(0, 6))), max_size=40))
def test_rank_desc_matches_rank_and_dense_rank(spark, data):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(data)],
                               "id long, g string, v long")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"))
    got = rank_desc(df, "v", ["g"], out="r").join(
        rank_desc(df, "v", ["g"], out="d", dense=True).select("id", "d"), "id")
    assert sorted(got.select("id", "r", "d").collect()) == sorted(want.collect())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_sequence_numbers_are_dense_in_order(spark, data):
    df = _frame(spark, data)
    got = sequence_numbers(df, ["ts", "id"], start=101, out="seq")
    want = df.withColumn("seq", F.row_number().over(Window.orderBy("ts", "id")) + 100)
    assert sorted(got.select("id", "seq").collect()) == sorted(want.select("id", "seq").collect())


def test_results_survive_repartitioning(spark):
    df = _frame(spark, [(i % 3, (i * 7) % 50, i % 11) for i in range(200)])
    a = running_total(df, "v", ["ts"], keys=["k"], frame="range", out="r")
    b = running_total(df.repartition(17), "v", ["ts"], keys=["k"],
                      frame="range", out="r")
    assert sorted(a.select("id", "r").collect()) == sorted(b.select("id", "r").collect())


def test_one_busy_hour_is_spread_over_even_ranges(spark):
    df = spark.range(20_000).selectExpr("id", "timestamp_ntz'2026-01-01 10:00:00' + make_dt_interval(0, 0, 0, id % 3000) as ts",
                                        "1L as v")
    total = running_total(df, "v", ["ts", "id"], out="r")
    assert total.agg(F.min("r"), F.max("r"), F.countDistinct("r")).first()[:] == (1, 20_000, 20_000)
    ranges = df.repartitionByRange(8, "ts", "id").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert ranges < 20_000 / 4
