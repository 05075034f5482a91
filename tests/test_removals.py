"""Deleting catalogue items and archiving transactions on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketspark.operators import removals
from tests.builders import T0, collect, d, marketplace

OLD = dt.datetime(2024, 5, 1)


def listing(lid, status):
    return (lid, 1, None, "Producto", f"item {lid}", None, T0, status)


def product(pid, lid, price, courses):
    return (pid, lid, d(price), None, "NUEVO", 1, ["Libros"], courses)


def purchase(pid, lid, at):
    return (pid, 9, lid, d(5), at, "Efectivo", at)


def test_deleted_items_leave_no_detail_or_link(spark):
    m = marketplace(
        spark, listings=[listing(1, "Finalizada"), listing(2, "FINALIZADA"), listing(3, "Activa")],
        products=[product(10, 1, 5, [7]), product(20, 2, 5, [7]), product(30, 3, 5, [8, 7, 8]), product(31, 3, 0, [7])],
        courses=[(7, 3, "Algebra", 4), (8, 1, "Historia", 4)], purchases=[purchase(1, 2, T0), purchase(1, 2, T0)],
        barters=[(1, 9, 2, 2, T0, "Pendiente")])
    judged = removals.judge_catalogue_deletion(m, removals.catalogue_request(m))
    assert collect(judged) == [("course", 7, 0, True, 0, 4), ("listing", 1, 0, True, 1, 2),
                               ("listing", 2, 2, False, 0, 0), ("product", 31, 0, True, 0, 2)]
    after = removals.apply_catalogue_deletion(m, judged)
    assert collect(after["listings"], "listing_id") == [(2,), (3,)]
    assert collect(after["products"], "product_id", "course_ids") == [(20, []), (30, [8, 8])]
    assert collect(after["course_products"]) == [(8, 30)]


def test_archived_rows_move_once_and_clear_their_audit_keys(spark):
    loan = (9, 3, OLD, OLD, OLD, OLD, "Devuelto")
    m = marketplace(spark, purchases=[purchase(1, 2, OLD), purchase(1, 2, OLD), purchase(2, 2, T0)],
                    loans=[(1, *loan), (2, *loan)], sanctions=[(1, 9, 2, 5, "late", None, OLD, None, "Vigente")])
    log = spark.createDataFrame([(1, 1, None, 1), (2, 2, None, 2), (3, 77, None, None)],
                                "audit_id long, purchase_id long, barter_id long, loan_id long")
    after = removals.archive_transactions(m, log)
    assert collect(after["audit_log"], "audit_id", "purchase_id", "loan_id") == [(1, None, None), (2, 2, 2), (3, 77, None)]
    assert collect(after["archived_purchases"], "purchase_id") == [(1,)] and collect(after["purchases"], "purchase_id") == [(2,)]
    again = removals.archive_transactions(
        m.with_tables(**{name: after[name] for name in removals.ARCHIVED_KEYS}), after["audit_log"])
    assert all(again[f"archived_{name}"].isEmpty() for name in removals.ARCHIVED_KEYS)


def test_events_without_a_key_are_archived_in_many_tasks(spark):
    m = marketplace(spark, purchases=[purchase(1, 2, OLD), purchase(2, 2, T0)])
    log = spark.range(1000).selectExpr("id AS audit_id", "id % 3 AS purchase_id", "if(id < 0, id, NULL) AS barter_id",
                                       "if(id < 0, id, NULL) AS loan_id")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        after = removals.archive_transactions(m, log)["audit_log"]
        tasks = after.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.count("purchase_id").alias("kept"))
        rows = tasks.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r.n for r in rows) == 1000 and sum(r.kept for r in rows) == 667
    assert max(r.n for r in rows) < 300
