"""Stored-table workflows: idempotent ingest, audit ids, versions and link appends."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from marketspark.operators import audit, key_graph, links, validation
from marketspark.plans import workflows
from marketspark.sources import store
from marketspark.sources.marketplace import read_marketplace
from marketspark.sources.schemas import AUDIT_SCHEMA


def test_ingest_twice_adds_nothing_and_audits_accepted_rows(spark, data_dir, scratch):
    m = read_marketplace(spark, os.path.join(data_dir, "odd"))
    first = workflows.ingest_purchases_into(spark, m, m.purchases, scratch)
    expected = validation.ingest_purchases(m)
    assert first.count() == expected.count() == m.purchases.select("purchase_id").distinct().count()
    assert first.exceptAll(expected).count() == 0
    second = workflows.ingest_purchases_into(spark, m, m.purchases, scratch)
    assert second.count() == 0
    log = store.read_appended(spark, scratch, "audit_log", AUDIT_SCHEMA)
    accepted = expected.where(F.col("reject_reason").isNull()).count()
    assert log.count() == accepted
    ids = [r[0] for r in log.select("audit_id").orderBy("audit_id").collect()]
    assert ids == list(range(1, accepted + 1))


def test_audit_ids_continue_after_the_largest(spark, data_dir, scratch):
    m = read_marketplace(spark, os.path.join(data_dir, "sf0.001"))
    events = audit.build_audit_log(m)
    workflows.append_audit_events(spark, scratch, events)
    log = workflows.append_audit_events(spark, scratch, audit.audit_loans(m.loans))
    n = events.count()
    top = log.agg(F.max("audit_id"), F.countDistinct("audit_id"), F.count("*")).first()
    assert top[0] == top[1] == top[2] == n + m.loans.count()


def test_writers_at_once_get_different_ids(spark, data_dir, scratch):
    with ThreadPoolExecutor(8) as pool:
        firsts = list(pool.map(lambda n: store.reserve_ids(spark, scratch, "orders", n, lambda: 100), [5] * 20))
    assert sorted(firsts) == list(range(101, 201, 5))
    m = read_marketplace(spark, os.path.join(data_dir, "sf0.001"))
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda events: workflows.append_audit_events(spark, scratch, events),
                      [audit.audit_loans(m.loans), audit.audit_barters(m.barters)]))
    log = store.read_appended(spark, scratch, "audit_log", AUDIT_SCHEMA)
    assert log.count() == log.select("audit_id").distinct().count() == m.loans.count() + m.barters.count()


def test_a_log_of_many_runs_is_listed_once(spark, scratch, monkeypatch):
    for i in range(30):
        store.append_run(spark, scratch, {"numbers": spark.range(i, i + 1)}, run_id=f"{i:04d}e5")
    spark.range(5).write.parquet(os.path.join(scratch, "numbers", "run_id=unfinished"))
    calls = []
    real = store._hadoop_fs
    monkeypatch.setattr(store, "_hadoop_fs", lambda *a: calls.append(a) or real(*a))
    rows = store.read_appended(spark, scratch, "numbers", "id long")
    assert len(calls) == 2
    assert sorted(map(tuple, rows.collect())) == [(i, f"{i:04d}e5") for i in range(30)]


def test_closed_universities_leave_no_key_behind(spark, data_dir):
    m = read_marketplace(spark, os.path.join(data_dir, "odd"))
    log = spark.read.parquet(os.path.join(data_dir, "odd", "audit_log.parquet"))
    ids = [r[0] for r in m.universities.select("university_id").collect()]
    judged, after = key_graph.close_universities(m, log, ids)
    gone = judged.where("deleted").select("item_kind", F.col("item_id").alias("id"))
    assert gone.where("item_kind = 'user'").count() > 0 and after["courses"].join(m.universities, "university_id").isEmpty()
    for key in key_graph.KEYS:
        kind = {"users": "user", "courses": "course", "universities": "university"}[key.parent]
        table = after.get(key.table, (m.tables() | {"audit_log": log})[key.table])
        named = table.select((F.explode(key.column) if key.rule == "unlink" else F.col(key.column)).alias("id"))
        assert named.join(gone.where(F.col("item_kind") == kind), "id", "left_semi").isEmpty(), key
    assert after["audit_log"].count() == log.count() and after["products"].count() == m.products.count()


def test_sanction_run_publishes_every_table_of_one_version(spark, data_dir, scratch):
    m = read_marketplace(spark, os.path.join(data_dir, "sf0.001"))
    version = workflows.run_sanctions(spark, m, scratch)
    assert store.committed_versions(spark, scratch) == [version]
    new = store.read_version(spark, scratch, "new_sanctions")
    loans = store.read_version(spark, scratch, "loans")
    sanctions = store.read_version(spark, scratch, "sanctions")
    assert sanctions.count() == m.sanctions.count() + new.count()
    moved = new.select("loan_id").distinct().join(loans, "loan_id").where(
        F.col("status") != "Demorado")
    assert moved.count() == 0


def test_uncommitted_version_is_not_read(spark, data_dir, scratch):
    m = read_marketplace(spark, os.path.join(data_dir, "sf0.001"))
    m.loans.write.parquet(os.path.join(scratch, "v-unfinished", "loans"))
    assert store.committed_versions(spark, scratch) == []


def test_rerating_rejects_unknown_sellers(spark, data_dir, scratch):
    m = read_marketplace(spark, os.path.join(data_dir, "sf0.001"))
    seller = m.sellers().select("user_id").first()[0]
    ids = spark.createDataFrame([(seller,), (10**12,)], "seller_id long")
    version = workflows.rerate_sellers(spark, m, scratch, ids)
    rejected = store.read_version(spark, scratch, "rejected", version).collect()
    assert [(r.seller_id, r.reject_reason) for r in rejected] == [(10**12, "unknown_seller")]
    users = store.read_version(spark, scratch, "users", version)
    assert users.count() == m.users.count()


def test_link_append_skips_stored_links(spark, data_dir, scratch):
    m = read_marketplace(spark, os.path.join(data_dir, "odd"))
    incoming = links.course_product_links(m)
    first = workflows.append_links(spark, scratch, "course_products", incoming,
                                   ["course_id", "product_id"])
    again = workflows.append_links(spark, scratch, "course_products", incoming,
                                   ["course_id", "product_id"])
    assert first.count() == again.count() == incoming.count()


def test_deletion_leaves_no_child_pointing_at_a_deleted_user(spark, data_dir):
    from marketspark.operators import deletes

    m = read_marketplace(spark, os.path.join(data_dir, "odd"))
    gone = deletes.deleted_users(m).select("user_id")
    assert gone.count() > 0
    after = deletes.apply_user_deletion(m)
    assert after.users.join(gone, "user_id", "left_semi").count() == 0
    for table, col in deletes.RESTRICT_EDGES + (("listings", "moderator_id"),):
        refs = after.tables()[table].select(F.col(col).alias("user_id"))
        assert refs.join(gone, "user_id", "left_semi").count() == 0, (table, col)
