"""Streams equal their batch results, across micro-batches and a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from marketspark.operators import audit, sanctions, validation
from marketspark.sources.marketplace import read_marketplace, table_path
from marketspark.streaming import jobs as sj
from marketspark.streaming.common import latest_per_key, read_batches, run_to_end, stream_table
from marketspark.streaming import due_loans, runs
from tests import oracle
from tests.builders import marketplace


def split_table(src: str, dest: str, order: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files in ``order`` (redelivered copies land in later files)."""
    table = pq.read_table(src).sort_by(order)
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    files = []
    base = time.time() - 10 * parts
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        # The file source takes new files in modification-time order.
        os.utime(path, (base + 10 * i, base + 10 * i))
        files.append(path)
    return files


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _two_runs(spark, start, tmp, table, src, order, parts=6):
    """Run a stream over the first half of the files, stop, add the rest, restart."""
    staged = os.path.join(tmp, "staged")
    files = split_table(src, staged, order, parts)
    incoming = os.path.join(tmp, "incoming")
    os.makedirs(incoming)
    for f in files[: parts // 2]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    run_to_end(start(stream_table(spark, incoming, table, max_files_per_trigger=1)))
    for f in files[parts // 2:]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    run_to_end(start(stream_table(spark, incoming, table, max_files_per_trigger=1)))


def test_validated_stream_equals_batch_after_restart(spark, odd, scratch):
    m = read_marketplace(spark, odd)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _two_runs(spark, lambda s: sj.start_validate_purchases(m, s, sink, ckpt), scratch,
              "purchases", table_path(odd, "purchases"), "ingested_at")
    got = sj.read_validated(spark, sink)
    want = validation.ingest_purchases(m)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_monthly_volume_stream_counts_late_and_repeated_rows_once(spark, odd, scratch):
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _two_runs(spark, lambda s: sj.start_payment_method_volume(s, sink, ckpt), scratch,
              "purchases", table_path(odd, "purchases"), "ingested_at")
    got = latest_per_key(read_batches(spark, sink, runs.PAYMENT_VOLUME_SCHEMA),
                         ["month", "payment_method"])
    total = got.agg({"purchase_count": "sum"}).first()[0]
    m = read_marketplace(spark, odd)
    assert total == m.purchases.select("purchase_id").distinct().count()


def test_audit_stream_equals_batch_after_restart(spark, odd, scratch):
    m = read_marketplace(spark, odd)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    barters = stream_table(spark, table_path(odd, "barters"), "barters")
    loans = stream_table(spark, table_path(odd, "loans"), "loans")
    _two_runs(spark, lambda s: sj.start_audit_log(s, barters, loans, sink, ckpt), scratch,
              "purchases", table_path(odd, "purchases"), "ingested_at")
    got = spark.read.parquet(sink)
    want = audit.build_audit_log(m)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_sanction_stream_equals_batch_after_restart(spark, odd, scratch):
    m = read_marketplace(spark, odd)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _two_runs(spark, lambda s: sj.start_sanction_requests(m, s, sink, ckpt), scratch,
              "sanction_requests", table_path(odd, "sanction_requests"), "requested_at")
    got = sj.read_sanction_decisions(spark, sink)
    want = sanctions.sanction_decisions(m)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    ids = read_batches(spark, os.path.join(sink, "sanctions"), sj.SANCTION_SINK_SCHEMA)
    new = sanctions.new_sanctions(m)
    assert ids.select("sanction_id", "request_id").exceptAll(
        new.select("sanction_id", "request_id")).count() == 0


def test_due_loans_are_reported_once_when_time_reaches_them(spark, odd, scratch):
    sink, ckpt, clock = (os.path.join(scratch, name) for name in ("sink", "ckpt", "clock"))
    times = iter(["2025-03-01 00:00:00", "2026-07-01 00:00:00"])

    def start(loans):
        now = next(times)
        spark.sql(f"SELECT timestamp_ntz'{now}' AS now").write.mode("append").parquet(clock)
        return due_loans.start_due_loans(loans, spark.readStream.schema("now timestamp_ntz").parquet(clock), sink, ckpt)

    seen = []

    def start_and_look(loans):
        if os.path.exists(sink):
            seen.append(spark.read.parquet(sink).agg({"due_at": "max", "loan_id": "count"}).first())
        return start(loans)

    _two_runs(spark, start_and_look, scratch, "loans", table_path(odd, "loans"), "requested_at")
    assert seen[0][0].year <= 2025 and seen[0][1] > 0
    n, bad = oracle.compare(spark.read.parquet(sink), oracle.duck(odd), due_loans.DUE_LOANS_SQL)
    assert n > seen[0][1] and not bad, bad


def test_loans_due_on_one_day_wait_in_few_groups(spark, scratch):
    incoming, sink, ckpt, clock = (os.path.join(scratch, name) for name in ("loans", "sink", "ckpt", "clock"))
    asked, due = dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 9, 12)
    loans = [(i, 9, i + 1, asked, asked, due + dt.timedelta(minutes=i % 60), None, "Activo") for i in range(100)]
    marketplace(spark, loans=loans).loans.write.parquet(incoming)

    def run_until(now):
        spark.sql(f"SELECT timestamp_ntz'{now}' AS now").write.mode("append").parquet(clock)
        query = due_loans.start_due_loans(stream_table(spark, incoming, "loans"),
                                          spark.readStream.schema("now timestamp_ntz").parquet(clock), sink, ckpt)
        run_to_end(query)
        return query.lastProgress["stateOperators"][0]["numRowsTotal"], spark.read.parquet(sink)

    waiting, events = run_until("2025-05-09 12:30:00")
    assert 0 < waiting <= due_loans.DAY_GROUPS
    assert sorted(r.loan_id for r in events.collect()) == [i for i in range(100) if i % 60 < 30]
    waiting, events = run_until("2025-05-10 00:00:00")
    assert waiting == 0 and sorted((r.loan_id, r.listing_id, r.due_at) for r in events.collect()) == [
        (x[0], x[2], x[5]) for x in loans]
