"""Typed loading: omitted columns take their defaults, explicit nulls stay null."""

from __future__ import annotations

import datetime as dt
import os

from marketspark.sources import loading
from marketspark.sources.schemas import SCHEMAS

AS_OF = "2026-07-01 00:00:00"


def test_omitted_columns_take_defaults_and_nulls_stay(spark):
    raw = spark.createDataFrame(
        [(1, 2, 3, "5.5", None), (2, 2, 3, "7.25", dt.datetime(2026, 5, 1, 8, 0))],
        "offer_id long, buyer_id long, listing_id long, amount string, offered_at timestamp_ntz")
    out = {r.offer_id: r for r in loading.load_with_defaults(raw, "offers", AS_OF).collect()}
    assert out[1].status == out[2].status == "Pendiente"
    assert out[1].offered_at is None
    assert out[2].offered_at == dt.datetime(2026, 5, 1, 8, 0)
    assert str(out[2].amount) == "7.25"


def test_struct_fields_take_defaults(spark):
    raw = spark.createDataFrame(
        [(1, 1, "Ana", "a@u.edu", "0" * 64, dt.datetime(2026, 1, 1), ("9.5",)),
         (2, 1, "Luz", "l@u.edu", "0" * 64, dt.datetime(2026, 1, 1), None)],
        "user_id long, university_id long, full_name string, email string, "
        "password_hash string, registered_at timestamp_ntz, seller struct<rating:string>")
    out = {r.user_id: r for r in loading.load_with_defaults(raw, "users", AS_OF).collect()}
    assert out[1].seller.completed_sales == 0 and str(out[1].seller.rating) == "9.5"
    assert out[2].seller is None and out[1].admin is None
    assert loading.load_with_defaults(raw, "users").schema == SCHEMAS["users"]


def test_purchases_lose_copies_and_take_arrival_time(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "purchases.parquet"))
    stored = loading.load_purchases(raw)
    assert stored.count() == raw.select("purchase_id").distinct().count()
    assert stored.where("purchased_at IS NULL").count() == 0


def test_csv_and_json_exports_load_alike(spark, scratch):
    rows = spark.createDataFrame([(1, "Uno", "Perú", "@uno.edu"), (2, "Dos", "Chile", "@dos.edu")],
                                 SCHEMAS["universities"])
    rows.write.option("header", "true").csv(os.path.join(scratch, "csv"))
    rows.write.json(os.path.join(scratch, "json"))
    a = loading.read_raw(spark, os.path.join(scratch, "csv"), "universities", "csv")
    b = loading.read_raw(spark, os.path.join(scratch, "json"), "universities", "json")
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(rows.collect())
