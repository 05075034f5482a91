"""Declared schemas of the marketplace's raw tables.

Tables are read with these schemas instead of inferring them, so a file with a
drifted column type fails loudly at the scan rather than deep inside a query.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()
TEXT = T.StringType()
MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 1)


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


ADMIN = T.StructType([_f("permission_level", TEXT), _f("assigned_at", TS), _f("support_area", TEXT)])
SELLER = T.StructType([_f("rating", RATING), _f("completed_sales", T.IntegerType())])
BUYER = T.StructType([_f("search_preferences", TEXT)])

SCHEMAS: dict[str, T.StructType] = {
    "universities": T.StructType([
        _f("university_id", ID), _f("name", TEXT), _f("country", TEXT), _f("email_domain", TEXT),
    ]),
    "courses": T.StructType([
        _f("course_id", ID), _f("university_id", ID), _f("course_name", TEXT),
        _f("credits", T.IntegerType()),
    ]),
    "users": T.StructType([
        _f("user_id", ID), _f("university_id", ID), _f("full_name", TEXT), _f("email", TEXT),
        _f("password_hash", TEXT), _f("registered_at", TS), _f("admin", ADMIN),
        _f("seller", SELLER), _f("buyer", BUYER),
    ]),
    "listings": T.StructType([
        _f("listing_id", ID), _f("seller_id", ID), _f("moderator_id", ID), _f("item_type", TEXT),
        _f("title", TEXT), _f("description", TEXT), _f("listed_at", TS), _f("status", TEXT),
    ]),
    "products": T.StructType([
        _f("product_id", ID), _f("listing_id", ID), _f("price", MONEY), _f("rating", RATING),
        _f("condition", TEXT), _f("stock", T.IntegerType()),
        _f("categories", T.ArrayType(TEXT, True)), _f("course_ids", T.ArrayType(ID, True)),
    ]),
    "services": T.StructType([
        _f("service_id", ID), _f("listing_id", ID), _f("modality", TEXT), _f("hourly_rate", RATE),
        _f("availability", TEXT), _f("rating", RATING),
    ]),
    "purchases": T.StructType([
        _f("purchase_id", ID), _f("buyer_id", ID), _f("listing_id", ID), _f("amount", MONEY),
        _f("purchased_at", TS), _f("payment_method", TEXT), _f("ingested_at", TS),
    ]),
    "offers": T.StructType([
        _f("offer_id", ID), _f("buyer_id", ID), _f("listing_id", ID), _f("amount", MONEY),
        _f("offered_at", TS), _f("status", TEXT),
    ]),
    "loans": T.StructType([
        _f("loan_id", ID), _f("buyer_id", ID), _f("listing_id", ID), _f("requested_at", TS),
        _f("started_at", TS), _f("due_at", TS), _f("returned_at", TS), _f("status", TEXT),
    ]),
    "barters": T.StructType([
        _f("barter_id", ID), _f("initiator_id", ID), _f("wanted_listing_id", ID),
        _f("offered_listing_id", ID), _f("proposed_at", TS), _f("status", TEXT),
    ]),
    "sanctions": T.StructType([
        _f("sanction_id", ID), _f("user_id", ID), _f("loan_id", ID), _f("admin_id", ID),
        _f("reason", TEXT), _f("fine", RATE), _f("started_at", TS), _f("ended_at", TS),
        _f("status", TEXT),
    ]),
    "sanction_requests": T.StructType([
        _f("request_id", ID), _f("loan_id", ID), _f("admin_id", ID), _f("reason", TEXT),
        _f("fine", RATE), _f("requested_at", TS),
    ]),
}

#: The twelve raw tables, the small lookup tables first.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

#: Schema of the audit log the insert triggers append to.
AUDIT_SCHEMA = T.StructType([
    _f("audit_id", ID), _f("event_type", TEXT), _f("purchase_id", ID), _f("barter_id", ID),
    _f("loan_id", ID), _f("admin_id", ID), _f("detail", TEXT), _f("recorded_at", TS),
    _f("actor", TEXT),
])
