"""Audit events written by the insert triggers of purchases, barters and loans.

Each event sets only its own source id; the others and admin_id stay null.
The detail text is built with ``concat``, so a null value makes it null.
Templates are parameters; the defaults name the values in the trigger order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import same_word
from marketspark.functions.time import DEFAULT_AS_OF, ts_literal
from marketspark.sources.marketplace import Marketplace

AUDIT_COLUMNS = ("event_type", "purchase_id", "barter_id", "loan_id", "admin_id", "detail",
                 "recorded_at", "actor")

#: Event type names of the three insert triggers.
PURCHASE_EVENT = "NUEVA_COMPRA"
BARTER_EVENT = "NUEVO_TRUEQUE"
LOAN_EVENT = "NUEVO_PRESTAMO"

PURCHASE_TEMPLATE = ("Buyer ", " bought listing ", " for $", " paying by ")
BARTER_TEMPLATE = ("Barter proposed by buyer ", " offering listing ", " for listing ")
LOAN_TEMPLATE = ("Buyer ", " borrowed listing ", ", due back ")


def _detail(template: tuple[str, ...], values: list) -> F.Column:
    parts = []
    for text, value in zip(template, values):
        parts.append(F.lit(text))
        parts.append(value.cast("string"))
    return F.concat(*parts)


def _event(df: DataFrame, event_type: str, source: str, detail: F.Column,
           actor: str, recorded_at: str) -> DataFrame:
    ids = {c: F.lit(None).cast("long") for c in ("purchase_id", "barter_id", "loan_id", "admin_id")}
    ids[source] = F.col(source)
    return df.select(
        F.lit(event_type).alias("event_type"),
        *[ids[c].alias(c) for c in ("purchase_id", "barter_id", "loan_id", "admin_id")],
        detail.alias("detail"),
        ts_literal(recorded_at).alias("recorded_at"),
        F.lit(actor).alias("actor"),
    )


def audit_purchases(purchases: DataFrame, actor: str = "etl",
                    recorded_at: str = DEFAULT_AS_OF) -> DataFrame:
    """One purchase event per row: buyer, listing, amount (2 places), method."""
    detail = _detail(PURCHASE_TEMPLATE, [F.col("buyer_id"), F.col("listing_id"),
                                         F.col("amount").cast("decimal(15,2)"),
                                         F.col("payment_method")])
    return _event(purchases, PURCHASE_EVENT, "purchase_id", detail, actor, recorded_at)


def audit_barters(barters: DataFrame, actor: str = "etl",
                  recorded_at: str = DEFAULT_AS_OF) -> DataFrame:
    """One barter event per row: initiator, offered listing, then wanted listing."""
    detail = _detail(BARTER_TEMPLATE, [F.col("initiator_id"), F.col("offered_listing_id"),
                                       F.col("wanted_listing_id")])
    return _event(barters, BARTER_EVENT, "barter_id", detail, actor, recorded_at)


def audit_loans(loans: DataFrame, actor: str = "etl",
                recorded_at: str = DEFAULT_AS_OF) -> DataFrame:
    """One loan event per row: borrower, listing, due time to the minute."""
    detail = _detail(LOAN_TEMPLATE, [F.col("buyer_id"), F.col("listing_id"),
                                     F.date_format("due_at", "yyyy-MM-dd HH:mm")])
    return _event(loans, LOAN_EVENT, "loan_id", detail, actor, recorded_at)


def build_audit_log(m: Marketplace, actor: str = "etl",
                    recorded_at: str = DEFAULT_AS_OF) -> DataFrame:
    """Trigger events for every distinct purchase, every barter and every loan."""
    stored = m.stored_purchases("buyer_id", "listing_id", "amount", "payment_method")
    return (audit_purchases(stored, actor, recorded_at)
            .unionByName(audit_barters(m.barters, actor, recorded_at))
            .unionByName(audit_loans(m.loans, actor, recorded_at)))


def reconcile_audit_log(m: Marketplace, audit_log: DataFrame) -> DataFrame:
    """Purchases, barters and loans without exactly one event, and events of unknown ones.

    Events whose own key is null are left out, as their source was deleted.
    """
    parts = []
    for event_type, key, sources in ((PURCHASE_EVENT, "purchase_id", m.purchases), (BARTER_EVENT, "barter_id", m.barters),
                                     (LOAN_EVENT, "loan_id", m.loans)):
        events = audit_log.where(F.col(key).isNotNull() & same_word("event_type", event_type)).groupBy(
            F.col(key).alias("source_id")).agg(F.count(F.lit(1)).alias("events"))
        known = sources.select(F.col(key).alias("source_id")).distinct().withColumn("known", F.lit(True))
        problem = (F.when(F.col("known").isNull(), "unknown_source").when(F.col("events").isNull(), "missing")
                   .when(F.col("events") > 1, "repeated"))
        parts.append(known.join(events, "source_id", "full").select(
            F.lit(event_type).alias("event_type"), "source_id", problem.alias("problem"),
            F.coalesce("events", F.lit(0)).cast("long").alias("event_count")).where("problem is not null"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


RECONCILE_AUDIT_LOG_SQL = """
WITH s AS (SELECT DISTINCT 'NUEVA_COMPRA' AS event_type, purchase_id AS id FROM purchases
           UNION SELECT 'NUEVO_TRUEQUE', barter_id FROM barters
           UNION SELECT 'NUEVO_PRESTAMO', loan_id FROM loans),
k AS (SELECT upper(strip_accents(event_type)) AS event_type, purchase_id, barter_id, loan_id FROM audit_log),
e AS (SELECT event_type, CASE event_type WHEN 'NUEVA_COMPRA' THEN purchase_id WHEN 'NUEVO_TRUEQUE' THEN barter_id
                         WHEN 'NUEVO_PRESTAMO' THEN loan_id END AS id, count(*) AS n FROM k GROUP BY 1, 2)
SELECT s.event_type, s.id AS source_id, CASE WHEN e.n IS NULL THEN 'missing' ELSE 'repeated' END AS problem,
       coalesce(e.n, 0) AS event_count
FROM s LEFT JOIN e ON e.event_type = s.event_type AND e.id = s.id WHERE e.n IS NULL OR e.n > 1
UNION ALL
SELECT event_type, id, 'unknown_source', n FROM e
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s WHERE s.event_type = e.event_type AND s.id = e.id)
"""


# Plain SQL statement of the same events, over views named like the tables;
# the test suite runs it in DuckDB to check the operator above.
BUILD_AUDIT_LOG_SQL = """
SELECT 'NUEVA_COMPRA' AS event_type, purchase_id, NULL::BIGINT AS barter_id, NULL::BIGINT AS loan_id,
       NULL::BIGINT AS admin_id,
       'Buyer ' || buyer_id || ' bought listing ' || listing_id || ' for $' || amount
         || ' paying by ' || payment_method AS detail,
       TIMESTAMP '2026-07-01 00:00:00' AS recorded_at, 'etl' AS actor
FROM (SELECT DISTINCT purchase_id, buyer_id, listing_id, amount, payment_method FROM purchases)
UNION ALL
SELECT 'NUEVO_TRUEQUE', NULL, barter_id, NULL, NULL,
       'Barter proposed by buyer ' || initiator_id || ' offering listing ' || offered_listing_id
         || ' for listing ' || wanted_listing_id,
       TIMESTAMP '2026-07-01 00:00:00', 'etl'
FROM barters
UNION ALL
SELECT 'NUEVO_PRESTAMO', NULL, NULL, loan_id, NULL,
       'Buyer ' || buyer_id || ' borrowed listing ' || listing_id || ', due back '
         || strftime(due_at, '%Y-%m-%d %H:%M'),
       TIMESTAMP '2026-07-01 00:00:00', 'etl'
FROM loans
"""
