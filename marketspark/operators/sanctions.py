"""The sanction procedure as a set-based job over a table of requests.

Each request is judged like one call of the procedure: the admin must exist,
the loan must exist, the request must come strictly after the loan's due time,
and the sanction itself must be valid.  Accepted requests become new sanction
rows and move their loans to ``Demorado``; both outputs derive from the same
decision table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.time import DEFAULT_AS_OF
from marketspark.operators.rankings import active_overdue
from marketspark.plans.ordered import sequence_numbers
from marketspark.sources.marketplace import Marketplace

#: Reasons a sanction request is refused, in the order they are checked.
SANCTION_REJECT_REASONS = ("unknown_admin", "unknown_loan", "not_yet_due", "invalid_sanction")


def decide_sanction_requests(m: Marketplace, requests: DataFrame) -> DataFrame:
    """Requests with ``user_id`` (the borrower) and the first failing reason.

    Every request is judged at its own requested_at against the loans as they
    are; earlier decisions do not change later ones.
    """
    admins = m.admins().select(F.col("user_id").alias("__admin"))
    loans = m.loans.select(F.col("loan_id").alias("__loan"), F.col("buyer_id").alias("user_id"),
                           F.col("due_at").alias("__due"))
    j = (requests
         .join(admins, F.col("admin_id") == F.col("__admin"), "left")
         .join(loans, F.col("loan_id") == F.col("__loan"), "left"))
    reason = (
        F.when(F.col("__admin").isNull(), "unknown_admin")
        .when(F.col("__loan").isNull(), "unknown_loan")
        .when(F.col("requested_at") <= F.col("__due"), "not_yet_due")
        .when(F.col("reason").isNull() | (F.col("fine") < 0), "invalid_sanction")
    )
    return j.withColumn("reject_reason", reason).drop("__admin", "__loan", "__due")


def sanction_decisions(m: Marketplace) -> DataFrame:
    """Decision for every stored sanction request."""
    return decide_sanction_requests(m, m.sanction_requests).select(
        "request_id", "loan_id", "admin_id", "user_id", "reject_reason")


def new_sanctions(m: Marketplace, decisions: DataFrame | None = None) -> DataFrame:
    """Sanction rows for accepted requests, numbered after the existing ones.

    Accepted requests in (requested_at, request_id) order get max + 1,
    max + 2, ...; the whole fine is charged and the sanction stays open.
    """
    d = decisions if decisions is not None else decide_sanction_requests(m, m.sanction_requests)
    accepted = d.where(F.col("reject_reason").isNull())
    top = m.sanctions.agg(F.coalesce(F.max("sanction_id"), F.lit(0)).alias("m")).scalar()
    numbered = sequence_numbers(accepted, ["requested_at", "request_id"],
                                start=top + F.lit(1), out="sanction_id")
    return numbered.select(
        "sanction_id", "request_id", "user_id", "loan_id", "admin_id", "reason", "fine",
        F.col("requested_at").alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("ended_at"),
        F.lit("Vigente").alias("status"),
    )


def sanctioned_loans(m: Marketplace, decisions: DataFrame | None = None) -> DataFrame:
    """The loans table after the run: loans with an accepted request are Demorado."""
    d = decisions if decisions is not None else decide_sanction_requests(m, m.sanction_requests)
    hit = (d.where(F.col("reject_reason").isNull()).select(F.col("loan_id").alias("__hit"))
           .distinct())
    j = m.loans.join(hit, F.col("loan_id") == F.col("__hit"), "left")
    status = F.when(F.col("__hit").isNotNull(), F.lit("Demorado")).otherwise(F.col("status"))
    return j.select(*[status.alias("status") if c == "status" else F.col(c)
                      for c in m.loans.columns])


def apply_sanctions(m: Marketplace, requests: DataFrame | None = None):
    """Run the sanction procedure over ``requests`` (default: the stored requests).

    Returns (new sanction rows, the loans table after the run, rejected
    requests with their reason), all derived from one decision table.
    """
    reqs = requests if requests is not None else m.sanction_requests
    decisions = decide_sanction_requests(m, reqs)
    rejected = decisions.where(F.col("reject_reason").isNotNull())
    return new_sanctions(m, decisions), sanctioned_loans(m, decisions), rejected


def sanction_candidates(m: Marketplace, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Overdue active loans that carry no sanction yet."""
    sanctioned = m.sanctions.where(F.col("loan_id").isNotNull()).select("loan_id")
    return (active_overdue(m, as_of).join(sanctioned, "loan_id", "left_anti")
            .select("loan_id", "buyer_id", "due_at", "days_late"))


# Plain SQL statements of the same results, over views named like the tables;
# the test suite runs them in DuckDB to check the operators above.
SANCTION_DECISIONS_SQL = """
SELECT r.request_id, r.loan_id, r.admin_id, lo.buyer_id AS user_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM users a WHERE a.user_id = r.admin_id AND a.admin IS NOT NULL)
         THEN 'unknown_admin'
       WHEN lo.loan_id IS NULL THEN 'unknown_loan'
       WHEN r.requested_at <= lo.due_at THEN 'not_yet_due'
       WHEN r.reason IS NULL OR r.fine < 0 THEN 'invalid_sanction' END AS reject_reason
FROM sanction_requests r LEFT JOIN loans lo ON lo.loan_id = r.loan_id
"""

NEW_SANCTIONS_SQL = f"""
WITH d AS ({SANCTION_DECISIONS_SQL}),
a AS (SELECT d.*, r.reason, r.fine, r.requested_at FROM d
      JOIN sanction_requests r ON r.request_id = d.request_id WHERE d.reject_reason IS NULL)
SELECT (SELECT coalesce(max(sanction_id), 0) FROM sanctions)
         + row_number() OVER (ORDER BY requested_at, request_id) AS sanction_id,
       request_id, user_id, loan_id, admin_id, reason, fine, requested_at AS started_at,
       CAST(NULL AS TIMESTAMP) AS ended_at, 'Vigente' AS status
FROM a
"""

SANCTIONED_LOANS_SQL = f"""
WITH d AS ({SANCTION_DECISIONS_SQL})
SELECT loan_id, buyer_id, listing_id, requested_at, started_at, due_at, returned_at,
       CASE WHEN loan_id IN (SELECT loan_id FROM d WHERE reject_reason IS NULL)
            THEN 'Demorado' ELSE status END AS status
FROM loans
"""

SANCTION_CANDIDATES_SQL = """
SELECT loan_id, buyer_id, due_at,
       date_diff('day', CAST(due_at AS DATE), DATE '2026-07-01') AS days_late
FROM loans lo
WHERE strip_accents(lower(status)) = 'activo' AND due_at < TIMESTAMP '2026-07-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM sanctions s WHERE s.loan_id = lo.loan_id)
"""
