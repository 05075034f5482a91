"""The marketplace's stored views, for users who query by name in SQL.

A view keeps its statement, not rows: each query reads what the tables hold at that moment, files added since
included.  All five are single lazy statements that stay even at any size: ranks are counted over distinct values, and
the running revenue adds up minutes, whose number the time span bounds, before it orders the purchases inside each minute.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketspark.functions.text import ACCENTED, UNACCENTED
from marketspark.functions.time import DEFAULT_AS_OF
from marketspark.sources.marketplace import table_path


def _folded(word: str) -> str:
    """SQL for ``word`` in lower case without accents, as :func:`marketspark.functions.text.fold`."""
    return f"translate(regexp_replace(lower({word}), r'\\p{{M}}+', ''), '{ACCENTED}', '{UNACCENTED}')"


def _service_rate_rank(table: Callable[[str], str]) -> str:
    return f"""
WITH offered AS (
  SELECT service_id, title, modality, hourly_rate, {_folded('modality')} AS kind
  FROM {table('services')} JOIN (SELECT listing_id, title FROM {table('listings')}) USING (listing_id)),
rates AS (SELECT kind, hourly_rate, count(*) AS services FROM offered GROUP BY kind, hourly_rate),
places AS (
  SELECT kind AS of_kind, hourly_rate AS of_rate, int(1 + coalesce(sum(services) OVER (
    PARTITION BY kind ORDER BY hourly_rate DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS price_rank
  FROM rates)
SELECT service_id, title, modality, hourly_rate, price_rank
FROM offered JOIN places ON kind <=> of_kind AND hourly_rate <=> of_rate"""


def _cumulative_revenue(table: Callable[[str], str]) -> str:
    return f"""
WITH bought AS (
  SELECT *, date(purchased_at) AS day, hour(purchased_at) * 60 + minute(purchased_at) AS minute
  FROM (SELECT DISTINCT purchase_id, coalesce(purchased_at, ingested_at) AS purchased_at, amount FROM {table('purchases')})),
earlier AS (
  SELECT day, minute, coalesce(sum(sum(amount)) OVER (
    ORDER BY day, minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM bought GROUP BY day, minute)
SELECT purchase_id, purchased_at, amount, cast(before + sum(amount) OVER (
  PARTITION BY day, minute ORDER BY purchased_at, purchase_id ROWS UNBOUNDED PRECEDING) AS decimal(25,2)) AS cumulative_revenue
FROM bought JOIN earlier USING (day, minute)"""


def _overdue_loans(table: Callable[[str], str], as_of: str) -> str:
    return f"""
WITH late AS (
  SELECT loan_id, full_name AS borrower, title, due_at, datediff(date'{as_of[:10]}', date(due_at)) AS days_late
  FROM {table('loans')}
  JOIN (SELECT listing_id, title FROM {table('listings')}) USING (listing_id)
  JOIN (SELECT user_id AS buyer_id, full_name FROM {table('users')} WHERE buyer IS NOT NULL) USING (buyer_id)
  WHERE due_at < timestamp_ntz'{as_of}' AND {_folded('status')} = 'activo'),
days AS (SELECT days_late, count(*) AS loans FROM late GROUP BY days_late),
places AS (
  SELECT days_late, int(1 + coalesce(sum(loans) OVER (
    ORDER BY days_late DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lateness_rank
  FROM days)
SELECT loan_id, borrower, title, due_at, days_late, lateness_rank FROM late JOIN places USING (days_late)"""


def _buyer_activity(table: Callable[[str], str]) -> str:
    return f"""
WITH moves AS (
  SELECT buyer_id, 1L AS bought, 0L AS offered FROM (SELECT DISTINCT purchase_id, buyer_id FROM {table('purchases')})
  UNION ALL SELECT buyer_id, 0L, 1L FROM {table('offers')}),
active AS (SELECT buyer_id, sum(bought) AS bought, sum(offered) AS offered FROM moves GROUP BY buyer_id),
buyers AS (
  SELECT user_id AS buyer_id, full_name, coalesce(bought, 0L) AS purchase_count, coalesce(offered, 0L) AS offer_count
  FROM {table('users')} LEFT JOIN active ON buyer_id = user_id WHERE buyer IS NOT NULL),
places AS (
  SELECT purchase_count, int(row_number() OVER (ORDER BY purchase_count DESC)) AS buyer_rank
  FROM (SELECT DISTINCT purchase_count FROM buyers))
SELECT buyer_id, full_name, purchase_count, offer_count, buyer_rank FROM buyers JOIN places USING (purchase_count)"""


def _seller_leaderboard(table: Callable[[str], str], min_sales: int, k: int) -> str:
    return f"""
WITH sellers AS (
  SELECT user_id AS seller_id, seller.rating AS rating, seller.completed_sales AS completed_sales
  FROM {table('users')} WHERE seller IS NOT NULL),
typical AS (SELECT cast(round(sum(rating) / cast(count(rating) AS decimal(20,0)), 4) AS decimal(10,4)) AS mean FROM sellers),
scored AS (
  SELECT seller_id, rating, completed_sales, cast(coalesce(round(
    (cast(completed_sales AS decimal(10,0)) * rating + cast({k} AS decimal(10,0)) * mean)
    / (cast(completed_sales AS decimal(10,0)) + cast({k} AS decimal(10,0))), 4), mean) AS decimal(10,4)) AS score
  FROM sellers CROSS JOIN typical WHERE completed_sales >= {min_sales}),
scores AS (
  SELECT score, row_number() OVER best AS reliability_rank, lag(score) OVER best AS better,
         sum(count(*)) OVER best - count(*) AS ahead
  FROM scored GROUP BY score WINDOW best AS (ORDER BY score DESC)),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY score ORDER BY seller_id) AS among FROM scored JOIN scores USING (score))
SELECT seller_id, rating, completed_sales, cast(round(score, 2) AS decimal(10,2)) AS reliability, reliability_rank,
       int(ahead + among) AS position,
       cast(round(if(among = 1, coalesce(score - better, 0), 0), 2) AS decimal(10,2)) AS gap_to_previous
FROM placed"""


def view_statements(table: Callable[[str], str], as_of: str = DEFAULT_AS_OF, min_sales: int = 10, k: int = 10) -> dict[str, str]:
    """The SELECT statement of each view; ``table`` gives the SQL name of a marketplace table."""
    return {
        "service_rate_rank": _service_rate_rank(table),
        "cumulative_revenue": _cumulative_revenue(table),
        "overdue_loans": _overdue_loans(table, as_of),
        "buyer_activity": _buyer_activity(table),
        "seller_leaderboard": _seller_leaderboard(table, min_sales, k),
    }


def publish_views(spark: SparkSession, root: str, database: str | None = None, **parameters) -> DataFrame:
    """Create or replace the five views over the tables under ``root``; return view_name and row_count of each.

    Without ``database`` the views last as long as the session; with it they are stored in that
    database of the catalogue for everyone.  ``parameters`` are those of :func:`view_statements`.
    """
    def table(name: str) -> str:
        path = table_path(root, name).replace("`", "``")
        return f"parquet.`{path}`"

    counts = []
    for name, statement in view_statements(table, **parameters).items():
        kind, target = ("VIEW", f"{database}.{name}") if database else ("TEMPORARY VIEW", name)
        spark.sql(f"CREATE OR REPLACE {kind} {target} AS {statement}")
        counts.append(spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {target}"))
    return reduce(DataFrame.unionAll, counts)
