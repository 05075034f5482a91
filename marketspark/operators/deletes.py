"""Deleting users under the declared delete rules.

Restrict rules block a deletion while child rows point at the user; cascade
rules take the user's roles along; the set-null rule clears a listing's
moderator.  Deletions produce new versions of the tables; nothing is
changed in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.plans.storage import cut_lineage
from marketspark.sources.marketplace import Marketplace

#: (child table, child column) pairs whose rows forbid deleting the user they name.
RESTRICT_EDGES = (
    ("listings", "seller_id"), ("offers", "buyer_id"), ("loans", "buyer_id"),
    ("purchases", "buyer_id"), ("barters", "initiator_id"), ("sanctions", "user_id"),
    ("sanctions", "admin_id"),
)


def delete_request(m: Marketplace, user_ids: Sequence[int] | DataFrame | None = None,
                   university_id: int = 3) -> DataFrame:
    """Existing users asked to be deleted (default: every user of one university)."""
    users = m.users.select("user_id")
    if user_ids is None:
        return m.users.where(F.col("university_id") == F.lit(university_id)).select("user_id")
    if not isinstance(user_ids, DataFrame):
        user_ids = m.users.sparkSession.createDataFrame([(int(u),) for u in user_ids], "user_id long")
    asked = user_ids.select(F.col(user_ids.columns[0]).cast("long").alias("user_id")).distinct()
    return asked.join(users, "user_id", "left_semi")


def delete_blockers(m: Marketplace, request: DataFrame | None = None) -> DataFrame:
    """Rows that forbid each requested deletion, counted per child table and column."""
    d = request if request is not None else delete_request(m)
    tables = m.tables()
    parts = []
    for table, col in RESTRICT_EDGES:
        # Only rows of requested users are counted; of the others nothing is shuffled for the count.
        named = tables[table].select(F.col(tables[table].columns[0]).alias("row_key"), F.col(col).alias("user_id")).join(
            d, "user_id", "left_semi")
        if table == "purchases":
            named = named.distinct()
        parts.append(named.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select(
            "user_id", F.lit(table).alias("child_table"), F.lit(col).alias("child_column"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deleted_users(m: Marketplace, request: DataFrame | None = None) -> DataFrame:
    """Requested users that no restrict rule blocks."""
    d = request if request is not None else delete_request(m)
    blocked = delete_blockers(m, d).select("user_id").distinct()
    return d.join(blocked, "user_id", "left_anti")


def _clear_moderators(listings: DataFrame, gone: DataFrame) -> DataFrame:
    gone = gone.select(F.col("user_id").alias("__gone"))
    j = listings.join(gone, F.col("moderator_id") == F.col("__gone"), "left")
    moderator = F.when(F.col("__gone").isNull(), F.col("moderator_id"))
    return j.select(*[moderator.alias("moderator_id") if c == "moderator_id" else F.col(c)
                      for c in listings.columns])


def apply_user_deletion(m: Marketplace, request: DataFrame | None = None) -> Marketplace:
    """A new bundle with unblocked users deleted and their moderation cleared.

    A deleted user's roles go with them.  Users and listings belong together: publish both as one
    version, or a listing names a moderator who is gone.
    """
    gone = cut_lineage(deleted_users(m, request), "deleted-users")
    return m.with_tables(users=m.users.join(gone, "user_id", "left_anti"), listings=_clear_moderators(m.listings, gone))


# Plain SQL statements of the same results, over views named like the tables;
# the test suite runs them in DuckDB to check the operators above.
DELETE_BLOCKERS_SQL = "\nUNION ALL\n".join(
    f"SELECT u.user_id, '{t}' AS child_table, '{c}' AS child_column, count(*) AS n "
    f"FROM users u JOIN {src} x ON x.{c} = u.user_id WHERE u.university_id = 3 GROUP BY u.user_id"
    for t, c, src in [("listings", "seller_id", "listings"), ("offers", "buyer_id", "offers"),
                      ("loans", "buyer_id", "loans"),
                      ("purchases", "buyer_id",
                       "(SELECT DISTINCT purchase_id, buyer_id FROM purchases)"),
                      ("barters", "initiator_id", "barters"), ("sanctions", "user_id", "sanctions"),
                      ("sanctions", "admin_id", "sanctions")]
)

_DELETED = f"""
(SELECT user_id FROM users WHERE university_id = 3
 AND user_id NOT IN (SELECT user_id FROM ({DELETE_BLOCKERS_SQL})))
"""

DELETE_CASCADE_SQL = f"""
SELECT user_id, university_id FROM users WHERE user_id NOT IN {_DELETED}
"""

DELETE_SET_NULL_SQL = f"""
SELECT listing_id, CASE WHEN moderator_id IN {_DELETED} THEN NULL ELSE moderator_id END
  AS moderator_id FROM listings
"""
