"""Merging accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import fold
from marketspark.operators.key_graph import KEYS, Key, naming_rows
from marketspark.plans.storage import cut_lineage
from marketspark.sources.marketplace import Marketplace

#: Every column that names a user.
USER_KEYS = (*(k for k in KEYS if k.parent == "users"), Key("sanction_requests", "admin_id", "users", "restrict"))
ROLES = ("admin", "seller", "buyer")


def merge_duplicate_accounts(m: Marketplace, audit_log: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Move everything of users who share an e-mail address to the one with the smallest id.

    Addresses are compared ignoring case and accents; a text without @ is no address.  The user who stays keeps
    their roles, and takes each one they lack from the merged user with the smallest id who has it.  Returns one row
    per merged user (user_id, kept_user_id, moved_keys, roles_moved) and the changed tables; publish
    them as one version.  A run over those tables finds nothing to merge.
    """
    address = m.users.where(F.contains("email", F.lit("@"))).select("user_id", fold("email").alias("address"))
    shared = address.groupBy("address").agg(F.min("user_id").alias("kept_user_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    merged = cut_lineage(address.join(shared, "address").where("user_id <> kept_user_id").select("user_id", "kept_user_id"), "merge-accounts")

    holders = merged.join(m.users.select("user_id", *ROLES), "user_id")
    first = holders.groupBy(F.col("kept_user_id").alias("stays")).agg(*(
        F.min(F.when(F.col(role).isNotNull(), F.struct("user_id", role))).alias(f"from_{role}") for role in ROLES))
    kept = m.users.join(first, F.col("user_id") == F.col("stays"), "inner")
    # Who gives each role: nobody where the user who stays has it.
    givers = F.array(*(F.when(F.col(role).isNull(), F.col(f"from_{role}.user_id")) for role in ROLES))
    moved = (kept.select(F.explode(givers).alias("user_id")).where("user_id is not null")
             .groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("roles_moved")))

    tables = m.tables() | {"audit_log": audit_log}
    keys = naming_rows(tables, USER_KEYS, merged.select(F.col("user_id").alias("item_id")), "moved_keys")
    report = cut_lineage(merged.join(keys.withColumnRenamed("item_id", "user_id"), "user_id", "left").join(moved, "user_id", "left").select(
        "user_id", "kept_user_id", F.coalesce("moved_keys", F.lit(0)).cast("long").alias("moved_keys"),
        F.coalesce("roles_moved", F.lit(0)).alias("roles_moved")), "merge-accounts")

    left = m.users.join(merged, "user_id", "left_anti").join(first, F.col("user_id") == F.col("stays"), "left")
    changed = {"users": left.select(*(
        F.coalesce(c, f"from_{c}.{c}").alias(c) if c in ROLES else F.col(c) for c in m.users.columns))}
    new_id = merged.select(F.col("user_id").alias("gone_id"), F.col("kept_user_id").alias("new_id"))
    for key in USER_KEYS:
        child = changed.get(key.table, tables[key.table])
        changed[key.table] = child.join(new_id, F.col(key.column) == F.col("gone_id"), "left").select(
            *(F.coalesce("new_id", c).alias(c) if c == key.column else F.col(c) for c in child.columns))
    return report, changed


# Plain SQL statement of the report, over views named like the tables;
# the test suite runs it in DuckDB to check the operator above.
MERGE_DUPLICATE_ACCOUNTS_SQL = f"""
WITH people AS (SELECT user_id, min(user_id) OVER (PARTITION BY strip_accents(lower(email))) AS kept
                FROM users WHERE email LIKE '%@%'),
merged AS (SELECT * FROM people WHERE user_id <> kept),
named AS ({" UNION ALL ".join(
    f"SELECT {k.column} AS user_id FROM " + ("(SELECT DISTINCT purchase_id, buyer_id FROM purchases)" if k.table == "purchases" else k.table)
    for k in USER_KEYS)}),
given AS ({" UNION ALL ".join(
    f"SELECT min(user_id) AS user_id FROM merged JOIN users u USING (user_id) JOIN users k ON k.user_id = kept "
    f"WHERE u.{role} IS NOT NULL AND k.{role} IS NULL GROUP BY kept" for role in ROLES)})
SELECT user_id, kept AS kept_user_id, (SELECT count(*) FROM named n WHERE n.user_id = d.user_id) AS moved_keys,
       (SELECT count(*) FROM given g WHERE g.user_id = d.user_id) AS roles_moved
FROM merged d
"""
