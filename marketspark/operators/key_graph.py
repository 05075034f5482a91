"""Deleting rows under the declared foreign keys, whatever tables they join.

The keys are data: each says which column names which parent, and what a deletion means for it.  Requests are
carried out one table after another, each over what the earlier ones left, so a university can go once its
courses and users are gone.  Nothing is changed in place; the result is a set of whole new tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.operators.deletes import DELETE_BLOCKERS_SQL
from marketspark.operators.removals import without_listed
from marketspark.plans.storage import cut_lineage
from marketspark.sources.marketplace import Marketplace


@dataclass(frozen=True)
class Key:
    """``table.column`` names a row of ``parent``, whose first column is its id.

    ``rule``: ``restrict`` forbids deleting a parent that is named, ``clear`` sets the column to null,
    ``unlink`` takes the parent out of a list.
    """

    table: str
    column: str
    parent: str
    rule: str


KEYS = (
    Key("users", "university_id", "universities", "restrict"),
    Key("courses", "university_id", "universities", "restrict"),
    Key("products", "course_ids", "courses", "unlink"),
    Key("listings", "seller_id", "users", "restrict"),
    Key("listings", "moderator_id", "users", "clear"),
    Key("offers", "buyer_id", "users", "restrict"),
    Key("loans", "buyer_id", "users", "restrict"),
    Key("purchases", "buyer_id", "users", "restrict"),
    Key("barters", "initiator_id", "users", "restrict"),
    Key("sanctions", "user_id", "users", "restrict"),
    Key("sanctions", "admin_id", "users", "restrict"),
    Key("audit_log", "admin_id", "users", "clear"),
)


def naming_rows(tables: dict[str, DataFrame], keys: Sequence[Key], items: DataFrame, out: str) -> DataFrame:
    """How many rows name each of ``items`` through ``keys``; repeated rows of a table count once."""
    found = [items.select("item_id").limit(0)]
    for key in keys:
        child = tables[key.table]
        rows = child.select(F.col(key.column).alias("item_id"), F.col(child.columns[0]).alias("row_id"))
        found.append(rows.join(items, "item_id", "left_semi").distinct().select("item_id"))
    return reduce(DataFrame.unionAll, found).groupBy("item_id").agg(F.count(F.lit(1)).alias(out))


def delete_rows(tables: dict[str, DataFrame], requests: Sequence[tuple[str, DataFrame]],
                keys: Sequence[Key] = KEYS) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the requested rows that nothing forbids to delete, table by table in the given order.

    Each request is a table's name and a one-column DataFrame of ids; ids without a row are ignored.  Returns one
    row per item (table_name, item_id, blocking_rows, deleted, cleared_keys) and the changed tables.
    """
    tables, changed, judged = dict(tables), {}, []
    for name, ids in requests:
        of = [k for k in keys if k.parent == name]
        rows, key = tables[name], tables[name].columns[0]
        items = cut_lineage(ids.select(F.col(ids.columns[0]).alias("item_id")).distinct().join(
            rows.select(F.col(key).alias("item_id")), "item_id", "left_semi"), "delete-rows")
        blocking = naming_rows(tables, [k for k in of if k.rule == "restrict"], items, "blocking_rows")
        cleared = naming_rows(tables, [k for k in of if k.rule == "clear"], items, "cleared_keys")
        none = F.lit(0).cast("long")
        free = F.coalesce("blocking_rows", none) == 0
        verdicts = cut_lineage(items.join(blocking, "item_id", "left").join(cleared, "item_id", "left").select(
            F.lit(name).alias("table_name"), "item_id", F.coalesce("blocking_rows", none).alias("blocking_rows"),
            free.alias("deleted"), F.when(free, F.coalesce("cleared_keys", none)).otherwise(none).alias("cleared_keys")), "delete-rows")
        judged.append(verdicts)
        gone = verdicts.where("deleted").select(F.col("item_id").alias("gone_id"))
        changed[name] = rows.join(gone, F.col(key) == F.col("gone_id"), "left_anti")
        for k in of:
            child = changed.get(k.table, tables[k.table])
            if k.rule == "clear":
                kept = F.when(F.col("gone_id").isNull(), F.col(k.column)).alias(k.column)
                changed[k.table] = child.join(gone, F.col(k.column) == F.col("gone_id"), "left").select(
                    *(kept if c == k.column else F.col(c) for c in child.columns))
            elif k.rule == "unlink":
                changed[k.table] = without_listed(child, k.column, gone)
        tables.update(changed)
    return reduce(DataFrame.unionAll, judged), changed


def close_universities(m: Marketplace, audit_log: DataFrame, university_ids: Sequence[int] = (3,)
                       ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the courses and free accounts of universities, then those universities where nobody is left.

    Returns one row per university, course and user (item_kind, item_id, blocking_rows, deleted,
    cleared_keys) and the changed tables; publish them as one version.
    """
    def of_them(table: DataFrame) -> DataFrame:
        return table.where(F.col("university_id").isin(*university_ids) if university_ids else F.lit(False))

    known = of_them(m.universities).select("university_id")
    requests = [(name, of_them(table).join(known, "university_id", "left_semi").select(table.columns[0]))
                for name, table in (("courses", m.courses), ("users", m.users))] + [("universities", known)]
    judged, changed = delete_rows(m.tables() | {"audit_log": audit_log}, requests)
    kind = F.create_map(*(F.lit(x) for pair in {"courses": "course", "users": "user", "universities": "university"}.items()
                          for x in pair))[F.col("table_name")]
    return judged.select(kind.alias("item_kind"), "item_id", "blocking_rows", "deleted", "cleared_keys"), changed


# Plain SQL statement of the same result, over views named like the tables;
# the test suite runs it in DuckDB to check the operator above.
CLOSE_UNIVERSITIES_SQL = f"""
WITH blocked AS (SELECT user_id, sum(n) AS n FROM ({DELETE_BLOCKERS_SQL}) GROUP BY user_id),
people AS (
  SELECT u.user_id, coalesce(b.n, 0) AS n,
         (SELECT count(*) FROM listings l WHERE l.moderator_id = u.user_id)
         + (SELECT count(*) FROM audit_log a WHERE a.admin_id = u.user_id) AS keys
  FROM users u LEFT JOIN blocked b ON b.user_id = u.user_id
  WHERE u.university_id = 3 AND EXISTS (FROM universities WHERE university_id = 3))
SELECT 'user' AS item_kind, user_id AS item_id, n AS blocking_rows, n = 0 AS deleted,
       CASE WHEN n = 0 THEN keys ELSE 0 END AS cleared_keys FROM people
UNION ALL
SELECT 'course', course_id, 0, true, 0 FROM courses
WHERE university_id = 3 AND EXISTS (FROM universities WHERE university_id = 3)
UNION ALL
SELECT 'university', university_id, (SELECT count(*) FROM people WHERE n > 0), (SELECT count(*) FROM people WHERE n > 0) = 0, 0
FROM universities WHERE university_id = 3
"""
