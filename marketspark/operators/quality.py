"""Integrity rules of the marketplace as data-quality jobs.

Parquet tables enforce no NOT NULL, CHECK, UNIQUE or FOREIGN KEY rule, so
the declared rules are checked by these jobs instead.  Each check makes one
pass per table: every rule of a row becomes an entry of an array of
violations, which is exploded, so no table is scanned once per rule.
Violations are named by (table_name, column_name, rule, row_key), where
row_key is the row's first column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import fold, one_of
from marketspark.functions.time import effective_purchase_time
from marketspark.sources.marketplace import Marketplace

#: Tables the integrity rules cover (sanction requests are not stored rows).
CHECKED_TABLES = ("universities", "courses", "users", "listings", "products", "services",
                  "purchases", "offers", "loans", "barters", "sanctions")

VIOLATION_COLUMNS = ("table_name", "column_name", "rule", "row_key")

#: Columns that may be null; any other column of a checked table is required.
NULLABLE = {
    "listings": {"moderator_id", "description"},
    "products": {"rating"},
    "services": {"rating"},
    "loans": {"started_at", "returned_at"},
    "sanctions": {"loan_id", "fine", "ended_at"},
    "users": {"admin", "seller", "buyer", "buyer.search_preferences"},
}

#: Declared maximum text lengths in characters; other text columns allow 50,
#: and a description has no limit.
MAX_LENGTH = {
    ("users", "admin.permission_level"): 20, ("listings", "item_type"): 20,
    ("listings", "status"): 20, ("services", "modality"): 20, ("sanctions", "status"): 20,
    ("offers", "status"): 15, ("loans", "status"): 15, ("barters", "status"): 15,
    ("products", "condition"): 10, ("listings", "title"): 150,
    ("users", "password_hash"): 255, ("users", "buyer.search_preferences"): 255,
    ("services", "availability"): 255, ("sanctions", "reason"): 255,
}
UNLIMITED_TEXT = {("listings", "description")}


def checked_tables(m: Marketplace) -> dict[str, DataFrame]:
    """The checked tables, purchases with their time defaulted.

    Redelivered purchases are still in: the checks drop repeated violations, which are few,
    instead of shuffling all purchases.
    """
    t = m.tables()
    out = {name: t[name] for name in CHECKED_TABLES}
    out["purchases"] = m.purchases.withColumn("purchased_at", effective_purchase_time())
    return out


def _violations(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Explode (column, rule) pairs whose condition is true into violation rows."""
    key = df.columns[0]
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, rule string, row_key bigint")
    entries = F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("c"), F.lit(rule).alias("r")))
        for col, rule, cond in checks
    ])
    return (
        df.select(F.col(key).cast("long").alias("row_key"),
                  F.explode(F.array_compact(entries)).alias("v"))
        .select(F.lit(table).alias("table_name"), F.col("v.c").alias("column_name"),
                F.col("v.r").alias("rule"), "row_key")
    )


def _leaf_columns(df: DataFrame):
    """(name, column, dtype) for atomic columns; struct fields named parent.field."""
    from pyspark.sql import types as T

    for field in df.schema.fields:
        if isinstance(field.dataType, T.StructType):
            for sub in field.dataType.fields:
                yield f"{field.name}.{sub.name}", F.col(field.name).getField(sub.name), sub.dataType, field.name
        else:
            yield field.name, F.col(field.name), field.dataType, None


def check_required(m: Marketplace) -> DataFrame:
    """Missing required values (rule 'required') and over-long text ('length')."""
    from pyspark.sql import types as T

    parts = []
    for table, df in checked_tables(m).items():
        nullable = NULLABLE.get(table, set())
        checks = []
        for field in df.schema.fields:
            if field.name not in nullable:
                checks.append((field.name, "required", F.col(field.name).isNull()))
        for name, col, dtype, parent in _leaf_columns(df):
            if parent is not None and name not in nullable:
                checks.append((name, "required", F.col(parent).isNotNull() & col.isNull()))
            if isinstance(dtype, T.StringType) and (table, name) not in UNLIMITED_TEXT:
                limit = MAX_LENGTH.get((table, name), 50)
                checks.append((name, "length", F.length(col) > F.lit(limit)))
        parts.append(_violations(df, table, checks))
    return _union(parts).distinct()


#: Allowed words of the enumerated columns (compared ignoring case and accents).
ENUMS = {
    ("users", "admin.permission_level"): ("SuperAdmin", "Moderador", "Soporte"),
    ("listings", "item_type"): ("Producto", "Servicio"),
    ("listings", "status"): ("Activa", "Pausada", "Bloqueada", "Finalizada"),
    ("products", "condition"): ("NUEVO", "USADO"),
    ("services", "modality"): ("Presencial", "Virtual"),
    ("offers", "status"): ("Pendiente", "Aceptada", "Rechazada"),
    ("loans", "status"): ("Solicitado", "Activo", "Devuelto", "Demorado"),
    ("sanctions", "status"): ("Vigente", "Pagada", "Expirada"),
    ("barters", "status"): ("Pendiente", "Aceptado", "Rechazado"),
}


def _c(name: str) -> Column:
    if "." in name:
        parent, child = name.split(".", 1)
        return F.col(parent).getField(child)
    return F.col(name)


def _rule_checks(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, violated) for every CHECK rule of ``table``; null passes."""
    checks = []
    for (t, col), words in ENUMS.items():
        if t == table:
            checks.append((col, "enum", ~one_of(_c(col), words)))
    ranges = {
        "users": [("seller.rating", 0, 10)], "products": [("rating", 0, 10)],
        "services": [("rating", 0, 10)],
    }
    for col, lo, hi in ranges.get(table, []):
        checks.append((col, "range", ~_c(col).between(lo, hi)))
    non_negative = {"users": ["seller.completed_sales"], "products": ["stock"],
                    "sanctions": ["fine"]}
    for col in non_negative.get(table, []):
        checks.append((col, "range", _c(col) < 0))
    positive = {"courses": ["credits"], "products": ["price"], "services": ["hourly_rate"],
                "offers": ["amount"], "purchases": ["amount"]}
    for col in positive.get(table, []):
        checks.append((col, "range", _c(col) <= 0))
    if table == "loans":
        checks += [
            ("started_at", "order", F.col("started_at") <= F.col("requested_at")),
            ("due_at", "order", F.col("due_at") < F.col("started_at")),
            ("returned_at", "order", F.col("returned_at") < F.col("started_at")),
        ]
    if table == "sanctions":
        checks.append(("ended_at", "order", F.col("ended_at") < F.col("started_at")))
    if table == "universities":
        checks.append(("email_domain", "pattern", ~F.col("email_domain").like("%@%.%")))
    if table == "users":
        checks.append(("email", "pattern", ~F.col("email").like("%@%")))
    if table == "barters":
        checks.append(("offered_listing_id", "differs",
                       F.col("offered_listing_id") == F.col("wanted_listing_id")))
    return checks


def check_rules(m: Marketplace) -> DataFrame:
    """Rows breaking the 27 declared CHECK rules; a null value passes."""
    return _union([_violations(df, table, _rule_checks(table))
                   for table, df in checked_tables(m).items()]).distinct()


#: Text columns that must be unique ignoring case and accents.
UNIQUE_TEXT = (("universities", "email_domain"), ("users", "email"))


def check_unique(m: Marketplace) -> DataFrame:
    """Rows sharing a primary key, or a unique text value ignoring case and accents.

    A repeated first-column value gives one row; a shared text value gives one
    row per row involved, with the value in lower case without accents.  Identical
    repeats of a purchase are redeliveries, so a purchase_id is shared only by rows that differ.
    """
    parts = []
    for table, df in checked_tables(m).items():
        key = df.columns[0]
        shared_key = F.count(F.lit(1)) > 1
        if table == "purchases":
            row = F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns))
            shared_key = F.min(row) != F.max(row)
        dup = df.where(F.col(key).isNotNull()).groupBy(key).agg(shared_key.alias("shared")).where("shared")
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                                F.col(key).cast("long").alias("row_key"),
                                F.col(key).cast("string").alias("key_value")))
    tables = checked_tables(m)
    for table, col in UNIQUE_TEXT:
        df = tables[table]
        key = df.columns[0]
        rows = df.where(F.col(col).isNotNull()).select(
            F.col(key).cast("long").alias("row_key"), fold(col).alias("folded"))
        shared = (rows.groupBy("folded").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1).select("folded"))
        parts.append(rows.join(shared, "folded", "left_semi").select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "row_key",
            F.col("folded").alias("key_value")))
    return _union(parts)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``table.column`` must name a row of ``parent``."""

    table: str
    column: str
    parent: str
    parent_role: str | None = None
    is_list: bool = False


REFERENCES = (
    Reference("users", "university_id", "universities"),
    Reference("courses", "university_id", "universities"),
    Reference("listings", "seller_id", "users", "seller"),
    Reference("listings", "moderator_id", "users", "admin"),
    Reference("sanctions", "admin_id", "users", "admin"),
    Reference("products", "listing_id", "listings"),
    Reference("services", "listing_id", "listings"),
    Reference("offers", "listing_id", "listings"),
    Reference("loans", "listing_id", "listings"),
    Reference("purchases", "listing_id", "listings"),
    Reference("barters", "wanted_listing_id", "listings"),
    Reference("barters", "offered_listing_id", "listings"),
    Reference("offers", "buyer_id", "users", "buyer"),
    Reference("loans", "buyer_id", "users", "buyer"),
    Reference("purchases", "buyer_id", "users", "buyer"),
    Reference("barters", "initiator_id", "users", "buyer"),
    Reference("sanctions", "user_id", "users"),
    Reference("sanctions", "loan_id", "loans"),
    Reference("products", "course_ids", "courses", is_list=True),
)


def check_references(m: Marketplace) -> DataFrame:
    """Foreign-key values naming no parent row; a null key passes.

    All keys of a row are taken out together.  Distinct values are checked first, so a hot key is reduced before
    any join; only rows that hold a missing value are then picked out.
    """
    def named_by(r: Reference) -> Column:
        return F.transform(r.column if r.is_list else F.array(r.column), lambda value: F.struct(
            F.lit(r.column).alias("column_name"), F.lit(r.parent_role or r.parent).alias("parent"),
            value.cast("long").alias("missing_value")))

    parts = []
    for table, child in checked_tables(m).items():
        keys = [named_by(r) for r in REFERENCES if r.table == table]
        if keys:
            parts.append(child.select(F.lit(table).alias("table_name"), F.col(child.columns[0]).cast("long").alias("row_key"),
                                      F.inline(F.concat(*keys))))
    named = _union(parts).where("missing_value IS NOT NULL")
    roles = F.array_compact(F.array(F.lit("users"), *(F.when(F.col(r).isNotNull(), r) for r in ("seller", "admin", "buyer"))))
    parents = _union([m.users.select(F.explode(roles).alias("parent"), F.col("user_id").alias("missing_value"))] + [
        table.select(F.lit(name).alias("parent"), F.col(table.columns[0]).alias("missing_value"))
        for name, table in (("universities", m.universities), ("listings", m.listings), ("loans", m.loans), ("courses", m.courses))])
    missing = named.select("parent", "missing_value").distinct().join(parents, ["parent", "missing_value"], "left_anti")
    return named.join(missing, ["parent", "missing_value"], "left_semi").select(
        "table_name", "column_name", "row_key", "missing_value").distinct()


def data_quality_report(m: Marketplace) -> DataFrame:
    """All violations of all checks in one table, one row per rule broken."""
    unique = check_unique(m).select("table_name", "column_name", F.lit("unique").alias("rule"),
                                    "row_key")
    refs = check_references(m).select("table_name", "column_name",
                                      F.lit("reference").alias("rule"), "row_key")
    return _union([check_required(m), check_rules(m), unique, refs]).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Plain SQL statements of the same results, over views named like the tables;
# the test suite runs them in DuckDB to check the operators above.
_PURCHASES = """
(SELECT DISTINCT purchase_id, buyer_id, listing_id, amount,
        coalesce(purchased_at, ingested_at) AS purchased_at, payment_method, ingested_at
 FROM purchases)
"""


def _req(table: str, cols: list[str], src: str | None = None) -> list[str]:
    src = src or table
    key = {"universities": "university_id", "courses": "course_id", "users": "user_id",
           "listings": "listing_id", "products": "product_id", "services": "service_id",
           "purchases": "purchase_id", "offers": "offer_id", "loans": "loan_id",
           "barters": "barter_id", "sanctions": "sanction_id"}[table]
    return [f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'required' AS rule, "
            f"{key} AS row_key FROM {src} t WHERE {cond}"
            for c, cond in ((c, f"t.{c} IS NULL" if "." not in c else
                             f"t.{c.split('.')[0]} IS NOT NULL AND t.{c} IS NULL") for c in cols)]


def _len(table: str, limits: dict[str, int], src: str | None = None) -> list[str]:
    src = src or table
    key = {"universities": "university_id", "courses": "course_id", "users": "user_id",
           "listings": "listing_id", "products": "product_id", "services": "service_id",
           "purchases": "purchase_id", "offers": "offer_id", "loans": "loan_id",
           "barters": "barter_id", "sanctions": "sanction_id"}[table]
    return [f"SELECT '{table}', '{c}', 'length', {key} FROM {src} t WHERE length(t.{c}) > {n}"
            for c, n in limits.items()]


CHECK_REQUIRED_SQL = "\nUNION\n".join(
    _req("universities", ["university_id", "name", "country", "email_domain"])
    + _len("universities", {"name": 50, "country": 50, "email_domain": 50})
    + _req("courses", ["course_id", "university_id", "course_name", "credits"])
    + _len("courses", {"course_name": 50})
    + _req("users", ["user_id", "university_id", "full_name", "email", "password_hash",
                     "registered_at", "admin.permission_level", "admin.assigned_at",
                     "admin.support_area", "seller.rating", "seller.completed_sales"])
    + _len("users", {"full_name": 50, "email": 50, "password_hash": 255,
                     "admin.permission_level": 20, "admin.support_area": 50,
                     "buyer.search_preferences": 255})
    + _req("listings", ["listing_id", "seller_id", "item_type", "title", "listed_at", "status"])
    + _len("listings", {"item_type": 20, "title": 150, "status": 20})
    + _req("products", ["product_id", "listing_id", "price", "condition", "stock", "categories",
                        "course_ids"])
    + _len("products", {"condition": 10})
    + _req("services", ["service_id", "listing_id", "modality", "hourly_rate", "availability"])
    + _len("services", {"modality": 20, "availability": 255})
    + _req("purchases", ["purchase_id", "buyer_id", "listing_id", "amount", "purchased_at",
                         "payment_method", "ingested_at"], _PURCHASES)
    + _len("purchases", {"payment_method": 50}, _PURCHASES)
    + _req("offers", ["offer_id", "buyer_id", "listing_id", "amount", "offered_at", "status"])
    + _len("offers", {"status": 15})
    + _req("loans", ["loan_id", "buyer_id", "listing_id", "requested_at", "due_at", "status"])
    + _len("loans", {"status": 15})
    + _req("barters", ["barter_id", "initiator_id", "wanted_listing_id", "offered_listing_id",
                       "proposed_at", "status"])
    + _len("barters", {"status": 15})
    + _req("sanctions", ["sanction_id", "user_id", "admin_id", "reason", "started_at", "status"])
    + _len("sanctions", {"reason": 255, "status": 20})
)


def _enum(table: str, key: str, col: str, words: list[str], src: str | None = None) -> str:
    allowed = ", ".join(f"'{w.lower()}'" for w in words)
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'enum' AS rule, {key} AS row_key"
            f" FROM {src or table} t WHERE strip_accents(lower(t.{col})) NOT IN ({allowed})")


def _bad(table: str, key: str, col: str, rule: str, cond: str, src: str | None = None) -> str:
    return f"SELECT '{table}', '{col}', '{rule}', {key} FROM {src or table} t WHERE {cond}"


CHECK_RULES_SQL = "\nUNION\n".join([
    _enum("users", "user_id", "admin.permission_level", ["SuperAdmin", "Moderador", "Soporte"]),
    _enum("listings", "listing_id", "item_type", ["Producto", "Servicio"]),
    _enum("listings", "listing_id", "status", ["Activa", "Pausada", "Bloqueada", "Finalizada"]),
    _enum("products", "product_id", "condition", ["NUEVO", "USADO"]),
    _enum("services", "service_id", "modality", ["Presencial", "Virtual"]),
    _enum("offers", "offer_id", "status", ["Pendiente", "Aceptada", "Rechazada"]),
    _enum("loans", "loan_id", "status", ["Solicitado", "Activo", "Devuelto", "Demorado"]),
    _enum("sanctions", "sanction_id", "status", ["Vigente", "Pagada", "Expirada"]),
    _enum("barters", "barter_id", "status", ["Pendiente", "Aceptado", "Rechazado"]),
    _bad("users", "user_id", "seller.rating", "range", "t.seller.rating NOT BETWEEN 0 AND 10"),
    _bad("products", "product_id", "rating", "range", "t.rating NOT BETWEEN 0 AND 10"),
    _bad("services", "service_id", "rating", "range", "t.rating NOT BETWEEN 0 AND 10"),
    _bad("users", "user_id", "seller.completed_sales", "range", "t.seller.completed_sales < 0"),
    _bad("products", "product_id", "stock", "range", "t.stock < 0"),
    _bad("sanctions", "sanction_id", "fine", "range", "t.fine < 0"),
    _bad("courses", "course_id", "credits", "range", "t.credits <= 0"),
    _bad("products", "product_id", "price", "range", "t.price <= 0"),
    _bad("services", "service_id", "hourly_rate", "range", "t.hourly_rate <= 0"),
    _bad("offers", "offer_id", "amount", "range", "t.amount <= 0"),
    _bad("purchases", "purchase_id", "amount", "range", "t.amount <= 0", _PURCHASES),
    _bad("loans", "loan_id", "started_at", "order", "NOT (t.started_at > t.requested_at)"),
    _bad("loans", "loan_id", "due_at", "order", "NOT (t.due_at >= t.started_at)"),
    _bad("loans", "loan_id", "returned_at", "order", "NOT (t.returned_at >= t.started_at)"),
    _bad("sanctions", "sanction_id", "ended_at", "order", "NOT (t.ended_at >= t.started_at)"),
    _bad("universities", "university_id", "email_domain", "pattern",
         "t.email_domain NOT LIKE '%@%.%'"),
    _bad("users", "user_id", "email", "pattern", "t.email NOT LIKE '%@%'"),
    _bad("barters", "barter_id", "offered_listing_id", "differs",
         "t.offered_listing_id = t.wanted_listing_id"),
])

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{k}' AS column_name, {k} AS row_key, "
     f"CAST({k} AS VARCHAR) AS key_value FROM {src} GROUP BY {k} HAVING count(*) > 1"
     for t, k, src in [("universities", "university_id", "universities"),
                       ("courses", "course_id", "courses"), ("users", "user_id", "users"),
                       ("listings", "listing_id", "listings"),
                       ("products", "product_id", "products"),
                       ("services", "service_id", "services"),
                       ("purchases", "purchase_id", _PURCHASES), ("offers", "offer_id", "offers"),
                       ("loans", "loan_id", "loans"), ("barters", "barter_id", "barters"),
                       ("sanctions", "sanction_id", "sanctions")]]
    + [f"SELECT '{t}', '{c}', {k}, strip_accents(lower({c})) FROM {t} x WHERE (SELECT count(*) FROM {t} y "
       f"WHERE strip_accents(lower(y.{c})) = strip_accents(lower(x.{c}))) > 1"
       for t, k, c in [("universities", "university_id", "email_domain"),
                       ("users", "user_id", "email")]]
)


def _ref(table: str, key: str, col: str, parent: str, src: str | None = None) -> str:
    return (f"SELECT DISTINCT '{table}' AS table_name, '{col}' AS column_name, {key} AS row_key, "
            f"{col} AS missing_value FROM {src or table} c WHERE {col} IS NOT NULL AND "
            f"{col} NOT IN ({parent})")


_BUYERS = "SELECT user_id FROM users WHERE buyer IS NOT NULL"
_ADMINS = "SELECT user_id FROM users WHERE admin IS NOT NULL"
_LISTINGS = "SELECT listing_id FROM listings"

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join([
    _ref("users", "user_id", "university_id", "SELECT university_id FROM universities"),
    _ref("courses", "course_id", "university_id", "SELECT university_id FROM universities"),
    _ref("listings", "listing_id", "seller_id", "SELECT user_id FROM users WHERE seller IS NOT NULL"),
    _ref("listings", "listing_id", "moderator_id", _ADMINS),
    _ref("sanctions", "sanction_id", "admin_id", _ADMINS),
    _ref("products", "product_id", "listing_id", _LISTINGS),
    _ref("services", "service_id", "listing_id", _LISTINGS),
    _ref("offers", "offer_id", "listing_id", _LISTINGS),
    _ref("loans", "loan_id", "listing_id", _LISTINGS),
    _ref("purchases", "purchase_id", "listing_id", _LISTINGS, "purchases"),
    _ref("barters", "barter_id", "wanted_listing_id", _LISTINGS),
    _ref("barters", "barter_id", "offered_listing_id", _LISTINGS),
    _ref("offers", "offer_id", "buyer_id", _BUYERS),
    _ref("loans", "loan_id", "buyer_id", _BUYERS),
    _ref("purchases", "purchase_id", "buyer_id", _BUYERS, "purchases"),
    _ref("barters", "barter_id", "initiator_id", _BUYERS),
    _ref("sanctions", "sanction_id", "user_id", "SELECT user_id FROM users"),
    _ref("sanctions", "sanction_id", "loan_id", "SELECT loan_id FROM loans"),
    _ref("products", "product_id", "course_ids", "SELECT course_id FROM courses",
         "(SELECT product_id, unnest(course_ids) AS course_ids FROM products)"),
])

DATA_QUALITY_REPORT_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT table_name, column_name, rule, row_key FROM ({CHECK_REQUIRED_SQL})
  UNION ALL SELECT table_name, column_name, rule, row_key FROM ({CHECK_RULES_SQL})
  UNION ALL SELECT table_name, column_name, 'unique', row_key FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT table_name, column_name, 'reference', row_key FROM ({CHECK_REFERENCES_SQL}))
"""
