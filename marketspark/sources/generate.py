"""A made-up marketplace of any size for load tests.

It is meant to stress what real data stresses: a few listings and buyers take most of the traffic, many are idle,
buyers come back, and the purchase feed repeats itself.  Every value follows from the seed and the
row's number, so partitions are filled on their own and a run can be repeated.  Things happen in
order: an event's time lies between that of what it refers to and now.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.time import DEFAULT_AS_OF, ts_literal
from marketspark.sources.marketplace import Marketplace, read_marketplace
from marketspark.sources.schemas import SCHEMAS

#: Rows at scale 1.
ROWS = {"universities": 100, "courses": 500, "users": 10_000, "listings": 20_000, "offers": 30_000, "loans": 15_000,
        "purchases": 25_000, "barters": 10_000, "sanctions": 5_000, "sanction_requests": 5_000}
#: Seconds before now in which the marketplace has been open.
OPEN_SECONDS = 900 * 86_400
#: Of twelve users in a row, number 0 is an administrator, the first five sell and all but the last buy.
CYCLE, SELLERS, BUYERS = 12, 5, 11


class _Rows:
    """Columns of a table whose rows are numbered by ``id`` from 1."""

    def __init__(self, seed: int, now: Column):
        self.seed, self.now = seed, now

    def share(self, what: str, of: Column | str = "id") -> Column:
        """A number from 0 up to 1 for ``what`` of the row with that id."""
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), F.lit(what), F.col(of) if isinstance(of, str) else of), 11)
        return bits / F.lit(float(1 << 53))

    def number(self, what: str, count: int, crowd: int = 1) -> Column:
        """An id from 1 to ``count``; with a larger ``crowd`` more rows fall on the lowest ids."""
        return (F.floor(F.pow(self.share(what), F.lit(crowd)) * count) + 1).cast("long")

    def member(self, what: str, users: int, of_cycle: int, crowd: int = 2) -> Column:
        """A user with the role that the first ``of_cycle`` of every cycle have."""
        cycles = max(1, users // CYCLE)
        return (self.number(what, cycles, crowd) - 1) * CYCLE + self.number(what + " place", min(of_cycle, users))

    def word(self, what: str, *words: str) -> Column:
        return F.array(*map(F.lit, words))[(self.number(what, len(words)) - 1).cast("int")]

    def amount(self, what: str, middle: float) -> Column:
        """Money around ``middle``: mostly less, now and then much more."""
        return F.round(F.lit(middle) * F.exp(2 * self.share(what) + 2 * self.share(what + " too") - 2), 2)

    def age(self, what: str, of: Column | str = "id") -> Column:
        """Seconds before now at which something of the marketplace's own began, two days at least."""
        return F.lit(172_800) + self.share(what, of) * (OPEN_SECONDS - 172_800)

    def at(self, seconds_ago: Column) -> Column:
        return self.now - F.make_dt_interval(secs=F.floor(seconds_ago).cast("decimal(18,6)"))


def generate_marketplace(spark: SparkSession, scale: float = 1.0, seed: int = 42,
                         as_of: str = DEFAULT_AS_OF) -> Marketplace:
    """All tables at ``scale`` times :data:`ROWS`; one purchase in fifty is delivered twice."""
    n = {table: max(2, round(count * scale)) for table, count in ROWS.items()}
    n["users"] = max(CYCLE, n["users"])
    r = _Rows(seed, ts_literal(as_of))
    listed = lambda listing: r.age("listed", listing)
    after = lambda what, age: age * r.share(what) * 0.999
    place = (F.col("id") - 1) % CYCLE
    product = lambda listing: r.share("kind", listing) < 0.7
    item, buyer = r.number("item", n["listings"], 4), r.member("buyer", n["users"], BUYERS)
    admin = (r.number("admin", max(1, n["users"] // CYCLE)) - 1) * CYCLE + 1
    asked = listed(item) * (0.5 + 0.4 * r.share("asked"))
    lent = {"requested_at": r.at(asked), "started_at": r.at(asked * 0.9), "due_at": r.at(asked * 0.6)}
    columns = {
        "universities": {"university_id": F.col("id"), "name": F.format_string("Campus %d", "id"),
                         "country": r.word("country", "España", "Uruguay", "Bolivia"),
                         "email_domain": F.format_string("@campus%d.edu", "id")},
        "courses": {"course_id": F.col("id"), "university_id": r.number("campus", n["universities"], 2),
                    "course_name": F.format_string("Curso %d", "id"), "credits": r.number("credits", 6)},
        "users": {"user_id": F.col("id"), "university_id": r.number("campus", n["universities"], 2),
                  "full_name": F.format_string("Persona %d", "id"), "email": F.format_string("persona%d@campus.edu", "id"),
                  "password_hash": F.sha2(F.format_string("%d-%d", F.lit(seed), "id"), 256),
                  "registered_at": r.at(F.lit(OPEN_SECONDS) + r.age("joined")),
                  "admin": F.when(place == 0, F.struct(
                      F.lit("Moderador").alias("permission_level"), r.at(F.lit(OPEN_SECONDS)).alias("assigned_at"),
                      r.word("support", "Ventas", "Préstamos").alias("support_area"))),
                  "seller": F.when(place < SELLERS, F.struct(
                      F.round(10 * F.sqrt(r.share("rating")), 1).alias("rating"), r.number("sales", 300, 5).alias("completed_sales"))),
                  "buyer": F.when(place < BUYERS, F.struct(r.word("search", "apuntes", "bicicletas", "clases").alias("search_preferences")))},
        "listings": {"listing_id": F.col("id"), "seller_id": r.member("seller", n["users"], SELLERS, 3), "moderator_id": admin,
                     "item_type": F.when(product(F.col("id")), "Producto").otherwise("Servicio"),
                     "title": F.format_string("Anuncio %d", "id"), "description": F.lit("Artículo de prueba"),
                     "listed_at": r.at(listed(F.col("id"))), "status": r.word("status", "Activa", "Activa", "Activa", "Pausada", "Finalizada")},
        "products": {"product_id": F.col("id"), "listing_id": F.col("id"), "price": r.amount("price", 80), "rating": F.round(10 * r.share("liked"), 1),
                     "condition": r.word("condition", "NUEVO", "USADO", "USADO"), "stock": r.number("stock", 40, 3),
                     "categories": F.array(r.word("category", "Apuntes", "Bicicletas", "Calculadoras", "Instrumental", "Vivienda")),
                     "course_ids": F.array(r.number("course", n["courses"], 2))},
        "services": {"service_id": F.col("id"), "listing_id": F.col("id"), "modality": r.word("modality", "Virtual", "Presencial"),
                     "hourly_rate": r.number("rate", 20) * 5, "availability": r.word("hours", "Mañanas", "Tardes"),
                     "rating": F.round(10 * r.share("liked"), 1)},
        "purchases": {"purchase_id": F.col("id"), "buyer_id": buyer, "listing_id": item, "amount": r.amount("paid", 80),
                      "purchased_at": r.at(after("bought", listed(item))), "payment_method": r.word("method", "Tarjeta", "Tarjeta", "Efectivo", "Transferencia"),
                      "ingested_at": r.at(after("bought", listed(item)) * 0.99)},
        "offers": {"offer_id": F.col("id"), "buyer_id": buyer, "listing_id": item, "amount": r.amount("bid", 60),
                   "offered_at": r.at(after("bid at", listed(item))), "status": r.word("answer", "Pendiente", "Aceptada", "Rechazada", "Rechazada")},
        "loans": {"loan_id": F.col("id"), "buyer_id": buyer, "listing_id": item, **lent, "returned_at": r.at(asked * 0.8 * r.share("back")),
                  "status": F.lit("Devuelto")},
        "barters": {"barter_id": F.col("id"), "initiator_id": buyer, "wanted_listing_id": item,
                    "offered_listing_id": item % n["listings"] + 1, "proposed_at": r.at(172_000 * r.share("proposed")),
                    "status": r.word("reply", "Pendiente", "Aceptado", "Rechazado")},
        "sanctions": {"sanction_id": F.col("id"), "user_id": buyer, "loan_id": F.lit(None), "admin_id": admin, "reason": F.lit("Entrega tardía"),
                      "fine": r.number("fine", 30) * 2, "started_at": r.at(r.age("fined")), "ended_at": r.at(r.age("fined") / 2), "status": F.lit("Pagada")},
        "sanction_requests": {"request_id": F.col("id"), "loan_id": r.number("loan", n["loans"]), "admin_id": admin,
                              "reason": F.lit("Entrega tardía"), "fine": r.number("fine", 30) * 2, "requested_at": r.at(86_400 * r.share("filed"))},
    }
    frames = {}
    for table, values in columns.items():
        rows = spark.range(1, n.get(table, n["listings"]) + 1)
        if table in ("products", "services"):
            rows = rows.where(product(F.col("id")) == (table == "products"))
        frame = rows.select(*(values[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields))
        frames[table] = frame.unionByName(frame.where("purchase_id % 50 = 0")) if table == "purchases" else frame
    return Marketplace(**frames)


def store_marketplace(m: Marketplace, folder: str) -> Marketplace:
    """Write every table once below the new ``folder`` and read the stored copy."""
    for name, table in m.tables().items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return read_marketplace(m.users.sparkSession, folder)


def generated_quality(spark: SparkSession, m: Marketplace) -> DataFrame:
    """Rows of every table and how many violations the integrity checks find in it."""
    from marketspark.operators.quality import data_quality_report

    found = data_quality_report(m).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    sizes = [(name, table.count()) for name, table in m.tables().items()]
    return spark.createDataFrame(sizes, "table_name string, rows long").join(found, "table_name", "left").fillna({"violations": 0})
