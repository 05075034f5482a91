"""Connected groups of users linked through barter proposals (swap rings).

Components are found by randomised contraction: in each round every node joins the neighbour
(or itself) that comes first in a fresh random order, and the nodes that joined become one.  A
constant share of the nodes goes in each round whatever the shape of the graph, so a long
chain needs a few rounds too, and each round works only on the links that are left.  Links and
choices are stored every round, so that a lost executor recomputes one round only.  Once so few
links are left that one task surely holds them, that task joins them in one go.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.plans.storage import cut_lineage
from marketspark.sources.marketplace import Marketplace


def barter_links(m: Marketplace) -> DataFrame:
    """Distinct undirected links (a < b) between different users."""
    sellers = m.listings.select("listing_id", "seller_id")
    wanted = m.barters.join(sellers.withColumnRenamed("listing_id", "wanted_listing_id"),
                            "wanted_listing_id").select("initiator_id", "seller_id")
    offered = m.barters.join(sellers.withColumnRenamed("listing_id", "offered_listing_id"),
                             "offered_listing_id").select("initiator_id", "seller_id")
    pairs = wanted.unionByName(offered).where(
        F.col("initiator_id").isNotNull() & F.col("seller_id").isNotNull()
        & (F.col("initiator_id") != F.col("seller_id")))
    return pairs.select(F.least("initiator_id", "seller_id").alias("a"),
                        F.greatest("initiator_id", "seller_id").alias("b")).distinct()


#: Links (counted once each way) that one task joins at once; 16 bytes each.
ONE_TASK_LINKS = 200_000


def _join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of a bounded number of links with one node of its component."""
    into: dict[int, int] = {}

    def end(node: int) -> int:
        while into.setdefault(node, node) != node:
            into[node] = into[into[node]]
            node = into[node]
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            a, b = end(a), end(b)
            into[max(a, b)] = min(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(list(into), pa.int64()), pa.array([end(n) for n in list(into)], pa.int64())],
                                     names=["src", "into"])


def connected_components(edges: DataFrame, one_task_links: int = ONE_TASK_LINKS) -> DataFrame:
    """(node, label) with label the smallest node of the node's component; ``edges`` has a and b."""
    links = cut_lineage(edges.where("a <> b").select(
        F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                          F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))).alias("e"))
        .select("e.*").distinct())
    rounds = []
    while links.count() > one_task_links:
        def place(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(len(rounds)), F.col(node)), F.col(node).alias("node"))

        joined = cut_lineage(links.groupBy("src").agg(F.min(place("dst")).alias("first"))
                             .select("src", F.least("first", place("src"))["node"].alias("into")))
        links = cut_lineage(
            links.join(joined, "src").select(F.col("into").alias("a"), F.col("dst").alias("src"))
            .join(joined, "src").select(F.col("a").alias("src"), F.col("into").alias("dst"))
            .where("src <> dst").distinct())
        rounds.append(joined)
    ends = cut_lineage(links.where("src < dst").coalesce(1).mapInArrow(_join_all, "src long, into long"))
    for joined in reversed(rounds):
        later = ends.select(F.col("src").alias("into"), F.col("into").alias("end"))
        ends = joined.join(later, "into", "left").select("src", F.coalesce("end", "into").alias("into"))
    ends = cut_lineage(ends) if rounds else ends
    smallest = ends.groupBy("into").agg(F.least(F.min("src"), F.first("into")).alias("label"))
    return ends.join(smallest, "into").select(F.col("src").alias("node"), "label")


def barter_components(m: Marketplace) -> DataFrame:
    """Each linked user with its component id (smallest member) and size."""
    labels = connected_components(barter_links(m))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("component_id"), "component_size")


# Plain SQL statement of the same result (a recursive reachability query);
# the test suite runs it in DuckDB to check the operator above.
BARTER_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
  SELECT b.initiator_id AS a, l.seller_id AS b FROM barters b
  JOIN listings l ON l.listing_id = b.wanted_listing_id
  UNION ALL
  SELECT b.initiator_id, l.seller_id FROM barters b
  JOIN listings l ON l.listing_id = b.offered_listing_id),
e AS (SELECT DISTINCT a AS src, b AS dst FROM links WHERE a <> b
      UNION SELECT DISTINCT b, a FROM links WHERE a <> b),
reach(node, root) USING KEY (node) AS (
  SELECT src, min(dst) FROM e GROUP BY src
  UNION
  SELECT e.dst, min(r.root) FROM recurring.reach r JOIN e ON e.src = r.node
  GROUP BY e.dst HAVING min(r.root) < (SELECT x.root FROM recurring.reach x WHERE x.node = e.dst)),
lab AS (SELECT node, least(node, root) AS label FROM reach)
SELECT node AS user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM lab
"""
