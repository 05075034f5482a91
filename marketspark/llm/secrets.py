"""Secrets in texts, with the parts of a credential linked.

Assignments of passwords and tokens, access identifiers and long hexadecimal strings are secrets
by themselves.  Opaque strings and addresses are weak candidates: they count only near the parts
that complete a credential.  That interval join is a range frame over a document's
parts in order, so it finds whether a partner is near without listing pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.spans import keyed_texts, matches

#: Kinds in the order in which spans that start together are listed; the last two are weak.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"https?://[^\s\"'<>]+",
}
SURE = ["assign", "access", "hex"]
#: A text without any of these holds no secret.
ANCHORS = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]|[0-9a-f]{24}"
#: Code points before and after a part in which its partners are looked for.
SCOPE = 400


def secret_parts(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """A row for every secret in texts with keys: doc_id, text_key, rank, kind, hit, start and end."""
    kinds = F.array(*(F.struct(F.lit(i).alias("rank"), F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern"))
                      for i, (kind, pattern) in enumerate(PATTERNS.items())))
    parts = matches(docs.where(F.col("text").rlike(ANCHORS)).select("*", F.inline(kinds)), ["rank", "kind"])
    value = F.regexp_extract("hit", PATTERNS["assign"], 2)
    parts = parts.where(((F.col("kind") != "assign") | (F.char_length(value) >= 6))
                        & ((F.col("kind") != "access") | (F.char_length("hit") >= 20)))
    near = Window.partitionBy("doc_id", "text_key").orderBy("start").rangeBetween(-scope, scope)
    has_access = F.max(F.col("kind") == "access").over(near)
    has_secret = F.max(F.col("kind").isin("assign", "hex", "opaque")).over(near)
    return parts.withColumn("access_near", has_access).withColumn("secret_near", has_secret).where(
        F.col("kind").isin(SURE) | (F.col("access_near") & ((F.col("kind") == "opaque") | F.col("secret_near"))))


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The secrets of every document.

    Returns doc_id, the counts n_assign, n_access and n_hex, base_sha256 (digest of their spans) and
    spans: ``kind:start:end`` of all secrets in order, in code points, with the end exclusive.
    An opaque string counts near an access identifier; an address counts near both an access
    identifier and something secret.  Null and empty texts hold none; repeated rows are returned as often.
    """
    docs = keyed_texts(documents)

    def listed(*kinds: str):
        found = F.sort_array(F.collect_list(F.when(F.col("kind").isin(*kinds), F.struct("start", "rank", "kind", "end"))))
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    found = secret_parts(docs, scope).groupBy("doc_id", "text_key").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in SURE),
        listed(*SURE).alias("base"), listed(*PATTERNS).alias("spans"))
    none = {"n_assign": 0, "n_access": 0, "n_hex": 0, "base": "", "spans": ""}
    return docs.drop("text").join(found, ["doc_id", "text_key"], "left").fillna(none).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def mask_secrets(documents: DataFrame, mask: str = "[SECRET]", scope: int = SCOPE) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; all other texts stay as they are.

    Secrets that overlap or touch are replaced together, once.
    """
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    parts = secret_parts(keyed_texts(documents), scope).withColumn("covered", F.max("end").over(earlier))
    apart = (F.col("covered").isNull() | (F.col("start") > F.col("covered"))).cast("int")
    islands = parts.withColumn("island", F.sum(apart).over(later)).groupBy("doc_id", "text_key", "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    cuts = islands.groupBy(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("cuts.end"))
    ends = F.concat(F.col("cuts.start"), F.array(F.char_length("text").cast("long")))
    left = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")),
                       lambda x: F.substring(F.col("text"), (x["a"] + 1).cast("int"), (x["b"] - x["a"]).cast("int")))
    key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    masked = F.when(F.col("cuts").isNotNull(), F.array_join(left, mask)).otherwise(F.col("text"))
    return documents.join(cuts, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (key == F.col("cut_key")), "left").withColumn(
        "text", masked).select(*documents.columns)
