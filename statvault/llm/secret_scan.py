"""Finds credentials in texts and tells live-looking ones from widely copied examples.

A pattern can't know whether a key is an example from a manual. How it is spread can: every
candidate's hash is counted over the distinct owners, repositories and texts that have it. What
is common by all three counts is an example; all else looks live. Copies of one document are one
text, so they don't make an example of the key in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statvault.llm.tables import text_key, written

# Kinds in the order in which spans that start together are listed: pattern, the group that
# holds the secret, and its least length.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Long mixes of letters and digits; only listed if they look live.
OPAQUE = (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}[0-9])(?=[0-9_-]{0,40}[A-Za-z])"
          r"[A-Za-z0-9_-]{20,}", 0, 20)
_SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,secret:bigint>>"


def find_spans(kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """All matches of ``pattern`` in column text, with their places in code points."""
    # What stands between matches and the matches themselves add up to every match's place.
    parts = F.arrays_zip(F.split("text", pattern, -1).alias("gap"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("secret"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), F.xxhash64(part["secret"]).alias("secret"))
        return F.struct(end.alias("at"), F.when(
            F.length(part["secret"]) >= least, F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPAN)
    found = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add)
    return F.when(F.col("text").rlike(pattern), found["spans"]).otherwise(none)


def scan_secrets(docs: DataFrame, repository: Column, owner: Column,
                 least_uses: int = 3) -> DataFrame:
    """The credentials in each document.

    ``docs`` has doc_id and text. Returns one row per row of ``docs``: doc_id, text_key, base
    (spans of KINDS by start) and spans (base and opaque strings that are no examples), each
    span with start, end (exclusive; code points) and kind; n_examples (spans whose secret
    is in ``least_uses`` or more texts, owners and repositories) and n_live (all others). Null and empty texts have none.
    Null owners and repositories count as one.
    """
    kinds = [find_spans(kind, i, *KINDS[kind]) for i, kind in enumerate(KINDS)]
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.select("doc_id", "text_key", "repository", "owner", F.concat(*kinds).alias("base"),
                         find_spans("opaque", len(KINDS), *OPAQUE).alias("more"))
    # Opaque strings that a base span already covers are nothing new.
    fresh = F.filter("more", lambda x: ~F.exists(
        "base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    found = written(found.withColumn("more", fresh), "secret-spans")

    spans = found.where(F.size("base") + F.size("more") > 0).select(
        "doc_id", "text_key", "repository", "owner", F.explode(F.concat("base", "more")).alias("span"))
    # Counted in steps by secret and value, so that one secret's uses spread over many tasks.
    uses = spans.groupBy("span.secret").agg(*[F.count_distinct(x).alias(x) for x in ("owner", "repository", "text_key")])
    example = F.least("owner", "repository", "text_key") >= least_uses
    judged = (spans.select("doc_id", "text_key", "span", "span.secret").distinct()
              .join(uses.select("secret", example.alias("example")), "secret")
              .where("span.kind != 'opaque' or not example")
              .groupBy("doc_id", "text_key").agg(
                  F.sort_array(F.collect_list("span")).alias("spans"),
                  F.count_if(~F.col("example")).alias("n_live"),
                  F.count_if("example").alias("n_examples")))
    joined = found.alias("f").join(judged.alias("j"), F.col("f.doc_id").eqNullSafe(F.col("j.doc_id"))
                                   & F.col("f.text_key").eqNullSafe(F.col("j.text_key")), "left")
    zero = F.lit(0).cast("long")
    return joined.select("f.doc_id", "f.text_key", F.sort_array("base").alias("base"),
                         F.coalesce("spans", F.array().cast(_SPAN)).alias("spans"),
                         F.coalesce("n_live", zero).alias("n_live"),
                         F.coalesce("n_examples", zero).alias("n_examples"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
