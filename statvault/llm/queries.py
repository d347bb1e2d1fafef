"""One function (spark, data folder) for each corpus operator, over whole tables.

A data folder holds one Parquet dataset per table: documents (doc_id, text, lang, source),
benchmark (item_id, text), labels (doc_id, quality, toxic), pages (page_id, url, html)
and embeddings (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statvault.llm import (
    decontamination,
    jaccard_join,
    language_id,
    merkle,
    mixture,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    toxicity,
    training_order,
    warc,
    whitening,
)
from statvault.llm.tables import written
from statvault.session import new_run_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int = 4) -> Column:
    """A document's fold, from 0, by its id. Of four, models never learn from 2; of three, not from 1."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from the labelled ones."""
    found = written(quality_classifier.document_statistics(_table(spark, sf_dir, "documents")),
                    "document-statistics")
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    labelled = found.where(_fold() != 2).join(labels.distinct(), "doc_id")
    model = quality_classifier.fit(labelled, _fold() == 3)
    return quality_classifier.score(found, model).select(
        "doc_id", F.coalesce(_fold() == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, by component."""
    found = jaccard_join.join_similar(_table(spark, sf_dir, "documents"), length=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from the documents outside fold 2."""
    docs = _table(spark, sf_dir, "documents")
    model = language_id.fit(docs.where(_fold() != 2))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_fold() == 2, F.lit(False)).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each document's words that lie in passages of benchmark items."""
    found = decontamination.find_contamination(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document, live-looking ones told from examples that many sources have."""
    source = F.col("source")
    found = secret_scan.scan_secrets(_table(spark, sf_dir, "documents"), source, source)

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed("base"), 256).alias("base_sha256"),
                        secret_scan.listed("spans").alias("spans"), "n_live", "n_examples")


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the measures that they look at."""
    return quality_rules.judge(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written in uniformly random order to 40 shards of equal row counts, as read back."""
    shards = sharding.write_shards(_table(spark, sf_dir, "documents"), new_run_dir(spark, "llm/shards"), shards=40)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return shards.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixture.mix_sources(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Web pages written to WARC archives, as read back from them."""
    path = new_run_dir(spark, "llm/warc")
    warc.write_archives(_table(spark, sf_dir, "pages"), path)
    return warc.read_payloads(spark, path).select(
        F.col("page_id").cast("long"), F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").cast("long"))


def training_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus as token ids in training order: where each record is and what it holds."""
    return training_order.order_corpus(_table(spark, sf_dir, "documents"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labelled ones."""
    labels = _table(spark, sf_dir, "labels").where(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(_table(spark, sf_dir, "documents"), labels).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "weak_label")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings along their four leading principal components, scaled to unit variance."""
    return whitening.whiten(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A digest of all documents, with each one's proof, tried on copies of which a fifth lost their capitals."""
    def leaf(text: Column) -> Column:
        return merkle.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = merkle.build_manifest(
        _table(spark, sf_dir, "documents"), leaf(F.col("text")), F.col("source"), F.col("doc_id"),
        received=F.when(_fold(5) == 0, leaf(lowered)))
    return found.withColumnRenamed("key", "doc_id")
