"""Toxicity scores: held-out accuracy, the label model against known voters, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statvault.llm import queries, toxicity


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = queries.toxic_documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null")
    rows = {(r.toxic, r.predicted): r["count"] for r in
            found.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert rows[1, 1] > 0.8 * (rows[1, 1] + rows.get((1, 0), 0))
    assert rows.get((0, 1), 0) < 0.02 * rows[0, 0]
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    assert found.where("score is null or score not between 0 and 1").isEmpty()


def test_toxicity_of_odd_rows(spark):
    # Made-up texts: "vile" marks the toxic ones.
    texts = ["", None, "123 !?", "good day", "vile vilest", "vile " * 40_000, "é!! é!!", "good day"]
    docs = spark.createDataFrame([(i, t, 0.5, 7) for i, t in enumerate(texts * 12)],
                                 "doc_id long, text string, score double, votes int")
    labels = spark.createDataFrame([(i, int(i % 8 in (4, 5)) if i % 8 != 6 else None) for i in range(60)] + [(3, 0)],
                                   "doc_id long, label int")
    # Equal texts count once, so that each term is in too few of them unless they differ.
    docs = docs.withColumn("text", F.concat("text", F.lit(" x"), F.col("doc_id").cast("string")))
    found = toxicity.score_toxicity(docs, labels)
    rows = found.collect()
    assert len(rows) == len(texts) * 12
    for r in rows:
        assert 0 <= r.score <= 1 and (r.score >= 0.7) == (r.doc_id % 8 in (4, 5))
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    nothing = toxicity.score_toxicity(docs, labels.limit(0))
    assert {r.score for r in nothing.collect()} == {0.0} and nothing.count() == len(rows)


def test_terms_match_a_plain_reading():
    import pyarrow as pa

    from statvault.llm.words import ALPHANUMERIC, blocks, hash_spans

    def key(term, kind):
        raw = np.frombuffer(term.encode(), np.uint8)
        return int(hash_spans(raw, np.array([0]), np.array([len(raw)]))[0] & ~np.uint64(3)) | kind

    texts = ["Über naïveté, ab abcd", "", "ABCDE-f"]
    found, owners = toxicity.terms(next(blocks(pa.array(texts), ALPHANUMERIC)))
    expected = {(i, key(w[:n] if n else w, kind)) for i, text in enumerate(texts)
                for w in text.replace("Ü", "Ü").replace(",", " ").replace("-", " ").split()
                for kind, n in enumerate((0, *toxicity.STARTS)) if len(w) >= n}
    assert set(zip(owners.tolist(), found.tolist(), strict=True)) == expected


def test_label_model_finds_accuracies_and_copied_voters():
    rng = np.random.default_rng(4)
    toxic = rng.random(40_000) < 0.2
    speaks = np.array([[0.05, 0.1, 0.3, 0.02], [0.8, 0.6, 0.35, 0.5]])
    votes = (rng.random((len(toxic), 4)) < speaks[toxic.astype(int)]).astype(int)
    votes = np.column_stack([votes, votes[:, 2]])  # the last voter repeats another
    labels = np.where(rng.random(len(toxic)) < 0.05, toxic, -1)
    rows, counts = np.unique(np.column_stack([votes, labels]), axis=0, return_counts=True)
    model = toxicity.fit_label_model(rows[:, :-1], counts.astype(float), rows[:, -1])
    assert model.toxic == pytest.approx(0.2, abs=0.02)
    assert model.parents[4] == 2 or model.parents[2] == 4
    # Exact posteriors by Bayes' rule, in which the repeated voter counts once.
    odds = np.log(0.2 / 0.8) + np.where(rows[:, :4] == 1, np.log(speaks[1] / speaks[0]),
                                        np.log((1 - speaks[1]) / (1 - speaks[0]))).sum(axis=1)
    error = np.abs(model.posterior(rows[:, :-1]) - 1 / (1 + np.exp(-odds)))
    assert (error * counts).sum() / counts.sum() < 0.02
