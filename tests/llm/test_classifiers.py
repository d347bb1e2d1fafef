"""Language and quality models on held-out rows, and on odd ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statvault.llm import language_id, quality_classifier, quality_rules, queries


@pytest.fixture(scope="module")
def odd(spark):
    texts = ["", None, "123 456 !?", "the", "\n\n", "x" * 200_000, "é", "the the the " * 20_000]
    return spark.createDataFrame(
        [(i, t, "en", "kept", 1.5) for i, t in enumerate(texts)] * 2,
        "doc_id long, text string, lang string, lang_pred string, quality double")


def test_language_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    assert found.count() == docs.count()


def test_language_of_odd_rows(spark, odd):
    model = language_id.fit(odd.where("doc_id in (3, 7)"))
    found = language_id.identify(odd, model).orderBy("doc_id").collect()
    unknown = {r.doc_id for r in found if r.lang_pred == "und" and r.lang_score == 0}
    assert unknown == {0, 1, 2, 4} and len(found) == odd.count()
    kept = language_id.drop_unidentified(odd, model)
    # The model knows no part of the texts 5 and 6.
    assert {r.doc_id for r in kept.collect()} == {3, 7} and kept.columns == odd.columns
    assert {r.lang_pred for r in kept.collect()} == {"kept"}
    nothing = language_id.identify(odd, language_id.fit(odd.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    assert language_id.identify(odd.limit(0), model).count() == 0


def test_corpus_without_languages_stays(spark, odd):
    kept = language_id.drop_unidentified(odd, language_id.fit(odd.limit(0)))
    assert {r.doc_id for r in kept.collect()} == {3, 5, 6, 7}


def test_unseen_words_back_off(spark):
    docs = spark.createDataFrame([("aa", "ababab ababcb"), ("zz", "zyzyzy zyzyxy")] * 3,
                                 "lang string, text string")
    model = language_id.fit(docs)
    asked = spark.createDataFrame([("qababaq",), ("zyzq",), ("qy",)], "text string")
    assert [r.lang_pred for r in language_id.identify(asked, model).collect()] == ["aa", "zz", "zz"]


def test_texts_in_unknown_scripts_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    more = spark.createDataFrame([(-1, "Это обычный русский текст 2024"), (-2, "The end of the year")],
                                 "doc_id long, text string")
    model = language_id.fit(docs)
    kept = language_id.drop_unidentified(docs.select("doc_id", "text").union(more), model)
    assert {r.doc_id for r in kept.where("doc_id < 0").collect()} == {-2}
    assert kept.count() == docs.where(r"text rlike '\\p{L}'").count() + 1


def test_small_languages_keep_their_words(spark):
    large = [("aa", " ".join(f"w{i}x{j}" for j in range(200))) for i in range(40)]
    model = language_id.fit(spark.createDataFrame(large + [("zz", "zyx")] * 10, "lang string, text string"), max_grams=500)
    sizes = {order: len(keys) for order, (keys, _) in model.tables.items()}
    assert sizes[0] == 251 and max(sizes.values()) <= 500
    asked = spark.createDataFrame([("zyx",)], "text string")
    assert language_id.identify(asked, model).first().lang_pred == "zz"


def test_word_scores_match_a_plain_reading(spark):
    from collections import Counter
    from math import log

    import pyarrow as pa

    from statvault.llm.words import ALPHANUMERIC, blocks

    texts = {"aa": ["über alles über", "all das"], "zz": ["zu all dem", "zu zu"]}
    model = language_id.fit(spark.createDataFrame([(a, t) for a, ts in texts.items() for t in ts],
                                                  "lang string, text string"))

    def grams(word, n):
        return [word[i:i + n] for i in range(len(word) - n + 1)] if n else [word]

    counts = {n: {a: Counter(g for t in ts for w in t.split() for g in grams(w, n)) for a, ts in texts.items()}
              for n in range(6)}

    def frequency(n, gram, lang):
        known = set().union(*counts[n].values())
        return log((counts[n][lang][gram] + 0.5) / sum(counts[n][lang][g] + 0.5 for g in known))

    def plain(word, lang):
        for n in (0, 5, 4, 3, 2, 1):
            known = [g for g in grams(word, n) if any(c[g] for c in counts[n].values())]
            if known:
                return sum(frequency(n, g, lang) for g in known) / len(known)
        return 0.0

    words = ["über", "alle", "zum", "üb", "qqq", "dasalles"]
    got, known = model.word_scores(next(blocks(pa.array([" ".join(words)]), ALPHANUMERIC)))
    assert known.tolist() == [True] * 4 + [False, True]
    assert got == pytest.approx(np.array([[plain(w, lang) for lang in ("aa", "zz")] for w in words]), abs=1e-5)


def test_quality_of_held_out_documents(spark, sf001):
    found = queries.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    right = found.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.95
    assert found.where("score not between 0 and 1 or score is null").count() == 0


def test_quality_of_odd_rows(spark, odd):
    rows = quality_classifier.document_statistics(odd)
    assert rows.count() == odd.count()
    labelled = rows.withColumn("label", (F.col("doc_id") % 3).cast("int"))
    for model in (quality_classifier.fit(labelled, F.col("doc_id") % 2 == 0),
                  quality_classifier.fit(labelled, F.lit(None).cast("boolean")),
                  quality_classifier.fit(labelled, F.lit(True)),
                  quality_classifier.fit(labelled.limit(0), F.lit(True))):
        scores = [r.score for r in quality_classifier.score(rows, model).collect()]
        assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)


def brute_measure(text):
    import re
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered, seen = set(), {}
    for i, run in enumerate(runs):
        seen.setdefault(run, []).append(i)
    for places in seen.values():
        if len(places) > 1:
            covered.update(i + k for i in places for k in range(3))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_measures_and_rules(spark, sf001, odd):
    more = spark.createDataFrame(
        [(20, "a b c a b c x a b c"), (21, " a b\tc\x0bd\x0c\r\n \n a b\n a b"),
         (22, "a a a a a"), (23, "𝒳 é|<b>\nq\nq\n\nq ")], "doc_id long, text string")
    docs = (spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
            .union(odd.select("doc_id", "text").where("doc_id != 7")).union(more))
    judged = quality_rules.judge(docs)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = sorted((r.doc_id, *(r[n] for n in names)) for r in judged.collect())
    assert got == sorted((r.doc_id, *brute_measure(r.text)) for r in docs.collect())
    labels = spark.read.parquet(f"{sf001}/labels.parquet").drop("toxic").withColumnRenamed("quality", "label")
    sure = judged.where("not base_failed").join(labels, "doc_id").where("label is not null")
    assert sure.agg(F.avg((F.col("kept").cast("int") == F.col("label")).cast("int"))).first()[0] > 0.95
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_rules_know_other_scripts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    # Plain sentences made of common words in each script, and junk.
    words = {-1: "यह एक अच्छी किताब है और मुझे हिन्दी में पढ़ना पसंद है", -2: "இது ஒரு நல்ல புத்தகம் எனக்கு தமிழ் படிக்க பிடிக்கும்",
             -3: "นี่เป็นหนังสือที่ดีมาก ฉันชอบอ่านหนังสือภาษาไทยทุกวัน เพราะสนุกดี", -4: "#|# $$%% <a|b> &&&& ||| *** 1|2|3"}
    rng = np.random.default_rng(2)
    texts = [(i, " ".join("".join(rng.choice(text.split(), 2)) for _ in range(120))) for i, text in words.items()]
    judged = quality_rules.judge(docs.union(spark.createDataFrame(texts, docs.schema)))
    quality = {r.doc_id: r.quality for r in judged.where("doc_id < 0").collect()}
    assert all(quality[i] > 0.5 for i in (-1, -2, -3)) and quality[-4] < 0.5


def test_rules_that_are_mostly_right_outweigh_a_bad_one():
    rng = np.random.default_rng(3)
    accuracy, counts = [0.95, 0.9, 0.85, 0.5], {}
    for good in rng.random(20_000) < 0.7:
        votes = tuple(int(v) for v in np.where(rng.random(4) < accuracy, 1, -1) * (1 if good else -1))
        counts[votes] = counts.get(votes, 0) + 1
    share, found = quality_rules.fit_rules(sorted(counts.items()))
    assert share == pytest.approx(0.7, abs=0.02)
    assert found == pytest.approx(accuracy, abs=0.03)
