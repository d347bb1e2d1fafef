"""Benchmark passages in documents, against a plain word-by-word search."""

import re

from statvault.llm.decontamination import drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def expected(docs, items, window=13, share=20):
    found = []
    for doc_id, text in docs:
        own, hit, hit_items = words(text), set(), set()
        for item_id, item in items:
            parts = words(item)
            size = min(window, len(parts))
            cuts = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else ()
            for at in range(len(own) - size + 1 if size else 0):
                if tuple(own[at:at + size]) in cuts:
                    hit.update(range(at, at + size))
                    if item_id is not None:
                        hit_items.add(str(item_id))
        found.append((doc_id, len(own), len(hit), sorted(hit_items),
                      bool(hit) and share * len(hit) >= len(own)))
    return sorted(found, key=repr)


def result(frame):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated)
                   for r in frame.collect()), key=repr)


def test_small_corpus_with_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    items = [(1, passage), (10, "Été à la plage"), (2, "one"), (3, None), (4, " .,; "),
             (5, "same same same same same same same same same same same same same same"),
             (None, "x1 x2 x3 x4"), (7, passage)]
    docs = [(1, "start " + passage.upper() + " end " * 300), (2, None), (3, ""), (4, "...!"),
            (5, "ONE"), (5, "ONE"), (5, "two été-à/la plage"), (None, passage[:60]),
            (6, "same " * 40), (7, "x1,x2;x3 x4"), (8, " ".join(f"w{i}" for i in range(12))),
            (9, "ÉTÉ à la plage"), (10, "w3 " * 50_000 + passage)]
    frame = spark.createDataFrame([(d, t, 0, "a") for d, t in docs],
                                  "doc_id long, text string, words int, item_id string")
    items_frame = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(frame, items_frame)
    assert result(found) == expected(docs, items)
    kept = drop_contaminated(frame, items_frame)
    assert kept.columns == frame.columns
    assert sorted(map(repr, (r.doc_id for r in kept.collect()))) == sorted(
        repr(d) for d, *_, contaminated in expected(docs, items) if not contaminated)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert result(find_contamination(docs, items.limit(0))) == [(1, 2, 0, [], False)]
    assert result(find_contamination(docs.limit(0), items)) == []


def test_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    found = result(find_contamination(docs, items))
    assert found == expected([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert any(contaminated for *_, contaminated in found)
