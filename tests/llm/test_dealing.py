"""Sharding and mixing: exact totals, fair draws and reruns that agree."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from statvault.llm.draws import deal, hypergeometric, permuted
from statvault.llm.mixture import draw_slots, mix_blocks, mix_sources, place, repeat_to_targets, targets
from statvault.llm.sharding import shuffle_into_shards, write_shards


def test_hypergeometric_counts_are_fair():
    rng = Random(5)
    drawn = Counter(hypergeometric(rng, 3, 10, 4) for _ in range(20_000))
    for k, share in enumerate([35 / 210, 105 / 210, 63 / 210, 7 / 210]):
        assert drawn[k] / 20_000 == pytest.approx(share, abs=0.015)
    assert abs(hypergeometric(rng, 10**10, 3 * 10**10, 3 * 10**7) - 10**7) < 30_000


def test_dealt_matrix_has_both_sums():
    matrix = deal(Random(1), [5, 0, 17, 8], [10, 10, 10])
    assert [sum(r) for r in matrix] == [5, 0, 17, 8]
    assert [sum(c) for c in zip(*matrix, strict=True)] == [10, 10, 10]


def test_permutation_is_one_to_one(spark):
    for size in (1, 2, 7, 1000):
        found = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit(3)).alias("p"))
        assert sorted(r.p for r in found.collect()) == list(range(size))
        again = found.select(permuted(F.col("p"), F.lit(size), F.lit(3), back=True).alias("p"))
        assert [r.p for r in again.collect()] == list(range(size))


def test_shards(spark):
    rows = spark.range(1003).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("a").alias("shard_name"))
    placed = shuffle_into_shards(rows, 7)
    found = placed.collect()
    by_shard = Counter(r.shard for r in found)
    assert set(by_shard) == set(range(7)) and set(by_shard.values()) == {143, 144}
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in by_shard.items() for i in range(n)}
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in rows.collect())
    again = shuffle_into_shards(rows.repartition(3), 7).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert shuffle_into_shards(rows.limit(0), 7).count() == 0
    assert shuffle_into_shards(rows.limit(2), 7).count() == 2


def test_written_shards_hold_whole_rows(spark, tmp_path):
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é\n"), F.col("id").cast("int")).alias("text"),
                                   F.when(F.col("id") % 2 > 0, "a").alias("source"))
    found = write_shards(rows, f"{tmp_path}/shards", shards=7)
    assert sorted(map(tuple, found.select(*rows.columns).collect())) == sorted(map(tuple, rows.collect()))
    assert {p.name for p in (tmp_path / "shards").glob("shard=*")} == {f"shard={i}" for i in range(7)}
    places = Counter((r.shard, r.slot) for r in found.collect())
    assert len(places) == 300 and max(slot for _, slot in places) == 42


def test_targets():
    assert targets([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3][:1] + [500 / 3, 250 / 3])
    assert targets([1000, 10, 10]) == pytest.approx([1490, 20, 20])
    assert targets([]) == [] and targets([0, 0]) == [0, 0]


def mixed(frame):
    return sorted(map(tuple, frame.drop("text_key").collect()), key=repr)


def test_mixture(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame(
        [(-1, None, "b"), (-2, "", None), (-3, "w " * 50_000, None), (-4, "one", "é"),
         (-4, "one", "é")], "doc_id long, text string, source string")
    docs = docs.select("doc_id", "text", "source").union(odd)
    found = mix_sources(docs, block=16)
    rows = mixed(found)
    assert len(rows) == docs.count() and rows == mixed(mix_sources(docs.repartition(5), block=16))
    sums = {}
    for _, size, source_size, target, taken in rows:
        assert 0 <= taken <= 2 * size
        old = sums.get((source_size, target), (0, 0))
        sums[source_size, target] = old[0] + size, old[1] + taken
    for (source_size, target), (size, taken) in sums.items():
        if source_size > 100:
            assert size % source_size == 0 and taken == pytest.approx(target * size / source_size, rel=0.02)
    repeated = repeat_to_targets(docs, block=16)
    assert repeated.columns == docs.columns
    sizes, copies = {r[0]: r[1] for r in rows}, Counter()
    for r in repeated.collect():
        copies[r.doc_id] += len(r.text.split())
    assert max(n / sizes[d] for d, n in copies.items() if d != -4) == 2 and len(copies) > docs.count() / 2
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixed_blocks_hold_the_words(spark):
    texts = {(s, i): f" {s}{i}é " + "\n".join(f"{s}{i}.{w}" for w in range(i * 7)) for s in "ab" for i in range(40)}
    docs = spark.createDataFrame([(i, t, s) for (s, i), t in texts.items()],
                                 "doc_id long, text string, source string")
    mix, _ = mix_blocks(docs, block=16, shards=5)
    rows = mix.collect()
    by_shard = Counter(r.shard for r in rows)
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in by_shard.items() for i in range(n)}
    assert len(by_shard) == 5 and max(by_shard.values()) - min(by_shard.values()) <= 1
    known, uses = {s: Counter(w for (x, _), t in texts.items() if x == s for w in t.split()) for s in "ab"}, Counter()
    for r in rows:
        words = r.words.split()
        assert len(words) == sum(p.size for p in r.parts) <= 16 and set(words) <= set(known[r.source])
        uses.update(words)
    # Every slot that was drawn got its block.
    sizes = [sum(len(t.split()) for (x, _), t in texts.items() if x == s) for s in "ab"]
    sources = [(s, n, t) for s, n, t in zip("ab", sizes, targets(sizes), strict=True)]
    assert len(rows) == draw_slots(spark, sources, 2.0, 16, 5, 1).count()
    # All words of a source come equally often, give or take one pass over it.
    for words in known.values():
        found = [uses[w] for w in words]
        assert max(found) - min(found) <= 1 and max(found) <= 2
    taken = {(r.doc_id, r.size): r.taken for r in mix_sources(docs, block=16, shards=5).where("source_size > 0")
             .groupBy("doc_id", "size").agg(F.sum("taken").alias("taken")).collect()}
    for (i, _), n in taken.items():
        assert n == sum(uses[w] for s in "ab" for w in texts[s, i].split())


def test_only_kept_columns_are_moved_with_the_text(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d e", "y")], "doc_id long, text string, source string")
    _, rows, _ = place(docs, 1.5, 2.0, (5, 2, 1), ["text"])
    assert rows.schema["row"].dataType.names == ["text"]
    assert {(r.size, r.row.text) for r in rows.collect()} == {(3, "a b c"), (2, "d e")}


def test_few_long_documents_meet_their_targets(spark):
    docs = spark.createDataFrame(
        [(i, "w " * n, s) for i, (s, n) in enumerate([("a", 9000), ("a", 10), ("b", 8000), ("b", 500), ("c", 7000)])],
        "doc_id long, text string, source string")
    words = Counter()
    for r in repeat_to_targets(docs).collect():
        words[r.source] += len(r.text.split())
    assert [words[s] for s in "abc"] == [round(t) for t in targets([9010, 8500, 7000])]


def test_repeated_rows_are_the_blocks_drawn_for_each_shard(spark):
    docs = spark.createDataFrame(
        [(i, " ".join(f"{i}.{w}" for w in range(30 + i % 50)), "abc"[i % 3], f"u{i}") for i in range(300)],
        "doc_id long, text string, source string, `meta.url` string")
    texts = {r.doc_id: r.text.split() for r in docs.collect()}
    rows = repeat_to_targets(docs.repartition(3), block=16, shards=4).coalesce(1).collect()
    uses, words, near = Counter(), Counter(), 0
    for r, after in zip(rows, [*rows[1:], rows[0]], strict=True):
        piece = r.text.split()
        at = texts[r.doc_id].index(piece[0])
        assert r["meta.url"] == f"u{r.doc_id}" and piece == texts[r.doc_id][at:at + len(piece)] and len(piece) <= 16
        uses.update(piece)
        words[r.source] += len(piece)
        near += r.source != after.source
    sizes = [sum(len(t) for i, t in texts.items() if i % 3 == k) for k in range(3)]
    assert [words[s] for s in "abc"] == [round(t) for t in targets(sizes)]
    assert near > len(rows) / 4  # sources alternate within a shard
    for k in range(3):  # no word comes again before all of its source have come
        found = [uses[w] for i, t in texts.items() if i % 3 == k for w in t]
        assert max(found) - min(found) <= 1
    assert sorted(rows) == sorted(repeat_to_targets(docs, block=16, shards=4).collect())
