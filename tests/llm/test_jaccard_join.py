"""Linked documents and their components, against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from statvault.llm import jaccard_join
from statvault.llm.jaccard_join import drop_similar, join_similar


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def expected(docs, length, percent):
    sets = [shingles(t, length) for _, t in docs]
    low = [d for d, _ in docs]
    group, links = list(range(len(docs))), [0] * len(docs)
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((low[i] for i in range(len(docs)) if group[i] == g and low[i] is not None),
                       default=None) for g in group}
    return sorted(((d, len(s), n, smallest[g])
                   for (d, _), s, n, g in zip(docs, sets, links, group, strict=True)), key=repr)


def result(frame):
    return sorted(((r.doc_id, r.n_shingles, r.n_links, r.component_id)
                   for r in frame.collect()), key=repr)


def near_copies(seed, families, copies, words):
    """Made-up texts: copies of copies with a few words changed each time."""
    rng, docs = random.Random(seed), []
    for _ in range(families):
        texts = [[f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(3, words))]]
        for _ in range(copies):
            text = list(rng.choice(texts))
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(10**6)}"
            texts.append(text)
        docs += [" ".join(t) for t in texts]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize(("length", "percent", "group_tokens"), [(3, 90, 1 << 19), (5, 80, 300)])
def test_near_copies(spark, monkeypatch, length, percent, group_tokens):
    monkeypatch.setattr(jaccard_join, "GROUP_TOKENS", group_tokens)
    docs = near_copies(length, 12, 25, 120)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    want = expected(docs, length, percent)
    assert result(join_similar(frame, length, percent)) == want
    assert sum(links > 0 for _, _, links, _ in want) > 50
    kept = {r.doc_id for r in drop_similar(frame, length, percent).collect()}
    assert kept == {component for *_, component in want}


def test_odd_rows(spark):
    docs = [(5, "A b  C\td"), (3, "a B c d"), (3, "a B c d"), (7, None), (8, ""), (9, " \n"),
            (10, "one"), (4, "ONE"), (None, "one"), (None, None), (11, "é è ê"), (12, "É è ê"),
            (13, "x " * 30_000), (14, "x x x")]
    frame = spark.createDataFrame([(d, t, "a", 1, 2) for d, t in docs],
                                  "doc_id long, text string, set_id string, family int, _id int")
    assert result(join_similar(frame, 3, 90)) == expected(docs, 3, 90)
    kept = drop_similar(frame, 3, 90)
    assert kept.columns == frame.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids, key=str) == sorted([3, 4, 7, 8, 9, 11, 12, 13, None], key=str)
    assert result(join_similar(frame.limit(0), 3, 90)) == []


def test_one_document_stays_whatever_its_id(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = [(None, text), (None, f"{text} x"), (None, f"{text} y"),
            (1, f"A {text[::-1]}"), (1, f"B {text[::-1]}"), (2, f"C {text[::-1]}")]
    kept = drop_similar(spark.createDataFrame(docs, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r.doc_id for r in kept), key=str) == [1, None]


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_part(percent):
    rng, limits = np.random.default_rng(1), jaccard_join.size_limits(percent, 1 << 20)
    for _ in range(300):
        size = int(rng.integers(1, 400))
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        changed = int(rng.integers(0, size * (100 - percent) // 100 + 1))
        b = np.unique(np.append(a[changed:], rng.integers(0, 1 << 63, int(
            rng.integers(0, changed + 1))).astype(np.uint64)))
        common = len(np.intersect1d(a, b))
        if 100 * common >= percent * (len(a) + len(b) - common):
            shared = [len(set(parts[:starts[1]]) & set(parts[starts[1]:])) > common.max()
                      for parts, starts, common in jaccard_join.part_hashes(
                          np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), percent, limits)]
            small, large = np.searchsorted(limits, sorted([len(a), len(b)]))
            assert shared[0] if small == large else shares_across(a, b, percent, limits)


def shares_across(a, b, percent, limits):
    """Of two sets of adjoining size classes, the smaller has parts for the larger one's."""
    small, large = sorted([a, b], key=len)
    parts = jaccard_join.part_hashes(small, np.array([0, len(small)]), percent, limits)[1]
    others = jaccard_join.part_hashes(large, np.array([0, len(large)]), percent, limits)[0]
    return len(set(parts[0]) & set(others[0])) > parts[2][0]
