"""The manifest against a plain tree over sorted rows, for trees of several blocks too."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from statvault.llm import merkle, queries


def plain_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """The root over ``nodes``, and for each the texts before and after it on every level."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at - at % 16
            ways[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
            places[i] = at // 16
        nodes = [plain_digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def plain_manifest(rows, received):
    """rows: (key, group, leaf). Returns leaf, subroot, root, proof and folded root by key."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in groups:
        own = sorted((r for r in rows if r[1] == group), key=lambda r: r[0])
        trees[group] = own, *plain_tree([r[2] for r in own])
    root, tops = plain_tree([trees[g][1] for g in groups])
    found = {}
    for group, top in zip(groups, tops, strict=True):
        own, subroot, ways = trees[group]
        for (key, _, leaf), way in zip(own, ways, strict=True):
            node = received.get(key) or leaf
            for before, after in way + top:
                node = plain_digest(before, node, after)
            found[key] = leaf, subroot, root, plain_digest(*(b + a for b, a in way + top)), node, node == root
    return found


def as_found(frame):
    return {r.key: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in frame.collect()}


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 17, 1], [4096, 4097], [9000] + [1] * 300, [1] * 4200])
def test_trees_of_all_shapes(spark, sizes):
    rows, groups = [], [None, "", "b", "é", "Z", *map(str, range(5000))]
    for group, size in zip(groups, sizes, strict=False):
        rows += [(len(rows) + i, group, f"{len(rows) + i:064x}") for i in range(size)]
    received = {key: "f" * 64 for key, _, _ in rows[::5]}
    frame = spark.createDataFrame([(*r, received.get(r[0]), 1) for r in rows],
                                  "id long, grp string, leaf string, copy string, position int").repartition(7)
    found = merkle.build_manifest(frame, F.col("leaf"), F.col("grp"), F.col("id"), F.col("copy"))
    assert as_found(found) == plain_manifest(rows, received)


def test_document_manifest(spark, sf001):
    found = queries.document_manifest(spark, sf001).withColumnRenamed("doc_id", "key")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text")
    rows, received = [], {}
    for r in docs.collect():
        rows.append((r.doc_id, r.source, plain_digest(*map(encoded, r))))
        lowered = r.text and "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text)
        received[r.doc_id] = plain_digest(*map(encoded, (*r[:4], lowered)))
    import zlib

    received = {k: v for k, v in received.items() if zlib.crc32(str(k).encode()) % 5 == 0}
    assert as_found(found) == plain_manifest(rows, received)


def test_repeated_null_and_missing_rows(spark):
    rows = spark.createDataFrame([(None, None, None)] * 3 + [(1, "", None)] * 2 + [(2, "x" * 3_000_000, "s")],
                                 "doc_id long, text string, source string")
    leaf = merkle.record_digest(F.col("doc_id"), F.col("text"))
    found = merkle.build_manifest(rows, leaf, F.col("source"), F.col("doc_id"), proofs=True).collect()
    assert len(found) == 6 and all(r.verified for r in found)
    for r in found:
        assert merkle.fold(r.leaf, r.before, r.after) == r.root
    assert merkle.build_manifest(rows.limit(0), leaf, F.col("source"), F.col("doc_id")).count() == 0
