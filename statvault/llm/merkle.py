"""A Merkle manifest of a dataset: one digest that a change to any record changes.

Records are the leaves of one tree for each group (such as a source), in the order of their
ids; the roots of these trees are the leaves of a last one, whose root stands for all of it.
A record and its proof (the digests beside its path) give that root again, so a copy can be
checked without the rest of the data.

Trees are cut into blocks of BLOCK neighbouring nodes. Blocks are reduced to a node each, until
a tree has one node. On the way back the nodes of a block meet the digests outside of it that
their proofs need, so no task ever holds more than a block, however large a tree is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from statvault.llm.tables import written

FAN = 16
LEVELS = 3  # levels within a block
BLOCK = FAN**LEVELS
_PATH = "before array<string>, after array<string>, subroot string, root string"


def record_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of values: each as its length in bytes, ``:`` and text; ``-`` if null."""
    def encoded(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encoded, values)).cast("binary"), 256)


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def reduce_block(nodes: list[str], total: int) -> list[list[str]]:
    """All levels of a block from its nodes to its root; ``total`` nodes of the tree are on the lowest.

    The root of a block is LEVELS up if the tree has more blocks, also where few nodes are left.
    """
    levels = [nodes]
    while len(levels) <= LEVELS and (total > BLOCK or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([digest(below[i:i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def path(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """For each level below the root: what stands before and after node ``at`` in its run."""
    before, after = [], []
    for level in levels[:-1]:
        run = at - at % FAN
        before.append("".join(level[run:at]))
        after.append("".join(level[at + 1:run + FAN]))
        at //= FAN
    return before, after


def fold(node: str, before: list[str], after: list[str]) -> str:
    """The root that a node and its path lead to."""
    for left, right in zip(before, after, strict=True):
        node = digest([left, node, right])
    return node


def number_nodes(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with position (from 0, by ``order``) in their tree, and its number of nodes as total.

    Sorted files hold neighbouring rows, so a tree that fills many files is numbered file by file.
    """
    rows = written(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order),
                   "merkle-nodes")
    rows = rows.select("*", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("part"),
                       F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    tree = W.partitionBy("tree")
    earlier = tree.orderBy("part", "file").rowsBetween(W.unboundedPreceding, -1)
    files = (rows.groupBy("tree", "part", "file").agg(F.count("*").alias("n"), F.min("row").alias("first"))
             .select("tree", "file", F.sum("n").over(tree).alias("total"),
                     (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return rows.join(files, ["tree", "file"]).withColumn("position", F.col("row") + F.col("shift")).drop(
        "part", "file", "row", "shift")


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).groupBy("tree", "block")


def _reduced(nodes: DataFrame) -> DataFrame:
    """One node for each block of ``nodes`` (tree, position, total, hash), in the same columns."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[0]
        levels = reduce_block(block.sort_values("position")["hash"].tolist(), first["total"])
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["block"]],
                             "total": [-(-first["total"] // BLOCK)], "hash": levels[-1]})

    return written(_blocks(nodes.select("tree", "position", "total", "hash")).applyInPandas(
        run, "tree string, position long, total long, hash string"), "merkle-blocks")


def _tree_tables(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, and so on, until each tree has one node."""
    most = nodes.agg(F.coalesce(F.max("total"), F.lit(0))).first()[0]
    tables = [nodes, _reduced(nodes)]
    while most > BLOCK:
        most = -(-most // BLOCK)
        tables.append(_reduced(tables[-1]))
    return tables


def _paths(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """The way to the root for each of ``nodes``, as ``outer`` has it for their blocks."""
    def run(block: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("position"), around.iloc[0]
        levels = reduce_block(block["hash"].tolist(), block["total"].iloc[0])
        ways = [path(levels, i) for i in range(len(block))]
        return pd.DataFrame({
            "tree": block["tree"], "name": block["name"], "block": block["position"], "hash": block["hash"],
            "before": [b + list(above["before"]) for b, _ in ways],
            "after": [a + list(above["after"]) for _, a in ways],
            "subroot": above["subroot"], "root": above["root"]})

    return _blocks(nodes).cogroup(outer.groupBy("tree", "block")).applyInPandas(
        run, f"tree string, name string, block long, hash string, {_PATH}")


def build_manifest(records: DataFrame, leaf: Column, group: Column, key: Column, received: Column | None = None,
                   proofs: bool = False) -> DataFrame:
    """Merkle trees over ``records``, one for each ``group``, and the check of a received copy.

    ``leaf`` is a record's digest (see :func:`record_digest`) and ``received`` that of the copy to
    check, null if it is as sent. Trees have the records by ``key``, null first, rows with equal
    keys by digest; groups go by their UTF-8 bytes, null first. Sixteen neighbouring nodes become
    the digest of their texts, as do fewer at the end, until one is left. A record alone in its
    group is the group's root.

    Returns one row per row of ``records``: key, leaf, subroot (of the group), root (of all),
    proof_sha256 (of the proof's digests, from the lowest level up and from left to right),
    folded_root (what the copy and the proof lead to), verified (whether that is the root) and,
    with ``proofs``, the proof as before and after: for each level what stands on either side.
    """
    # Groups as text that is never null and sorts as they do.
    named = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("-"))
    leaves = number_nodes(written(records.select(
        named.alias("tree"), key.alias("key"), leaf.alias("hash"),
        (F.lit(None).cast("string") if received is None else received).alias("received")), "merkle-leaves"),
        "key", "hash")
    trees = _tree_tables(leaves)
    subroots = number_nodes(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), "name")
    tops = _tree_tables(subroots)
    none = F.array().cast("array<string>")
    outer = tops[-1].select("tree", F.col("position").alias("block"), none.alias("before"), none.alias("after"),
                            F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"))
    for nodes in reversed(tops[:-1]):
        outer = _paths(nodes if "name" in nodes.columns else nodes.withColumn("name", F.lit(None).cast("string")),
                       outer)
    outer = written(outer.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "before", "after",
                                 F.col("hash").alias("subroot"), "root"), "merkle-paths")
    for nodes in reversed(trees[1:-1]):
        outer = _paths(nodes.withColumn("name", F.lit(None).cast("string")), outer)

    def finish(block: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("position"), around.iloc[0]
        hashes = block["hash"].tolist()
        levels = reduce_block(hashes, block["total"].iloc[0])
        above_before, above_after = list(above["before"]), list(above["after"])
        rest = "".join(b + a for b, a in zip(above_before, above_after, strict=True))
        proof, folded, ways = [], [], []
        for i, copy in enumerate(block["received"]):
            before, after = path(levels, i)
            proof.append(digest([*(b + a for b, a in zip(before, after, strict=True)), rest]))
            folded.append(fold(copy or hashes[i], before + above_before, after + above_after))
            if proofs:
                ways.append((before + above_before, after + above_after))
        found = pd.DataFrame({"key": block["key"], "leaf": hashes, "subroot": above["subroot"],
                              "root": above["root"], "proof_sha256": proof, "folded_root": folded})
        found["verified"] = found["folded_root"] == found["root"]
        if proofs:
            found["before"], found["after"] = [b for b, _ in ways], [a for _, a in ways]
        return found

    kind = leaves.schema["key"].dataType.simpleString()
    schema = (f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "verified boolean")
    return _blocks(leaves).cogroup(outer.groupBy("tree", "block")).applyInPandas(
        finish, schema + (", before array<string>, after array<string>" if proofs else ""))
