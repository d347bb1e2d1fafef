"""Exact Jaccard join of documents on word shingles through a token-group matrix.

1. Every document becomes a set of shingles; equal sets are one set from here on.
2. Each set is cut into parts by its shingles' hashes, more parts than two linked sets can
   differ in, so linked sets have equal parts. Sets that share their rarer parts form a
   family: all links lie within families, and a family's sets are alike.
3. A family is dealt into groups of bounded size. A group is held as a matrix of tokens by
   sets, whose rows together are the group's token union. A set is compared with a group's
   members only if the union has enough of its tokens for any of them to be linked with it.
4. Links give the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statvault.llm.components import components
from statvault.llm.tables import HashFilter, temporary_tables, text_key, written
from statvault.llm.words import NON_SPACE, Block, blocks, hash_runs, mix

# Tokens that a group of similar sets may have; bounds the memory of a comparison.
GROUP_TOKENS = 1 << 19


def shingle_sets(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's begin.

    A text of fewer words is a single shingle.
    """
    hashes, words = block.hashes(), np.diff(block.bounds)
    runs, starts = hash_runs(hashes, block.bounds, length)
    texts = np.searchsorted(block.bounds, starts, side="right") - 1
    for i in np.flatnonzero((words > 0) & (words < length)):
        own = hashes[block.bounds[i]:block.bounds[i + 1]]
        runs = np.append(runs, hash_runs(own, np.array([0, len(own)]), len(own))[0])
        texts = np.append(texts, i)
    order = np.argsort(texts, kind="stable")
    runs, bounds = runs[order], np.searchsorted(texts[order], np.arange(len(block) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[bounds[:-1][words > 0]] = True
    return runs[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def size_limits(percent: int, largest: int) -> np.ndarray:
    """Upper ends of size classes: linked sets are in the same class or in adjoining ones."""
    limits = [0, 1]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent, limits[-1] * 3 // 2))
    return np.array(limits)


def part_hashes(tokens: np.ndarray, bounds: np.ndarray, percent: int,
                limits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of parts of each set, some of which any linked set has too.

    Sets of up to ``limit`` tokens linked at ``percent`` differ in at most
    2 * limit * (100 - percent) / (100 + percent) tokens. Cut into one part more than that,
    and into ``spare`` and ``common`` further ones, they have more than ``spare`` + ``common``
    equal parts. The largest of these stay when each set drops its ``spare`` smallest parts,
    which say the least, so that more than ``common`` are left.
    For the sets' own size class and the next one, returns the hashes in the order of the sets,
    where each set's begin, and each set's ``common``.
    """
    sizes, found = np.diff(bounds), []
    own = np.searchsorted(limits, sizes)
    for size_class in (own, own + 1):
        # The next class only where a set of it is small enough to be linked.
        used = (sizes > 0) & ((size_class == own) | (100 * sizes >= percent * (limits[own] + 1)))
        least = np.where(used, 2 * limits[size_class] * (100 - percent) // (100 + percent) + 1, 0)
        common, spare = least // 8, least // 4
        count = least + common + spare
        first = np.concatenate([[0], np.cumsum(count)])
        chosen = tokens[np.repeat(used, sizes)]
        part = (chosen % np.repeat(count, sizes * used).astype(np.uint64)).astype(np.int64)
        part += np.repeat(first[:-1], sizes * used)
        sums = np.zeros(first[-1], np.uint64)
        np.add.at(sums, part, mix(chosen))
        owner = np.repeat(np.arange(len(sizes)), count)
        weight = np.bincount(part, minlength=first[-1])
        order = np.argsort((owner << 32) + weight, kind="stable")
        largest = order[np.arange(first[-1]) - first[owner] >= spare[owner]]
        label = (size_class[owner[largest]] << 40) + largest - first[owner[largest]]
        found.append((mix(sums[largest] + mix(label.astype(np.uint64))),
                      np.concatenate([[0], np.cumsum(least + common)]), common))
    return found


def set_ids(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens))])
    sizes = np.diff(bounds).astype(np.uint64)
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + mix(sizes)).view(np.int64)


def shared_parts(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Parts that several documents have: part, holders, and the smallest set_id of these."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = size_limits(percent, 1 << 30)
        for batch in batches:
            for block in blocks(batch.column(0), NON_SPACE):
                tokens, bounds = shingle_sets(block, length)
                ids = set_ids(tokens, bounds)
                for parts, starts, _ in part_hashes(tokens, bounds, percent, limits):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(parts.view(np.int64)), pa.array(np.repeat(ids, np.diff(starts)))],
                        ["part", "set_id"])

    parts = docs.select(F.col("text").cast("string")).mapInArrow(scan, "part long, set_id long")
    return (parts.groupBy("part").agg(F.min("set_id").alias("first"), F.count("*").alias("holders"))
            .where("holders > 1"))


def scan_sets(docs: DataFrame, shared: DataFrame, length: int, percent: int) -> DataFrame:
    """Per document: doc_id, text_key, set_id (a hash of its set), n_shingles and parts.

    ``parts`` has for each size class the parts that may be in ``shared``, and ``common``.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(HashFilter(shared.select("part")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = size_limits(percent, 1 << 30)
        for batch in batches:
            for block in blocks(batch.column(2), NON_SPACE):
                tokens, bounds = shingle_sets(block, length)
                rows, columns = slice(block.first, block.first + len(block)), []
                for parts, starts, common in part_hashes(tokens, bounds, percent, limits):
                    passed = wanted.value.passes(parts)
                    kept = np.concatenate([[0], np.cumsum(passed)])[starts]
                    columns += [pa.ListArray.from_arrays(pa.array(kept, pa.int32()),
                                                         pa.array(parts[passed].view(np.int64))),
                                pa.array(common, pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], pa.array(set_ids(tokens, bounds)),
                     pa.array(np.diff(bounds)), *columns],
                    ["doc_id", "text_key", "set_id", "n_shingles", "own", "own_common", "next", "next_common"])

    found = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, text_key long, set_id long, n_shingles long, own array<long>, own_common int, "
              "next array<long>, next_common int")
    parts = F.array(*[F.struct(F.col(x).alias("parts"), F.col(f"{x}_common").alias("common"))
                      for x in ("own", "next")])
    return found.select("doc_id", "text_key", "set_id", "n_shingles", parts.alias("classes"))


def find_families(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """Sets that may be linked with another, and their family: set_id, family.

    In each size class, linked sets have more than ``common`` parts in common. Each set can
    therefore leave out its ``common`` most frequent parts, and they still share a rarer one.
    That way, passages that many documents have don't tie these together.
    """
    parts = (sets.select("set_id", F.posexplode("classes").alias("size_class", "c"))
             .where(F.size("c.parts") > F.col("c.common"))
             .select("set_id", "size_class", "c.common", F.explode("c.parts").alias("part")))
    ordered = F.sort_array(F.collect_set(F.struct("holders", "part", "first")), asc=False)
    rare = (parts.join(shared, "part").groupBy("set_id", "size_class", "common")
            .agg(ordered.alias("parts")).where(F.size("parts") > F.col("common"))
            .select("set_id", F.explode(F.slice("parts", F.col("common") + 1, F.size("parts"))).alias("p")))
    return components(rare.select(F.col("p.first").alias("a"), F.col("set_id").alias("b"))).select(
        F.col("node").alias("set_id"), F.col("component").alias("family"))


def family_tokens(docs: DataFrame, sets: DataFrame, families: DataFrame, length: int) -> DataFrame:
    """One row per set of a family: family, set_id, copies (documents that have it), tokens."""
    chosen = written(
        sets.join(families, "set_id").groupBy("family", "set_id")
        .agg(F.count("*").alias("copies"),
             F.min(F.struct("doc_id", "text_key")).alias("one")), "family-sets")
    row_hash = F.xxhash64("doc_id", "text_key")
    wanted = docs.sparkSession.sparkContext.broadcast(
        HashFilter(chosen.select("one.*").select(row_hash)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = wanted.value.passes(batch.column(2).to_numpy().view(np.uint64))
            batch = batch.filter(pa.array(picked))
            for block in blocks(batch.column(3), NON_SPACE):
                tokens, bounds = shingle_sets(block, length)
                rows = slice(block.first, block.first + len(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], pa.ListArray.from_arrays(
                        pa.array(bounds, pa.int32()), pa.array(tokens.view(np.int64)))],
                    ["doc_id", "text_key", "tokens"])

    tokens = (docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"),
                          F.col("text").cast("string"))
              .select("doc_id", "text_key", row_hash, "text")
              .mapInArrow(scan, "doc_id long, text_key long, tokens array<long>"))
    return (chosen.alias("c").join(tokens.alias("t"), F.col("one.doc_id").eqNullSafe(F.col("t.doc_id"))
                                   & F.col("one.text_key").eqNullSafe(F.col("t.text_key")))
            .select("family", "set_id", "copies", "tokens").dropDuplicates(["set_id"]))


class TokenGroup:
    """A group of sets as a sparse matrix of tokens by members."""

    def __init__(self, tokens: list[np.ndarray]) -> None:
        self.sizes = np.array([len(t) for t in tokens])
        member = np.repeat(np.arange(len(tokens)), self.sizes)
        flat = np.concatenate(tokens)
        order = np.argsort(flat, kind="stable")
        self.members = member[order]
        self.union, self.starts = np.unique(flat[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(flat))

    def linked(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members whose Jaccard similarity with ``query`` is at least ``percent``."""
        at = np.minimum(np.searchsorted(self.union, query), len(self.union) - 1)
        at = at[self.union[at] == query]
        if 100 * len(at) < percent * len(query):
            return np.empty(0, np.int64)  # not even the union has enough of it
        starts, counts = self.starts[at], self.ends[at] - self.starts[at]
        rows = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(self.members[rows], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= percent * (len(query) + self.sizes - common))


def find_links(tokens: DataFrame, percent: int) -> DataFrame:
    """Links within families, and how many documents each set is linked with by them.

    Returns set_id, links (documents of linked other sets) and others. ``others`` are linked
    sets, one for each part of the group that was not yet known to hang together, so that
    they connect what is connected without listing all pairs.
    """
    totals = tokens.groupBy("family").agg(
        F.ceil(F.sum(F.size("tokens")) / GROUP_TOKENS).cast("int").alias("groups"))
    dealt = written(tokens.join(totals, "family").withColumn(
        "own", F.pmod(F.xxhash64("set_id"), "groups").cast("int")), "token-groups")
    every = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    columns = ["set_id", "copies", "tokens"]
    # Each group meets every group of its family, and itself, in a task of their own.
    members = dealt.select("family", F.col("own").alias("g"), every.alias("q"),
                           F.lit(True).alias("member"), *columns)
    queries = dealt.where("groups > 1").select(
        "family", every.alias("g"), F.col("own").alias("q"), F.lit(False).alias("member"),
        *columns).where("g != q")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        ids, copies = table["set_id"].to_numpy(), table["copies"].to_numpy()
        tokens = list(_lists(table["tokens"]))
        inside = np.flatnonzero(member)
        asking = inside if key[1] == key[2] else np.flatnonzero(~member)
        out, root = [], np.arange(len(inside))
        if len(inside) and len(asking):
            group = TokenGroup([tokens[i] for i in inside])
        else:
            asking = inside[:0]
        for i in asking:
            found = group.linked(tokens[i], percent)
            found = found[ids[inside[found]] != ids[i]]
            if len(found):
                roots, first = np.unique(root[found], return_index=True)
                root[np.isin(root, roots)] = roots[0]
                out.append((ids[i], copies[inside[found]].sum(), ids[inside[found[first]]]))
        return pa.table({"set_id": pa.array([x[0] for x in out], pa.int64()),
                         "links": pa.array([x[1] for x in out], pa.int64()),
                         "others": pa.array([x[2] for x in out], pa.list_(pa.int64()))})

    return members.union(queries).groupBy("family", "g", "q").applyInArrow(
        compare, "set_id long, links long, others array<long>")


def _lists(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for chunk in column.chunks:
        offsets, values = chunk.offsets.to_numpy(), chunk.values.to_numpy()
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            yield values[a:b]


def join_similar(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    A document's set are its distinct shingles of ``length`` words (A-Z as a-z, words apart by
    ASCII white space); one of fewer words is a single shingle; null, empty and blank texts
    have none and are linked with nothing. Sets are told apart by 64-bit hashes.

    Returns one row per row of ``docs``, whose columns other than doc_id and text are ignored:
    doc_id, text_key, n_shingles, n_links (other documents linked with it directly, equal ones
    included) and component_id, the smallest doc_id that links reach. Repeated rows are equal
    documents; a null doc_id is never the smallest unless all of a component are null.
    """
    return _joined(docs, length, percent).drop("component")


def _joined(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """:func:`join_similar` with component, a key that is null for empty documents only."""
    shared = written(shared_parts(docs, length, percent), "shared-parts")
    sets = written(scan_sets(docs, shared, length, percent), "shingle-sets")
    families = written(find_families(sets, shared), "families")
    links = written(find_links(family_tokens(docs, sets, families, length), percent), "links")
    joined = components(links.select(F.col("set_id").alias("a"), F.explode("others").alias("b")))
    counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    per_set = (sets.where("n_shingles > 0").groupBy("set_id")
               .agg(F.min("doc_id").alias("low"), F.count("*").alias("copies"))
               .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
               .join(counts, "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    lowest = per_set.groupBy("component").agg(F.min("low").alias("component_id"))
    per_set = per_set.join(lowest, "component").select(
        "set_id", "component", "component_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    empty = F.col("n_shingles") == 0
    return sets.drop("classes").join(per_set, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(empty, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(~empty, F.col("component")).alias("component"))


def drop_similar(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of :func:`join_similar`.

    It is the one with the smallest doc_id, null last, and of several the smallest text_key. Empty
    documents stay. Of rows that repeat a doc_id and text, one stays.
    """
    columns = ["_id", "_key", "_rows"]
    first = F.min(F.struct(F.isnull("_id").alias("last"), *columns)).alias("first")
    with temporary_tables(docs.sparkSession):
        rows = written(
            _joined(docs, length, percent)
            .groupBy("component", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
            .agg(F.count("*").alias("_rows")), "distinct-documents")
        keep = written(
            rows.where("component is not null").groupBy("component").agg(first)
            .select(*[f"first.{c}" for c in columns])
            .union(rows.where("component is null").select(*columns)), "kept-documents", lasting=True)

    def matching(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_id"])
                         & text_key(docs["text"]).eqNullSafe(keys["_key"]), how)

    # Only rows that repeat are compared with one another, so that other texts aren't moved again.
    once = matching(keep.where("_rows = 1"), "left_semi")
    repeated = matching(keep.where("_rows > 1"), "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(repeated)
