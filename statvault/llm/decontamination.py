"""Finds passages of benchmark items in documents: a prefix-filtered containment join.

Each item is cut into windows of consecutive words. A document contains a window exactly if
it has all of the window's shingles (runs of a few words) in place, so a single shingle per
window is enough to find every document that can contain it. Shingles are ordered by how
often they occur in the corpus and each window is looked up by its rarest one. What is found
is held against the bounds that the shingle's position sets and then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statvault.llm.tables import HashFilter, text_key, written
from statvault.llm.words import ALPHANUMERIC, blocks, hash_runs

WINDOW = 13
SHINGLE = 3


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per shingle of each window: item_id, words, shift (its place), shingle.

    An item shorter than ``window`` is one window; one without words has none. A window of
    fewer words than a shingle is its own shingle.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1), ALPHANUMERIC):
                hashes = block.hashes()
                for i, (a, b) in enumerate(zip(block.bounds[:-1], block.bounds[1:], strict=True)):
                    words = block.words(a, b)
                    size, run = min(window, len(words)), min(SHINGLE, len(words))
                    if not words:
                        continue
                    shingles, _ = hash_runs(hashes[a:b], np.array([0, b - a]), run)
                    item = batch.column(0)[block.first + i].as_py()
                    rows += [(item, words[at:at + size], k, int(shingles[at + k].view(np.int64)))
                             for at in range(len(words) - size + 1) for k in range(size - run + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(
                    zip(*rows, strict=True) if rows else [[]] * 4,
                    [pa.string(), pa.list_(pa.string()), pa.int32(), pa.int64()], strict=True)],
                ["item_id", "words", "shift", "shingle"])

    return items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        cut, "item_id string, words array<string>, shift int, shingle long")


def shingle_lengths(windows: DataFrame) -> list[int]:
    """The lengths of the windows' shingles: SHINGLE, and less where a window is shorter."""
    length = F.least(F.size("words"), F.lit(SHINGLE)).alias("n")
    return sorted(row.n for row in windows.select(length).distinct().collect())


def shingle_frequency(docs: DataFrame, shingles: DataFrame, lengths: list[int]) -> DataFrame:
    """How often each row of ``shingles`` (distinct) occurs in all documents: shingle, uses."""
    wanted = docs.sparkSession.sparkContext.broadcast(HashFilter(shingles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for block in blocks(batch.column(0), ALPHANUMERIC):
                hashes = block.hashes()
                for length in lengths:
                    runs, _ = hash_runs(hashes, block.bounds, length)
                    found.append(runs[wanted.value.passes(runs)])
            values, uses = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(uses.astype(np.int64))],
                ["shingle", "uses"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "shingle long, uses long")
    return (counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
            .join(shingles, "shingle", "right").select("shingle", F.coalesce("uses", F.lit(0))
                                                       .alias("uses")))


def lookup_windows(items: DataFrame, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct window of each item with its rarest shingle: item_id, words, shift, shingle."""
    windows = written(item_windows(items, window), "item-windows")
    uses = shingle_frequency(docs, windows.select("shingle").distinct(), shingle_lengths(windows))
    rarest = F.min(F.struct("uses", "shingle", "shift")).alias("r")
    return written(windows.join(uses, "shingle").groupBy("item_id", "words").agg(rarest)
                   .select("item_id", "words", "r.shift", "r.shingle"), "lookup-windows")


def find_candidates(docs: DataFrame, windows: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document its word count and each place where a looked-up shingle may stand.

    A place has the shingle, its word position, and the words around it that a window through
    it can cover (``first`` is the position of the first of them).
    """
    wanted = docs.sparkSession.sparkContext.broadcast(HashFilter(windows.select("shingle")))
    lengths = shingle_lengths(windows)
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("first", pa.int64()),
                       ("words", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.empty(0, np.int64)]
            places = [[] for _ in range(batch.num_rows)]
            for block in blocks(batch.column(2), ALPHANUMERIC):
                counts.append(np.diff(block.bounds))
                hashes = block.hashes()
                for length in lengths:
                    runs, starts = hash_runs(hashes, block.bounds, length)
                    found = np.flatnonzero(wanted.value.passes(runs))
                    texts = np.searchsorted(block.bounds, starts[found], side="right") - 1
                    for i, at, shingle in zip(texts.tolist(), starts[found].tolist(),
                                              runs[found].view(np.int64).tolist(), strict=True):
                        begin, end = int(block.bounds[i]), int(block.bounds[i + 1])
                        a, b = max(begin, at - window + 1), min(end, at + window)
                        places[block.first + i].append(
                            {"shingle": shingle, "at": at - begin, "first": a - begin,
                             "words": block.words(a, b)})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate(counts)),
                 pa.array(places, pa.list_(place))], ["doc_id", "text_key", "n_words", "places"])

    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_words long, "
              "places array<struct<shingle:long,at:long,first:long,words:array<string>>>")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                       share: int = 20) -> DataFrame:
    """How much of each document are words of benchmark items.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Returns one row per row of ``docs``: doc_id, text_key, n_words, n_hit (words inside any
    occurrence of an item window), n_items, item_ids (sorted as strings) and contaminated
    (at least one word in ``share`` is hit). Null and empty texts have no words and are not
    contaminated; without items nothing is. Items with a null id hit words but are not listed.
    Rows that repeat give equal rows.
    """
    windows = lookup_windows(items, docs, window)
    scanned = written(find_candidates(docs, windows, window), "candidates")
    start = F.col("at") - F.col("w.shift")
    matches = (
        scanned.select("doc_id", "text_key", F.explode("places").alias("p"))
        .select("doc_id", "text_key", "p.*").distinct().alias("d")
        .join(windows.alias("w"), "shingle")
        .where((start >= F.col("first"))
               & (start - F.col("first") + F.size("w.words") <= F.size("d.words")))
        .where(F.slice("d.words", (start - F.col("first") + 1).cast("int"), F.size("w.words"))
               == F.col("w.words"))
        .select("doc_id", "text_key", "item_id", start.alias("a"),
                (start + F.size("w.words")).alias("b")))
    # Spans in order of their start: each adds the words beyond what earlier ones reached.
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["reach"], x["a"]))).alias("n"),
            F.greatest(s["reach"], x["b"]).alias("reach")))["n"]
    hits = (matches.groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("a", "b")).alias("spans"),
                 F.sort_array(F.collect_set("item_id")).alias("item_ids"))
            .select("doc_id", "text_key", covered.alias("n_hit"), "item_ids"))
    joined = scanned.drop("places").alias("s").join(
        hits.alias("h"), F.col("s.doc_id").eqNullSafe(F.col("h.doc_id"))
        & F.col("s.text_key").eqNullSafe(F.col("h.text_key")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return joined.select(
        "s.doc_id", "s.text_key", "n_words", n_hit.alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"), item_ids.alias("item_ids"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                      share: int = 20) -> DataFrame:
    """``docs`` without the documents that :func:`find_contamination` calls contaminated."""
    found = find_contamination(docs, items, window, share).where("contaminated").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"])
                     & text_key(docs["text"]).eqNullSafe(found["_key"]), "left_anti")
