"""Writes a corpus as token ids in training order.

Documents become token ids, packed into sequences of fixed length. A keyed Feistel permutation
gives every sequence its place in training order, without a sort or a table of places; where
it leaves the range of places it is applied again (cycle walking). Each shard holds a range of
places as records of one length, so a reader finds place ``p`` at a known offset and can
resume anywhere.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from statvault.llm.tables import shuffles_removed, written
from statvault.llm.words import mix
from statvault.session import new_run_dir

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SEPARATOR = 50256  # ends every document and fills up the last sequence of a task
RECORD_END = "\n\n"


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class Tokenizer:
    """Byte-pair encoding to 16-bit ids, with the ids of known words kept at hand."""

    # A word with the space before it, or white space; token borders never lie across these.
    _split = re.compile(r" ?\S+|\s+(?!\S)|\s+").findall
    KEPT = 300_000
    _made: dict[bytes, "Tokenizer"] = {}

    def __init__(self, ranks: bytes) -> None:
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
        self.line_end = self.encoding.encode_ordinary("\n")[0]
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, ranks: bytes) -> Tokenizer:
        """One tokenizer for all tasks of a Python worker."""
        if ranks not in cls._made:
            cls._made[ranks] = cls(ranks)
        return cls._made[ranks]

    def _learn(self, parts: set[str]) -> None:
        if len(self.known) + len(parts) > self.KEPT:
            self.known = {}
        words = [p for p in parts if not p.isspace()]
        # All words in one call, a line each: no word has the token of a line end.
        ids = np.array(self.encoding.encode_ordinary("\n".join(words)), np.uint16)
        ends = np.append(np.flatnonzero(ids == self.line_end), len(ids)).tolist()
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self.known[word] = raw[2 * start:2 * end]
            start = end + 1
        for part in parts.difference(words):
            self.known[part] = np.array(self.encoding.encode_ordinary(part), np.uint16).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 16-bit numbers."""
        split = [Tokenizer._split(text) for text in texts]
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(new)
            missing = set().union(*split).difference(self.known)
            if missing:  # the table was started anew
                self._learn(missing | new)
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


def pack(docs: DataFrame, ranks: bytes, length: int) -> DataFrame:
    """Documents one after another in sequences of ``length`` ids: tokens (binary), doc_ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    size, end = 2 * length, np.uint16(SEPARATOR).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, buffer, inside = Tokenizer.of(shared.value), b"", []

        def rows(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], pa.binary()),
                 pa.array([x for _, x in found], pa.list_(pa.int64()))], ["tokens", "doc_ids"])

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                pairs = [(i, t) for i, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist(),
                                                strict=True) if t]
                found = []
                for (doc_id, _), ids in zip(pairs, tokenizer.encode([t for _, t in pairs]), strict=True):
                    buffer, start = buffer + ids + end, 0
                    inside.append(doc_id)
                    while len(buffer) - start >= size:
                        found.append((buffer[start:start + size], inside))
                        start += size
                        inside = [doc_id] if len(buffer) > start else []
                    buffer = buffer[start:]
                yield rows(found)
        if buffer:
            yield rows([(buffer + end * ((size - len(buffer)) // 2), inside)])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "tokens binary, doc_ids array<long>")


def places(index: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """A permutation of 0 to ``total`` - 1 chosen by ``key``, applied to ``index``."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    found, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = found[outside] >> shift, found[outside] & mask
        for i in range(rounds):
            secret = mix(np.array([key * rounds + i], np.uint64))
            left, right = right, left ^ (mix(right + secret) & mask)
        found[outside] = (left << shift) | right
        outside = found >= total
    return found.astype(np.int64)


def write_training_order(docs: DataFrame, path: str, ranks_path: str | None = None,
                         length: int = 2048, shard_records: int = 8192, key: int = 1,
                         passes: int = 1) -> DataFrame:
    """Write ``docs`` (doc_id, text) as shards of token ids below ``path``, a new folder.

    A record is ``length`` 16-bit ids and RECORD_END; shard ``i`` (part-<i>) has the places from
    ``i * shard_records`` on. Returns one row for each record: place, shard, offset (in bytes) and
    doc_ids, the documents in it. Null and empty texts have no tokens and are left out; rows
    that repeat are written as often. The order depends on ``key`` and the sequences alone.

    The shards are written in ``passes``, each with an equal part of them. More passes read the
    sequences more often, but only one part at a time is on disk as shuffled data. Each pass after
    the first may leave an empty file beside shard 0.
    """
    spark = docs.sparkSession
    with open(ranks_path or default_ranks(), "rb") as file:
        ranks = file.read()
    # Written once, so that every sequence has a number that a repeated task can't change.
    packed = f"{path}/sequences"
    pack(docs, ranks, length).write.option("compression", "zstd").parquet(packed)
    stored = spark.read.schema("tokens binary, doc_ids array<long>").parquet(packed)
    file_path = F.col("_metadata.file_path")
    counts = stored.groupBy(file_path.alias("file")).count()
    before = W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)
    # A row for each file; written so that its size is known and ids needn't move to join it.
    first = written(counts.select("file", F.coalesce(F.sum("count").over(before), F.lit(0))
                                  .alias("first")).coalesce(1), "sequence-numbers")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places(batch.column(0).to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(found), *batch.columns[1:]],
                                             ["place", *batch.schema.names[1:]])

    def compress(batches: Iterator[pa.RecordBatch], first: int, end: int) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)  # ids travel compressed
        for batch in place(batches):
            at = batch.column(0).to_numpy()
            batch = batch.filter(pa.array((at >= first) & (at < end)))
            small = [codec.compress(x.as_buffer(), asbytes=True) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(small, pa.binary())],
                                             ["place", "ids"])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            ids = [codec.decompress(x.as_buffer(), 2 * length, asbytes=True) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    numbered = stored.select(file_path.alias("file"), F.col("_metadata.row_index").alias("row"), "*"
                             ).join(first, "file")
    number = (F.col("first") + F.col("row")).alias("number")
    shard = F.floor(F.col("place") / shard_records).cast("int")
    shards = max(1, -(-total // shard_records))
    each = -(-shards // passes) * shard_records
    with shuffles_removed(spark):
        for first_place in range(0, max(1, total), each):
            part = partial(compress, first=first_place, end=first_place + each)
            (numbered.select(number, "tokens").mapInArrow(part, "place long, ids binary")
             .repartitionById(shards, shard).sortWithinPartitions("place")
             .select("ids").mapInArrow(restore, "ids binary")
             .select(F.col("ids").cast("string").alias("value"))  # the writer copies the bytes as they are
             .write.mode("append").option("lineSep", RECORD_END).text(f"{path}/shards"))
    return numbered.select(number, "doc_ids").mapInArrow(place, "place long, doc_ids array<long>").select(
        "place", shard.alias("shard"),
        ((F.col("place") % shard_records) * (2 * length + len(RECORD_END))).alias("offset"), "doc_ids")


def read_records(spark: SparkSession, path: str, length: int = 2048) -> DataFrame:
    """The records below ``path``: ids (binary) and the name of the file they are in."""
    size = 2 * length + len(RECORD_END)
    files = spark.read.format("binaryFile").load(f"{path}/shards")
    at = F.explode(F.sequence(F.lit(0), (F.col("length") / size).cast("int") - 1)).alias("record")
    return files.where("length > 0").select("path", "content", at).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "record",
        F.substring("content", F.col("record") * size + 1, F.lit(2 * length)).alias("ids"))


def order_corpus(docs: DataFrame, **options) -> DataFrame:
    """:func:`write_training_order` into a new folder of the shared work folder."""
    path = new_run_dir(docs.sparkSession, "llm/training-order")
    return write_training_order(docs, path, **options).withColumn("path", F.lit(f"{path}/shards"))
