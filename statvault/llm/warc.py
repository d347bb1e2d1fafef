"""WARC archives of web pages, written and read as tables of chunks.

A payload is never copied whole: it is passed on as rows of (record, chunk number, bytes), each
with the digest of all bytes so far. A chunk becomes a WARC record of its own; the records of
a payload with several chunks are segments of one, as the format provides for.

Archives are plain text to Spark, with records apart by the line that begins one. Payloads
that have this line themselves are cut inside it, so that archives can be read in splits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statvault.llm.tables import written

BEGIN = "WARC/1.1\r\n"
CHUNK_BYTES = 1 << 20
LEAST_REVISIT = 100  # bytes; smaller payloads are always written out


def _cuts(payload: memoryview, size: int) -> Iterator[tuple[int, int]]:
    """Bounds of chunks of at most ``size`` bytes, none of which holds BEGIN."""
    mark, start = BEGIN.encode(), 0
    while True:
        end = min(start + size, len(payload))
        at = bytes(payload[start:end]).find(mark)
        if at >= 0:
            end = start + at + len(mark) // 2
        yield start, end
        if end == len(payload):
            return
        start = end


def chunk_table(pages: DataFrame, size: int = CHUNK_BYTES, data: bool = True) -> DataFrame:
    """Payloads as rows: page_id, url, chunk (from 1), last, bytes_so_far, digest_so_far, data.

    A null payload is an empty one; an empty one has one empty chunk. Without ``data`` only the
    last chunk's row is made, and no bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for page, url, cell in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                       batch.column(2), strict=True):
                payload = memoryview(cell.as_buffer() or b"")
                digest = hashlib.sha256()
                for chunk, (a, b) in enumerate(_cuts(payload, size), 1):
                    digest.update(payload[a:b])
                    last = b == len(payload)
                    if data or last:
                        rows.append((page, quote(url or "", safe="/:?#[]@!$&'()*+,;=%~"), chunk, last, b,
                                     digest.hexdigest(), bytes(payload[a:b]) if data else None))
                        held += b - a if data else 0
                    if held > 8 * size:
                        yield batch_of(rows)
                        rows, held = [], 0
            yield batch_of(rows)

    names = ["page_id", "url", "chunk", "last", "bytes_so_far", "digest_so_far", "data"]
    types = [pa.string(), pa.string(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return pages.select(F.col("page_id").cast("string"), F.col("url").cast("string"),
                        F.col("html").cast("binary")).mapInArrow(
        run, "page_id string, url string, chunk int, last boolean, bytes_so_far long, "
             "digest_so_far string, data binary")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   size: int = CHUNK_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``path``.

    Of equal payloads of LEAST_REVISIT bytes or more, the one with the smallest page_id is
    written as response; the others are revisits that refer to it. ``date`` stands in all records.
    """
    # Only pages whose payload an earlier page has; Spark broadcasts them if they are few.
    sums = written(chunk_table(pages.withColumn("page_id", F.col("page_id").cast("long")), size, data=False)
                   .where(F.col("bytes_so_far") >= LEAST_REVISIT)
                   .select(F.col("page_id").cast("long"), F.col("digest_so_far").alias("digest")),
                   "payload-digests")
    first = sums.groupBy("digest").agg(F.min("page_id").alias("origin"), F.count("*").alias("n"))
    revisits = written(sums.join(first.where("n > 1"), "digest").where("page_id != origin")
                       .select(F.col("page_id").cast("string").alias("_page"), "digest", "origin")
                       .distinct(), "revisits")
    chunks = chunk_table(pages, size).alias("c").join(
        revisits.alias("r"), F.col("c.page_id") == F.col("r._page"), "left")
    chunks = chunks.where("origin is null or chunk = 1")
    revisit = F.col("origin").isNotNull()

    def name(page: Column, *more: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page, *more, F.lit(">"))

    def line(key: str, value: Column) -> Column:
        return F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit("\r\n"))

    page = F.coalesce("page_id", F.lit(""))
    data = F.when(revisit, F.lit(b"")).otherwise(F.col("data"))
    digest = F.when(revisit, F.col("digest")).otherwise(F.col("digest_so_far"))
    several = ~revisit & ((F.col("chunk") > 1) | ~F.col("last"))
    header = F.concat(
        F.lit(BEGIN),
        line("WARC-Type", F.when(revisit, "revisit").when(F.col("chunk") > 1, "continuation")
             .otherwise("response")),
        line("WARC-Record-ID", name(page, F.lit(":"), F.col("chunk").cast("string"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        F.when(revisit, line("WARC-Refers-To", name(F.col("origin").cast("string"), F.lit(":1")))).otherwise(""),
        F.when(several, line("WARC-Segment-Number", F.col("chunk"))).otherwise(""),
        F.when(several & (F.col("chunk") > 1), line("WARC-Segment-Origin-ID", name(page, F.lit(":1")))).otherwise(""),
        F.when(several & F.col("last"), line("WARC-Segment-Total-Length", F.col("bytes_so_far"))).otherwise(""),
        line("Content-Length", F.octet_length(data)), F.lit("\r\n"))
    # The writer copies the bytes of a string as they are and ends each record as the format asks.
    (chunks.select(F.concat(header.cast("binary"), data).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The WARC records in ``path``: page_id, type, segment (0: not segmented), refers_to, payload."""
    lines = spark.read.option("lineSep", BEGIN).text(path).where("value != ''")
    header = F.substring_index("value", "\r\n\r\n", 1)
    read = lines.select(header.alias("header"), F.col("value").cast("binary").alias("record"))

    def field(pattern: str) -> Column:
        return F.regexp_extract("header", f"(?m)^{pattern}\r?$", 1)

    return read.select(
        F.nullif(field("WARC-Record-ID: <urn:page:(.*):[0-9]+>"), F.lit("")).alias("page_id"),
        field("WARC-Type: (.*?)").alias("type"),
        F.coalesce(field("WARC-Segment-Number: ([0-9]+)").try_cast("int"), F.lit(0)).alias("segment"),
        F.nullif(field("WARC-Refers-To: <urn:page:(.*):1>"), F.lit("")).alias("refers_to"),
        F.substring("record", F.octet_length("header") + 5,
                    field("Content-Length: ([0-9]+)").cast("int")).alias("payload"))


def join_segments(segments: DataFrame) -> DataFrame:
    """Size and digest of segmented payloads, a segment at a time: page_id, bytes, digest.

    Segments come in order, so that a running digest is all that a task holds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, segment, size, digest = None, 0, 0, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([page], pa.string()), pa.array([size]), pa.array([digest.hexdigest()])],
                ["page_id", "bytes", "digest"])

        for batch in batches:
            for new, number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                         batch.column(2), strict=True):
                if digest is None or new != page:
                    if digest is not None:
                        yield result()
                    page, segment, size, digest = new, 0, 0, hashlib.sha256()
                if number > segment:  # a repeated row has the same segments again
                    segment, size = number, size + len(data.as_buffer())
                    digest.update(data.as_buffer())
        if digest is not None:
            yield result()

    return (segments.select("page_id", "segment", "payload").repartition("page_id")
            .sortWithinPartitions("page_id", "segment").mapInArrow(run, "page_id string, bytes long, digest string"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Each page in the archives: page_id, bytes and digest (SHA-256) of its payload, type, refers_to.

    A revisit has the size and digest of the payload that it refers to. Pages that were
    written several times are listed as often, those of several segments once.
    """
    whole = F.col("segment") == 0
    records = written(read_records(spark, path).select(
        "page_id", "type", "segment", "refers_to", F.octet_length("payload").cast("long").alias("bytes"),
        F.when(whole, F.sha2("payload", 256)).alias("digest"), F.when(~whole, F.col("payload")).alias("payload")),
        "archive-records")
    responses = records.where("segment = 0 and type = 'response'").select("page_id", "bytes", "digest").union(
        join_segments(records.where("segment > 0")))
    none = F.lit(None).cast("string")
    origins = responses.select(F.col("page_id").alias("origin"), F.col("bytes"), F.col("digest")).distinct()
    revisits = records.where("type = 'revisit'").select("page_id", "refers_to").join(
        origins, F.col("refers_to") == F.col("origin"))
    return (responses.select("page_id", "bytes", "digest", F.lit("response").alias("type"), none.alias("refers_to"))
            .union(revisits.select("page_id", "bytes", "digest", F.lit("revisit"), "refers_to")))
