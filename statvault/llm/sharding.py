"""A uniform shuffle of rows into shards of exact size.

A communication matrix says how many rows each bucket sends to each shard. It is drawn as
dealing shuffled rows would give it (hypergeometric counts), so that rows can be permuted
within their bucket, exchanged by those counts and permuted again within their shard: the
result is a random order of all rows, while no task ever holds more than a piece.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statvault.llm.draws import deal, running_total


def shuffle_into_shards(rows: DataFrame, shards: int = 40, seed: int = 1,
                        buckets: int = 1024) -> DataFrame:
    """``rows`` with shard (0 to ``shards`` - 1) and slot (0, 1, ... within the shard).

    Shards differ by one row at most. Every column takes part in the order, which depends on
    the rows and ``seed`` alone; nulls and repeated rows are rows like others. The matrix has
    ``buckets`` times ``shards`` counts, whatever the number of rows.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    # Two hashes stand for the whole row, so that counting and ordering don't move its columns.
    rows = rows.withColumn("_key", F.xxhash64(F.lit(seed), *columns)).withColumn(
        "_tie", F.xxhash64(F.lit(~seed), *columns)).withColumn("_bucket", F.pmod("_key", F.lit(buckets)))
    counts = sorted(rows.groupBy("_bucket").count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = []
    for (bucket, _), sent in zip(counts, deal(Random(seed), [n for _, n in counts], sizes),
                                 strict=True):
        matrix.append((bucket, [sum(sent[:i + 1]) for i in range(shards)]))
    ends = rows.sparkSession.createDataFrame(matrix, "_bucket long, _ends array<long>")
    order = [F.col("_key"), F.col("_tie")]

    def placed(df: DataFrame) -> DataFrame:
        return (running_total(df, "_bucket", order, F.lit(1), "_rank", pieces=1)
                .join(F.broadcast(ends), "_bucket")
                .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))))
                .drop("_bucket", "_ends", "_rank"))

    narrow = rows.select("_bucket", "_key", "_tie")
    return running_total(placed(rows), "shard", order, F.lit(1), "slot", narrow=placed(narrow)).drop("_key", "_tie")


def write_shards(rows: DataFrame, path: str, **options) -> DataFrame:
    """Write whole ``rows`` below ``path``, a new folder, as one folder ``shard=<i>`` for each shard.

    Rows of a file stand in the order of their slots. Takes the options of
    :func:`shuffle_into_shards` and returns the shards as read back.
    """
    placed = shuffle_into_shards(rows, **options).sortWithinPartitions("shard", "slot")
    # Shards are written once and kept, so they are packed more tightly than by default.
    (placed.write.partitionBy("shard").option("parquet.compression.codec.zstd.level", "9")
     .parquet(path, compression="zstd"))
    return rows.sparkSession.read.schema(placed.schema).parquet(path)
