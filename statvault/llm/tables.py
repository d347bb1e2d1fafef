"""Helpers shared by the corpus operators: written intermediate tables and bounded filters."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statvault.session import new_run_dir


_temporary: list[list[str]] = []  # folders written within each open temporary_tables()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`written` writes inside at the end, but for ``lasting`` tables.

    Nothing that is read afterwards may depend on the others.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffled data of each query inside as soon as the query ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, name: str, lasting: bool = False, **options: str) -> DataFrame:
    """``df`` written to the shared work folder, with these Parquet options, and read back.

    Later steps then read the files instead of computing ``df`` again, also after an
    executor is lost.
    """
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    if _temporary and not lasting:
        _temporary[-1].append(path)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.xxhash64(text)


class HashFilter:
    """Which 64-bit hashes may be in a set: a bit map of fixed size.

    It never misses a member. Other hashes pass more often as the set grows, so what
    passes is joined with the set itself; the size sent to tasks stays 2**BITS bits.
    """

    BITS = 26

    def __init__(self, hashes: DataFrame) -> None:
        """``hashes`` has one column of 64-bit hashes (long)."""
        slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - self.BITS)
        bits = (hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow())
        self.words = np.zeros(1 << (self.BITS - 6), np.uint64)
        self.words[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """For each unsigned hash, whether the set may have it."""
        slot = hashes >> np.uint64(64 - self.BITS)
        found = self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63))
        return (found & np.uint64(1)).astype(bool)
