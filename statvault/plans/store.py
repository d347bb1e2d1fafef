"""Writing job outputs: every run writes new folders and reads them back.

Plain Parquet has no transactions, so a job never overwrites what it reads:
each run writes under a folder of its own inside the shared work root, and
the returned DataFrame reads the written files (which also cuts lineage).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statvault.session import new_run_dir


# What one task takes: bytes of the bodies that shuffled points come from, bytes read and bytes
# shuffled. Points are packed 10 to 50 times smaller than they are in memory.
BODY_BYTES = 32 << 20
TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(4 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(8 << 20),
}


@contextmanager
def tasks_by_size(responses: DataFrame) -> Iterator[None]:
    """Give what is written inside as many tasks as the bodies of ``responses`` need.

    A session has a fixed number of shuffle partitions, so each would grow with the input. Here
    their number grows, and adaptive execution joins small ones. The settings are put back at the end.
    """
    conf, partitions = responses.sparkSession.conf, "spark.sql.shuffle.partitions"
    size = responses.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    before = {name: conf.get(name) for name in (partitions, *TASK_SETTINGS)}
    tasks = max(int(before[partitions]), -(-size // BODY_BYTES))
    try:
        for name, value in {partitions: str(tasks), **TASK_SETTINGS}.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


class Run:
    """The output folder of one job run."""

    def __init__(self, spark: SparkSession, job: str, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_run_dir(spark, job)

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              sort_by=None) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it read back."""
        if sort_by is not None:
            df = df.sortWithinPartitions(*sort_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table(name))
        return self.spark.read.parquet(self.table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table(name))
