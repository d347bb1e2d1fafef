"""Reading the stored tables and the filtered store scans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stored and landed tables a job can read, one Parquet dataset each.
TABLES = ("catalog", "responses", "manifest", "file_registry", "csv_files",
          "sheet_cells", "staging", "staging_updates")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def _filtered(df: DataFrame, country: str | None, indicator: str | None,
              sources: Iterable[str] | None) -> DataFrame:
    # Exact matches, combined with AND; an empty source list means all.
    if country is not None:
        df = df.where(F.col("country") == F.lit(country))
    if indicator is not None:
        df = df.where(F.col("indicator") == F.lit(indicator))
    sources = list(sources or [])
    if sources:
        df = df.where(F.col("source").isin(sources))
    return df


def scan_raw_responses(responses: DataFrame, country: str | None = None,
                       indicator: str | None = None,
                       sources: Iterable[str] | None = None) -> DataFrame:
    """Raw store rows for a selection; the filters reach the Parquet scan."""
    return _filtered(responses, country, indicator, sources)


def scan_file_registry(registry: DataFrame, country: str | None = None,
                       indicator: str | None = None,
                       sources: Iterable[str] | None = None) -> DataFrame:
    """File registry rows for a selection; the filters reach the Parquet scan."""
    return _filtered(registry, country, indicator, sources)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    A table stored as a few large row groups scans as a few tasks; the JSON
    parsing that follows is the costly step, so such input is dealt out
    round-robin first. A large table already scans as many splits and is
    left alone (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
