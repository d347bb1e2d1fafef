"""Lazy access to the stored tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statvault.sources.tables import read_table, spread

# Tables whose rows carry whole response bodies; their parsing is spread over all cores.
SPREAD = {"responses"}


class Tables:
    """``Tables(spark, root).responses`` reads ``root/responses.parquet`` on first use."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            df = read_table(self.spark, self.root, name)
            self._cache[name] = spread(df) if name in SPREAD else df
        return self._cache[name]
