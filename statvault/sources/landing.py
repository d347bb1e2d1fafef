"""Reading the landing folder directly.

Fetchers land one JSON file per API response at
``<root>/<source>/<country>/<indicator>/<YYYYMMDDTHHMMSS>_<tag>.json`` and
release files anywhere below a downloads folder. These readers turn such
folders into the tables the jobs take: ``responses``-shaped rows (metadata
from the path, load time from the stamp, else the file's modification
time), ``csv_files`` rows, and a listing of present files (no content read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_PATH = r"/([^/]+)/([^/]+)/([^/]+)/([0-9]{8}T[0-9]{6})_[^/]*\.json$"


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.json`` below ``folder`` as one row: response_id, country, indicator,
    source, path, body, load_at. The id is a 64-bit hash of the path."""
    files = (spark.read.format("text").option("wholetext", "true")
             .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
             .load(folder)
             .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("modified_at")))
    def part(i: int):
        return F.nullif(F.regexp_extract("path", LANDED_PATH, i), F.lit(""))

    stamp = F.try_to_timestamp(part(4), F.lit("yyyyMMdd'T'HHmmss"))
    return files.select(
        F.xxhash64("path").alias("response_id"), part(2).alias("country"),
        part(3).alias("indicator"), part(1).alias("source"), "path", "body",
        F.coalesce(stamp, F.col("modified_at")).alias("load_at"))


def read_period_csv_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Landed period CSV files as (file_path, content)."""
    return (spark.read.format("text").option("wholetext", "true")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
            .load(folder)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("value").alias("content")))


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, length, modified_at) of every file below ``folder``.

    Only file metadata is read: the binary source skips file contents when
    the content column is not selected.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select(F.col("path").alias("file_path"), "length",
                    F.col("modificationTime").alias("modified_at")))
