"""Continuous ingestion with Structured Streaming.

Landed responses and downloads are read as file streams with explicit
schemas. Progress lives in checkpoints under the shared work root, so a
restarted query resumes where it stopped: nothing is lost or counted twice.

* ``stream_raw_store``: append-only raw store, each distinct body once
  (stateful de-duplication on the content checksum).
* ``stream_file_registry``: registry rows for new keys of passing downloads.
* ``incremental_ingest``: every vintage parsed once and merged into staging
  per micro-batch; each batch writes versions named after its batch id, so a
  retried batch overwrites its own output and changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from statvault.functions.payloads import payload_checksum
from statvault.operators import metrics, staging, vintages
from statvault.operators.catalog import CATALOG_COLUMNS
from statvault.operators.sequence import join_null_safe
from statvault.plans import jobs
from statvault.plans.store import Run
from statvault.plans.tables import Tables
from statvault.sources.tables import spread

RESPONSES_SCHEMA = ("response_id bigint, country string, indicator string, source string, "
                    "path string, body string, load_at timestamp")
MANIFEST_SCHEMA = ("country string, indicator string, url string, file_path string, "
                   "etag string, content_type string, length bigint, load_at timestamp")


def read_landed(spark: SparkSession, folder: str, name: str, schema: str,
                max_files: int | None = None) -> DataFrame:
    """Parquet files named ``name*.parquet`` in ``folder`` as a stream, oldest first.

    Each may also be a folder of part files, as Spark writes a table. A micro-batch takes all
    files that have landed, or ``max_files`` at most.
    """
    stream = spark.readStream.schema(schema)
    if max_files is not None:
        stream = stream.option("maxFilesPerTrigger", max_files)
    return stream.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# Raw store -----------------------------------------------------------------

def start_raw_store(spark: SparkSession, landing: str, run: Run, name: str = "responses"):
    """Start the two queries of the raw store: stored bodies and every sighting."""
    stream = read_landed(spark, landing, name, RESPONSES_SCHEMA)
    keyed = stream.withColumn("checksum", payload_checksum(F.col("body")))
    # De-duplicate first, then drop invalid bodies (NULL checksum): a filter
    # placed before would be pushed below the projection and hash twice.
    stored = (keyed.dropDuplicates(["checksum"]).where(F.col("checksum").isNotNull())
              .writeStream.format("parquet").outputMode("append")
              .option("path", run.table("raw_store"))
              .option("checkpointLocation", run.table("_checkpoints/raw_store"))
              .trigger(availableNow=True).start())
    seen = (keyed.select("checksum", "response_id")
            .writeStream.format("parquet").outputMode("append")
            .option("path", run.table("sightings"))
            .option("checkpointLocation", run.table("_checkpoints/sightings"))
            .trigger(availableNow=True).start())
    return [stored, seen]


def raw_store_result(spark: SparkSession, run: Run) -> DataFrame:
    """Stored bodies with n_seen, the distinct responses that carried each body."""
    # The schemas are given, as nothing is written if nothing has landed.
    stored = spark.read.schema(f"{RESPONSES_SCHEMA}, checksum string").parquet(run.table("raw_store"))
    counts = (spark.read.schema("checksum string, response_id bigint").parquet(run.table("sightings")).groupBy("checksum")
              .agg(F.countDistinct("response_id").alias("n_seen")))
    return stored.join(counts, on="checksum").select(
        "response_id", "country", "indicator", "source", "load_at", "n_seen")


def stream_raw_store(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, "stream_raw_store")
    for query in start_raw_store(spark, root, run):
        _run_to_end(query)
    return raw_store_result(spark, run)


# File registry ---------------------------------------------------------------

def start_file_registry(spark: SparkSession, landing: str, catalog: DataFrame,
                        registry: DataFrame, run: Run, name: str = "manifest"):
    """Start the registry queries: appended rows for new keys, and failed downloads."""
    stream = read_landed(spark, landing, name, MANIFEST_SCHEMA)
    reason = (F.when(F.col("content_type").contains("text/html"), F.lit("html"))
              .when(F.col("length") == 0, F.lit("empty")))
    checked = stream.withColumn("reason", reason)
    failed = (checked.where(F.col("reason").isNotNull())
              .writeStream.format("parquet").outputMode("append")
              .option("path", run.table("rejected_downloads"))
              .option("checkpointLocation", run.table("_checkpoints/rejected_downloads"))
              .trigger(availableNow=True).start())
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    cands = vintages.ingest_release_files(passing, catalog)
    for column in vintages.REGISTRY_REQUIRED:
        cands = cands.where(F.col(column).isNotNull())
    cands = cands.join(registry.select(*vintages.REGISTRY_KEY), on=vintages.REGISTRY_KEY,
                       how="left_anti")
    added = (cands.dropDuplicates(vintages.REGISTRY_KEY)
             .withColumn("id", F.xxhash64(*[F.col(c) for c in vintages.REGISTRY_KEY]))
             .select(*vintages.REGISTRY_COLUMNS)
             .writeStream.format("parquet").outputMode("append")
             .option("path", run.table("registry_added"))
             .option("checkpointLocation", run.table("_checkpoints/registry_added"))
             .trigger(availableNow=True).start())
    return [added, failed]


def stream_file_registry(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    run = Run(spark, "stream_file_registry")
    for query in start_file_registry(spark, root, t.catalog, t.file_registry, run):
        _run_to_end(query)
    stored = t.file_registry.select(*vintages.REGISTRY_COLUMNS)
    return stored.unionByName(spark.read.schema(stored.schema).parquet(run.table("registry_added")))


# Incremental staging ---------------------------------------------------------

# Parts that the staging tables are stored in, by series.
BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*metrics.SERIES), F.lit(BUCKETS)).cast("int").alias("bucket")


def _write_by_series(df: DataFrame, path: str) -> None:
    (df.select("*", _bucket()).repartition("bucket").write.mode("overwrite")
     .partitionBy("bucket").parquet(path))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _logged_observations(log: DataFrame) -> DataFrame:
    """Rows of the staging log as observations with the vintage that each comes from."""
    return log.select(
        *[c for c in staging.STAGING_COLUMNS if c != "id"], F.col("vintage_load_at").alias("load_at"),
        F.col("vintage_response_id").alias("response_id"), F.col("vintage_pos").alias("pos"))


def _last_marts(log: DataFrame) -> DataFrame:
    """Mart rows of each series from the last batch of the mart log that touched it."""
    last = log.groupBy(*metrics.SERIES).agg(F.max("batch_id").alias("batch_id"))
    return join_null_safe(log, last, [*metrics.SERIES, "batch_id"], "left_semi").drop("level", "batch_id")


def log_parts(batches: int, fan_in: int) -> list[tuple[int, int]]:
    """The fewest parts, as (level, last batch), that hold the first ``batches`` batches of a log.

    A part of level n holds ``fan_in ** n`` batches; fewer than ``fan_in`` parts of a level are needed.
    """
    parts, level, done = [], 0, 0
    while fan_in ** (level + 1) <= batches:
        level += 1
    for size_of in range(level, -1, -1):
        while done + fan_in ** size_of <= batches:
            done += fan_in ** size_of
            parts.append((size_of, done - 1))
    return parts


class IncrementalIngest:
    """Micro-batch merge of landed responses into staging and the mart.

    Per batch: matched responses are appended to the raw store, parsed and
    rejects quarantined. Staging is kept as an append-only change log: the
    batch writes only its newest observation per key, with that vintage, and
    the current staging is the newest-vintage merge of the initial table
    and the log (merge-on-read). The mart rows of the series the batch
    touched are rebuilt from that merge and logged too. The initial table and
    the log are stored by a hash of the series, and a batch reads only the
    buckets of its own series, not the whole table.
    Outputs of batch ``n`` live in folders named ``batch_id=n``; a retried
    batch overwrites only its own.

    The logs are compacted as they grow: every ``fan_in`` parts of one level
    are merged into one of the next, which keeps a single row per key (or the
    last mart of each series). A batch so reads a number of parts that grows
    with the logarithm of the batches before it. Merged parts are written
    anew and never replace others, so readers and retries are not disturbed.
    A batch counts for readers once it is listed in ``finished``.
    """

    def __init__(self, spark: SparkSession, catalog: DataFrame, initial_staging: DataFrame,
                 run: Run, fan_in: int = 8) -> None:
        self.spark = spark
        self.fan_in = fan_in
        self.catalog = catalog.select(*CATALOG_COLUMNS)
        self.initial = initial_staging.select(*staging.STAGING_COLUMNS)
        self.run = run

    def _version(self, table: str, batch_id: int) -> str:
        return self.run.table(f"{table}/batch_id={batch_id}")

    def _part(self, table: str, level: int, last: int) -> str:
        return self.run.table(f"{table}/level={level}/batch_id={last}")

    def _read_parts(self, table: str, parts: list[tuple[int, int]]) -> DataFrame | None:
        """Rows of some parts of a log, with level and batch_id; None if none has a row."""
        try:
            return (self.spark.read.option("basePath", self.run.table(table))
                    .parquet(*[self._part(table, *part) for part in parts])) if parts else None
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _log(self, table: str, upto: int | None = None) -> DataFrame | None:
        """A log as of batch ``upto``, by default the last finished one."""
        if upto is None:
            finished = _read_or_none(self.spark, self.run.table("finished"))
            upto = -1 if finished is None else finished.agg(F.max("batch_id")).first()[0]
        return self._read_parts(table, log_parts(upto + 1, self.fan_in))

    def _compact(self, table: str, batch_id: int, merge, write) -> None:
        """Merge the parts that batch ``batch_id`` completes, level by level."""
        level = 1
        while (batch_id + 1) % self.fan_in ** level == 0:
            size = self.fan_in ** (level - 1)
            parts = [(level - 1, batch_id - size * back) for back in reversed(range(self.fan_in))]
            rows = self._read_parts(table, parts)
            merged = self.initial.where(F.lit(False)) if rows is None else merge(rows)
            write(merged, self._part(table, level, batch_id))
            level += 1

    def staging(self, series: DataFrame | None = None, upto: int | None = None) -> DataFrame:
        """Current staging (optionally only some series, as of batch ``upto``)."""
        base = self.initial
        log = self._log("staging_log", upto)
        if series is not None:
            buckets = [r.bucket for r in series.select(_bucket()).distinct().collect()]
            stored = self.spark.read.parquet(self.run.table("staging_start"))
            base = join_null_safe(stored.where(F.col("bucket").isin(buckets)), series,
                                  metrics.SERIES, "left_semi").select(*staging.STAGING_COLUMNS)
            if log is not None:
                log = join_null_safe(log.where(F.col("bucket").isin(buckets)), series,
                                     metrics.SERIES, "left_semi")
        return base if log is None else staging.merge_latest(base, _logged_observations(log))

    def _newest_per_key(self, log: DataFrame) -> DataFrame:
        return staging.merge_latest(self.initial.where(F.lit(False)), _logged_observations(log), keep_vintage=True)

    def mart(self) -> DataFrame:
        """Current mart: each series from the last batch that touched it, else rebuilt."""
        log = self._log("mart_log")
        if log is None:
            return metrics.build_mart(self.initial)
        logged = _last_marts(log)
        untouched = join_null_safe(self.initial, log.select(*metrics.SERIES).distinct(), metrics.SERIES, "left_anti")
        return logged.unionByName(metrics.build_mart(untouched))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            _write_by_series(self.initial, self.run.table("staging_start"))
        batch = spread(batch).persist()
        rows = vintages.ingest_api_responses(batch, self.catalog)
        rows.write.mode("overwrite").parquet(self._version("raw", batch_id))
        obs = jobs.all_observations(batch, self.catalog).persist()
        obs.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            self._version("quarantine", batch_id))
        empty = self.initial.where(F.lit(False))
        winners = staging.merge_latest(empty, jobs.staged_observations(obs), keep_vintage=True)
        _write_by_series(winners, self._part("staging_log", 0, batch_id))
        self._compact("staging_log", batch_id, self._newest_per_key, _write_by_series)
        touched = (obs.where(F.col("reject_reason").isNull())
                   .select("country", "indicator", F.col("calc").alias("method")).distinct())
        current = self.staging(touched, upto=batch_id)
        _write(metrics.build_mart(current), self._part("mart_log", 0, batch_id))
        self._compact("mart_log", batch_id, _last_marts, _write)
        _write(self.spark.range(1), self._version("finished", batch_id))
        obs.unpersist()
        batch.unpersist()

    def start(self, landing: str, name: str = "responses",
              max_files: int | None = None):
        stream = read_landed(self.spark, landing, name, RESPONSES_SCHEMA, max_files)
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", self.run.table("_checkpoints/ingest"))
                .trigger(availableNow=True).start())


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    job = IncrementalIngest(spark, t.catalog, t.staging, Run(spark, "incremental_ingest"))
    _run_to_end(job.start(root))
    current = Run(spark, "incremental_ingest_staging").write(job.staging(), "staging")
    return current.select(*[c for c in staging.STAGING_COLUMNS if c != "id"])
