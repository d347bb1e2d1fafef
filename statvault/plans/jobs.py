"""The staged jobs: fetch (store), parse (normalise and upsert), mart, replay, rebuild.

Each job reads the landed and stored tables, writes its outputs (stores,
quarantined rejects, summaries) as new folders of one run, and returns the
main result read back from what it wrote.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statvault.functions.notes import FOOTNOTES_TYPE
from statvault.functions.payloads import payload_checksum
from statvault.functions.periods import utc_date
from statvault.operators import (api, dispatch, drift, files, history, metrics, outages, quality, releases,
                                 staging, tracing, vintages)
from statvault.operators.catalog import CATALOG_COLUMNS, filter_catalog, with_catalog
from statvault.operators.sequence import previous_in_series
from statvault.operators.status import status_columns
from statvault.plans.store import Run, tasks_by_size
from statvault.plans.tables import Tables
from statvault.sources.tables import spread
from statvault.sources.workbooks import decode_with_problems

# Processing time stamped on rows a run writes, unless the caller passes one.
DEFAULT_RUN_TS = "2027-01-01 00:00:00"
# Exported JSON keeps microseconds, which Spark's default format would cut off.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
STORED_COLUMNS = ["response_id", "country", "category", "indicator", "source", "code_name",
                  "calc", "freq", "load_at"]


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def classified_responses(t: Tables, catalog: DataFrame) -> DataFrame:
    """Raw-store rows (response and catalog row) with checksum, status and message.

    The status is classified by the response's own source, before the
    catalog join.
    """
    status, message = status_columns(F.col("body"), F.col("source"))
    classified = (t.responses.withColumn("status", status).withColumn("message", message)
                  .drop("path"))
    rows = with_catalog(classified.drop("source"), catalog)
    return rows.select("response_id", *CATALOG_COLUMNS, "body", "load_at",
                       payload_checksum(F.col("body")).alias("checksum"), "status", "message")


def first_bodies_global(success: DataFrame) -> DataFrame:
    """Each distinct body once across the store: its first response by
    (load_at, response_id, category), with all that response's catalog rows."""
    first = (success.groupBy("checksum")
             .agg(F.min(F.struct("load_at", "response_id", "category")).alias("_f"))
             .select(F.col("_f.response_id").alias("response_id")))
    stored = success.join(first, on="response_id", how="left_semi")
    # Copies of one landed file share the response_id; the join's shuffle by
    # response_id already groups them, so this needs no further exchange.
    return stored.dropDuplicates(["response_id", "category"])


def first_bodies_per_series(success: DataFrame) -> DataFrame:
    """Per series, skip a response landed at the same time as an earlier one, or
    whose body equals the series' previous vintage."""
    series = vintages.RAW_SERIES + ["category"]
    # Decided on keys and checksums alone; bodies move once, to join what was chosen.
    first = (success.groupBy(*series, "load_at")
             .agg(F.min(F.struct("response_id", "checksum")).alias("_f"))
             .select(*series, "load_at", "_f.*"))
    first = previous_in_series(first, series, ["load_at", "response_id"], "checksum",
                               F.date_trunc("day", F.col("load_at")), out="_prev_checksum")
    chosen = first.where(~F.col("checksum").eqNullSafe(F.col("_prev_checksum"))).select(
        "response_id", "category")
    return (success.join(chosen, on=["response_id", "category"], how="left_semi")
            .dropDuplicates(["response_id", "category"]))


def fetch_stage(t: Tables, run: Run, catalog: DataFrame | None = None,
                per_series: bool = False) -> dict[str, DataFrame]:
    """Store landed responses and register landed release files.

    Writes the raw store (partitioned by source), rejected responses with
    their status, the file registry after the append, failed downloads and
    the ingest summary. Returns ``raw`` and ``registry`` read back.
    """
    catalog = catalog if catalog is not None else t.catalog
    # Classified once and written by status, so each output below reads only its part.
    rows = run.write(classified_responses(t, catalog), "classified", partition_by=["status"])
    run.write(rows.where(F.col("status") != "success").select(
        "response_id", "country", "category", "indicator", "source", "status", "message",
        "load_at"), "rejected_responses")
    success = rows.where(F.col("status") == "success")
    stored = first_bodies_per_series(success) if per_series else first_bodies_global(success)
    raw = run.write(stored.drop("status", "message"), "raw", partition_by=["source"])

    manifest = t.manifest.join(catalog.select("country", "indicator").distinct(),
                               on=["country", "indicator"], how="left_semi")
    registry = run.write(vintages.registry_after_append(manifest, catalog, t.file_registry),
                         "file_registry")
    checked = vintages.release_file_check(manifest)
    run.write(checked.where(~F.col("passed")), "rejected_downloads")
    statuses = rows.select("country", "indicator", "status")
    run.write(quality.ingest_summary(catalog, statuses, checked), "ingest_summary")
    return {"raw": raw, "registry": registry}


def parse_latest(t: Tables, run: Run, raw: DataFrame, registry: DataFrame,
                 catalog: DataFrame, file_key: Iterable[str] = ("indicator", "code_name"),
                 normalizers: dispatch.Normalizers | None = None) -> DataFrame:
    """Normalise the latest raw vintage of every series and the latest file per
    ``file_key``; rejects are quarantined and outcome counts written.
    Returns all dispatch rows (kept and rejected)."""
    latest = vintages.latest_raw_vintage(raw)
    api_rows = dispatch.normalize_api(latest, normalizers)
    latest_files = _latest_files(registry, list(file_key))
    series = files.file_series(latest_files.select("file_path", "country", "indicator", "load_at"),
                               catalog)
    file_rows = dispatch.normalize_files(series, t.csv_files, t.sheet_cells)
    rows = dispatch.as_dispatch_rows(api_rows, file_rows)
    rows = run.write(rows, "observations")
    run.write(rows.where(F.col("reject_reason").isNotNull()), "quarantine")
    run.write(quality.parse_summary(rows), "parse_summary")
    return rows


def _latest_files(registry: DataFrame, key: list[str]) -> DataFrame:
    if key == ["indicator", "code_name"]:
        return vintages.latest_file_vintage(registry)
    from pyspark.sql import Window
    w = Window.partitionBy(*key).orderBy(F.col("load_at").desc(), F.col("file_path").asc(),
                                         F.col("id").asc())
    return registry.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def parse_stage(t: Tables, run: Run, raw: DataFrame, registry: DataFrame,
                catalog: DataFrame | None = None, run_ts=DEFAULT_RUN_TS,
                key=staging.POINT_KEY, file_key=("indicator", "code_name"),
                stored: DataFrame | None = None, workbooks: DataFrame | None = None) -> DataFrame:
    """Parse the latest vintages and upsert the kept rows into staging (new version).

    ``workbooks`` are further observations, from :func:`load_workbook_releases`. Of releases that
    landed at the same time, theirs count last.
    """
    catalog = catalog if catalog is not None else t.catalog
    rows = parse_latest(t, run, raw, registry, catalog, file_key)
    updates = staging.staging_project(rows, _ts(run_ts))
    stored = stored if stored is not None else t.staging
    if workbooks is None:
        merged = staging.staging_upsert(stored, updates, run_ts, key=key)
    else:
        last = staging.staging_project(workbooks.withColumns({
            "pos": F.lit(2**31 - 1), "reject_reason": F.lit(None), "footnotes": F.lit(None)}), _ts(run_ts))
        updates = updates.withColumn("late", F.lit(None).cast("string")).unionByName(
            last.withColumn("late", F.col("category")))
        merged = staging.staging_upsert(stored, updates, run_ts, key=key, ties=["late"])
    return run.write(merged, "staging")


def load_workbook_releases(workbook_files: DataFrame, catalog: DataFrame, run: Run) -> DataFrame:
    """The current history that landed workbooks (file_path, url, load_at, content) give each series.

    Each file is decoded once. Files that can't be read (with the reason) and series whose code is
    not in a file that serves them are written as tables of the run; neither stops it.
    """
    decoded = run.write(decode_with_problems(spread(workbook_files)), "workbook_cells")
    broken = run.write(decoded.where("problem is not null").select("file_path", "problem"), "unreadable_workbooks")
    # What was read of a damaged file before its fault is not used either.
    cells = decoded.where("problem is null").drop("problem").join(broken, "file_path", "left_anti")
    readable = workbook_files.select("file_path", "url", "load_at").join(broken, "file_path", "left_anti")
    series = releases.locate_series(releases.served_series(readable, catalog), cells)
    series = run.write(series, "workbook_series")
    run.write(series.where("code_row is null").select("file_path", "country", "category", "indicator", "code_name"),
              "series_without_code")
    return run.write(releases.current_history(series, cells), "workbook_history")


def materialize_mart(staging_df: DataFrame, run: Run) -> DataFrame:
    """Rebuild the mart in full as a new table, files sorted newest date first,
    and record the mart tests."""
    mart = metrics.order_mart(metrics.build_mart(staging_df))
    mart = run.write(mart, "mart")
    run.write(quality.mart_tests(mart), "mart_tests")
    return mart


def vintage_retention(t: Tables, run: Run) -> DataFrame:
    """Split the raw store into what point-in-time history needs and what can be archived.

    All responses are written, unaltered, to one new table in two parts: archived=false is the
    new store, archived=true the archive of redundant responses.
    """
    with tasks_by_size(t.responses):
        verdicts = run.write(history.vintage_retention(
            t.responses, all_observations(t.responses, t.catalog)), "retention")
        redundant = verdicts.where("status = 'redundant'").select("response_id", F.lit(True).alias("_archive"))
        split = t.responses.join(redundant, "response_id", "left").withColumn(
            "archived", F.coalesce("_archive", F.lit(False))).drop("_archive")
        run.write(split, "responses", partition_by=["archived"])
    return verdicts


def revision_summary(t: Tables, run: Run) -> DataFrame:
    """:func:`history.revision_summary` of all vintages, which are parsed once and written for its two uses."""
    with tasks_by_size(t.responses):
        kept = all_observations(t.responses, t.catalog).where("reject_reason is null").select(
            *history.POINT, "response_id", "load_at", "pos", "value", "reject_reason")
        return run.write(history.revision_summary(run.write(kept, "observations")), "revisions")


def mart_changes(staging_df: DataFrame, updates: DataFrame, run: Run,
                 run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Merge ``updates`` into staging, rebuild the mart and publish the rows that changed.

    Staging, mart and changes are new tables of this run; what was read stays as it is.
    """
    merged = run.write(staging.staging_upsert(staging_df, updates, run_ts), "staging")
    mart = materialize_mart(merged, run)
    return run.write(metrics.mart_changes(metrics.build_mart(staging_df), mart, staging.POINT_KEY),
                     "mart_changes")


def end_to_end(t: Tables, run: Run, country: str | None = None, indicator: str | None = None,
               sources: Iterable[str] = (), run_ts=DEFAULT_RUN_TS,
               workbook_files: DataFrame | None = None) -> DataFrame:
    """Store, parse, upsert and mart for one selection of indicators.

    ``workbook_files`` are landed .xlsx releases to take in as well (see
    :func:`load_workbook_releases`).

    The selection is resolved once and used by every stage. Bodies are
    deduplicated per series, staging is keyed with the indicator, and the
    newest file is chosen per (indicator, code_name, country, source).
    Stored staging rows outside the selection are kept as they are.
    """
    selection = filter_catalog(t.catalog, country, indicator, sources)
    fetched = fetch_stage(t, run, selection, per_series=True)
    registry = fetched["registry"].join(selection.select("country", "indicator").distinct(),
                                        on=["country", "indicator"], how="left_semi")
    merged = parse_stage(t, run, fetched["raw"], registry, selection, run_ts,
                         key=staging.SERIES_KEY,
                         file_key=("indicator", "code_name", "country", "source"),
                         workbooks=None if workbook_files is None
                         else load_workbook_releases(workbook_files, selection, run))
    return materialize_mart(merged, run)


def payload_drift(responses: DataFrame, run: Run) -> DataFrame:
    """Every field and type that bodies have carried (see :func:`drift.payload_drift`).

    Bodies are opened level by level; each level keeps only the containers that are still closed,
    until none is left. A level is written before the next, so it is computed once.
    """
    level, seen = drift.body_roots(responses), None
    with tasks_by_size(responses):
        for depth in itertools.count():
            inside = run.write(drift.open_containers(level), f"level_{depth}")
            found = inside.select(*drift.SEEN).distinct()
            seen = found if seen is None else seen.union(found)
            level = inside.where("type in ('object', 'array')")
            if level.isEmpty():
                return run.write(drift.payload_drift(seen), "drift")


def replay_export(t: Tables, run: Run) -> DataFrame:
    """Export the latest response of every series and latest file of every indicator
    as JSON records, one folder per country."""
    raw = vintages.ingest_api_responses(t.responses, t.catalog, distinct=False)
    latest_api = vintages.latest_raw_vintage(raw).select(
        F.lit("api").alias("kind"), "country", "indicator", "source", "code_name",
        F.col("response_id").cast("string").alias("ref"), "load_at", "body")
    latest_file = vintages.latest_file_vintage(t.file_registry).select(
        F.lit("file").alias("kind"), "country", "indicator", "source", "code_name",
        F.col("file_path").alias("ref"), "load_at", F.lit(None).cast("string").alias("body"))
    records = latest_api.unionByName(latest_file)
    records.write.mode("overwrite").partitionBy("country").json(
        run.table("replay"), timestampFormat=TIMESTAMP_FORMAT)
    exported = run.spark.read.json(run.table("replay"), timestampFormat=TIMESTAMP_FORMAT, schema=(
        "kind string, indicator string, source string, code_name string, ref string, "
        "load_at timestamp, body string, country string"))
    return exported.select("kind", "country", "indicator", "source", "code_name", "ref",
                           "load_at")


def all_observations(responses: DataFrame, catalog: DataFrame,
                     normalizers: dispatch.Normalizers | None = None) -> DataFrame:
    """Every successful response parsed (all vintages), kept and rejected rows."""
    matched = api.matched_responses(responses, catalog)
    return dispatch.normalize_api(matched, normalizers)


def staged_observations(rows: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Kept API rows shaped as staging rows with their vintage (load_at, response_id, pos)."""
    kept = rows.where(F.col("reject_reason").isNull())
    return kept.select(
        "date", F.year("date").alias("year"), "source", F.col("code_name").alias("code"),
        "indicator", "value", "country", "category", F.col("freq").alias("frequency"),
        F.col("calc").alias("method"), "sheet_name", "unit",
        F.col("footnotes").cast(FOOTNOTES_TYPE).alias("footnotes_note"), "description",
        _ts(run_ts).alias("processed"), "load_at", "pos", "response_id")


def vintage_points(t: Tables, run: Run) -> DataFrame:
    """Every value that a vintage gave a date, parsed once and written for several uses."""
    return run.write(history.per_vintage(all_observations(t.responses, t.catalog)), "points")


def backtest_panel(t: Tables, run: Run) -> DataFrame:
    """:func:`history.backtest_panel` up to the month of the last landed response."""
    until = t.responses.agg(utc_date(F.max("load_at"))).first()[0]
    with tasks_by_size(t.responses):
        return run.write(history.backtest_panel(vintage_points(t, run), t.catalog, until), "panel")


def first_published_metrics(t: Tables, run: Run) -> DataFrame:
    """:func:`history.first_published_metrics` of all vintages."""
    with tasks_by_size(t.responses):
        return run.write(history.first_published_metrics(vintage_points(t, run), t.catalog), "metrics")


def series_outages(t: Tables, run: Run) -> DataFrame:
    """Unbroken runs of responses without usable data (see :func:`outages.series_outages`).

    Which responses have a kept observation is written first, so that bodies are parsed once.
    """
    kept = all_observations(t.responses, t.catalog).where("reject_reason is null")
    working = run.write(kept.select("response_id", "reject_reason").distinct(), "working_responses")
    return run.write(outages.series_outages(t.responses, t.catalog, working), "outages")


def trace_metrics(t: Tables, rows: DataFrame, run: Run) -> DataFrame:
    """The releases behind every metric's two values; ``rows`` from ``dispatch.normalize_dispatch``."""
    with tasks_by_size(t.responses):
        traced = run.write(tracing.trace_values(t.staging, dispatch.with_landing(rows, t.manifest)), "traced")
    return tracing.trace_metrics(traced)


def staging_rebuild(t: Tables, run: Run, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild staging in one batch from every stored vintage (newest vintage wins)."""
    rows = all_observations(t.responses, t.catalog).persist(StorageLevel.MEMORY_AND_DISK)
    run.write(rows.where(F.col("reject_reason").isNotNull()), "quarantine")
    merged = staging.merge_latest(t.staging, staged_observations(rows, run_ts))
    out = run.write(merged, "staging")
    rows.unpersist()
    return out

