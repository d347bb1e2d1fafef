"""Every job and report as a function of (spark, data folder) returning a DataFrame.

These are the entry points a scheduler or the command line runs. Each reads
the stored tables under ``root`` and composes the operators; parameterised
jobs use the defaults below, and the operators themselves take any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statvault.functions import files as file_fns
from statvault.functions import periods
from statvault.functions import notes as note_fns
from statvault.functions import payloads as payload_fns
from statvault.functions.payloads import is_json_object, parse_body
from statvault.functions import values as value_fns
from statvault.operators import (api, catalog, coverage, dispatch, files, metrics,
                                 reports, status, vintages)
from statvault.plans import jobs
from statvault.plans.store import Run, tasks_by_size
from statvault.plans.tables import Tables
from statvault.sources import tables as sources

# Defaults for the parameterised jobs.
AS_OF = "2025-07-01 00:00:00"
RUN_DATE = "2026-06-30"
RUN_TS = jobs.DEFAULT_RUN_TS
SELECTION = {"country": None, "indicator": None, "sources": ()}


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Catalog -----------------------------------------------------------------

def catalog_validate(spark: SparkSession, root: str) -> DataFrame:
    return catalog.validate_catalog(_t(spark, root).catalog)


def catalog_filter(spark: SparkSession, root: str) -> DataFrame:
    return catalog.filter_catalog(_t(spark, root).catalog, SELECTION["country"],
                                  SELECTION["indicator"], SELECTION["sources"]).select(
        *catalog.CATALOG_COLUMNS)


# Responses and store -----------------------------------------------------

def response_status(spark: SparkSession, root: str) -> DataFrame:
    return status.response_status(_t(spark, root).responses)


def payload_contract(spark: SparkSession, root: str) -> DataFrame:
    return status.payload_contract(_t(spark, root).responses)


def payload_checksum(spark: SparkSession, root: str) -> DataFrame:
    return (_t(spark, root).responses
            .select("response_id", payload_fns.payload_checksum(F.col("body")).alias("checksum"))
            .dropDuplicates(["response_id"]))


def payload_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every field and type that response bodies have ever carried."""
    return jobs.payload_drift(_t(spark, root).responses, Run(spark, "payload_drift"))


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Periods missing from staged history, and whether stored releases can fill them."""
    return coverage.backfill_plan(_t(spark, root).staging, normalize_dispatch(spark, root))


def load_workbook_releases(spark: SparkSession, root: str) -> DataFrame:
    """The newest value that landed workbooks give for each date of each catalog series."""
    t = _t(spark, root)
    return jobs.load_workbook_releases(t.release_workbooks, t.catalog, Run(spark, "load_workbook_releases")).select(
        "country", "category", "indicator", "date", "value", "file_path", "load_at")


def full_release_run(spark: SparkSession, root: str) -> DataFrame:
    """The main job over everything that landed, workbook files included."""
    t = _t(spark, root)
    return jobs.end_to_end(t, Run(spark, "full_release_run"), workbook_files=t.release_workbooks)


def ingest_api_responses(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return vintages.ingest_api_responses(t.responses, t.catalog)


def scan_raw_responses(spark: SparkSession, root: str) -> DataFrame:
    return sources.scan_raw_responses(_t(spark, root).responses, **SELECTION)


def latest_raw_vintage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rows = vintages.ingest_api_responses(t.responses, t.catalog, distinct=False)
    return vintages.latest_raw_keys(rows).select(
        *vintages.RAW_SERIES, "response_id", "category", "load_at")


def raw_append_dedup(spark: SparkSession, root: str) -> DataFrame:
    return vintages.raw_append_dedup(_t(spark, root).responses).drop("checksum")


def fetch_stage(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.fetch_stage(_t(spark, root), Run(spark, "fetch_stage"))
    return out["raw"].select(*jobs.STORED_COLUMNS)


def replay_export(spark: SparkSession, root: str) -> DataFrame:
    return jobs.replay_export(_t(spark, root), Run(spark, "replay_export"))


# Release files -----------------------------------------------------------

def release_file_check(spark: SparkSession, root: str) -> DataFrame:
    return vintages.release_file_check(_t(spark, root).manifest).select(
        "country", "indicator", "file_path", "load_at", "passed", "reason").distinct()


def release_file_identity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    urls = (t.manifest.select("url").unionByName(t.catalog.select("url"))
            .where(F.col("url").isNotNull()).distinct())
    return urls.select("url", file_fns.url_format(F.col("url")).alias("format"),
                       file_fns.url_id(F.col("url")).alias("url_id"))


def ingest_release_files(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return vintages.ingest_release_files(t.manifest, t.catalog).drop("content_type", "length") \
        .distinct()


def registry_append_dedup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return vintages.registry_after_append(t.manifest, t.catalog, t.file_registry)


def scan_file_registry(spark: SparkSession, root: str) -> DataFrame:
    return sources.scan_file_registry(_t(spark, root).file_registry, **SELECTION)


def latest_file_vintage(spark: SparkSession, root: str) -> DataFrame:
    return vintages.latest_file_vintage(_t(spark, root).file_registry)


def changed_files(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    out = vintages.changed_files(t.manifest, t.catalog, t.file_registry, t.csv_files,
                                 t.sheet_cells)
    return out.drop("source", "code_name").distinct()


def registry_retire(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    changed = vintages.changed_files(t.manifest, t.catalog, t.file_registry, t.csv_files,
                                     t.sheet_cells)
    return vintages.registry_retire(t.file_registry, changed).select(*vintages.REGISTRY_COLUMNS)


def _series(t: Tables) -> DataFrame:
    return files.file_series(t.manifest, t.catalog)


def locate_series_cell(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return files.locate_series_cell(_series(t), t.sheet_cells).select(
        *files.SERIES_KEY, "code_row", "code_col", "found")


def detect_date_storage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    located = files.locate_series_cell(_series(t), t.sheet_cells)
    return files.detect_date_storage(located, t.sheet_cells).select(
        *files.SERIES_KEY, "is_datetime")


def first_date_section(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    located = files.locate_series_cell(_series(t), t.sheet_cells)
    return files.first_date_section(located, t.sheet_cells).select(
        *files.SERIES_KEY, F.col("cut_row").cast("int"))


def normalize_period_csv(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return files.normalize_period_csv(_series(t), t.csv_files).select(*files.FILE_OBS_COLUMNS)


def normalize_workbook(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    series = files.workbook_files_with_cells(_series(t), t.sheet_cells)
    return files.normalize_workbook(series, t.sheet_cells).select(*files.FILE_OBS_COLUMNS)


# Periods and values ----------------------------------------------------------

def api_period_to_date(spark: SparkSession, root: str) -> DataFrame:
    r = _t(spark, root).responses
    bls = r.where(F.col("source") == "bls").select(F.explode(F.flatten(F.array_compact(
        parse_body(F.col("body"), "bls")["Results"]["series"]["data"]))).alias("e"))
    bls = bls.select(F.lit("bls").alias("source"),
                     F.concat(F.col("e.year"), F.col("e.period")).alias("period"))
    bea = r.where(F.col("source") == "bea").select(F.explode(
        parse_body(F.col("body"), "bea")["BEAAPI"]["Results"]["Data"]).alias("e"))
    bea = bea.select(F.lit("bea").alias("source"), F.col("e.TimePeriod").alias("period"))
    out = bls.unionByName(bea).where(F.col("period").isNotNull()).distinct()
    return out.select("source", "period", periods.api_period_date(F.col("period")).alias("date"))


def sheet_period_to_date(spark: SparkSession, root: str) -> DataFrame:
    cells = _t(spark, root).sheet_cells
    labels = (cells.where((F.col("col_idx") == 0) & F.col("text").isNotNull())
              .select("text").distinct())
    x = F.col("text")
    return labels.select("text", periods.sheet_monthly_date(x).alias("monthly_date"),
                         periods.quarterly_date(x).alias("quarterly_date"),
                         periods.annual_date(x).alias("annual_date"),
                         periods.datetime_date(x).alias("datetime_date"))


def clean_footnotes(spark: SparkSession, root: str) -> DataFrame:
    r = _t(spark, root).responses.where(F.col("source") == "bls")
    r = r.where(is_json_object(F.col("body")))
    points = F.flatten(F.array_compact(parse_body(F.col("body"), "bls")["Results"]["series"]["data"]))
    rows = r.select("response_id", F.posexplode(points).alias("pos", "e"))
    return rows.select("response_id", F.col("pos").cast("int"),
                       note_fns.clean_footnotes(F.col("e.footnotes")).alias("footnotes")
                       ).dropDuplicates(["response_id", "pos"])


# Normalisation ---------------------------------------------------------------

def _matched(t: Tables) -> DataFrame:
    return api.matched_responses(t.responses, t.catalog)


def _api_route(spark, root, route: str) -> DataFrame:
    return api.normalize_routes(_matched(_t(spark, root)), [route]).select(*api.OBS_COLUMNS)


def normalize_bls_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _api_route(spark, root, "bls_monthly")


def normalize_fred_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _api_route(spark, root, "fred_monthly")


def normalize_fred_weekly(spark: SparkSession, root: str) -> DataFrame:
    return _api_route(spark, root, "fred_weekly")


def normalize_bea_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _api_route(spark, root, "bea_monthly")


def normalize_bea_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return _api_route(spark, root, "bea_quarterly")


def _dispatch_rows(t: Tables, normalizers=None) -> DataFrame:
    return dispatch.normalize_dispatch(t.responses, t.catalog, t.manifest, t.csv_files,
                                       t.sheet_cells, normalizers)


def normalize_dispatch(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rows = Run(spark, "normalize_dispatch").write(_dispatch_rows(t), "observations")
    Run(spark, "quarantine").write(rows.where(F.col("reject_reason").isNotNull()), "quarantine")
    return rows.select(*dispatch.DISPATCH_COLUMNS)


def custom_normalizer(spark: SparkSession, root: str) -> DataFrame:
    """Dispatch with a user route: catalog rows whose frequency is written in capitals
    ('Monthly', 'Weekly') are parsed by the reserve-bank parser after lower-casing."""
    t = _t(spark, root)
    routes = dispatch.Normalizers()

    def fred_any_case(matched: DataFrame) -> DataFrame:
        fixed = matched.withColumn("freq", F.lower("freq"))
        return api.normalize_routes(fixed, ["fred_monthly", "fred_weekly"]).withColumn(
            "freq", F.initcap("freq"))

    routes.register("fred", "Monthly", fred_any_case)
    routes.register("fred", "Weekly", fred_any_case)
    return _dispatch_rows(t, routes).select(*dispatch.DISPATCH_COLUMNS)


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    rows = _dispatch_rows(_t(spark, root)).where(F.col("reject_reason").isNull())
    return rows.select("origin", "ref", "country", "category", "indicator", "pos", "source",
                       "code_name", "date", "value")


def observation_window(spark: SparkSession, root: str) -> DataFrame:
    rows = api.normalize_routes(_matched(_t(spark, root)))
    return within_window(rows.where(F.col("reject_reason").isNull()), RUN_DATE).select(
        *api.OBS_COLUMNS)


def within_window(rows: DataFrame, run_date) -> DataFrame:
    """API rows inside the history the providers' requests asked for."""
    run_date = F.lit(run_date).cast("date")
    year = F.year("date")
    yearly = ((F.col("start_year").isNull() | (year >= F.col("start_year")))
              & (year <= F.year(run_date)))
    start = periods.first_of_month(F.col("start_year").cast("string"),
                                   F.coalesce(F.col("start_month"), F.lit(1)))
    fred = ((F.col("start_year").isNull() | (F.col("date") >= start))
            & (F.col("date") <= run_date))
    keep = (F.when(F.col("source").isin("bls", "bea"), yearly)
            .when(F.col("source") == "fred", fred).otherwise(F.lit(True)))
    return rows.where(keep)


def parse_stage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    run = Run(spark, "parse_stage")
    fetched = jobs.fetch_stage(t, run)
    return jobs.parse_stage(t, run, fetched["raw"], fetched["registry"])


def end_to_end(spark: SparkSession, root: str) -> DataFrame:
    return jobs.end_to_end(_t(spark, root), Run(spark, "end_to_end"), **SELECTION)


# Staging and mart --------------------------------------------------------


def _staging(spark, root) -> DataFrame:
    return _t(spark, root).staging


def calendar_lag(spark: SparkSession, root: str) -> DataFrame:
    return metrics.calendar_lag(_staging(spark, root)).select(
        "id", "prev_month_value", "prev_year_value")


def final_metric(spark: SparkSession, root: str) -> DataFrame:
    return metrics.final_metric(_staging(spark, root))


def net_change(spark: SparkSession, root: str) -> DataFrame:
    return metrics.net_change(_staging(spark, root))


def pct_change_mom(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pct_change_mom(_staging(spark, root))


def pct_change_yoy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pct_change_yoy(_staging(spark, root))


def pct_change_qoq(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pct_change_qoq(_staging(spark, root))


def pct_change_wow(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pct_change_wow(_staging(spark, root))


def three_month_avg(spark: SparkSession, root: str) -> DataFrame:
    return metrics.three_month_avg(_staging(spark, root))


def prior_month_join(spark: SparkSession, root: str) -> DataFrame:
    return metrics.prior_month_join(_staging(spark, root))


def prior_year_join(spark: SparkSession, root: str) -> DataFrame:
    return metrics.prior_year_join(_staging(spark, root))


def materialize_mart(spark: SparkSession, root: str) -> DataFrame:
    return jobs.materialize_mart(_staging(spark, root), Run(spark, "materialize_mart"))


def mart_changes(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows that the landed staging updates add or change."""
    t = _t(spark, root)
    return jobs.mart_changes(t.staging, t.staging_updates, Run(spark, "mart_changes"), RUN_TS)


def mart_ordered(spark: SparkSession, root: str) -> DataFrame:
    return metrics.order_mart(metrics.build_mart(_staging(spark, root)))


def mart_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    return metrics.mart_fanout_audit(_staging(spark, root))


def latest_observation(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_observation(_staging(spark, root))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.series_coverage(t.catalog, t.staging)


def code_collision_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.code_collision_report(t.catalog, t.staging, t.staging_updates, RUN_TS)


# Vintages ------------------------------------------------------------------


def revision_summary(spark: SparkSession, root: str) -> DataFrame:
    return jobs.revision_summary(_t(spark, root), Run(spark, "revision_summary"))


def vintage_retention(spark: SparkSession, root: str) -> DataFrame:
    """Which landed responses point-in-time history needs; the others go to an archive."""
    return jobs.vintage_retention(_t(spark, root), Run(spark, "vintage_retention"))


def first_published_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each metric as first published beside its present value."""
    return jobs.first_published_metrics(_t(spark, root), Run(spark, "first_published"))


def backtest_panel(spark: SparkSession, root: str) -> DataFrame:
    """The newest figure of each series at every month-end, as known then."""
    return jobs.backtest_panel(_t(spark, root), Run(spark, "backtest_panel"))


def series_outages(spark: SparkSession, root: str) -> DataFrame:
    """When each series stopped delivering usable data, for how long and why."""
    return jobs.series_outages(_t(spark, root), Run(spark, "series_outages"))


def trace_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The landed releases behind both values of every published metric."""
    t = _t(spark, root)
    return jobs.trace_metrics(t, _dispatch_rows(t), Run(spark, "trace_metrics"))


def fetch_cadence(spark: SparkSession, root: str) -> DataFrame:
    return vintages.fetch_cadence(_t(spark, root).responses)


def release_calendar(spark: SparkSession, root: str) -> DataFrame:
    return vintages.release_calendar(_t(spark, root).responses)
