"""Routing every response and release file to its parser, and the union of results.

API responses route by the catalog's (source, freq); release files by the
lower-cased file suffix. Unrouted inputs become ``no_route`` rejects, so kept
plus rejected rows account for every input. Users can add or replace an API
route with :class:`Normalizers`; the last registration for a pair wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statvault.functions.notes import FOOTNOTES_TYPE
from statvault.operators import api, files

DISPATCH_COLUMNS = ["origin", "ref", "country", "category", "indicator", "pos", "source",
                    "code_name", "freq", "calc", "date", "value", "footnotes", "reject_reason"]
CARRIED = ["load_at", "response_id", "unit", "sheet_name", "description", "start_year",
           "start_month"]

Normalizer = Callable[[DataFrame], DataFrame]


class Normalizers:
    """The API routes in force: built-in parsers plus user registrations.

    A normalizer takes the successful responses of its (source, freq),
    already joined to the catalog, and returns rows with the API
    observation columns (``api.OBS_COLUMNS`` plus ``api.CARRIED``), and optionally
    ``raw_text``, the published text that a point was rejected for.
    """

    def __init__(self) -> None:
        self._routes: dict[tuple[str, str], Normalizer] = {
            pair: api.BUILT_IN[name] for pair, name in api.ROUTES.items()}

    def register(self, source: str, freq: str, fn: Normalizer | None = None):
        """Register ``fn`` for (source, freq); usable as a decorator."""
        def add(f: Normalizer) -> Normalizer:
            self._routes[(source, freq)] = f
            return f
        return add(fn) if fn is not None else add

    def routes(self) -> dict[tuple[str, str], Normalizer]:
        return dict(self._routes)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def normalize_api(matched: DataFrame, normalizers: Normalizers | None = None) -> DataFrame:
    """Observations and rejects of all successful responses (``matched`` from
    ``api.matched_responses``)."""
    routes = (normalizers or Normalizers()).routes()
    built_in = [api.ROUTES[pair] for pair, fn in routes.items()
                if pair in api.ROUTES and fn is api.BUILT_IN[api.ROUTES[pair]]]
    frames = [api.normalize_routes(matched, built_in, parsers=routes).select(
        *api.OBS_COLUMNS, *api.CARRIED, "raw_text")]
    for (source, freq), fn in routes.items():
        if ((source, freq) in api.ROUTES
                                and api.ROUTES[(source, freq)] in built_in):
            continue
        routed = api.only_successful(matched).where(
            (F.col("source") == source) & (F.col("freq") == freq))
        rows = fn(routed)
        text = F.col("raw_text") if "raw_text" in rows.columns else F.lit(None).cast("string")
        frames.append(rows.select(*api.OBS_COLUMNS, *api.CARRIED, text.alias("raw_text")))
    return _union(frames)


def normalize_files(series: DataFrame, csv_files: DataFrame, cells: DataFrame) -> DataFrame:
    """Observations and rejects of all release files (``series`` from ``files.file_series``)."""
    csv_rows = files.normalize_period_csv(series, csv_files)
    wb_rows = files.normalize_workbook(files.workbook_files_with_cells(series, cells), cells)
    return _union([csv_rows, wb_rows, files.unrouted_files(series, cells)])


def as_dispatch_rows(api_rows: DataFrame | None, file_rows: DataFrame | None) -> DataFrame:
    """Both kinds in the dispatch layout (files first), with the carried columns."""
    frames = []
    if file_rows is not None:
        frames.append(file_rows.select(
            F.lit("file").alias("origin"), F.col("file_path").alias("ref"), "country", "category",
            "indicator", "pos", "source", "code_name", "freq", "calc", "date", "value",
            F.lit(None).cast(FOOTNOTES_TYPE).alias("footnotes"), "reject_reason", "load_at",
            F.lit(None).cast("bigint").alias("response_id"), "unit", "sheet_name", "description",
            F.lit(None).cast("int").alias("start_year"),
            F.lit(None).cast("int").alias("start_month"), "raw_text"))
    if api_rows is not None:
        frames.append(api_rows.select(
            F.lit("api").alias("origin"), F.col("response_id").cast("string").alias("ref"),
            "country", "category", "indicator", "pos", "source", "code_name", "freq", "calc",
            "date", "value", "footnotes", "reject_reason", "load_at", "response_id", "unit",
            "sheet_name", "description", "start_year", "start_month", "raw_text"))
    return _union(frames)


def with_landing(rows: DataFrame, downloads: DataFrame) -> DataFrame:
    """Dispatch rows with ``landed_at``: when their response landed, or when their file first did."""
    file = ["file_path", "country", "indicator"]
    first = downloads.groupBy(*file).agg(F.min("load_at").alias("_landed")).select(
        F.lit("file").alias("origin"), F.col("file_path").alias("ref"), "country", "indicator", "_landed")
    return rows.join(first, ["origin", "ref", "country", "indicator"], "left").withColumn(
        "landed_at", F.coalesce("_landed", "load_at")).drop("_landed")


def normalize_dispatch(responses: DataFrame, catalog: DataFrame, downloads: DataFrame,
                       csv_files: DataFrame, cells: DataFrame,
                       normalizers: Normalizers | None = None) -> DataFrame:
    """Every response and release file parsed by its route, as one bag."""
    matched = api.matched_responses(responses, catalog)
    api_rows = normalize_api(matched, normalizers)
    file_rows = normalize_files(files.file_series(downloads, catalog), csv_files, cells)
    return as_dispatch_rows(api_rows, file_rows)
