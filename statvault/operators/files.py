"""Normalisation of landed release files: period CSVs and decoded workbook cells.

A file series is one (file_path, country, indicator) of the downloads,
joined to its catalog rows. Several indicators often share one workbook, so
the cells of a file are read once and each series takes only its sheet's
label column and its own code column through equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statvault.functions.files import file_ext
from statvault.functions.periods import (DATETIME_LABEL, csv_period_date, csv_period_kept,
                                         is_section_date, sheet_period_date)
from statvault.functions.values import clean_value, raw_text
from statvault.operators.catalog import with_catalog
from statvault.sources.period_csv import scan_period_csv

SERIES_KEY = ["file_path", "country", "category", "indicator"]
FILE_OBS_COLUMNS = ["file_path", "country", "category", "indicator", "pos", "source", "code_name",
                    "freq", "calc", "date", "value", "reject_reason"]
CARRIED = ["load_at", "unit", "sheet_name", "description"]
WORKBOOK_SUFFIXES = (".xlsx", ".xls")
HEADER_ROWS = 50


def file_series(downloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (file_path, country, indicator) of downloads with the latest load_at,
    joined to every catalog row of that country and indicator."""
    files = (downloads.groupBy("file_path", "country", "indicator")
             .agg(F.max("load_at").alias("load_at")))
    return with_catalog(files, catalog).withColumn("_ext", file_ext(F.col("file_path")))


def normalize_period_csv(series: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Rows of the catalog frequency's block of each period CSV, zeros kept."""
    csv_series = series.where(F.col("_ext") == ".csv")
    lines = scan_period_csv(csv_files)
    rows = csv_series.join(lines, on="file_path", how="inner")
    rows = rows.where(csv_period_kept(F.col("period"), F.col("freq")))
    date = csv_period_date(F.col("period"), F.col("freq"))
    value, value_reason = clean_value(F.col("value"), "file")
    reason = F.when(date.isNull(), F.lit("bad_period")).otherwise(value_reason)
    return rows.select(
        "file_path", "country", "category", "indicator", F.col("line_no").alias("pos"), "source",
        "code_name", "freq", "calc", date.alias("date"), F.when(reason.isNull(), value).alias("value"),
        reason.alias("reject_reason"), *CARRIED, raw_text(reason, F.col("period"), F.col("value")))


def _workbook_series(series: DataFrame) -> DataFrame:
    return series.where(F.col("_ext").isin(*WORKBOOK_SUFFIXES))


def series_sheets(series: DataFrame, cells: DataFrame) -> DataFrame:
    """Each workbook series with the sheet_idx it reads: its named sheet, else the first.

    Joins against the small per-sheet table (one row per sheet of a file),
    so every later step meets the cells through equi-joins on
    (file_path, sheet_idx).
    """
    sheets = cells.select("file_path", F.col("sheet_name").alias("_sheet"), "sheet_idx").distinct()
    picked = series.join(sheets, on="file_path").where(
        F.when(F.col("sheet_name").isNull(), F.col("sheet_idx") == 0)
        .otherwise(F.col("sheet_name") == F.col("_sheet")))
    return picked.drop("_sheet")


def _series_cells(series: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells of each series' sheet (``series`` carries sheet_idx)."""
    return series.join(cells.select("file_path", "sheet_idx", "row_idx", "col_idx", "text"),
                       on=["file_path", "sheet_idx"])


def locate_series_cell(series: DataFrame, cells: DataFrame) -> DataFrame:
    """Each workbook series with its code cell: (code_row, code_col, found).

    The code cell is the first cell in row-major order within the first 50
    rows whose text equals the code exactly. Found by joining on the text,
    so only matching cells meet the series.
    """
    wb = _workbook_series(series)
    header = cells.where(F.col("row_idx") < HEADER_ROWS).select(
        "file_path", "sheet_idx", "row_idx", "col_idx", F.col("text").alias("code_name"))
    sheeted = series_sheets(wb.where(F.col("code_name").isNotNull()), cells)
    matches = (sheeted.join(header, on=["file_path", "sheet_idx", "code_name"])
               .groupBy(*SERIES_KEY)
               .agg(F.min(F.struct("row_idx", "col_idx")).alias("_cell"),
                    F.first("sheet_idx").alias("sheet_idx")))
    out = wb.join(matches, on=SERIES_KEY, how="left")
    return (out.withColumn("code_row", F.col("_cell.row_idx"))
            .withColumn("code_col", F.col("_cell.col_idx"))
            .withColumn("found", F.col("_cell").isNotNull())
            .drop("_cell"))


def _labels(located: DataFrame, cells: DataFrame) -> DataFrame:
    """Column-0 cells below the code row of each located series."""
    found = located.where(F.col("found"))
    col0 = cells.where(F.col("col_idx") == 0)
    labels = _series_cells(found, col0).where(F.col("row_idx") > F.col("code_row"))
    return labels.withColumnRenamed("text", "label")


def label_sections(located: DataFrame, cells: DataFrame) -> DataFrame:
    """Labels of every located series with the series-wide facts, in one window pass.

    Adds ``is_datetime`` (any label below the code row is a datetime) and
    ``cut_row`` (first non-NULL, non-date label after a date label; NULL
    when there is none). A series holds one sheet's rows, so partitioning
    by series keeps the window small.
    """
    labels = _labels(located, cells).withColumn(
        "_is_date", F.coalesce(is_section_date(F.col("label")), F.lit(False)))
    whole = Window.partitionBy(*SERIES_KEY)
    before = whole.orderBy("row_idx").rowsBetween(Window.unboundedPreceding, -1)
    seen_date = F.coalesce(F.max(F.col("_is_date").cast("int")).over(before), F.lit(0)) > 0
    labels = labels.withColumn("_cuts", F.col("label").isNotNull() & ~F.col("_is_date")
                               & seen_date)
    is_dt = F.coalesce(F.col("label").rlike(DATETIME_LABEL), F.lit(False))
    return (labels
            .withColumn("is_datetime", F.max(is_dt.cast("int")).over(whole) > 0)
            .withColumn("cut_row", F.min(F.when(F.col("_cuts"), F.col("row_idx"))).over(whole))
            .drop("_cuts"))


def _series_facts(located: DataFrame, cells: DataFrame) -> DataFrame:
    facts = (label_sections(located, cells).groupBy(*SERIES_KEY)
             .agg(F.max("is_datetime").alias("is_datetime"), F.min("cut_row").alias("cut_row")))
    out = located.where(F.col("found")).join(facts, on=SERIES_KEY, how="left")
    return out.withColumn("is_datetime", F.coalesce(F.col("is_datetime"), F.lit(False)))


def detect_date_storage(located: DataFrame, cells: DataFrame) -> DataFrame:
    """Per located series: whether any label below the code row is a datetime."""
    return _series_facts(located, cells)


def first_date_section(located: DataFrame, cells: DataFrame) -> DataFrame:
    """Per located series: cut_row, the first non-date label after a date label (or NULL)."""
    return _series_facts(located, cells)


def normalize_workbook(series: DataFrame, cells: DataFrame) -> DataFrame:
    """One series per code column: rows below the code cell, first date section only.

    A series whose code is not found gives one code_not_found row.
    """
    located = locate_series_cell(series, cells)
    labels = label_sections(located, cells).where(
        F.col("cut_row").isNull() | (F.col("row_idx") < F.col("cut_row")))
    date = sheet_period_date(F.col("label"), F.col("freq"), F.col("is_datetime"))
    labels = labels.withColumn("date", date).where(F.col("date").isNotNull())
    values = cells.select("file_path", "sheet_idx", "row_idx", F.col("col_idx").alias("code_col"),
                          F.col("text").alias("raw"))
    rows = labels.join(values, on=["file_path", "sheet_idx", "row_idx", "code_col"], how="left")
    value, reason = clean_value(F.col("raw"), "file")
    kept = rows.select(
        "file_path", "country", "category", "indicator", F.col("row_idx").alias("pos"), "source",
        "code_name", "freq", "calc", "date", F.when(reason.isNull(), value).alias("value"),
        reason.alias("reject_reason"), *CARRIED, raw_text(reason, F.col("label"), F.col("raw")))
    missing = located.where(~F.col("found")).select(
        "file_path", "country", "category", "indicator", F.lit(None).cast("int").alias("pos"),
        "source", "code_name", "freq", "calc", F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("decimal(20,4)").alias("value"),
        F.lit("code_not_found").alias("reject_reason"), *CARRIED,
        F.lit(None).cast("string").alias("raw_text"))
    return kept.unionByName(missing)


def workbook_files_with_cells(series: DataFrame, cells: DataFrame) -> DataFrame:
    """Workbook series whose file has at least one decoded cell."""
    have = cells.select("file_path").distinct()
    return _workbook_series(series).join(have, on="file_path", how="left_semi")


def unrouted_files(series: DataFrame, cells: DataFrame) -> DataFrame:
    """no_route rows: suffixes without a parser, and workbooks without cells."""
    have = cells.select("file_path").distinct()
    empty_wb = _workbook_series(series).join(have, on="file_path", how="left_anti")
    other = series.where(F.col("_ext").isNull() | ~F.col("_ext").isin(".csv", *WORKBOOK_SUFFIXES))
    rows = empty_wb.unionByName(other)
    return rows.select(
        "file_path", "country", "category", "indicator", F.lit(None).cast("int").alias("pos"),
        "source", "code_name", "freq", "calc", F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("decimal(20,4)").alias("value"), F.lit("no_route").alias("reject_reason"),
        *CARRIED, F.lit(None).cast("string").alias("raw_text"))


