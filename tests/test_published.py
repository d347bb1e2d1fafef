"""Queries over parsed observations of all sources, with expected rows written by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import staging_rows
from payloads import catalog, catalog_row, fred_body, responses
from pyspark.sql import functions as F
from test_registry import MANIFEST_DDL, T0

from statvault.operators.reports import code_collision_report
from statvault.plans import queries

JAN, FEB, MAR = (dt.date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A made-up data folder: one release file, one revised API series and one unrevised."""
    root = str(tmp_path_factory.mktemp("landed"))
    preamble = '"Title","x"\n' * 8
    tables = {
        "catalog": catalog(spark, [
            catalog_row("uk", "CPI", "C1", "ons", "monthly"),
            catalog_row("us", "Claims", "IC", "fred", "monthly", calc="net"),
            catalog_row("us", "Flat", "FL", "fred", "monthly")]),
        "responses": responses(spark, [
            (1, "us", "Claims", "fred", fred_body([("2024-01-01", "10"), ("2024-02-01", "12")])),
            (2, "us", "Claims", "fred", fred_body([("2024-01-01", "11"), ("2024-02-01", "12"),
                                                   ("2024-03-01", ".")])),
            (3, "us", "Flat", "fred", fred_body([("2024-01-01", "5")]))]),
        "manifest": spark.createDataFrame(
            [("uk", "CPI", "u", "f/a.csv", '"1"', "text/csv", 5, T0)], MANIFEST_DDL),
        "csv_files": spark.createDataFrame(
            [("f/a.csv", preamble + '"2024 JAN","1.5"\n"2024 FEB","x"\n')],
            "file_path string, content string"),
        "sheet_cells": spark.createDataFrame(
            [], "file_path string, sheet_name string, sheet_idx int, row_idx int, col_idx int, "
                "text string")}
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


def test_kept_points_of_all_sources(spark, landed):
    rows = queries.union_sources(spark, landed).collect()
    assert sorted((r.origin, r.ref, r.indicator, r.pos, r.date, r.value) for r in rows) == [
        ("api", "1", "Claims", 0, JAN, 10), ("api", "1", "Claims", 1, FEB, 12),
        ("api", "2", "Claims", 0, JAN, 11), ("api", "2", "Claims", 1, FEB, 12),
        ("api", "3", "Flat", 0, JAN, 5), ("file", "f/a.csv", "CPI", 8, JAN, Decimal("1.5"))]


def test_revisions_by_series(spark, landed):
    rows = queries.revision_summary(spark, landed).collect()
    assert sorted((r.indicator, r.revisions, r.revised_dates, r.max_abs_revision,
                   r.last_revision_at) for r in rows) == [
        ("Claims", 1, 1, 1, T0 + dt.timedelta(hours=2)), ("Flat", 0, 0, None, None)]


def test_codes_of_two_indicators(spark):
    """The indicator that is stored first keeps a date; at equal times, the first by name."""
    cat = catalog(spark, [catalog_row("norland", name, code, "bls", "monthly")
                          for name, code in [("CPI", "C1"), ("Core", "C1"), ("Jobs", "J1")]])
    stored = staging_rows(spark, [(1, "2024-01-01", 1, "raw", "CPI")])
    updates = staging_rows(spark, [
        (0, "2024-01-01", 2, "raw", "Core"), (0, "2024-02-01", 2, "raw", "Core"),
        (0, "2024-03-01", 2, "raw", "Core"), (0, "2024-03-01", 1, "raw", "CPI")])
    updates = updates.drop("id", "processed").select(
        "*", F.lit(T0).alias("load_at"), F.lit(0).alias("pos"))
    rows = code_collision_report(cat, stored, updates, T0).collect()
    assert sorted((r.code, r.indicator, r.indicators, r.lost_dates) for r in rows) == [
        ("C1", "CPI", ["CPI", "Core"], 0), ("C1", "Core", ["CPI", "Core"], 2)]
