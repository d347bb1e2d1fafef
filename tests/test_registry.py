import datetime as dt

from helpers import staging_rows
from payloads import CATALOG_DDL, catalog_row, responses
from pyspark.sql import functions as F
from statvault.operators import catalog as catalog_ops
from statvault.operators import vintages
from statvault.sources.tables import scan_file_registry

MANIFEST_DDL = ("country string, indicator string, url string, file_path string, etag string, "
                "content_type string, length bigint, load_at timestamp")
REGISTRY_DDL = ("id bigint, file_path string, file_ext string, country string, category string, "
                "indicator string, frequency string, source string, code_name string, calc string, "
                "unit string, sheet_name string, description string, etag string, "
                "load_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def _registry(spark, rows):
    out = [(i, path, ".csv", "uk", "econ", ind, "monthly", "ons", code, "raw", "u", None, "d",
            etag, load_at) for i, path, ind, code, etag, load_at in rows]
    return spark.createDataFrame(out, REGISTRY_DDL)


def test_changed_files_statuses(spark):
    cat = spark.createDataFrame([catalog_row("uk", ind, code, "ons", "monthly")
                                 for ind, code in [("A", "CA"), ("B", "CB"), ("C", "CC"),
                                                   ("D", "CD")]], CATALOG_DDL)
    man = spark.createDataFrame([
        ("uk", "A", "u", "new/a.csv", '"1"', "text/csv", 5, T0),
        ("uk", "B", "u", "new/b.csv", '"2"', "text/csv", 5, T0),
        ("uk", "C", "u", "new/c.csv", None, "text/csv", 5, T0),
        ("uk", "D", "u", "new/d.csv", 'W/"4"', "text/csv", 5, T0)], MANIFEST_DDL)
    reg = _registry(spark, [(1, "old/a.csv", "A", "CA", '"1"', T0), (2, "old/b.csv", "B", "CB",
                                                                      '"2"', T0),
                            (3, "old/c.csv", "C", "CC", None, T0),
                            (4, "old/b2.csv", "B", "CB", '"0"', T0 - dt.timedelta(days=9))])
    csv = spark.createDataFrame([("old/a.csv", "x")], "file_path string, content string")
    cells = spark.createDataFrame([], "file_path string, sheet_name string, sheet_idx int, "
                                      "row_idx int, col_idx int, text string")
    got = {r["indicator"]: (r["status"], r["stored_path"]) for r in
           vintages.changed_files(man, cat, reg, csv, cells).collect()}
    assert got == {"A": ("unchanged", "old/a.csv"), "B": ("missing", "old/b.csv"),
                   "C": ("changed", "old/c.csv"), "D": ("new", None)}
    retired = vintages.registry_retire(reg, vintages.changed_files(man, cat, reg, csv, cells))
    assert [r["id"] for r in retired.collect()] == [1]


def test_registry_append_skips_failed_and_known_keys(spark):
    cat = spark.createDataFrame([catalog_row("uk", "A", "CA", "ons", "monthly"),
                                 catalog_row("uk", "B", None, "ons", "monthly")], CATALOG_DDL)
    man = spark.createDataFrame([
        ("uk", "A", "u", "f/a.csv", '"2"', "text/csv", 5, T0 + dt.timedelta(1)),
        ("uk", "A", "u", "f/a.csv", None, "text/csv", 5, T0 + dt.timedelta(1)),
        ("uk", "A", "u", "f/err.csv", '"3"', "text/html; charset=utf-8", 5, T0),
        ("uk", "A", "u", "f/empty.csv", '"4"', "text/csv", 0, T0),
        ("uk", "A", "u", "f/known.csv", '"5"', "text/csv", 5, T0),
        ("uk", "B", "u", "f/b.csv", '"6"', "text/csv", 5, T0)], MANIFEST_DDL)
    reg = _registry(spark, [(9, "f/known.csv", "A", "CA", '"5"', T0)])
    added = vintages.registry_append_dedup(man, cat, reg).collect()
    assert [(r["file_path"], r["etag"]) for r in added] == [("f/a.csv", None)]


def test_catalog_filter_rules(spark):
    rows = [catalog_row("us", "CPI_MoM", "C", "bls", "monthly"),
            catalog_row("US", "cpi_mom", "C", "BLS", "monthly", category="other"),
            catalog_row("us", " CPI_MoM", "C", "bls", "monthly", category="third")]
    cat = spark.createDataFrame(rows, CATALOG_DDL)
    got = catalog_ops.filter_catalog(cat, "us", "CPI_MOM", ["bls"]).collect()
    assert sorted(r["category"] for r in got) == ["econ", "other"]
    assert catalog_ops.filter_catalog(cat, "US").count() == 0  # parameter compared as given
    assert catalog_ops.filter_catalog(cat).count() == 3


def test_registry_selection_is_exact(spark):
    reg = _registry(spark, [(1, "f/a.csv", "A", "CA", None, T0), (2, "f/b.csv", "a", "CB", None, T0)])

    def ids(**selection):
        return sorted(r["id"] for r in scan_file_registry(reg, **selection).collect())

    assert ids() == ids(country="uk", sources=["ons", "bls"]) == [1, 2]
    assert ids(indicator="A") == [1]
    assert ids(country="UK") == ids(sources=["bls"]) == []
    assert scan_file_registry(reg, indicator="A").columns == reg.columns
