import datetime as dt

import pytest

from statvault.operators import files

CATALOG_DDL = ("country string, category string, indicator string, code_name string, "
               "source string, calc string, freq string, start_year int, start_month int, "
               "unit string, sheet_name string, description string, dataset string, "
               "table_name string, line_number string, url string")
CELLS_DDL = ("file_path string, sheet_name string, sheet_idx int, row_idx int, col_idx int, "
             "text string")
MANIFEST_DDL = ("country string, indicator string, url string, file_path string, etag string, "
                "content_type string, length bigint, load_at timestamp")

GRID = [  # row_idx, col 0, col 1, col 2 of sheet 'Data'
    (0, "Title", None, None), (1, "Code", "AAAA", "BBBB"), (2, "2023", "9", "90"),
    (3, "2024 Q1", "1", "10"), (4, None, "5", "50"), (5, "2024 Q2", "2", "0"),
    (6, "Revisions", None, None), (7, "2024 Q1", "7", "70"),
]


def _cells(spark, grid, path="f/book.xlsx", sheet="Data"):
    rows = [(path, "Contents", 0, 0, 0, "Contents")]
    for r, *cols in grid:
        for c, text in enumerate(cols):
            if text is not None or c == 0:
                rows.append((path, sheet, 1, r, c, text))
    return spark.createDataFrame(rows, CELLS_DDL)


def _series(spark, codes, freq="quarterly", sheet="Data", path="f/book.xlsx"):
    cat = [("uk", "econ", f"ind_{code}", code, "ons", "raw", freq, None, None, "x", sheet,
            "d", None, None, None, "u") for code in codes]
    catalog = spark.createDataFrame(cat, CATALOG_DDL)
    man = [("uk", f"ind_{code}", "u", path, '"e"', "application/x", 10,
            dt.datetime(2024, 1, 1)) for code in codes]
    return files.file_series(spark.createDataFrame(man, MANIFEST_DDL), catalog)


def test_fixture_grid_quarterly(spark):
    rows = files.normalize_workbook(_series(spark, ["BBBB"]), _cells(spark, GRID)).collect()
    got = sorted((r["date"], r["value"], r["reject_reason"]) for r in rows)
    assert [(d, float(v)) for d, v, _ in got] == [(dt.date(2024, 1, 1), 10.0),
                                                  (dt.date(2024, 4, 1), 0.0)]


def test_code_cell_and_cut(spark):
    s = _series(spark, ["BBBB"])
    cells = _cells(spark, GRID)
    loc = files.locate_series_cell(s, cells).collect()[0]
    assert (loc["code_row"], loc["code_col"], loc["found"]) == (1, 2, True)
    cut = files.first_date_section(files.locate_series_cell(s, cells), cells).collect()[0]
    assert cut["cut_row"] == 6


def test_code_below_row_50_not_found(spark):
    grid = [(0, "Title", None, None)] + [(50, "Code", "AAAA", "BBBB"), (51, "2023", "1", "2")]
    rows = files.normalize_workbook(_series(spark, ["AAAA"]), _cells(spark, grid)).collect()
    assert [(r["pos"], r["reject_reason"]) for r in rows] == [(None, "code_not_found")]


def test_datetime_labels_and_mixed_case_months(spark):
    grid = [(0, "Code", "CCCC"), (1, "2024-01-15 00:00:00", "4"), (2, "2024 feb", "5")]
    cells = _cells(spark, [(r, a, b, None) for r, a, b in grid])
    s = _series(spark, ["CCCC"], freq="monthly")
    storage = files.detect_date_storage(files.locate_series_cell(s, cells), cells).collect()
    assert storage[0]["is_datetime"] is True
    rows = files.normalize_workbook(s, cells).collect()
    assert [(r["date"], float(r["value"])) for r in rows] == [(dt.date(2024, 1, 15), 4.0)]


def test_first_sheet_used_without_sheet_name(spark):
    cells = _cells(spark, GRID, sheet="Data")
    s = _series(spark, ["BBBB"], sheet=None)
    loc = files.locate_series_cell(s, cells).collect()[0]
    assert loc["found"] is False  # sheet 0 is the contents sheet


@pytest.mark.parametrize("text,expected", [("", "missing"), ("x", "bad_value"),
                                           ("1,234", "bad_value")])
def test_value_rejects(spark, text, expected):
    grid = [(0, "Code", "DDDD", None), (1, "2024", text, None)]
    rows = files.normalize_workbook(_series(spark, ["DDDD"], freq="annual"),
                                    _cells(spark, grid)).collect()
    assert [r["reject_reason"] for r in rows] == [expected]
