"""Made-up provider response bodies and catalog rows for the tests."""

import datetime as dt
import json

RESPONSES_DDL = ("response_id bigint, country string, indicator string, source string, "
                 "path string, body string, load_at timestamp")
CATALOG_DDL = ("country string, category string, indicator string, code_name string, "
               "source string, calc string, freq string, start_year int, start_month int, "
               "unit string, sheet_name string, description string, dataset string, "
               "table_name string, line_number string, url string")


def bls_body(points, status="REQUEST_SUCCEEDED", message=()):
    data = [{"year": y, "period": p, "periodName": "x", "value": v,
             "footnotes": notes if notes is not None else [{}]} for y, p, v, notes in points]
    return json.dumps({"status": status, "responseTime": 12, "message": list(message),
                       "Results": {"series": [{"seriesID": "S1", "data": data}]}})


def fred_body(points):
    return json.dumps({"realtime_start": "2024-01-01", "observations": [
        {"realtime_start": "2024-01-01", "date": d, "value": v} for d, v in points]})


def bea_body(points, notes=True):
    results = {"Data": [{"SeriesCode": c, "TimePeriod": t, "DataValue": v, "NoteRef": "n"}
                        for c, t, v in points]}
    if notes:
        results["Notes"] = []
    return json.dumps({"BEAAPI": {"Results": results}})


def catalog_row(country, indicator, code, source, freq, calc="raw", category="econ",
                start_year=2020, start_month=1):
    return (country, category, indicator, code, source, calc, freq, start_year, start_month,
            "u", None, "desc", "DS", None, None, None)


def responses(spark, rows):
    """rows: (response_id, country, indicator, source, body[, load_at])."""
    out = []
    for r in rows:
        rid, country, indicator, source, body = r[:5]
        load_at = r[5] if len(r) > 5 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rid)
        out.append((rid, country, indicator, source, f"landing/{source}/{country}/{indicator}/x.json",
                    body, load_at))
    return spark.createDataFrame(out, RESPONSES_DDL)


def catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG_DDL)
