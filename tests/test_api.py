import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from payloads import bea_body, bls_body, catalog, catalog_row, fred_body, responses
from statvault.functions.payloads import payload_checksum
from statvault.operators import api, dispatch, status


def _normalize(spark, rows, cat_rows, route):
    matched = api.matched_responses(responses(spark, rows), catalog(spark, cat_rows))
    return {r["pos"]: r for r in api.normalize_routes(matched, [route]).collect()}


def test_bls_points_tokens_and_periods(spark):
    notes = [{}, {"code": "P", "text": "preliminary"}]
    body = bls_body([("2024", "M01", "3.7", notes), ("2024", "M02", "3.9", None),
                     ("2024", "M03", "-", None), ("2024", "Q01", "1", None),
                     ("2024", "M13", "3.8", None), ("2024", "M04", "1,234", None)])
    out = _normalize(spark, [(1, "us", "CPI", "bls", body)],
                     [catalog_row("us", "CPI", "S1", "bls", "monthly")], "bls_monthly")
    assert sorted(out) == [0, 1, 2, 4, 5]  # Q01 is filtered out, positions kept
    assert (out[0]["date"], out[0]["value"]) == (dt.date(2024, 1, 1), Decimal("3.7000"))
    assert [tuple(n) for n in out[0]["footnotes"]] == [("P", "preliminary")]
    assert out[1]["footnotes"] is None
    assert out[2]["reject_reason"] == "missing"
    assert (out[4]["reject_reason"], out[4]["date"]) == ("bad_period", None)
    assert (out[5]["reject_reason"], out[5]["value"]) == ("bad_value", None)


def test_fred_tokens_and_rounding(spark):
    body = fred_body([("2024-02-01", "5.33"), ("2024-03-01", "."), ("2024-04-01", ""),
                      ("2024-05-01", "1.00005"), ("2024-13-01", "1"), ("2024-06-01", " ")])
    out = _normalize(spark, [(1, "us", "FF", "fred", body)],
                     [catalog_row("us", "FF", "FF", "fred", "monthly")], "fred_monthly")
    assert out[0]["value"] == Decimal("5.3300")
    assert out[1]["reject_reason"] == "missing"
    assert out[2]["reject_reason"] == "bad_value"
    assert out[3]["value"] == Decimal("1.0001")
    assert out[4]["reject_reason"] == "bad_period"
    assert out[5]["reject_reason"] == "missing"


def test_bea_quarterly_last_month_and_contract(spark):
    good = bea_body([("X", "2020Q1", "234"), ("X", "2020Q5", "1"), ("Y", "2020Q2", "023")])
    bad = bea_body([("X", "2020Q1", "234")], notes=False)
    rows = [(1, "us", "CA", "bea", good), (2, "us", "CA", "bea", bad)]
    cat = [catalog_row("us", "CA", "X", "bea", "QSA")]
    matched = api.matched_responses(responses(spark, rows), catalog(spark, cat))
    out = api.normalize_routes(matched, ["bea_quarterly"]).collect()
    by = {(r["response_id"], r["pos"]): r for r in out}
    assert by[(1, 0)]["date"] == dt.date(2020, 3, 1)
    assert by[(1, 1)]["reject_reason"] == "bad_period"
    assert by[(1, 2)]["value"] == Decimal("23.0000")  # series code not checked
    assert by[(2, None)]["reject_reason"] == "bad_payload"


def test_bea_monthly_keeps_catalog_code(spark):
    body = bea_body([("X", "2024M3", "1"), ("Z", "2024M4", "2"), ("X", "2024M13", "3"),
                     ("X", "2024M05", "NA")])
    out = _normalize(spark, [(1, "us", "GB", "bea", body)],
                     [catalog_row("us", "GB", "X", "bea", "M")], "bea_monthly")
    assert out[0]["date"] == dt.date(2024, 3, 1)
    assert 1 not in out
    assert out[2]["reject_reason"] == "bad_period"
    assert out[3]["reject_reason"] == "bad_value"  # 'NA' is not a token on this route


def test_status_classes(spark):
    rows = [(1, "us", "A", "bls", bls_body([], status="REQUEST_NOT_PROCESSED",
                                          message=["daily threshold reached"])),
            (2, "us", "A", "bls", bls_body([], status="REQUEST_FAILED", message=["nope"])),
            (3, "us", "B", "fred", json.dumps({"error_code": 400, "error_message": "bad"})),
            (4, "us", "C", "bea", json.dumps({"BEAAPI": {"Results": {"Error": {
                "APIErrorDescription": "unknown"}}}})),
            (5, "us", "C", "bea", '{"BEAAPI": '),
            (6, "us", "B", "fred", fred_body([]))]
    got = {r["response_id"]: (r["status"], r["message"])
           for r in status.response_status(responses(spark, rows)).collect()}
    assert got == {1: ("skipped", "daily threshold reached"), 2: ("error", "nope"),
                   3: ("error", "bad"), 4: ("error", "unknown"), 5: ("bad_payload", None),
                   6: ("success", None)}


def test_contract_names_first_missing_field(spark):
    rows = [(1, "us", "C", "bea", bea_body([("X", "2020Q1", "1")], notes=False)),
            (2, "us", "B", "fred", json.dumps({"observations": [{"date": "2024-01-01"}]})),
            (3, "us", "B", "fred", json.dumps({"observations": [], "extra": 1}))]
    got = {r["response_id"]: (r["valid"], r["missing"])
           for r in status.payload_contract(responses(spark, rows)).collect()}
    assert got == {1: (False, "BEAAPI.Results.Notes"), 2: (False, "observations.value"),
                   3: (True, None)}


def test_checksum_ignores_key_order_not_values(spark):
    a = '{"b": 1, "a": [1, 2, {"y": "x", "z": null}]}'
    b = '{\n  "a": [1, 2, {"z": null, "y": "x"}],\n  "b": 1\n}'
    c = '{"b": 2, "a": [1, 2, {"y": "x", "z": null}]}'
    df = spark.createDataFrame([(a,), (b,), (c,), ("{oops",)], "body string")
    sums = [r[0] for r in df.select(payload_checksum(F.col("body"))).collect()]
    assert sums[0] == sums[1] != sums[2] and sums[3] is None and len(sums[0]) == 64


def test_dispatch_unrouted_and_custom_route(spark):
    body = fred_body([("2024-02-01", "1")])
    rows = [(1, "us", "W", "fred", body)]
    cat = [catalog_row("us", "W", "W", "fred", "Weekly")]
    resp, cats = responses(spark, rows), catalog(spark, cat)
    matched = api.matched_responses(resp, cats)
    plain = dispatch.normalize_api(matched).collect()
    assert [r["reject_reason"] for r in plain] == ["no_route"]
    routes = dispatch.Normalizers()
    routes.register("fred", "Weekly", lambda m: api.normalize_routes(
        m.withColumn("freq", F.lit("weekly")), ["fred_weekly"]))
    custom = dispatch.normalize_api(matched, routes).collect()
    assert [(r["reject_reason"], float(r["value"])) for r in custom] == [(None, 1.0)]
