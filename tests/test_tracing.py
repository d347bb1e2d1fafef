"""Metrics traced to the releases behind them, against a plain Python version."""

import datetime as dt
from collections import defaultdict

from helpers import staging_rows
from payloads import catalog, catalog_row, fred_body, responses
from pyspark.sql import functions as F

from statvault.operators import api, dispatch, tracing
from statvault.plans import queries
from statvault.plans.tables import Tables


def test_trace_metrics(spark, sf0001):
    t = Tables(spark, sf0001)
    first = {}
    for r in t.manifest.collect():
        key = r.file_path, r.country, r.indicator
        first[key] = min(first.get(key, r.load_at), r.load_at)
    releases = defaultdict(list)
    landed = {r.response_id: r.load_at for r in t.responses.select("response_id", "load_at").collect()}
    for r in queries.normalize_dispatch(spark, sf0001).where("reject_reason is null").collect():
        is_file = r.origin == "file"
        at = first[r.ref, r.country, r.indicator] if is_file else landed[int(r.ref)]
        releases[r.date, r.source, r.code_name, r.country, r.freq].append(
            ((at, is_file, r.ref if is_file else int(r.ref), r.pos, r.value), r.ref))
    stored = t.staging.collect()
    traces, months = {}, defaultdict(list)
    for s in stored:
        found = sorted(releases[s.date, s.source, s.code, s.country, s.frequency])
        same = [(place[0], ref) for place, ref in found if place[-1] == s.value]
        status = ("unsourced" if not found else "contradicted" if not same
                  else "current" if found[-1][0][-1] == s.value else "superseded")
        at, ref = same[-1] if same else (None, None)
        traces[s.id] = (status, ref, at)
        months[s.country, s.indicator, s.method, s.date.year * 12 + s.date.month].append(
            (s.date, s.value is not None, s.value or 0, -s.id))
    expected = {}
    for s in stored:
        back = {"net": 1, "mom": 1, "yoy": 12}.get(s.method, 0)
        earlier = months.get((s.country, s.indicator, s.method, s.date.year * 12 + s.date.month - back)) if back else None
        prev = -max(earlier)[-1] if earlier else None
        expected[s.id] = (*traces[s.id], prev, *(traces[prev][:2] if prev is not None else (None, None)))
    rows = queries.trace_metrics(spark, sf0001).collect()
    assert len(rows) == len(stored)
    assert {r.id: (r.status, r.ref, r.load_at, r.prev_id, r.prev_status, r.prev_ref) for r in rows} == expected
    assert {"current", "unsourced"} <= {r.status for r in rows}


def test_each_status(spark):
    """Made-up releases: January was revised, February never had the staged value."""
    cat = catalog(spark, [catalog_row("norland", "CPI", "C1", "bls", "monthly")]).withColumn("source", F.lit("fred"))
    resp = responses(spark, [
        (1, "norland", "CPI", "fred", fred_body([("2024-01-01", "1"), ("2024-02-01", "2"), ("2024-03-01", "3")])),
        (2, "norland", "CPI", "fred", fred_body([("2024-01-01", "9")]))])
    rows = dispatch.as_dispatch_rows(dispatch.normalize_api(api.matched_responses(resp, cat)), None)
    staged = staging_rows(spark, [(1, "2024-01-01", 1, "net"), (2, "2024-02-01", None, "net"), (3, "2024-03-01", 3, "net"),
                                  (4, "2024-04-01", 4, "net")]).withColumn("source", F.lit("fred"))
    traced = tracing.trace_metrics(tracing.trace_values(staged, rows.withColumn("landed_at", F.col("load_at"))))
    hour = dt.datetime(2024, 1, 1, 1)
    assert sorted((r.id, r.status, r.ref, r.load_at, r.prev_id, r.prev_status) for r in traced.collect()) == [
        (1, "superseded", "1", hour, None, None), (2, "contradicted", None, None, 1, "superseded"),
        (3, "current", "1", hour, 2, "contradicted"), (4, "unsourced", None, None, 3, "current")]
