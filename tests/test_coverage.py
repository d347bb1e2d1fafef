"""Missing periods and payload fields against plain walks."""

import datetime as dt
import json

from statvault.operators import coverage
from statvault.plans import queries
from statvault.plans.store import Run


def plain_start(day, frequency):
    if frequency == "weekly":
        return day - dt.timedelta(days=day.weekday())
    months = {"monthly": 1, "M": 1, "quarterly": 3, "QSA": 3, "annual": 12}.get(frequency)
    return months and dt.date(day.year, (day.month - 1) // months * months + 1, 1)


def plain_plan(staging, stored):
    series, filled = {}, set()
    for r in staging.collect():
        start = plain_start(r.date, r.frequency)
        if start:
            key = r.source, r.code, r.country, r.frequency
            series.setdefault(key, set()).add(start)
            if r.value is not None:
                filled.add((*key, start))
    expected = {}
    for key, starts in series.items():
        day = min(starts)
        while day <= max(starts):
            if plain_start(day, key[3]) == day and (*key, day) not in filled:
                expected[*key, day] = (*key, day) in stored
            day += dt.timedelta(days=1)
    return expected


def test_backfill_plan(spark, sf001):
    """On the table as it is, and with a third of its rows taken out to make more gaps."""
    staging = spark.read.parquet(f"{sf001}/staging.parquet")
    thinned = staging.where("pmod(xxhash64(id), 3) > 0")
    parsed = queries.normalize_dispatch(spark, sf001)
    stored = {(r.source, r.code_name, r.country, r.freq, plain_start(r.date, r.freq))
              for r in parsed.where("reject_reason is null").collect()}
    for table, plan in [(staging, queries.backfill_plan(spark, sf001)), (thinned, coverage.backfill_plan(thinned, parsed))]:
        rows = plan.collect()
        found = {(r.source, r.code, r.country, r.frequency, r.period_start): r.in_store for r in rows}
        assert found == plain_plan(table, stored) and len(rows) == len(found) > 0
    assert len(found) > 100


def plain_fields(value, path=""):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    inside = ([(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict)
              else [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
    for name, v in inside:
        yield name, kinds.get(type(v), "number")
        yield from plain_fields(v, name)


def expected_fields(rows):
    seen = {}
    for r in {r.response_id: r for r in rows}.values():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        for field in set(plain_fields(body)):
            seen.setdefault((r.source, *field), []).append(r.load_at)
    return {k: (len(v), min(v), max(v)) for k, v in seen.items()}


def test_payload_drift(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/responses.parquet")
    found = queries.payload_drift(spark, sf001).collect()
    assert {(r.source, r.path, r.type): (r.responses, r.first_seen, r.last_seen) for r in found} == expected_fields(
        responses.collect())
