"""Vintage queries against brute-force Python over the same parsed observations."""

import datetime as dt
from pyspark.sql import functions as F
from statvault.plans import jobs, queries
from statvault.plans.store import Run
from statvault.plans.tables import Tables


def _kept(spark, root):
    t = Tables(spark, root)
    obs = jobs.all_observations(t.responses, t.catalog).where(F.col("reject_reason").isNull())
    return obs.select("country", "indicator", "date", "value", "response_id", "load_at",
                      "pos").collect()


def _per_vintage(rows):
    best = {}
    for r in rows:
        k = (r["country"], r["indicator"], r["date"], r["response_id"])
        if k not in best or r["pos"] > best[k]["pos"]:
            best[k] = r
    return best.values()


def test_end_to_end_second_run_changes_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    first = jobs.end_to_end(t, Run(spark, "e2e_test"))
    cols = ["date", "source", "code", "country", "frequency", "indicator", "value",
            "prev_value", "final_metric", "method"]
    a = sorted(tuple(r) for r in first.select(*cols).collect())
    second = jobs.end_to_end(t, Run(spark, "e2e_test"))
    assert a == sorted(tuple(r) for r in second.select(*cols).collect())
    keys = first.groupBy("date", "source", "code", "country", "frequency", "indicator").count()
    assert keys.where("count > 1").count() == 0


def test_observation_window_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    t = Tables(spark, root)
    kept = jobs.all_observations(t.responses, t.catalog).where(F.col("reject_reason").isNull())
    run_date = dt.date(2026, 6, 30)
    want = set()
    for r in kept.collect():
        d, y0, m0 = r["date"], r["start_year"], r["start_month"]
        if r["source"] in ("bls", "bea"):
            ok = (y0 is None or d.year >= y0) and d.year <= run_date.year
        elif r["source"] == "fred":
            ok = (y0 is None or d >= dt.date(y0, m0 or 1, 1)) and d <= run_date
        else:
            ok = True
        if ok:
            want.add((r["response_id"], r["category"], r["pos"]))
    got = {(r["response_id"], r["category"], r["pos"])
           for r in queries.within_window(kept, run_date).collect()}
    assert got == want


def test_release_calendar_brute_force(spark, data_dir):
    import statistics

    from statvault.functions.payloads import payload_checksum
    root = f"{data_dir}/odd"
    rows = (Tables(spark, root).responses
            .select("country", "indicator", "source", "load_at", "response_id",
                    payload_checksum(F.col("body")).alias("c")).collect())
    first = {}
    for r in rows:
        if r["c"] is None:
            continue
        k = (r["country"], r["indicator"], r["source"], r["c"])
        if k not in first or (r["load_at"], r["response_id"]) < first[k]:
            first[k] = (r["load_at"], r["response_id"])
    by_series = {}
    for (country, indicator, source, _), v in first.items():
        by_series.setdefault((country, indicator, source), []).append(v)
    want = {}
    for key, vals in by_series.items():
        vals.sort()
        gaps = [(b[0] - a[0]).total_seconds() / 86400 for a, b in zip(vals, vals[1:])]
        want[key] = (len(vals), vals[0][0], vals[-1][0],
                     round(statistics.median(gaps), 6) if gaps else None)
    got = {(r["country"], r["indicator"], r["source"]):
           (r["releases"], r["first_release"], r["last_release"],
            None if r["median_gap_days"] is None else round(r["median_gap_days"], 6))
           for r in queries.release_calendar(spark, root).collect()}
    assert got == want
