"""Physical-plan properties the jobs rely on for scale."""

import contextlib
import io
import re

from statvault.operators import api, dispatch, metrics, vintages
from statvault.plans.tables import Tables
from statvault.sources import tables as sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _shuffles(plan: str) -> list[str]:
    """Detail blocks of the plan's hash-partitioning exchanges."""
    return [block for block in plan.split("\n\n")
            if re.match(r"\(\d+\) Exchange", block.strip()) and "hashpartitioning" in block]


def test_mart_lags_share_one_shuffle(spark, sf001):
    plan = _plan(metrics.build_mart(spark.read.parquet(f"{sf001}/staging.parquet")))
    assert len(_shuffles(plan)) == 1


def test_store_scan_pushes_filters(spark, sf001):
    df = sources.scan_raw_responses(spark.read.parquet(f"{sf001}/responses.parquet"),
                                    country="norfen", sources=["fred"])
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(country), IsNotNull(source), EqualTo(country,norfen)" in plan


def test_api_parsing_stays_in_the_jvm(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(api.normalize_routes(api.matched_responses(t.responses, t.catalog)))
    assert not any(node in plan for node in PYTHON_NODES)


def test_latest_vintage_does_not_shuffle_bodies(spark, sf001):
    t = Tables(spark, sf001)
    rows = vintages.ingest_api_responses(t.responses, t.catalog, distinct=False)
    plan = _plan(vintages.latest_raw_vintage(rows))
    # The shuffles that pick the newest vintage per series carry key columns only;
    # bodies move only for the one chosen response per series.
    picks = [b for b in _shuffles(plan) if "hashpartitioning(code_name" in b]
    assert len(picks) == 2 and all("body" not in b for b in picks)


def test_responses_are_scanned_once_for_all_routes(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(dispatch.normalize_api(api.matched_responses(t.responses, t.catalog)))
    assert len(re.findall(r"Location: .*responses\.parquet", plan)) == 1


def test_parsed_points_are_not_shuffled(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(dispatch.normalize_api(api.matched_responses(t.responses, t.catalog)))
    generated = re.findall(r"\((\d+)\) Generate", plan)
    assert generated
    # Nodes are numbered from the scans up: no exchange comes after the points are made.
    assert all(int(n) < int(generated[0]) for n in re.findall(r"\((\d+)\) Exchange", plan))
