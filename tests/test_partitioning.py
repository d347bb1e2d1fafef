"""Results do not depend on how the inputs are partitioned."""

import pytest
from pyspark.sql import functions as F

from helpers import spark_bag
from statvault.operators import api, dispatch
from statvault.plans import jobs, store
from statvault.plans.tables import Tables


def _tables(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


def test_parsing_ignores_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    responses = _tables(spark, root, "responses")
    catalog = _tables(spark, root, "catalog")
    cols = [c for c in api.OBS_COLUMNS if c != "footnotes"]
    a = jobs.all_observations(responses.repartition(1), catalog).select(*cols)
    b = jobs.all_observations(responses.repartition(6, "load_at"), catalog).select(*cols)
    assert spark_bag(a) == spark_bag(b)


def test_tasks_that_parse_grow_with_the_bodies(spark, sf0001, monkeypatch):
    landed = spark.read.parquet(f"{sf0001}/responses.parquet").dropDuplicates(["response_id"])
    size = landed.agg(F.sum(F.octet_length("body"))).first()[0]
    monkeypatch.setattr(api, "TASK_BYTES", size // 20)
    for rows in (landed, landed.union(landed)):
        once = api.each_response_once(rows)
        assert once.rdd.getNumPartitions() >= 20 and once.count() == landed.count()


# Jobs whose groups of parsed points grow with the landed responses.
SIZED = {
    "trace_metrics": lambda t, run: jobs.trace_metrics(t, dispatch.normalize_dispatch(
        t.responses, t.catalog, t.manifest, t.csv_files, t.sheet_cells), run),
    "payload_drift": lambda t, run: jobs.payload_drift(t.responses, run),
    "first_published_metrics": jobs.first_published_metrics,
    "backtest_panel": jobs.backtest_panel,
    "vintage_retention": jobs.vintage_retention,
    "revision_summary": jobs.revision_summary,
}


@pytest.mark.parametrize("name", SIZED)
def test_tasks_that_group_points_grow_with_the_bodies(spark, sf0001, monkeypatch, name):
    t, setting, used = Tables(spark, sf0001), "spark.sql.shuffle.partitions", []
    size, before = t.responses.agg(F.sum(F.octet_length("body"))).first()[0], spark.conf.get(setting)
    monkeypatch.setattr(store, "BODY_BYTES", size // 20)

    class Watched(store.Run):
        def write(self, df, *args, **options):
            used.append(int(spark.conf.get(setting)))
            return super().write(df, *args, **options)

    SIZED[name](t, Watched(spark, name)).count()
    assert used and min(used) >= 20 and spark.conf.get(setting) == before
