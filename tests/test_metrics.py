import pytest
from helpers import duck_bag, duck_from_parquet, spark_bag, staging_rows
from pyspark.sql import functions as F

from statvault.operators import metrics
from statvault.plans import jobs
from statvault.plans.store import Run

SERIES = [  # (id, date, value): one monthly series with gaps and zero bases
    (1, "2023-01-01", 100), (2, "2023-02-01", 110), (3, "2023-04-01", 0),
    (4, "2023-05-01", 50), (5, "2024-01-01", 120), (6, "2024-02-01", 90),
    (7, "2024-04-01", 30),
]


def _mart(spark, method):
    df = staging_rows(spark, [(i, d, v, method) for i, d, v in SERIES])
    return {r["id"]: r for r in metrics.build_mart(df).collect()}


def test_net_change_skips_gaps(spark):
    mart = _mart(spark, "net")
    assert [mart[i]["final_metric"] for i in range(1, 8)] == [None, 10.0, None, -0.0 + 50.0,
                                                              None, -30.0, None]


def test_mom_zero_base_is_null(spark):
    mart = _mart(spark, "mom")
    assert mart[2]["final_metric"] == pytest.approx(10.0)
    assert mart[4]["final_metric"] is None  # base 0
    assert mart[6]["final_metric"] == pytest.approx(-25.0)


def test_yoy_against_same_month(spark):
    mart = _mart(spark, "yoy")
    assert mart[5]["final_metric"] == pytest.approx(20.0)
    assert mart[6]["final_metric"] == pytest.approx(-18.181818, rel=1e-6)
    assert mart[7]["final_metric"] is None  # a year earlier is missing


def test_other_methods_are_null_and_raw_is_value(spark):
    assert all(r["final_metric"] is None for r in _mart(spark, "qoq").values())
    raw = _mart(spark, "raw")
    assert raw[3]["final_metric"] == 0.0 and raw[3]["prev_value"] is None


def test_latest_date_in_month_wins_and_ties_take_largest(spark):
    rows = [(1, "2024-01-03", 5, "net"), (2, "2024-01-24", 7, "net"), (3, "2024-01-24", 9, "net"),
            (4, "2024-02-07", 10, "net")]
    lag = {r["id"]: r for r in metrics.calendar_lag(staging_rows(spark, rows)).collect()}
    assert float(lag[4]["prev_month_value"]) == 9.0


def test_three_month_avg_and_qoq(spark):
    rows = [(1, "2024-01-01", 3, "3m_avg"), (2, "2024-02-01", 6, "3m_avg"),
            (3, "2024-03-01", 9, "3m_avg"), (4, "2024-05-01", 1, "3m_avg")]
    df = staging_rows(spark, rows)
    avg = dict(metrics.three_month_avg(df).collect())
    assert avg == {1: None, 2: None, 3: 6.0, 4: None}
    qoq = dict(metrics.pct_change_qoq(df).collect())
    assert qoq[4] == pytest.approx(-83.333333) and qoq[1] is None


def test_wow_exactly_seven_days(spark):
    rows = [(1, "2024-01-06", 100, "wow"), (2, "2024-01-13", 110, "wow"),
            (3, "2024-01-21", 121, "wow")]
    wow = dict(metrics.pct_change_wow(staging_rows(spark, rows)).collect())
    assert wow[2] == pytest.approx(10.0) and wow[3] is None and wow[1] is None


def test_prior_joins_keep_fanout(spark):
    rows = [(1, "2024-01-06", 1, "raw"), (2, "2024-01-13", 2, "raw"),
            (3, "2024-02-03", 3, "raw"), (4, "2024-02-10", 4, "raw")]
    df = staging_rows(spark, rows)
    joined = metrics.prior_month_join(df)
    assert joined.count() == 2 + 4
    audit = metrics.mart_fanout_audit(df).collect()[0]
    assert (audit["staging_rows"], audit["month_join_rows"], audit["extra_rows"]) == (4, 6, 2)


def test_mart_matches_reference_sql(spark, sf001):
    staging = spark.read.parquet(f"{sf001}/staging.parquet")
    got = spark_bag(metrics.build_mart(staging).select("id", "prev_value", "final_metric"))
    con = duck_from_parquet(sf001, ["staging"])
    want = duck_bag(con, metrics.MART_REFERENCE_SQL, ["id", "prev_value", "final_metric"])
    assert got == want


def test_mart_changes_lists_revised_rows_and_those_compared_with_them(spark):
    stored = staging_rows(spark, [(1, "2024-01-01", 100, "mom"), (2, "2024-02-01", 110, "mom"),
                                  (3, "2024-03-01", 120, "mom"), (4, "2024-06-01", None, "mom")])
    landed = staging_rows(spark, [(0, "2024-01-01", 105, "mom"), (0, "2024-03-01", 120, "mom"),
                                  (0, "2024-04-01", 130, "mom")])
    updates = landed.drop("id", "processed").select(
        "*", F.lit("2024-05-01").cast("timestamp").alias("load_at"), F.lit(0).alias("pos"))
    run = Run(spark, "test_mart_changes")
    found = jobs.mart_changes(stored, updates, run)
    rows = [(r.date.month, r.change, r.old_value, r.value, r.old_prev_value, r.prev_value)
            for r in found.orderBy("date").collect()]
    assert rows == [(1, "update", 100, 105, None, None), (2, "update", 110, 110, 100, 105),
                    (4, "insert", None, 130, None, 120)]
    again = jobs.mart_changes(spark.read.parquet(run.table("staging")), updates,
                              Run(spark, "test_mart_changes"))
    assert again.count() == 0
