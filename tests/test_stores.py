import datetime as dt
from decimal import Decimal

from helpers import STAGING_DDL
from payloads import catalog, catalog_row, fred_body, responses
from statvault.operators import vintages
from statvault.plans import jobs

T0 = dt.datetime(2024, 1, 1)
UPDATES_DDL = ("date date, year int, source string, code string, indicator string, "
               "value decimal(20,4), country string, category string, frequency string, "
               "method string, sheet_name string, unit string, "
               "footnotes_note array<struct<ref:string,text:string>>, description string, "
               "load_at timestamp, pos int")


def test_raw_append_dedup_first_arrival_wins(spark):
    a, b = fred_body([("2024-01-01", "1")]), fred_body([("2024-01-01", "2")])
    a2 = a.replace(", ", ",   ")  # same content, other whitespace
    rows = [(1, "us", "X", "fred", a, T0), (2, "us", "X", "fred", b, T0 + dt.timedelta(1)),
            (3, "us", "X", "fred", a2, T0 + dt.timedelta(2)),
            (4, "us", "Y", "fred", a, T0 - dt.timedelta(1)), (5, "us", "Y", "fred", "{bad", T0)]
    got = vintages.raw_append_dedup(responses(spark, rows)).collect()
    assert sorted(r["response_id"] for r in got) == [2, 4]  # 4 is the earliest copy of a


def test_per_series_mode_skips_unchanged_vintages(spark):
    a, b = fred_body([("2024-01-01", "1")]), fred_body([("2024-01-01", "2")])
    rows = [(1, "us", "X", "fred", a, T0), (2, "us", "X", "fred", a, T0 + dt.timedelta(1)),
            (3, "us", "X", "fred", b, T0 + dt.timedelta(2)),
            (4, "us", "X", "fred", a, T0 + dt.timedelta(40)),
            (5, "us", "X", "fred", b, T0 + dt.timedelta(40))]
    cat = catalog(spark, [catalog_row("us", "X", "X", "fred", "monthly")])
    rows_df = vintages.ingest_api_responses(responses(spark, rows), cat)
    from statvault.operators.status import status_columns
    from pyspark.sql import functions as F
    rows_df = rows_df.withColumn("status", status_columns(F.col("body"), F.col("source"))[0])
    kept = jobs.first_bodies_per_series(rows_df).collect()
    assert sorted(r["response_id"] for r in kept) == [1, 3, 4]
    glob = jobs.first_bodies_global(rows_df).collect()
    assert sorted(r["response_id"] for r in glob) == [1, 3]


def _staging(spark, rows):
    out = [(i, d, d.year, "bls", "C", ind, Decimal(v) if v is not None else None, "us", "p",
            "monthly", m, None, "%", None, "d", T0) for i, d, ind, m, v in rows]
    return spark.createDataFrame(out, STAGING_DDL)


def _updates(spark, rows):
    out = [(d, d.year, "bls", "C", ind, Decimal(v) if v is not None else None, "us", "p",
            "monthly", m, None, "%", None, "d", load_at, pos) for d, ind, m, v, load_at, pos in rows]
    return spark.createDataFrame(out, UPDATES_DDL)
