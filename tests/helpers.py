"""Small helpers shared by the tests."""

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import Row

STAGING_DDL = ("id bigint, date date, year int, source string, code string, indicator string, "
               "value decimal(20,4), country string, category string, frequency string, "
               "method string, sheet_name string, unit string, "
               "footnotes_note array<struct<ref:string,text:string>>, description string, "
               "processed timestamp")


def staging_rows(spark, rows):
    """Staging DataFrame from (id, date, value, method[, indicator]) tuples of one series."""
    out = []
    for r in rows:
        rid, day, value, method = r[:4]
        indicator = r[4] if len(r) > 4 else "CPI"
        d = dt.date.fromisoformat(day)
        v = None if value is None else Decimal(str(value))
        out.append((rid, d, d.year, "bls", "C1", indicator, v, "norland", "price", "monthly",
                    method, None, "%", None, "test series", dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(out, STAGING_DDL)


def duck_from_parquet(root, names):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, Row):
        return normalise(value.asDict(recursive=True))
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def as_bag(rows):
    """Rows as a sorted list of normalised tuples (order-free comparison)."""
    out = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def spark_bag(df):
    return as_bag([tuple(r) for r in df.collect()])


def duck_bag(con, sql, columns):
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return as_bag([tuple(row[i] for i in idx) for row in rel.fetchall()])
