"""Calendar-aligned change metrics over the staging table.

A series is (country, indicator, method). Comparisons are by calendar month
(``month_index``), never by row position: a missing month gives NULL rather
than bridging to an earlier row. All lags of one series are computed by one
window node over one shuffle by series; a series holds one row per period,
so its size is bounded by its history, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statvault.functions.periods import month_index
from statvault.operators.sequence import join_null_safe

SERIES = ["country", "indicator", "method"]
VALUE_TYPE = "decimal(20,4)"
MART_COLUMNS = ["id", "date", "year", "source", "code", "indicator", "country", "category",
                "value", "prev_value", "final_metric", "frequency", "method", "unit",
                "description", "processed"]
# Methods whose final metric the mart computes; wow, qoq and 3m_avg stay NULL.
MART_METHODS = ("net", "mom", "yoy", "raw")


def _months_window():
    return Window.partitionBy(*SERIES).orderBy("_month_idx")


def _value_months_back(n: int) -> Column:
    """Value of the series' latest-dated row exactly ``n`` months earlier (ties: largest value)."""
    frame = _months_window().rangeBetween(-n, -n)
    return F.max(F.struct("date", "value")).over(frame)["value"].cast(VALUE_TYPE)


def with_month_index(staging: DataFrame) -> DataFrame:
    return staging.withColumn("_month_idx", month_index(F.col("date")))


def pct_change(value: Column, base: Column) -> Column:
    """(value - base) * 100 / base, exact on decimals, NULL for a zero or NULL base."""
    return ((value - base) * 100 / F.nullif(base, F.lit(0).cast(VALUE_TYPE))).cast("double")


def net_change_of(value: Column, base: Column) -> Column:
    return (value - base).cast("double")


def calendar_lag(staging: DataFrame) -> DataFrame:
    """Staging rows with prev_month_value and prev_year_value (calendar months 1 and 12 back)."""
    return (with_month_index(staging)
            .withColumn("prev_month_value", _value_months_back(1))
            .withColumn("prev_year_value", _value_months_back(12))
            .drop("_month_idx"))


def with_compared_row(staging: DataFrame) -> DataFrame:
    """Staging rows with prev_id, the row whose value is their prev_value in the mart (ties: smallest id)."""
    def id_months_back(n: int) -> Column:
        frame = _months_window().rangeBetween(-n, -n)
        return -F.max(F.struct("date", "value", (-F.col("id")).alias("id"))).over(frame)["id"]

    method = F.col("method")
    found = F.when(method.isin("net", "mom"), id_months_back(1)).when(method == "yoy", id_months_back(12))
    return with_month_index(staging).withColumn("prev_id", found).drop("_month_idx")


def final_metric_of(method: Column, value: Column, prev_value: Column) -> Column:
    return (F.when(method == "net", net_change_of(value, prev_value))
            .when(method.isin("mom", "yoy"), pct_change(value, prev_value))
            .when(method == "raw", value.cast("double")))


def prev_value_of(method: Column, prev_month: Column, prev_year: Column) -> Column:
    return (F.when(method.isin("net", "mom"), prev_month)
            .when(method == "yoy", prev_year)
            .cast(VALUE_TYPE))


def with_final_metric(lagged: DataFrame) -> DataFrame:
    """prev_value and final_metric chosen by method, from calendar_lag's columns."""
    method, value = F.col("method"), F.col("value")
    return (lagged
            .withColumn("prev_value", prev_value_of(method, F.col("prev_month_value"),
                                                    F.col("prev_year_value")))
            .withColumn("final_metric", final_metric_of(method, value, F.col("prev_value"))))


def build_mart(staging: DataFrame) -> DataFrame:
    """The metrics mart: one row per staging row with prev_value and final_metric."""
    return with_final_metric(calendar_lag(staging)).select(*MART_COLUMNS)


def order_mart(mart: DataFrame) -> DataFrame:
    """The mart newest date first, then by id, so that a date with many rows can be split."""
    return mart.orderBy(F.col("date").desc(), "id")


def mart_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of the mart ``after`` that are new, or whose value or prev_value isn't that of ``before``.

    Both marts have one row per ``key``, where null equals null. A revised value also changes
    the rows that are compared with it, so these are listed too.
    """
    compared = ["value", "prev_value", "final_metric"]
    old = before.select(*key, *[F.col(c).alias(f"old_{c}") for c in compared],
                        F.lit(True).alias("_stored"))
    paired = join_null_safe(after, old, key, "left")
    same = (F.col("value").eqNullSafe(F.col("old_value"))
            & F.col("prev_value").eqNullSafe(F.col("old_prev_value")))
    change = F.when(F.col("_stored").isNull(), "insert").when(~same, "update")
    columns = [c for name in compared for c in (f"old_{name}", name)]
    return (paired.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*key, "indicator", "method", "change", *columns))


def final_metric(staging: DataFrame) -> DataFrame:
    return build_mart(staging).select("id", "method", "prev_value", "final_metric")


def net_change(staging: DataFrame) -> DataFrame:
    lagged = calendar_lag(staging)
    return lagged.select("id", net_change_of(F.col("value"), F.col("prev_month_value"))
                         .alias("net_change"))


def pct_change_mom(staging: DataFrame) -> DataFrame:
    lagged = calendar_lag(staging)
    return lagged.select("id", pct_change(F.col("value"), F.col("prev_month_value"))
                         .alias("pct_change_mom"))


def pct_change_yoy(staging: DataFrame) -> DataFrame:
    lagged = calendar_lag(staging)
    return lagged.select("id", pct_change(F.col("value"), F.col("prev_year_value"))
                         .alias("pct_change_yoy"))


def pct_change_qoq(staging: DataFrame) -> DataFrame:
    """Extension: percent change against the series three calendar months earlier."""
    df = with_month_index(staging).withColumn("_p", _value_months_back(3))
    return df.select("id", pct_change(F.col("value"), F.col("_p")).alias("pct_change_qoq"))


def pct_change_wow(staging: DataFrame) -> DataFrame:
    """Extension: percent change against the series' row dated exactly seven days earlier."""
    days = Window.partitionBy(*SERIES).orderBy("_day").rangeBetween(-7, -7)
    df = staging.withColumn("_day", F.unix_date(F.col("date")))
    df = df.withColumn("_p", F.max("value").over(days))
    return df.select("id", pct_change(F.col("value"), F.col("_p")).alias("pct_change_wow"))


def three_month_avg(staging: DataFrame) -> DataFrame:
    """Extension: mean of this and the two previous calendar months, when all three exist."""
    df = (with_month_index(staging)
          .withColumn("_v1", _value_months_back(1))
          .withColumn("_v2", _value_months_back(2)))
    total = F.col("value") + F.col("_v1") + F.col("_v2")
    return df.select("id", (total / 3).cast("double").alias("three_month_avg"))


def _prior_join(staging: DataFrame, months: int) -> DataFrame:
    cur = with_month_index(staging).select(*SERIES, "_month_idx", "id", "date", "value")
    prev = with_month_index(staging).select(
        *SERIES, (F.col("_month_idx") + months).alias("_month_idx"),
        F.col("id").alias("prev_id"), F.col("date").alias("prev_date"),
        F.col("value").alias("prev_value"))
    joined = cur.join(prev, on=[*SERIES, "_month_idx"], how="left")
    return joined.select("id", "prev_id", "date", "prev_date", "value", "prev_value")


def prior_month_join(staging: DataFrame) -> DataFrame:
    """Every row paired with every same-series row of the previous calendar month."""
    return _prior_join(staging, 1)


def prior_year_join(staging: DataFrame) -> DataFrame:
    """Every row paired with every same-series row of the same month a year earlier."""
    return _prior_join(staging, 12)


def mart_fanout_audit(staging: DataFrame) -> DataFrame:
    """Per series, the rows the two self-joins produce against one row per staging row.

    Counted from per-month row counts, so no pair is materialised: a row of
    month m meets count(m-1) rows in the month join and count(m-12) in the
    year join.
    """
    per_month = (with_month_index(staging).groupBy(*SERIES, "_month_idx")
                 .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*SERIES).orderBy("_month_idx")
    per_month = (per_month
                 .withColumn("_m", F.coalesce(F.sum("_n").over(w.rangeBetween(-1, -1)), F.lit(0)))
                 .withColumn("_y", F.coalesce(F.sum("_n").over(w.rangeBetween(-12, -12)), F.lit(0))))
    m1 = F.greatest(F.col("_m"), F.lit(1))
    y1 = F.greatest(F.col("_y"), F.lit(1))
    out = per_month.groupBy(*SERIES).agg(
        F.sum("_n").alias("staging_rows"),
        F.sum(F.col("_n") * m1).alias("month_join_rows"),
        F.sum(F.col("_n") * y1).alias("year_join_rows"),
        F.sum(F.col("_n") * m1 * y1).alias("both_join_rows"))
    out = out.withColumn("extra_rows", F.col("both_join_rows") - F.col("staging_rows"))
    return out.select(*SERIES, *[F.col(c).cast("bigint") for c in
                                 ("staging_rows", "month_join_rows", "year_join_rows",
                                  "both_join_rows", "extra_rows")])


# Reference SQL (DuckDB dialect) for the mart, written as the calendar self-joins.
MART_REFERENCE_SQL = """
WITH s AS (
  SELECT *, year(date) * 12 + month(date) AS mi FROM staging
), last_day AS (
  SELECT country, indicator, method, mi, max(date) AS d FROM s GROUP BY ALL
), pm AS (
  SELECT s.country, s.indicator, s.method, s.mi, max(s.value) AS v
  FROM s JOIN last_day l ON l.country = s.country AND l.indicator = s.indicator
    AND l.method = s.method AND l.mi = s.mi AND l.d = s.date
  GROUP BY ALL
), base AS (
  SELECT s.*, m.v AS prev_month_value, y.v AS prev_year_value
  FROM s
  LEFT JOIN pm m ON m.country = s.country AND m.indicator = s.indicator
    AND m.method = s.method AND m.mi = s.mi - 1
  LEFT JOIN pm y ON y.country = s.country AND y.indicator = s.indicator
    AND y.method = s.method AND y.mi = s.mi - 12
), chosen AS (
  SELECT *, CASE WHEN method IN ('net', 'mom') THEN prev_month_value
                 WHEN method = 'yoy' THEN prev_year_value END AS prev_value
  FROM base
)
SELECT id, date, year, source, code, indicator, country, category, value,
       CAST(prev_value AS DECIMAL(20,4)) AS prev_value,
       CASE WHEN method = 'net' THEN CAST(value - prev_value AS DOUBLE)
            WHEN method IN ('mom', 'yoy')
              THEN (value - prev_value) * 100.0 / NULLIF(prev_value, 0)
            WHEN method = 'raw' THEN CAST(value AS DOUBLE) END AS final_metric,
       frequency, method, unit, description, processed
FROM chosen
"""


# Reference SQL (DuckDB dialect) for the other staging metrics, from one lag table.
_LAGS_CTE = """
WITH s AS (
  SELECT *, year(date) * 12 + month(date) AS mi FROM staging
), last_day AS (
  SELECT country, indicator, method, mi, max(date) AS d FROM s GROUP BY ALL
), pm AS (
  SELECT s.country, s.indicator, s.method, s.mi, max(s.value) AS v
  FROM s JOIN last_day l ON l.country = s.country AND l.indicator = s.indicator
    AND l.method = s.method AND l.mi = s.mi AND l.d = s.date
  GROUP BY ALL
), lags AS (
  SELECT s.id, s.date, s.value, s.mi, s.country, s.indicator, s.method,
         m1.v AS v1, m2.v AS v2, m3.v AS v3, m12.v AS v12
  FROM s
  LEFT JOIN pm m1 ON m1.country = s.country AND m1.indicator = s.indicator
    AND m1.method = s.method AND m1.mi = s.mi - 1
  LEFT JOIN pm m2 ON m2.country = s.country AND m2.indicator = s.indicator
    AND m2.method = s.method AND m2.mi = s.mi - 2
  LEFT JOIN pm m3 ON m3.country = s.country AND m3.indicator = s.indicator
    AND m3.method = s.method AND m3.mi = s.mi - 3
  LEFT JOIN pm m12 ON m12.country = s.country AND m12.indicator = s.indicator
    AND m12.method = s.method AND m12.mi = s.mi - 12
)
"""

CALENDAR_LAG_REFERENCE_SQL = _LAGS_CTE + """
SELECT id, CAST(v1 AS DECIMAL(20,4)) AS prev_month_value,
       CAST(v12 AS DECIMAL(20,4)) AS prev_year_value FROM lags
"""
NET_CHANGE_REFERENCE_SQL = _LAGS_CTE + """
SELECT id, CAST(value - v1 AS DOUBLE) AS net_change FROM lags
"""
PCT_CHANGE_MOM_REFERENCE_SQL = _LAGS_CTE + """
SELECT id, (value - v1) * 100.0 / NULLIF(v1, 0) AS pct_change_mom FROM lags
"""
PCT_CHANGE_YOY_REFERENCE_SQL = _LAGS_CTE + """
SELECT id, (value - v12) * 100.0 / NULLIF(v12, 0) AS pct_change_yoy FROM lags
"""
PCT_CHANGE_QOQ_REFERENCE_SQL = _LAGS_CTE + """
SELECT id, (value - v3) * 100.0 / NULLIF(v3, 0) AS pct_change_qoq FROM lags
"""
THREE_MONTH_AVG_REFERENCE_SQL = _LAGS_CTE + """
SELECT id, CAST((value + v1 + v2) AS DOUBLE) / 3 AS three_month_avg FROM lags
"""
FINAL_METRIC_REFERENCE_SQL = """
SELECT id, method, prev_value, final_metric FROM (""" + MART_REFERENCE_SQL + """)
"""
PCT_CHANGE_WOW_REFERENCE_SQL = """
WITH p AS (
  SELECT a.id, max(b.value) AS v
  FROM staging a LEFT JOIN staging b ON b.country = a.country
    AND b.indicator = a.indicator AND b.method = a.method AND b.date = a.date - 7
  GROUP BY a.id
)
SELECT s.id, (s.value - p.v) * 100.0 / NULLIF(p.v, 0) AS pct_change_wow
FROM staging s JOIN p ON p.id = s.id
"""


def _prior_join_sql(months: int) -> str:
    return f"""
SELECT a.id, b.id AS prev_id, a.date, b.date AS prev_date, a.value, b.value AS prev_value
FROM staging a LEFT JOIN staging b ON b.country = a.country AND b.indicator = a.indicator
  AND b.method = a.method
  AND year(b.date) * 12 + month(b.date) = year(a.date) * 12 + month(a.date) - {months}
"""


PRIOR_MONTH_JOIN_REFERENCE_SQL = _prior_join_sql(1)
PRIOR_YEAR_JOIN_REFERENCE_SQL = _prior_join_sql(12)
MART_FANOUT_AUDIT_REFERENCE_SQL = """
WITH s AS (SELECT *, year(date) * 12 + month(date) AS mi FROM staging),
c AS (SELECT country, indicator, method, mi, count(*) AS n FROM s GROUP BY ALL),
r AS (
  SELECT s.country, s.indicator, s.method,
         greatest(coalesce(m.n, 0), 1) AS mm, greatest(coalesce(y.n, 0), 1) AS yy
  FROM s
  LEFT JOIN c m ON m.country = s.country AND m.indicator = s.indicator
    AND m.method = s.method AND m.mi = s.mi - 1
  LEFT JOIN c y ON y.country = s.country AND y.indicator = s.indicator
    AND y.method = s.method AND y.mi = s.mi - 12
)
SELECT country, indicator, method, count(*) AS staging_rows, sum(mm) AS month_join_rows,
       sum(yy) AS year_join_rows, sum(mm * yy) AS both_join_rows,
       sum(mm * yy) - count(*) AS extra_rows
FROM r GROUP BY ALL
"""
