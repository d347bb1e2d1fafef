"""Reports over the staging table: latest values, coverage and key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statvault.operators.staging import POINT_KEY, staging_upsert


def latest_observation(staging: DataFrame) -> DataFrame:
    """Per (country, indicator, code) the latest non-null value, its date and processed time.

    One aggregation: the maximum of (date, value, processed) over non-null
    rows is the latest date, its largest value and that row's latest
    processed time; it combines map-side, so a long series is no hot spot.
    """
    latest = (staging.where(F.col("value").isNotNull())
              .groupBy("country", "indicator", "code")
              .agg(F.max(F.struct("date", "value", "processed")).alias("_m")))
    return latest.select("country", "indicator", "code", F.col("_m.date").alias("date"),
                         F.col("_m.value").alias("value"), F.col("_m.processed").alias("processed"))


def series_coverage(catalog: DataFrame, staging: DataFrame) -> DataFrame:
    """Per catalog row: staged rows, NULL values and first and last staged date."""
    keys = ["country", "category", "indicator"]
    stats = staging.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    out = catalog.select(*keys).join(stats, on=keys, how="left")
    return out.select(*keys, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("null_values", F.lit(0)).cast("bigint").alias("null_values"),
                      "first_date", "last_date")


def code_collision_report(catalog: DataFrame, staging: DataFrame, updates: DataFrame,
                          run_ts) -> DataFrame:
    """Codes serving several indicators, with the dates each indicator loses.

    Under the default staging key (which leaves out the indicator) the
    first indicator stored for a (date, source, code, country, frequency)
    keeps the key; every other indicator's rows for that date are lost.
    """
    groups = ["source", "code_name", "country", "freq"]
    shared = (catalog.where(F.col("code_name").isNotNull())
              .groupBy(*groups)
              .agg(F.sort_array(F.collect_set("indicator")).alias("indicators"))
              .where(F.size("indicators") >= 2))
    members = shared.select(*groups, "indicators", F.explode("indicators").alias("indicator"))
    merged = staging_upsert(staging, updates, run_ts).select(
        *POINT_KEY, F.col("indicator").alias("_holder"))
    lost = (updates.select(*POINT_KEY, "indicator").distinct()
            .join(merged, on=list(POINT_KEY), how="inner")
            .where(F.col("_holder") != F.col("indicator"))
            .groupBy("source", "code", "country", "frequency", "indicator")
            .agg(F.countDistinct("date").alias("lost_dates")))
    out = members.select(F.col("source"), F.col("code_name").alias("code"), "country",
                         F.col("freq").alias("frequency"), "indicator", "indicators")
    out = out.join(lost, on=["source", "code", "country", "frequency", "indicator"], how="left")
    return out.select("source", "code", "country", "frequency", "indicator", "indicators",
                      F.coalesce("lost_dates", F.lit(0)).cast("bigint").alias("lost_dates"))


# Reference SQL (DuckDB dialect) for the staging reports.
LATEST_OBSERVATION_REFERENCE_SQL = """
SELECT country, indicator, code, date, value, processed FROM (
  SELECT *, row_number() OVER (PARTITION BY country, indicator, code
    ORDER BY date DESC, value DESC, processed DESC NULLS LAST) AS rn
  FROM staging WHERE value IS NOT NULL)
WHERE rn = 1
"""
SERIES_COVERAGE_REFERENCE_SQL = """
SELECT c.country, c.category, c.indicator, count(s.date) AS rows,
       count(s.date) FILTER (WHERE s.value IS NULL) AS null_values,
       min(s.date) AS first_date, max(s.date) AS last_date
FROM catalog c LEFT JOIN staging s ON s.country = c.country AND s.category = c.category
  AND s.indicator = c.indicator
GROUP BY c.country, c.category, c.indicator
"""
