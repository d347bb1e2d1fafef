"""Gaps in staged history: which calendar periods of a series have no value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAGED_SERIES = ["source", "code", "country", "frequency"]
# The calendar unit of each frequency, and how far its periods are apart.
PERIODS = {"weekly": ("week", "7 days"), "monthly": ("month", "1 month"), "M": ("month", "1 month"),
           "quarterly": ("quarter", "3 months"), "QSA": ("quarter", "3 months"), "annual": ("year", "1 year")}


def period_start(date: Column, frequency: Column) -> Column:
    """First day of the period of ``frequency`` that holds ``date`` (weeks start on Monday), else NULL."""
    found = F.lit(None).cast("date")
    for name, (unit, _) in PERIODS.items():
        found = F.when(frequency == name, F.trunc(date, unit)).otherwise(found)
    return found


def missing_periods(staging: DataFrame) -> DataFrame:
    """Periods without a value between each series' first and last staged date.

    Returns the series' source, code, country and frequency, and period_start. Rows with a null
    value still count for the first and last date. Frequencies without a calendar period are left out.
    """
    periods = staging.withColumn("period_start", period_start(F.col("date"), F.col("frequency"))).where(
        "period_start is not null")
    every = F.array().cast("array<date>")
    for name, (_, step) in PERIODS.items():
        every = F.when(F.col("frequency") == name, F.sequence("first", "last", F.expr(f"interval {step}"))).otherwise(every)
    spans = periods.groupBy(*STAGED_SERIES).agg(F.min("period_start").alias("first"), F.max("period_start").alias("last"))
    filled = periods.where("value is not null").select(*STAGED_SERIES, "period_start").distinct()
    return spans.select(*STAGED_SERIES, F.explode(every).alias("period_start")).join(
        filled, [*STAGED_SERIES, "period_start"], "left_anti")


def backfill_plan(staging: DataFrame, parsed: DataFrame) -> DataFrame:
    """:func:`missing_periods` with in_store: whether a stored release has a value for the period.

    ``parsed`` are the rows that all stored releases give (``dispatch.normalize_dispatch``). What is
    not in store must be fetched again.
    """
    stored = parsed.where("reject_reason is null").select(
        "source", F.col("code_name").alias("code"), "country", F.col("freq").alias("frequency"),
        period_start(F.col("date"), F.col("freq")).alias("period_start")).distinct()
    return missing_periods(staging).join(stored.withColumn("in_store", F.lit(True)), [*STAGED_SERIES, "period_start"],
                                         "left").withColumn("in_store", F.coalesce("in_store", F.lit(False)))
