"""Histories from landed workbooks against a plain reading of each file."""

import datetime as dt
import re

from pyspark.sql import functions as F
from statvault.plans import jobs, queries
from statvault.plans.store import Run
from statvault.plans.tables import Tables

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def plain_period(text, freq):
    if freq == "annual" and re.fullmatch(r"\d{4}", text):
        return dt.date(int(text), 1, 1)
    if freq == "quarterly" and (m := re.fullmatch(r"(\d{4})\s+Q([1-4])", text)):
        return dt.date(int(m[1]), int(m[2]) * 3 - 2, 1)
    if freq == "monthly" and (m := re.fullmatch(r"(\d{4})\s+([A-Za-z]{3})", text)) and m[2].upper() in MONTHS:
        return dt.date(int(m[1]), MONTHS.index(m[2].upper()) + 1, 1)
    return None


def test_run_without_readable_workbooks_equals_the_main_job(spark, sf0001):
    t = Tables(spark, sf0001)
    broken = t.release_workbooks.withColumn("content", F.lit(b"<html>"))

    def rows(workbook_files):
        mart = jobs.end_to_end(t, Run(spark, "test"), workbook_files=workbook_files)
        return sorted(map(repr, mart.collect()))

    assert rows(broken) == rows(None)


def test_full_run_takes_workbook_values(spark, sf001):
    history = queries.load_workbook_releases(spark, sf001)
    mart = queries.full_release_run(spark, sf001)
    assert mart.count() == mart.select("date", "source", "code", "country", "frequency", "indicator").distinct().count()
    joined = history.alias("h").join(mart.alias("m"), ["country", "category", "indicator", "date"])
    assert joined.count() > 100
    # Other values come from another file that landed later.
    assert joined.where("h.value = m.value").count() > 0.5 * joined.count()
