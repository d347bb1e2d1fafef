"""From published metrics back to the landed releases that their values came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statvault.operators.metrics import with_compared_row

POINT = ["date", "source", "code", "country", "frequency"]


def trace_values(staging: DataFrame, rows: DataFrame) -> DataFrame:
    """Staging rows (id, series, date, value) with status, ref and load_at of the last release with that value.

    ``rows`` are parsed points with ``landed_at`` (``dispatch.with_landing``). Releases of a point follow
    each other by landing time, responses before files. ``current``: the last one has the staged
    value; ``superseded``: only earlier ones; ``contradicted``: none, or the staged value is NULL;
    ``unsourced``: no release has the point.
    """
    is_file = F.col("origin") == "file"
    place = F.struct(
        F.col("landed_at").alias("load_at"), is_file.alias("is_file"), F.col("response_id"),
        F.when(is_file, F.col("ref")).alias("file_path"), "pos", "value", "ref")
    values = rows.where("reject_reason is null").withColumnsRenamed({"code_name": "code", "freq": "frequency"}).groupBy(
        *POINT, "value").agg(F.max(place).alias("_match"))
    staged = ["id", "country", "indicator", "method", "date", "value"]
    traced = (staging.select(*staged, "source", "code", "frequency")
              .join(values.withColumnRenamed("value", "_found"), POINT, "left").groupBy(*staged)
              .agg(F.max("_match").alias("_last"), F.max(F.when(F.col("_found") == F.col("value"), F.col("_match"))).alias("_match")))
    status = (F.when(F.col("_last").isNull(), "unsourced").when(F.col("_match").isNull(), "contradicted")
              .when(F.col("_last.value") == F.col("value"), "current").otherwise("superseded"))
    return traced.select(*staged, status.alias("status"), F.col("_match.ref").alias("ref"),
                         F.col("_match.load_at").alias("load_at"))


def trace_metrics(traced: DataFrame) -> DataFrame:
    """Both values behind each metric: :func:`trace_values` of the row and of the one it is compared with."""
    compared = traced.select(F.col("id").alias("prev_id"), F.col("status").alias("prev_status"),
                             F.col("ref").alias("prev_ref"))
    return with_compared_row(traced).join(compared, "prev_id", "left").select(
        "id", "country", "indicator", "date", "value", "status", "ref", "load_at", "prev_id", "prev_status", "prev_ref")
