"""Response classification and the providers' payload contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statvault.functions.payloads import as_variant, is_json_object, is_too_large, parse_body


def _get(v: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, path, kind)


def _classify(body: Column, source: Column, v: Column) -> Column:
    """struct(status, message) from the body's parsed VARIANT ``v``."""
    bls_status = _get(v, "$.status")
    bls_first = _get(v, "$.message[0]")
    bls_failed = bls_status.isNull() | (bls_status != "REQUEST_SUCCEEDED")
    fred_error = _get(v, "$.error_code", "variant").isNotNull()
    bea_err = _get(v, "$.BEAAPI.Results.Error", "variant")
    bea_error = bea_err.isNotNull() & ~F.is_variant_null(bea_err)
    is_object = body.rlike(r"^\s*\{") & v.isNotNull()
    status = (F.when(v.isNull() & is_too_large(body), F.lit("too_large"))
              .when(~is_object, F.lit("bad_payload"))
              .when((source == "bls") & bls_failed,
                    F.when(F.coalesce(bls_first.contains("daily threshold"), F.lit(False)),
                           F.lit("skipped")).otherwise(F.lit("error")))
              .when((source == "fred") & fred_error, F.lit("error"))
              .when((source == "bea") & bea_error, F.lit("error"))
              .otherwise(F.lit("success")))
    message = (F.when(status.isin("success", "bad_payload", "too_large"), F.lit(None).cast("string"))
               .when(source == "bls", bls_first)
               .when(source == "fred", _get(v, "$.error_message"))
               .when(source == "bea", _get(v, "$.BEAAPI.Results.Error.APIErrorDescription")))
    return F.struct(status.alias("status"), message.alias("message"))


def status_columns(body: Column, source: Column) -> tuple[Column, Column]:
    """(status, message) of a body: success, skipped, error, bad_payload or too_large.

    bls: a status other than REQUEST_SUCCEEDED is an error, or a quota skip
    when the first message mentions the daily threshold. fred: an error_code
    member is an error. bea: a non-null BEAAPI.Results.Error is an error.
    The body is parsed once and bound to a lambda variable, so the many
    lookups share one parse even where Spark does not share repeated
    expressions (filters).
    """
    classified = F.transform(F.array(as_variant(body)),
                             lambda v: _classify(body, source, v))[0]
    return classified["status"], classified["message"]


def response_status(responses: DataFrame) -> DataFrame:
    """(response_id, source, status, message), one row per distinct response."""
    status, message = status_columns(F.col("body"), F.col("source"))
    return (responses.select("response_id", "source", status.alias("status"),
                             message.alias("message"))
            .dropDuplicates(["response_id"]))


def _has_null(arr: Column) -> Column:
    """True when the array holds a NULL (compacting it removes something).

    Field extraction on an array of structs gives the array of that field,
    so "some element lacks field f" needs no per-element lambda.
    """
    return F.size(F.array_compact(arr)) < F.size(arr)


def contract_missing(body: Column, source: str) -> Column:
    """Path of the first required field that is absent or NULL, else NULL.

    Empty arrays are allowed; extra fields are ignored.
    """
    return contract_missing_parsed(parse_body(body, source), source)


def contract_missing_parsed(p: Column, source: str) -> Column:
    """``contract_missing`` for a body already parsed with the provider's schema."""
    if source == "bls":
        series = p["Results"]["series"]
        data = F.flatten(series["data"])
        checks = [("status", p["status"].isNull()),
                  ("responseTime", p["responseTime"].isNull()),
                  ("message", p["message"].isNull()),
                  ("Results.series", series.isNull()),
                  ("Results.series.seriesID", _has_null(series["seriesID"])),
                  ("Results.series.data", _has_null(series["data"]))]
        for field in ("year", "period", "periodName", "value", "footnotes"):
            checks.append((f"Results.series.data.{field}", _has_null(data[field])))
    elif source == "fred":
        obs = p["observations"]
        checks = [("observations", obs.isNull()),
                  ("observations.date", _has_null(obs["date"])),
                  ("observations.value", _has_null(obs["value"]))]
    elif source == "bea":
        results = p["BEAAPI"]["Results"]
        data = results["Data"]
        checks = [("BEAAPI.Results.Data", data.isNull()),
                  ("BEAAPI.Results.Notes", results["Notes"].isNull()),
                  ("BEAAPI.Results.Data.TimePeriod", _has_null(data["TimePeriod"])),
                  ("BEAAPI.Results.Data.DataValue", _has_null(data["DataValue"]))]
    else:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(test, F.lit(path)) for path, test in checks])


def payload_contract(responses: DataFrame) -> DataFrame:
    """(response_id, source, valid, missing), one row per distinct response."""
    missing = (F.when(F.col("source") == "bls", contract_missing(F.col("body"), "bls"))
               .when(F.col("source") == "fred", contract_missing(F.col("body"), "fred"))
               .when(F.col("source") == "bea", contract_missing(F.col("body"), "bea")))
    is_object = is_json_object(F.col("body"))
    out = responses.select(
        "response_id", "source",
        (is_object & missing.isNull()).alias("valid"),
        F.when(is_object, missing).alias("missing"))
    return out.dropDuplicates(["response_id"])
