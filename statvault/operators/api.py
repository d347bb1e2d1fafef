"""Normalisation of landed API responses into dated decimal observations.

Each route (labour statistics monthly, reserve-bank monthly and weekly,
national accounts monthly and quarterly) parses its bodies with an explicit
schema, explodes the observation array with its position and rejects bad
points row by row with a reason, so one bad body or value never stops a run.
Everything is a column expression; bodies never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statvault.functions.notes import FOOTNOTES_TYPE, clean_footnotes
from statvault.functions.payloads import parse_body
from statvault.functions.periods import month_code_date, quarter_code_date
from statvault.functions.values import clean_value, raw_text
from statvault.operators.catalog import with_catalog
from statvault.operators.status import contract_missing_parsed, status_columns

OBS_COLUMNS = ["response_id", "category", "pos", "country", "indicator", "source", "code_name",
               "freq", "calc", "date", "value", "footnotes", "reject_reason"]
# Catalog and arrival columns carried along for staging and windowing.
CARRIED = ["load_at", "unit", "sheet_name", "description", "start_year", "start_month"]
# (catalog source, catalog freq) of each built-in API route.
ROUTES = {
    ("bls", "monthly"): "bls_monthly",
    ("fred", "monthly"): "fred_monthly",
    ("fred", "weekly"): "fred_weekly",
    ("bea", "M"): "bea_monthly",
    ("bea", "QSA"): "bea_quarterly",
}


# Bytes of bodies that one task parses. Points take many times the memory of their body.
TASK_BYTES = 16 << 20


def each_response_once(responses: DataFrame) -> DataFrame:
    """``responses`` without copies, which have an equal response_id (files landed twice).

    Bodies are moved before they are parsed into many more bytes of points, and only if there are
    copies or if a task would read more than it should parse. The number of tasks grows with the
    bodies, so that the memory of each does not.
    """
    ids = responses.groupBy("response_id").agg(
        F.count("*").alias("copies"), F.sum(F.octet_length("body")).alias("bytes"))
    copies, size = ids.agg(F.max("copies"), F.sum("bytes")).first()
    tasks = -(-(size or 0) // TASK_BYTES)
    if (copies or 0) > 1:
        tasks = max(tasks, responses.sparkSession.sparkContext.defaultParallelism)
        return responses.repartition(tasks, "response_id").dropDuplicates(["response_id"])
    return responses.repartition(tasks) if tasks > responses.rdd.getNumPartitions() else responses


def matched_responses(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Responses joined to every catalog row of their country and indicator, with status.

    The response's own source is kept as ``_resp_source`` and its status as
    ``_status``; the catalog's source, code and method describe the series.
    The parsers below use only rows whose status is success. The status is a
    projected column, not a filter: Spark pushes filters down to the scan,
    which would run the JSON parsing before the input is spread over tasks.
    Each response meets each catalog row once, however often either is stored.
    """
    status, _ = status_columns(F.col("body"), F.col("source"))
    rows = (each_response_once(responses.drop("path")).withColumn("_status", status)
            .withColumnRenamed("source", "_resp_source"))
    return with_catalog(rows, catalog.dropDuplicates(["country", "category", "indicator"]))


def _ok(df: DataFrame) -> Column:
    return F.col("_status") == "success" if "_status" in df.columns else F.lit(True)


def route_of(source: Column, freq: Column) -> Column:
    """Name of the built-in route for a catalog (source, freq), else NULL."""
    out = None
    for (src, frq), name in ROUTES.items():
        test = (source == src) & (freq == frq)
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    return out


# Common shape of an observation element across providers: two period parts,
# the value text and the footnotes (labour statistics only).
ELEMENT = ("struct<k1:string, k2:string, v:string, "
           "notes:array<struct<code:string,text:string>>>")


def _zip(n: Column, k1: Column, k2: Column | None, v: Column, notes: Column | None) -> Column:
    """The provider's element fields, position-aligned, as an array of ELEMENT.

    Built from field extractions and ``arrays_zip``, so no per-element
    lambda runs on the hot path.
    """
    empty = F.array_repeat(F.lit(None).cast("string"), F.size(n))
    no_notes = F.array_repeat(F.lit(None).cast("array<struct<code:string,text:string>>"),
                              F.size(n))
    zipped = F.arrays_zip(k1, k2 if k2 is not None else empty, v,
                          notes if notes is not None else no_notes)
    return zipped.cast(f"array<{ELEMENT}>")


# Missing-value token set of each route's value texts.
VALUE_ROUTES = {"bls_monthly": "bls", "fred_monthly": "fred", "fred_weekly": "fred",
                "bea_monthly": "bea_monthly", "bea_quarterly": "bea_quarterly"}


def _finish(exploded: DataFrame) -> DataFrame:
    """Observation rows: period checked first, then the value, by route."""
    r = F.col("_route")
    value = reason = None
    for name, token_route in VALUE_ROUTES.items():
        v, why = clean_value(F.col("_raw"), token_route)
        value = F.when(r == name, v) if value is None else value.when(r == name, v)
        reason = F.when(r == name, why) if reason is None else reason.when(r == name, why)
    period_ok = F.col("_date").isNotNull()
    reason = (F.when(F.col("_body_reason").isNotNull(), F.col("_body_reason"))
              .when(~period_ok, F.lit("bad_period"))
              .otherwise(reason))
    return exploded.select(
        "response_id", "category", F.col("_elem_pos").cast("int").alias("pos"), "country",
        "indicator", "source", "code_name", "freq", "calc",
        F.when(period_ok, F.col("_date")).alias("date"),
        F.when(reason.isNull(), value).alias("value"), F.col("_notes").alias("footnotes"),
        reason.alias("reject_reason"), *CARRIED, raw_text(reason, F.col("_period"), F.col("_raw")))


# Route of responses that no parser takes.
NO_ROUTE = "no_route"


def _unrouted(parsers) -> Column:
    """Whether a response's (source, freq) is none of the pairs in ``parsers``."""
    known = F.lit(False)
    for source, freq in parsers:
        known = known | ((F.col("source") == source) & (F.col("freq") == freq))
    return ~F.coalesce(known, F.lit(False))


def normalize_routes(matched: DataFrame, routes=None, parsers=None) -> DataFrame:
    """All built-in API routes in one pass: one scan, one typed parse per body.

    Each body's observations are put in a common element shape and exploded
    once with their positions. Bodies failing the payload contract give one
    bad_payload row, national-accounts monthly series without a code one
    no_code row; responses whose status is not success give nothing.
    ``routes`` limits the work to some route names (default: all). ``parsers``
    are all (source, freq) pairs that have a parser, here or elsewhere; if
    given, successful responses of any other pair give one no_route row.
    """
    routes = list(routes) if routes is not None else list(BUILT_IN)
    r = F.col("_route")
    route = route_of(F.col("source"), F.col("freq"))
    if parsers is not None:
        route = F.when(_unrouted(parsers), F.lit(NO_ROUTE)).otherwise(route)
    df = matched.withColumn("_route", route).where(r.isin(*routes, NO_ROUTE))
    families = {"bls": ["bls_monthly"], "fred": ["fred_monthly", "fred_weekly"],
                "bea": ["bea_monthly", "bea_quarterly"]}
    used = [f for f, names in families.items() if any(n in routes for n in names)]
    parsed = df.select("*", *[F.when(r.isin(*families[f]), parse_body(F.col("body"), f))
                              .alias(f"_p_{f}") for f in used]).drop("body")
    missing = None
    elements = None
    for f in used:
        p = F.col(f"_p_{f}")
        test = r.isin(*families[f])
        if f == "bls":
            data = F.flatten(p["Results"]["series"]["data"])
            arr = _zip(data, data["year"], data["period"], data["value"], data["footnotes"])
        elif f == "fred":
            obs = p["observations"]
            arr = _zip(obs, obs["date"], None, obs["value"], None)
        else:
            rows = p["BEAAPI"]["Results"]["Data"]
            arr = _zip(rows, rows["TimePeriod"], rows["SeriesCode"], rows["DataValue"], None)
        m = contract_missing_parsed(p, f)
        missing = F.when(test, m) if missing is None else missing.when(test, m)
        elements = F.when(test, arr) if elements is None else elements.when(test, arr)
    reason = F.when(missing.isNotNull(), F.lit("bad_payload"))
    reason = F.when((r == "bea_monthly") & F.col("code_name").isNull(),
                    F.lit("no_code")).when(r == NO_ROUTE, F.lit(NO_ROUTE)).otherwise(reason)
    one = F.array(F.lit(None).cast(ELEMENT))
    # The reject reason is projected once, then read by the explode.
    parsed = parsed.withColumn("_body_reason", reason)
    body_reason = F.col("_body_reason")
    chosen = (F.when(~_ok(df), F.lit(None).cast(f"array<{ELEMENT}>"))
              .when(body_reason.isNotNull(), one).otherwise(elements))
    exploded = parsed.select(
        *[c for c in parsed.columns if not c.startswith("_p_")],
        F.posexplode(chosen).alias("_pos", "e"))
    k1, k2 = F.col("e.k1"), F.col("e.k2")
    keep = (F.when(r == "bls_monthly", k2.startswith("M"))
            .when(r == "bea_monthly", (k2 == F.col("code_name")) & k1.contains("M"))
            .otherwise(F.lit(True)))
    exploded = exploded.where(F.col("_body_reason").isNotNull() | keep)
    date = (F.when(r == "bls_monthly", month_code_date(F.concat(k1, k2)))
            .when(r.isin("fred_monthly", "fred_weekly"), F.try_to_date(k1, "yyyy-MM-dd"))
            .when(r == "bea_monthly", month_code_date(k1))
            .when(r == "bea_quarterly", quarter_code_date(k1)))
    period = F.when(r == "bls_monthly", F.concat(k1, k2)).otherwise(k1)
    notes = F.when(r == "bls_monthly", clean_footnotes(F.col("e.notes")))
    shaped = exploded.select(
        "*", F.when(F.col("_body_reason").isNull(), F.col("_pos")).alias("_elem_pos"),
        date.alias("_date"), period.alias("_period"), F.col("e.v").alias("_raw"), notes.cast(FOOTNOTES_TYPE).alias("_notes"))
    return _finish(shaped)


def normalize_bls_monthly(matched: DataFrame) -> DataFrame:
    """Labour-statistics monthly bodies: every series' data, periods starting with 'M'."""
    return normalize_routes(matched, ["bls_monthly"])


def normalize_fred_monthly(matched: DataFrame) -> DataFrame:
    """Reserve-bank monthly bodies: observations[] with their dates as given."""
    return normalize_routes(matched, ["fred_monthly"])


def normalize_fred_weekly(matched: DataFrame) -> DataFrame:
    """Reserve-bank weekly bodies; dates are not moved to a week start."""
    return normalize_routes(matched, ["fred_weekly"])


def normalize_bea_monthly(matched: DataFrame) -> DataFrame:
    """National-accounts monthly bodies: only the catalog's series code, periods with 'M'."""
    return normalize_routes(matched, ["bea_monthly"])


def normalize_bea_quarterly(matched: DataFrame) -> DataFrame:
    """National-accounts quarterly bodies: each quarter dated in its last month."""
    return normalize_routes(matched, ["bea_quarterly"])


BUILT_IN = {
    "bls_monthly": normalize_bls_monthly,
    "fred_monthly": normalize_fred_monthly,
    "fred_weekly": normalize_fred_weekly,
    "bea_monthly": normalize_bea_monthly,
    "bea_quarterly": normalize_bea_quarterly,
}


def only_successful(matched: DataFrame) -> DataFrame:
    """Rows of ``matched_responses`` whose status is success, for custom parsers."""
    return matched.where(_ok(matched)).drop("_status", "_resp_source")
