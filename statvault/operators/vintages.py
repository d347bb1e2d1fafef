"""The raw vintage store and the file registry.

Every landed response is a vintage. Stores are append-only: a batch adds
the bodies (by content checksum) or registry keys that are new, and picking
the latest vintage is a top-1 per key. First-arrival and newest-wins picks
are aggregations of ordered structs, which combine map-side, so a series
with a very large share of the landings never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statvault.functions.files import file_ext
from statvault.functions.payloads import payload_checksum
from statvault.operators.catalog import CATALOG_COLUMNS, with_catalog

REGISTRY_COLUMNS = ["id", "file_path", "file_ext", "country", "category", "indicator", "frequency",
                    "source", "code_name", "calc", "unit", "sheet_name", "description", "etag",
                    "load_at"]
REGISTRY_KEY = ["file_path", "country", "category", "indicator"]
# Registry columns that may not be NULL; a candidate lacking one is not registered.
REGISTRY_REQUIRED = ["code_name", "description", "frequency", "source", "calc"]
RAW_SERIES = ["code_name", "indicator", "country", "source"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (a landed file listed twice is one response)."""
    return responses.dropDuplicates(["response_id"])


def ingest_api_responses(responses: DataFrame, catalog: DataFrame,
                         distinct: bool = True) -> DataFrame:
    """Raw-store rows: each response with its catalog row, load time and checksum.

    ``distinct=False`` leaves copies of a landed file in; callers whose next
    step picks one row per key use it to skip a shuffle of whole bodies.
    """
    responses = distinct_responses(responses) if distinct else responses
    rows = with_catalog(responses.drop("source", "path"), catalog)
    return rows.select("response_id", *CATALOG_COLUMNS, "body", "load_at",
                       payload_checksum(F.col("body")).alias("checksum"))


def first_per_body(responses: DataFrame, tie: list[str] | None = None) -> DataFrame:
    """The first arrival (load_at, response_id[, tie...]) of every distinct valid body.

    Returns checksum, response_id and the other ordering columns.
    """
    order = ["load_at", "response_id", *(tie or [])]
    keyed = responses.select(*order, payload_checksum(F.col("body")).alias("checksum"))
    # Invalid bodies (NULL checksum) are dropped through the aggregate rather
    # than a filter, which Spark would push below the projection and so hash
    # every body twice.
    valid = F.col("checksum").isNotNull()
    first = keyed.groupBy("checksum").agg(F.min(F.when(valid, F.struct(*order))).alias("_f"))
    first = first.where(F.col("_f").isNotNull())
    return first.select("checksum", *[F.col(f"_f.{c}").alias(c) for c in order])


def raw_append_dedup(responses: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Responses appended to the store: bodies not stored yet, first arrival wins.

    ``store`` holds the checksums already stored (empty when None). Returns
    the appended rows: response_id, country, indicator, source, load_at,
    checksum.
    """
    first = first_per_body(responses)
    if store is not None:
        first = first.join(store.select("checksum").distinct(), on="checksum", how="left_anti")
    meta = responses.select("response_id", "country", "indicator", "source").dropDuplicates(
        ["response_id"])
    return first.join(meta, on="response_id").select(
        "response_id", "country", "indicator", "source", "load_at", "checksum")


def latest_raw_keys(raw_rows: DataFrame) -> DataFrame:
    """(series, response_id, category, load_at) of the newest raw row per series.

    Latest load_at, then larger response_id, then smaller category. Both
    steps are aggregations over key columns only, combined map-side, so a
    series holding a large share of all responses is no hot spot and no
    body is shuffled.
    """
    keys = raw_rows.select(*RAW_SERIES, "load_at", "response_id", "category")
    top = keys.groupBy(*RAW_SERIES).agg(F.max(F.struct("load_at", "response_id")).alias("_t"))
    top = top.select(*RAW_SERIES, F.col("_t.load_at").alias("load_at"),
                     F.col("_t.response_id").alias("response_id"))
    on = [*RAW_SERIES, "load_at", "response_id"]
    # Null code names are a value of the key here, so they match with <=>.
    cond = [keys[c].eqNullSafe(top[c]) for c in on]
    chosen = keys.join(top, cond, "left_semi")
    return chosen.groupBy(*RAW_SERIES, "load_at", "response_id").agg(
        F.min("category").alias("category"))


def latest_raw_vintage(raw_rows: DataFrame) -> DataFrame:
    """Newest raw row per (code_name, indicator, country, source), with all its columns.

    The chosen keys are few (one per series); where their measured size allows,
    Spark broadcasts them and so filters the rows with bodies in place.
    """
    picked = latest_raw_keys(raw_rows).select("response_id", "category")
    out = raw_rows.join(picked, on=["response_id", "category"], how="left_semi")
    return out.dropDuplicates(["response_id", "category"])


def release_file_check(manifest: DataFrame) -> DataFrame:
    """Each distinct download with passed/reason: an HTML page or an empty file fails."""
    reason = (F.when(F.col("content_type").contains("text/html"), F.lit("html"))
              .when(F.col("length") == 0, F.lit("empty")))
    return manifest.distinct().withColumn("reason", reason).withColumn(
        "passed", F.col("reason").isNull())


def ingest_release_files(manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Registry rows (without id) for each distinct download and matching catalog row."""
    rows = with_catalog(manifest.distinct().drop("url"), catalog)
    return rows.select(
        "file_path", file_ext(F.col("file_path")).alias("file_ext"), "country", "category",
        "indicator", F.col("freq").alias("frequency"), "source", "code_name", "calc", "unit",
        "sheet_name", "description", "etag", "load_at", "content_type", "length")


def registry_append_dedup(manifest: DataFrame, catalog: DataFrame,
                          registry: DataFrame) -> DataFrame:
    """Rows to append to the registry: passing downloads with a new key, earliest first.

    A candidate needs every registry not-null column filled by the catalog.
    Per new key, the earliest candidate by (load_at, etag; NULLs first) wins.
    """
    checked = release_file_check(manifest).where(F.col("passed")).drop("reason", "passed")
    cands = ingest_release_files(checked, catalog)
    for column in REGISTRY_REQUIRED:
        cands = cands.where(F.col(column).isNotNull())
    cands = cands.join(registry.select(*REGISTRY_KEY), on=REGISTRY_KEY, how="left_anti")
    rest = [c for c in REGISTRY_COLUMNS if c not in REGISTRY_KEY + ["id", "load_at", "etag"]]
    first = cands.groupBy(*REGISTRY_KEY).agg(F.min(F.struct("load_at", "etag", *rest)).alias("_f"))
    out = first.select(*REGISTRY_KEY, *[F.col(f"_f.{c}").alias(c)
                                        for c in ("load_at", "etag", *rest)])
    out = out.withColumn("id", F.xxhash64(*[F.col(c) for c in REGISTRY_KEY]))
    return out.select(*REGISTRY_COLUMNS)


def registry_after_append(manifest: DataFrame, catalog: DataFrame,
                          registry: DataFrame) -> DataFrame:
    """The whole registry after an append: stored rows unchanged plus the new ones."""
    return registry.select(*REGISTRY_COLUMNS).unionByName(
        registry_append_dedup(manifest, catalog, registry))


def stored_files(csv_files: DataFrame, cells: DataFrame) -> DataFrame:
    """Paths of release files present in landing (as CSV content or decoded cells)."""
    return (csv_files.select("file_path")
            .unionByName(cells.select("file_path")).distinct())


def changed_files(manifest: DataFrame, catalog: DataFrame, registry: DataFrame,
                  csv_files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per offered download: new, unchanged, missing or changed against the stored file.

    The stored row is the newest registry row (ties: larger id) with the
    catalog's (source, code_name) and the indicator. Equal non-NULL ETags
    (quotes and W/ kept) with the file present mean unchanged; equal with the
    file gone, missing; otherwise changed.
    """
    offered = with_catalog(manifest.distinct(), catalog).select(
        "country", "category", "indicator", "file_path", "load_at", "etag", "source", "code_name")
    stored = (registry.groupBy("source", "code_name", "indicator")
              .agg(F.max(F.struct("load_at", "id", "file_path", "etag")).alias("_s"))
              .select("source", "code_name", "indicator",
                      F.col("_s.file_path").alias("stored_path"),
                      F.col("_s.etag").alias("stored_etag"), F.lit(True).alias("_has_stored")))
    present = stored_files(csv_files, cells).select(
        F.col("file_path").alias("stored_path"), F.lit(True).alias("_present"))
    rows = (offered.join(stored, on=["source", "code_name", "indicator"], how="left")
            .join(present, on="stored_path", how="left"))
    same = (F.col("etag").isNotNull() & F.col("stored_etag").isNotNull()
            & (F.col("etag") == F.col("stored_etag")))
    status = (F.when(F.col("_has_stored").isNull(), F.lit("new"))
              .when(same & F.col("_present").isNotNull(), F.lit("unchanged"))
              .when(same, F.lit("missing"))
              .otherwise(F.lit("changed")))
    return rows.select("country", "category", "indicator", "file_path", "load_at", "etag",
                       "stored_path", status.alias("status"), "source", "code_name")


def registry_retire(registry: DataFrame, changed: DataFrame) -> DataFrame:
    """Registry rows whose (source, code_name, indicator) was not refreshed; files stay."""
    refreshed = (changed.where(F.col("status").isin("changed", "missing", "new"))
                 .select("source", "code_name", "indicator").distinct())
    return registry.join(refreshed, on=["source", "code_name", "indicator"], how="left_anti")


def latest_file_vintage(registry: DataFrame) -> DataFrame:
    """Newest registry row per (indicator, code_name): latest load_at, then smaller
    file_path, then smaller id."""
    w = Window.partitionBy("indicator", "code_name").orderBy(
        F.col("load_at").desc(), F.col("file_path").asc(), F.col("id").asc())
    return (registry.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank").select(*REGISTRY_COLUMNS))


# Reference SQL (DuckDB dialect) for the registry and download queries.
RELEASE_FILE_CHECK_REFERENCE_SQL = """
SELECT DISTINCT country, indicator, file_path, load_at,
  NOT (contains(content_type, 'text/html') OR length = 0) AS passed,
  CASE WHEN contains(content_type, 'text/html') THEN 'html'
       WHEN length = 0 THEN 'empty' END AS reason
FROM manifest
"""
LATEST_FILE_VINTAGE_REFERENCE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator, code_name
    ORDER BY load_at DESC NULLS LAST, file_path, id) AS rn FROM file_registry)
WHERE rn = 1
"""
RELEASE_FILE_IDENTITY_REFERENCE_SQL = """
SELECT url,
  CASE WHEN contains(lower(url), 'format=csv') THEN 'csv'
       WHEN contains(lower(url), '.xlsx') THEN 'xlsx'
       WHEN contains(lower(url), '.xls') THEN 'xls' END AS format,
  substr(md5(url), 1, 8) AS url_id
FROM (SELECT url FROM manifest UNION SELECT url FROM catalog) WHERE url IS NOT NULL
"""
INGEST_RELEASE_FILES_REFERENCE_SQL = """
SELECT DISTINCT m.file_path,
  CASE WHEN contains(regexp_extract(m.file_path, '[^/]*$'), '.')
       THEN lower(regexp_extract(m.file_path, '\\.[^./]*$')) END AS file_ext,
  m.country, c.category, m.indicator, c.freq AS frequency, c.source, c.code_name, c.calc,
  c.unit, c.sheet_name, c.description, m.etag, m.load_at
FROM manifest m JOIN catalog c ON c.country = m.country AND c.indicator = m.indicator
"""
LATEST_RAW_VINTAGE_REFERENCE_SQL = """
WITH raw AS (
  SELECT DISTINCT r.response_id, c.code_name, r.indicator, r.country, c.source, c.category,
         r.load_at
  FROM responses r JOIN catalog c ON c.country = r.country AND c.indicator = r.indicator
)
SELECT code_name, indicator, country, source, response_id, category, load_at FROM (
  SELECT *, row_number() OVER (PARTITION BY code_name, indicator, country, source
    ORDER BY load_at DESC, response_id DESC, category) AS rn FROM raw)
WHERE rn = 1
"""
CHANGED_FILES_REFERENCE_SQL = """
WITH offered AS (
  SELECT DISTINCT m.country, c.category, m.indicator, m.file_path, m.load_at, m.etag,
         c.source, c.code_name
  FROM manifest m JOIN catalog c ON c.country = m.country AND c.indicator = m.indicator
), stored AS (
  SELECT source, code_name, indicator, file_path AS stored_path, etag AS stored_etag FROM (
    SELECT *, row_number() OVER (PARTITION BY source, code_name, indicator
      ORDER BY load_at DESC NULLS LAST, id DESC) AS rn FROM file_registry)
  WHERE rn = 1
), present AS (
  SELECT file_path FROM csv_files UNION SELECT file_path FROM sheet_cells
)
SELECT DISTINCT o.country, o.category, o.indicator, o.file_path, o.load_at, o.etag, s.stored_path,
  CASE WHEN s.source IS NULL THEN 'new'
       WHEN o.etag = s.stored_etag AND p.file_path IS NOT NULL THEN 'unchanged'
       WHEN o.etag = s.stored_etag THEN 'missing'
       ELSE 'changed' END AS status
FROM offered o
LEFT JOIN stored s ON s.source = o.source AND s.code_name = o.code_name
  AND s.indicator = o.indicator
LEFT JOIN present p ON p.file_path = s.stored_path
"""


def fetch_cadence(responses: DataFrame) -> DataFrame:
    """Per landed series (country, indicator, source): how often it was fetched and
    how many fetches brought nothing new.

    responses counts distinct responses, distinct_bodies the distinct valid
    contents among them, unchanged_refetches the difference (valid bodies
    seen before), invalid_bodies those that are not JSON. Aggregations only,
    combined map-side, so a series fetched very often is no hot spot.
    """
    rows = responses.select("response_id", "country", "indicator", "source", "load_at",
                            payload_checksum(F.col("body")).alias("checksum"))
    out = rows.groupBy("country", "indicator", "source").agg(
        F.countDistinct("response_id").alias("responses"),
        F.countDistinct("checksum").alias("distinct_bodies"),
        F.countDistinct(F.when(F.col("checksum").isNull(), F.col("response_id")))
        .alias("invalid_bodies"),
        F.min("load_at").alias("first_load_at"), F.max("load_at").alias("last_load_at"))
    return out.withColumn(
        "unchanged_refetches",
        F.col("responses") - F.col("invalid_bodies") - F.col("distinct_bodies"))


# Reference SQL (DuckDB dialect) for the columns of fetch_cadence that do not depend
# on JSON validity rules (which differ between engines for malformed text).
FETCH_CADENCE_REFERENCE_SQL = """
SELECT country, indicator, source, count(DISTINCT response_id) AS responses,
       min(load_at) AS first_load_at, max(load_at) AS last_load_at
FROM responses GROUP BY ALL
"""


def release_calendar(responses: DataFrame) -> DataFrame:
    """Per landed series (country, indicator, source): when its content changed.

    A release is the first landing of a body the series had not carried
    before (bodies compared by content checksum; invalid bodies ignored).
    Returns releases, first and last release time, the median gap in days
    between consecutive releases and expected_next = last release plus that
    gap. Gaps come from the bucketed series lag, so a much-fetched series
    is never one task.
    """
    from statvault.operators.sequence import previous_in_series

    series = ["country", "indicator", "source"]
    keyed = responses.select(*series, "load_at", "response_id",
                             payload_checksum(F.col("body")).alias("checksum"))
    valid = F.col("checksum").isNotNull()
    firsts = (keyed.groupBy(*series, "checksum")
              .agg(F.min(F.when(valid, F.struct("load_at", "response_id"))).alias("_f")))
    releases = firsts.where(F.col("_f").isNotNull()).select(
        *series, F.col("_f.load_at").alias("load_at"), F.col("_f.response_id").alias("response_id"))
    releases = previous_in_series(releases, series, ["load_at", "response_id"], "load_at",
                                  F.date_trunc("month", F.col("load_at")), out="_prev_release")
    day_micros = 86_400_000_000
    gap = (F.unix_micros("load_at") - F.unix_micros("_prev_release")) / day_micros
    out = releases.groupBy(*series).agg(
        F.count(F.lit(1)).alias("releases"), F.min("load_at").alias("first_release"),
        F.max("load_at").alias("last_release"),
        F.median(gap).alias("median_gap_days"))
    next_at = F.timestamp_micros(F.unix_micros("last_release")
                                 + F.round(F.col("median_gap_days") * day_micros).cast("long"))
    return out.withColumn("expected_next", F.when(F.col("median_gap_days").isNotNull(), next_at))
