"""The indicator catalog: validation, selection and the join that adds its metadata."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCES = ("bls", "fred", "bea", "ons")
CALCS = ("net", "raw", "wow", "mom", "3m_avg", "yoy", "qoq")
FREQS = ("weekly", "monthly", "M", "QSA", "quarterly", "annual")
CATALOG_COLUMNS = ["country", "category", "indicator", "code_name", "source", "calc", "freq",
                   "start_year", "start_month", "unit", "sheet_name", "description", "dataset",
                   "table_name", "line_number", "url"]
# Fields each source needs before it can be fetched, with the violation each gives.
REQUIRED_BY_SOURCE = {
    "bea": [("dataset", "no_dataset"), ("start_year", "no_start_year")],
    "bls": [("code_name", "no_code_name"), ("start_year", "no_start_year")],
    "fred": [("start_year", "no_start_year"), ("start_month", "no_start_month")],
    "ons": [("url", "no_url"), ("code_name", "no_code_name")],
}


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Each catalog row with the list of its violations, in a fixed order, and ``valid``."""
    def bad(column: str, allowed) -> F.Column:
        return F.col(column).isNull() | ~F.col(column).isin(*allowed)

    checks = [F.when(bad("source", SOURCES), F.lit("bad_source")),
              F.when(bad("calc", CALCS), F.lit("bad_calc")),
              F.when(bad("freq", FREQS), F.lit("bad_freq")),
              F.when(F.col("description").isNull(), F.lit("no_description"))]
    for source, fields in REQUIRED_BY_SOURCE.items():
        for field, code in fields:
            checks.append(F.when((F.col("source") == source) & F.col(field).isNull(), F.lit(code)))
    violations = F.array_compact(F.array(*checks))
    return catalog.select("country", "category", "indicator", violations.alias("violations"),
                          (F.size(violations) == 0).alias("valid"))


def filter_catalog(catalog: DataFrame, country: str | None = None, name: str | None = None,
                   sources: Iterable[str] | None = None) -> DataFrame:
    """Catalog rows selected by country, case-insensitive name and source list.

    The catalog's values are lower-cased; the country parameter is compared
    as given and the name lower-cased. No trimming. An empty source list
    selects all sources.
    """
    out = catalog
    if country is not None:
        out = out.where(F.lower("country") == F.lit(country))
    if name is not None:
        out = out.where(F.lower("indicator") == F.lit(name.lower()))
    sources = list(sources or [])
    if sources:
        out = out.where(F.lower("source").isin(sources))
    return out


def with_catalog(df: DataFrame, catalog: DataFrame, drop: Iterable[str] = ()) -> DataFrame:
    """Rows of ``df`` joined to every catalog row with exactly equal country and indicator.

    ``drop`` names columns of ``df`` replaced by the catalog's.
    """
    df = df.drop(*drop)
    return df.join(catalog.select(*CATALOG_COLUMNS), on=["country", "indicator"],
                   how="inner")


# Reference SQL (DuckDB dialect) for the catalog checks.
CATALOG_VALIDATE_REFERENCE_SQL = """
WITH v AS (
  SELECT country, category, indicator, list_filter([
    CASE WHEN source IS NULL OR source NOT IN ('bls', 'fred', 'bea', 'ons') THEN 'bad_source' END,
    CASE WHEN calc IS NULL OR calc NOT IN ('net', 'raw', 'wow', 'mom', '3m_avg', 'yoy', 'qoq')
      THEN 'bad_calc' END,
    CASE WHEN freq IS NULL OR freq NOT IN ('weekly', 'monthly', 'M', 'QSA', 'quarterly', 'annual')
      THEN 'bad_freq' END,
    CASE WHEN description IS NULL THEN 'no_description' END,
    CASE WHEN source = 'bea' AND dataset IS NULL THEN 'no_dataset' END,
    CASE WHEN source = 'bea' AND start_year IS NULL THEN 'no_start_year' END,
    CASE WHEN source = 'bls' AND code_name IS NULL THEN 'no_code_name' END,
    CASE WHEN source = 'bls' AND start_year IS NULL THEN 'no_start_year' END,
    CASE WHEN source = 'fred' AND start_year IS NULL THEN 'no_start_year' END,
    CASE WHEN source = 'fred' AND start_month IS NULL THEN 'no_start_month' END,
    CASE WHEN source = 'ons' AND url IS NULL THEN 'no_url' END,
    CASE WHEN source = 'ons' AND code_name IS NULL THEN 'no_code_name' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM catalog
)
SELECT country, category, indicator, violations, len(violations) = 0 AS valid FROM v
"""
