"""Release-file identity: path suffix, format and short id of a download URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_ext(path: Column) -> Column:
    """Lower-cased text from the last dot of the file name ('.xlsx'); NULL without a dot."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.when(name.contains("."), F.lower(F.regexp_extract(name, r"(\.[^.]*)$", 1)))


def url_format(url: Column) -> Column:
    """'csv', 'xlsx' or 'xls' from the lower-cased URL, tested in that order; else NULL."""
    low = F.lower(url)
    return (F.when(low.contains("format=csv"), F.lit("csv"))
            .when(low.contains(".xlsx"), F.lit("xlsx"))
            .when(low.contains(".xls"), F.lit("xls")))


def url_id(url: Column) -> Column:
    """First 8 hex digits of the MD5 of the URL as given."""
    return F.substring(F.md5(url), 1, 8)
