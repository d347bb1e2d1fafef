"""Response bodies: explicit payload schemas, validity and the content checksum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOOTNOTE = "struct<code: string, text: string>"
BLS_DATA = ("struct<year: string, period: string, periodName: string, latest: string, "
            f"value: string, footnotes: array<{FOOTNOTE}>>")
BLS_SCHEMA = ("status string, responseTime long, message array<string>, "
              f"Results struct<series: array<struct<seriesID: string, data: array<{BLS_DATA}>>>>")
FRED_DATA = "struct<date: string, value: string>"
FRED_SCHEMA = f"error_code string, error_message string, observations array<{FRED_DATA}>"
BEA_DATA = "struct<SeriesCode: string, TimePeriod: string, DataValue: string, NoteRef: string>"
BEA_SCHEMA = (f"BEAAPI struct<Results: struct<Data: array<{BEA_DATA}>, "
              "Notes: array<struct<NoteRef: string, NoteText: string>>, "
              "Error: struct<APIErrorCode: string, APIErrorDescription: string>>>")

SCHEMAS = {"bls": BLS_SCHEMA, "fred": FRED_SCHEMA, "bea": BEA_SCHEMA}


def parse_body(body: Column, source: str) -> Column:
    """The body as the provider's typed struct (lenient: missing fields are NULL)."""
    return F.from_json(body, SCHEMAS[source])


def as_variant(body: Column) -> Column:
    """The body as a VARIANT value, NULL when it is not valid JSON."""
    return F.try_parse_json(body)


# Spark holds no larger value as VARIANT.
LARGEST_BODY = 128 * 1024 * 1024


def is_too_large(body: Column) -> Column:
    """True when the body can't be read for its size, whether it is valid or not."""
    return F.octet_length(body) > LARGEST_BODY


def is_json_object(body: Column) -> Column:
    """True when the body is valid JSON whose top level is an object."""
    return body.rlike(r"^\s*\{") & as_variant(body).isNotNull()


# A JSON text in pieces: strings, numbers, and all between them.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![0-9.eE+-])"
_PIECE = rf'(?s)"(?:[^"\\]++|\\.)*+"|{_NUMBER}|[^"0-9-]++|.'

# A number that parsing could round or that can be written in several ways. Text inside strings
# may match too, which costs time only.
_OPEN_NUMBER = r'[\[,:](?<![^"\s]:)\s*+-?[0-9]++(?:[.eE]|(?<=[0-9]{18}))'


def _number_by_value(text: Column) -> Column:
    """A JSON number written in the one way that its value has.

    Whole numbers of up to 18 digits are written out; others become a string with a mark, their
    significant digits and power of ten. 1, 1.0 and 10e-1 are ``1``; 0.15 is ``"\\u000115e-2"``.
    """
    fraction = F.regexp_extract(text, r"\.([0-9]+)", 1)
    digits = F.ltrim(F.concat(F.regexp_extract(text, "^-?([0-9]+)", 1), fraction), F.lit("0"))
    short = F.rtrim(digits, F.lit("0"))
    power = F.coalesce(F.regexp_extract(text, "[eE]([+-]?[0-9]+)", 1).try_cast("decimal(30,0)"), F.lit(0))
    power = power - F.length(fraction) + F.length(digits) - F.length(short)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    whole = (power >= 0) & (power + F.length(short) <= 18)
    return (F.when(short == "", "0")
            .when(whole, F.concat(sign, short, F.repeat(F.lit("0"), F.when(whole, power).otherwise(0).cast("int"))))
            .otherwise(F.concat(F.lit('"\\u0001'), sign, short, F.lit("e"), power.cast("string"), F.lit('"'))))


def canonical_json(body: Column) -> Column:
    """Canonical text of the parsed body: keys sorted, no white space, numbers by value.

    NULL for a body that is not valid JSON, such as one that repeats a key. Only bodies with
    numbers that parsing could change are rewritten first. Strings that start with the mark of
    such numbers get a second one, so that none equals a number.
    """
    pieces = F.transform(F.regexp_extract_all(body, F.lit(_PIECE), F.lit(0)), lambda p: F.when(
        p.rlike("^-?[0-9]"), _number_by_value(p)).when(
        p.startswith('"\\u0001'), F.concat(F.lit('"\\u0001'), F.substr(p, F.lit(2)))).otherwise(p))
    rewritten = F.when(as_variant(body).isNotNull(), F.array_join(pieces, ""))
    is_open = body.contains("\\u0001") | body.rlike(r"^\s*+-?[0-9]") | body.rlike(_OPEN_NUMBER)
    return F.to_json(as_variant(F.when(is_open, rewritten).otherwise(body)))


def payload_checksum(body: Column) -> Column:
    """SHA-256 hex of the canonical text; NULL for a body that is not valid JSON.

    Equal for bodies that parse to the same JSON value whatever their key order, indentation
    or way of writing numbers; metadata columns are not part of it.
    """
    return F.sha2(canonical_json(body), 256)
