"""Observation values: missing-value tokens per route and decimal conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(20,4)"

# Texts each route treats as "no value published", matched exactly (no trimming).
MISSING_TOKENS = {
    "bls": ["", "-", "NA", "N/A"],
    "fred": [" ", "-", ".", "NA", "N/A"],
    "bea_monthly": ["", " ", "-", "N/A"],
    "bea_quarterly": ["", " ", "-", "NA", "N/A"],
    "file": [""],
}

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def to_value(raw: Column) -> Column:
    """decimal(20,4) of a plain decimal text, rounded half away from zero; else NULL.

    The pattern test comes first because a cast alone would accept padded
    text such as ' 5'. Numbers too large for the type also give NULL.
    """
    return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast(VALUE_TYPE))


def value_reject(raw: Column, route: str) -> Column:
    """'missing', 'bad_value' or NULL for a raw value text on ``route``."""
    tokens = MISSING_TOKENS[route]
    missing = raw.isin(tokens)
    if route == "file":
        missing = raw.isNull() | missing
    return (F.when(missing, F.lit("missing"))
            .when(to_value(raw).isNull(), F.lit("bad_value")))


def clean_value(raw: Column, route: str) -> tuple[Column, Column]:
    """(value, reject_reason) for a raw text; a rejected text has a NULL value."""
    reason = value_reject(raw, route)
    return F.when(reason.isNull(), to_value(raw)), reason


def raw_text(reason: Column, period: Column, value: Column) -> Column:
    """The published text that a point was rejected for: its period or its value, else NULL."""
    return (F.when(reason == "bad_period", period).when(reason.isin("missing", "bad_value"), value)
            .alias("raw_text"))
