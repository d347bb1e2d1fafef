"""Period labels to dates.

API codes (``2024M03``, ``2024Q1``), release CSV labels (``2024 JAN``,
``2023 Q4``, ``2023``) and workbook labels (the same in any case, or
``2024-01-15 00:00:00`` datetimes) become the date that stands for the period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_CODE = r"^([0-9]{4})M([0-9]{1,2})$"
QUARTER_CODE = r"^([0-9]{4})Q([1-4])$"

CSV_MONTH = r"^\d{4}\s+[A-Z]{3}$"
SHEET_MONTH = r"^\d{4}\s+[A-Za-z]{3}$"
QUARTER_LABEL = r"^\d{4}\s+Q[1-4]$"
YEAR_LABEL = r"^\d{4}$"
DATETIME_LABEL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Labels that open or continue a date section in a worksheet.
SECTION_DATE_LABELS = [SHEET_MONTH, r"^\d{4}\s+Q\d$", YEAR_LABEL, DATETIME_LABEL]


def first_of_month(year: Column, month: Column) -> Column:
    """First day of (year, month); NULL when that is no date (never an error)."""
    text = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lit("01"))
    return F.try_to_date(text, "yyyy-MM-dd")


def month_code_date(code: Column) -> Column:
    """``YYYYMm`` / ``YYYYMmm`` with month 1-12 to the month's first day, else NULL."""
    year = F.regexp_extract(code, MONTH_CODE, 1)
    month = F.regexp_extract(code, MONTH_CODE, 2).try_cast("int")
    return F.when(code.rlike(MONTH_CODE) & month.between(1, 12), first_of_month(year, month))


def quarter_code_date(code: Column) -> Column:
    """``YYYYQn`` to the first day of the quarter's last month (2020Q1 is 2020-03-01)."""
    year = F.regexp_extract(code, QUARTER_CODE, 1)
    quarter = F.regexp_extract(code, QUARTER_CODE, 2).try_cast("int")
    return F.when(code.rlike(QUARTER_CODE), first_of_month(year, quarter * 3))


def api_period_date(code: Column) -> Column:
    """Monthly or quarterly API period code to its date; anything else NULL."""
    return F.coalesce(month_code_date(code), quarter_code_date(code))


def _label_month_date(label: Column) -> Column:
    # One space between year and month, month as 'Jan', then a locale-free parse.
    parts = F.split(F.regexp_replace(label, r"\s+", " "), " ")
    text = F.concat_ws(" ", parts.getItem(0), F.initcap(F.lower(parts.getItem(1))))
    return F.try_to_date(text, "yyyy MMM")


def _label_quarter_date(label: Column) -> Column:
    year = F.regexp_extract(label, r"^(\d{4})", 1)
    quarter = F.regexp_extract(label, r"Q([1-4])$", 1).try_cast("int")
    return first_of_month(year, quarter * 3 - 2)


def _label_year_date(label: Column) -> Column:
    return first_of_month(label, F.lit(1))


def csv_monthly_date(label: Column) -> Column:
    return F.when(label.rlike(CSV_MONTH), _label_month_date(label))


def sheet_monthly_date(label: Column) -> Column:
    return F.when(label.rlike(SHEET_MONTH), _label_month_date(label))


def quarterly_date(label: Column) -> Column:
    """``YYYY Qn`` to the first day of the quarter (month 3n-2)."""
    return F.when(label.rlike(QUARTER_LABEL), _label_quarter_date(label))


def annual_date(label: Column) -> Column:
    return F.when(label.rlike(YEAR_LABEL), _label_year_date(label))


def datetime_date(label: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` cut to its day, NULL when not a real date."""
    return F.when(label.rlike(DATETIME_LABEL),
                  F.try_to_date(F.substring(label, 1, 10), "yyyy-MM-dd"))


def csv_period_date(label: Column, freq: Column) -> Column:
    """Date of a release CSV label for the catalog frequency."""
    return (F.when(freq == "monthly", csv_monthly_date(label))
            .when(freq == "quarterly", quarterly_date(label))
            .when(freq == "annual", annual_date(label)))


def csv_period_kept(label: Column, freq: Column) -> Column:
    """Whether a CSV line belongs to the catalog frequency's block."""
    return ((freq == "monthly") & label.rlike(CSV_MONTH)
            | (freq == "quarterly") & label.rlike(QUARTER_LABEL)
            | (freq == "annual") & label.rlike(YEAR_LABEL))


def sheet_period_date(label: Column, freq: Column, is_datetime: Column) -> Column:
    """Date of a workbook label: datetimes when the series stores them, else by frequency."""
    return (F.when(is_datetime, datetime_date(label))
            .when(freq == "monthly", sheet_monthly_date(label))
            .when(freq == "quarterly", quarterly_date(label))
            .when(freq == "annual", annual_date(label)))


def is_section_date(label: Column) -> Column:
    """Whether a column-0 label is a period label (it continues a date section)."""
    test = label.rlike(SECTION_DATE_LABELS[0])
    for pattern in SECTION_DATE_LABELS[1:]:
        test = test | label.rlike(pattern)
    return test


def utc_date(time: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def month_index(date: Column) -> Column:
    """year * 12 + month: consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date)
