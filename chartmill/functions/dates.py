"""Helpers for clinical dates, which are stored as strings and may be partial or malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"[Tt](?:2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:2[0-3]|[01]\d):?[0-5]\d(?::?[0-5]\d)?)"
_DATE_TIME_PATTERN = (
    rf"^({_YEAR_PATTERN}-\d\d?-\d\d?)(?:{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?\z"
)
_MONTH_PATTERN = r"^\d{4}-(?:0[1-9]|1[0-2])"


def normalize_date(text: Column) -> Column:
    """Normalize a FHIR date or date-time to YYYY-MM-DD, without time zone conversion.

    Fractional seconds (a dot followed by digits) are removed first. Values that still cannot be parsed
    are truncated to ten characters, which preserves partial dates such as '1980' and '1980-07'.
    Empty strings return null.
    """
    without_fraction = F.regexp_replace(text, r"\.\p{Nd}+", "")
    date_part = F.regexp_extract(without_fraction, _DATE_TIME_PATTERN, 1)
    padded_date = F.when(date_part != "", date_part.try_cast("date").cast("string"))
    # Fast path: a zero-padded date, valid or not, only needs truncating, so most rows skip parsing.
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d"), F.substring(text, 1, 10)).when(
        text != "", F.coalesce(padded_date, F.substring(without_fraction, 1, 10))
    )


def real_day(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid."""
    return F.when(text.rlike(rf"^{_YEAR_PATTERN}-\d\d-\d\d\z"), text.try_cast("date"))


def extract_year_month(text: Column) -> Column:
    """Return the YYYY-MM prefix of a date without validation, so year-only and malformed values pass through."""
    return F.substring(text, 1, 7)


def is_valid_month(text: Column) -> Column:
    """Check whether a string is exactly YYYY-MM with a month from 01 to 12."""
    return text.rlike(rf"{_MONTH_PATTERN}\z")


def month_index(year_month: Column) -> Column:
    """Convert YYYY-MM to months since January of year 0, so consecutive months differ by one."""
    return (
        F.substring(year_month, 1, 4).try_cast("int") * 12
        + F.substring(year_month, 6, 2).try_cast("int")
        - 1
    )


def date_kind(text: Column) -> Column:
    """Classify the precision of a stored date as 'day', 'month', 'year', 'invalid' or 'missing'."""
    return (
        F.when(text.isNull(), "missing")
        .when(real_day(text).isNotNull(), "day")
        .when(is_valid_month(text), "month")
        .when(text.rlike(r"^\d{4}\z"), "year")
        .otherwise("invalid")
    )


def extract_year(text: Column) -> Column:
    """Parse the leading integer in a date's first four characters, defaulting to 0. Nulls are preserved."""
    digits = F.regexp_extract(F.substring(text, 1, 4), r"^\s*([+-]?\d+)", 1)
    return F.when(digits == "", 0).otherwise(digits.try_cast("int"))
