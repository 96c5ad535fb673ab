"""String cleaning helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separator control characters. Spark's `trim` only removes spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN_CODE = "unknown"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def fold_code(code: Column) -> Column:
    """Lowercase and trim a code, replacing null with 'unknown'. Empty strings are preserved."""
    return F.coalesce(strip(F.lower(code)), F.lit(UNKNOWN_CODE))


def fill_code(code: Column) -> Column:
    """Replace null or empty codes with 'unknown'."""
    return F.coalesce(null_if_empty(code), F.lit(UNKNOWN_CODE))


def repair_encoding(text: Column) -> Column:
    """Repair one layer of mojibake caused by decoding UTF-8 as Latin-1.

    The string is unchanged unless all its characters are Latin-1 bytes that form valid UTF-8.
    Plain ASCII, the common case, skips the regex match and transcoding.
    """
    is_latin1 = (F.octet_length(text) > F.length(text)) & ~text.rlike(r"[^\x00-\xFF]")
    decoded = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(is_latin1, decoded), text)
