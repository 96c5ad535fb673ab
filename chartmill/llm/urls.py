"""Extract raw URL components. All components are empty if the URL is null or has no `://`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartmill.llm.columns import lower_ascii, null_to_empty

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?`, `#` or the end."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to `?`, `#` or the end."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def extract_query(url: Column | str) -> Column:
    """Extract the query string: the text after the path and `?` up to `#` or the end."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 3)
