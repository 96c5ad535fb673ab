"""DuckDB equivalents of the Spark column expressions.

Each package has a `duckdb_sql` module with a plain SQL reference implementation that is not
optimized for scale. The library never runs this SQL; the tests use it to verify the Spark jobs.
"""

IS_ABNORMAL = "coalesce(value < reference_low OR value > reference_high, false)"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def fix_mojibake(text: str) -> str:
    """Return SQL that decodes a string's Latin-1 bytes as UTF-8, leaving it unchanged if that fails."""
    as_hex = f"array_to_string([printf('%02x', unicode(c)) FOR c IN string_split({text}, '')], '')"
    is_latin1 = rf"regexp_full_match({text}, '[\x00-\xff]+')"
    return (
        f"coalesce(CASE WHEN {is_latin1} THEN try(decode(unhex({as_hex}))) END, {text})"
    )


def to_double(text: str) -> str:
    """Return SQL that parses a numeric string as a double."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({strip(text)}, '{pattern}') THEN TRY_CAST({strip(text)} AS DOUBLE) END"


def normalize_date(text: str) -> str:
    """Return SQL that normalizes a date or date-time to YYYY-MM-DD, falling back to its first ten characters."""
    without_fraction = rf"regexp_replace(nullif({text}, ''), '\.\d+', '', 'g')"
    without_zone = (
        rf"regexp_replace({without_fraction}, '(T.*?)(Z|[+-]\d\d:?\d\d)$', '\1')"
    )
    parsed = f"try_strptime({without_zone}, ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%S'])"
    is_well_formed = rf"regexp_full_match({without_zone}, '\d{{4}}-[\dT:-]+')"
    return f"coalesce(CASE WHEN {is_well_formed} THEN strftime({parsed}, '%Y-%m-%d') END, left({without_fraction}, 10))"


def to_valid_date(text: str) -> str:
    """Return SQL that parses a strict YYYY-MM-DD string as a date, or null if it is invalid."""
    is_well_formed = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"(CASE WHEN {is_well_formed} THEN TRY_CAST({text} AS DATE) END)"


def starts_with_month(text: str) -> str:
    """Return SQL that checks whether a string starts with a valid YYYY-MM."""
    return rf"regexp_matches({text}, '^\d{{4}}-(0[1-9]|1[0-2])')"


def rounded_percentage(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to one decimal place."""
    return f"(floor(1000 * {numerator} / {denominator} + 0.5) / 10)"


def age_group(birth_date: str, year: int) -> str:
    """Return SQL for the age group in the given year."""
    age = rf"{year} - coalesce(TRY_CAST(regexp_extract(left({birth_date}, 4), '^\s*([+-]?\d+)', 1) AS INT), 0)"
    return f"""CASE WHEN {birth_date} IS NULL THEN 'Unknown' WHEN {age} > 55 THEN 'Over 55'
                    WHEN {age} >= 36 THEN '36-55' WHEN {age} >= 18 THEN '18-35' ELSE 'Under 18' END"""


def union_all(queries) -> str:
    """Combine queries with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)
