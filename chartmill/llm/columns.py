"""Column helpers that prevent name collisions between an operator's working columns and its input columns."""

from string import ascii_lowercase, ascii_uppercase
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INPUT_PREFIX = "given:"


def prefix_input_columns(df: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Rename the input columns with a reserved prefix and append the operator's working columns."""
    return df.select("*", *working_cols.values()).toDF(
        *map(given, df.columns), *working_cols
    )


def given(name: str) -> str:
    """Return the prefixed name of an input column, escaped so that it never needs quoting."""
    return _INPUT_PREFIX + quote(name, safe="").replace(".", "%2E")


def list_input_columns(df: DataFrame) -> list[str]:
    """Return the names of all prefixed input columns."""
    return [name for name in df.columns if name.startswith(_INPUT_PREFIX)]


def restore_input_columns(
    df: DataFrame, /, *kept: str, **computed_cols: Column
) -> DataFrame:
    """Restore the input column names and append the result columns, which replace inputs of the same name."""
    result_cols = {name: F.col(name) for name in kept} | computed_cols
    original_names = {
        prefixed: unquote(prefixed.removeprefix(_INPUT_PREFIX))
        for prefixed in list_input_columns(df)
    }
    input_cols = {
        name: F.col(prefixed)
        for prefixed, name in original_names.items()
        if name.lower() not in result_cols
    }
    return df.select(
        *(column.alias(name) for name, column in (input_cols | result_cols).items())
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of an expensive struct expression as columns.

    The struct is unpacked by a generator, so that Catalyst cannot inline it into a filter or a lambda.
    """
    return df.select("*", F.inline_outer(F.array(struct)))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
