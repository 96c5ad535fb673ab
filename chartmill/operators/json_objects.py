"""Strict parsing of a column of JSON objects."""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

# The wrapper and sentinel keys are random so that input data cannot forge them.
_VALUES, _END = (f"_{token_hex(8)}" for _ in range(2))


def parse_json_object(
    df: DataFrame, json_col: Column, fields_ddl: str, output_col: str
) -> DataFrame:
    """Parse `json_col` with the schema `fields_ddl` into the struct column `output_col`.

    The result is null unless the input is exactly one well-formed JSON object with arrays and objects
    wherever `fields_ddl` declares them.

    `from_json` stops after the first value and would accept trailing content, so the input is parsed as
    the first element of an array whose second element must be a sentinel. Input that closes the
    array itself can neither reopen it nor forge the sentinel. The call runs in a generator because
    Catalyst would otherwise duplicate it in every pushed-down filter.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_VALUES}":['), json_col, F.lit(f',{{"{_END}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped_json,
        f"{_VALUES} array<struct<{fields_ddl}, {_END} boolean>>, _corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = F.expr(f"_corrupt IS NULL AND get(_values, 1).{_END}")
    return df.select(
        "*", F.inline_outer(F.array(parsed)).alias("_values", "_corrupt")
    ).select(*df.columns, F.when(is_valid, F.get("_values", 0)).alias(output_col))
