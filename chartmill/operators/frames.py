"""Helpers for creating and reshaping DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.schemas import ColumnTypes, to_ddl


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select and cast exactly the columns of `schema`, in order, filling missing columns with null."""
    existing_cols = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_cols else "NULL" for name in schema
    }
    return df.selectExpr(
        [f"CAST({source_exprs[name]} AS {schema[name]}) AS `{name}`" for name in schema]
    )


def create_literal_df(
    spark: SparkSession, schema: ColumnTypes, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literal rows in the JVM, without starting a Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0), schema).limit(0)


def unpivot_to_cells(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot all columns except `id_cols` to one row per cell: `column_name`, and `text_value` or `number_value`."""

    def build_cell(name: str, data_type: str) -> Column:
        text_sql, number_sql = (
            (f"`{name}`", "NULL") if data_type == "string" else ("NULL", f"`{name}`")
        )
        values = F.expr(f"string({text_sql}) AS text_value"), F.expr(
            f"double({number_sql}) AS number_value"
        )
        return F.struct(F.lit(name).alias("column_name"), *values)

    cells = [
        build_cell(name, data_type)
        for name, data_type in df.dtypes
        if name not in id_cols
    ]
    return df.select(*id_cols, F.inline(F.array(*cells)))


def sort_and_limit(
    df: DataFrame, order_by: Sequence[Column], limit: int | None
) -> DataFrame:
    """Sort by `order_by` and return the first `limit` rows, or all rows if `limit` is None."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)
