"""Validate raw resources against their declared schemas.

Each resource is validated independently. The rejection reason is the first that applies:

- unreadable_page: the whole page could not be parsed.
- unreadable: the text is not a well-formed JSON object.
- wrong_type: the resource declares an unexpected resourceType.
- wrong_shape: a field that the schema declares as an array or an object has another type.

Missing fields, nulls, empty arrays and undeclared fields are all accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.frames import conform_to_schema
from chartmill.operators.json_objects import parse_json_object
from chartmill.schemas import REJECTS_SCHEMA, RESOURCE_KINDS, ResourceKind


def parse_resources(raw_df: DataFrame, kind: ResourceKind) -> DataFrame:
    """Parse the JSON in `resource` into a `document` struct and add an `accepted` flag."""
    return _parse_and_validate(raw_df, F.col("resource"), kind)


def _parse_and_validate(
    raw_df: DataFrame, json_col: Column, kind: ResourceKind
) -> DataFrame:
    declared_type = F.coalesce("document.resourceType", F.lit(kind.resource_type))
    is_valid = F.col("document").isNotNull() & (declared_type == kind.resource_type)
    return parse_json_object(raw_df, json_col, kind.json_fields, "document").withColumn(
        "accepted", is_valid
    )


def build_reject_records(validated_df: DataFrame, expected_type: Column) -> DataFrame:
    """Return the rows that are not `accepted`, with reason and raw text, in the rejects table schema.

    Only the rejected rows are reparsed, to distinguish malformed JSON from a schema mismatch.
    """
    rejects_df = parse_json_object(
        validated_df.filter(~F.col("accepted")),
        F.col("resource"),
        "resourceType string",
        "header",
    )
    raw_text = F.col("resource")
    reason = (
        F.when(F.col("header").isNull(), "unreadable")
        .when(F.col("header.resourceType") != expected_type, "wrong_type")
        .otherwise("wrong_shape")
    )
    if "unreadable_body" in validated_df.columns:
        raw_text = F.coalesce(raw_text, "unreadable_body")
        reason = F.when(F.col("entry_pos").isNull(), "unreadable_page").otherwise(
            reason
        )
    reject_cols = {
        "resource_type": expected_type,
        "reason": reason,
        "raw_text": raw_text,
    }
    return conform_to_schema(rejects_df.withColumns(reject_cols), REJECTS_SCHEMA)


def find_rejects(raw_df: DataFrame, kind: ResourceKind) -> DataFrame:
    """Return the reject records for raw resources of one kind."""
    return build_reject_records(
        parse_resources(raw_df, kind), F.lit(kind.resource_type)
    )


def find_entry_rejects(entries_df: DataFrame) -> DataFrame:
    """Return the reject records for exploded pages of all four kinds in one scan, skipping pages of other types."""
    expected_type = F.col("resource_type")
    remaining_df = entries_df.filter(
        expected_type.isin([kind.resource_type for kind in RESOURCE_KINDS])
    )
    for kind in RESOURCE_KINDS:
        json_for_kind = F.when(expected_type == kind.resource_type, F.col("resource"))
        remaining_df = (
            _parse_and_validate(remaining_df, json_for_kind, kind)
            .filter(~F.col("accepted"))
            .drop("document")
        )
    return build_reject_records(remaining_df, expected_type)
