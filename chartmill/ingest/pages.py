"""Parse FHIR Bundle pages and extract their pagination links and resources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.json_objects import parse_json_object
from chartmill.schemas import BUNDLE_FIELDS
from chartmill.sources.datasets import read_page_archive

PAGE_ORDER = ("page_id", "entry_pos")


def _parse_bundles(pages_df: DataFrame) -> DataFrame:
    """Add a `bundle` column, null unless the body is a JSON object whose `entry` and `link` match the schema."""
    body = (
        F.when(~F.col("is_broken"), F.col("body"))
        if "is_broken" in pages_df.columns
        else F.col("body")
    )
    return parse_json_object(pages_df, body, BUNDLE_FIELDS, "bundle")


def extract_page_metadata(pages_df: DataFrame) -> DataFrame:
    """Replace each page's body with `readable`, `n_resources` and `next_url`.

    `next_url` is null on the last page. Both `n_resources` and `next_url` are null on an unreadable page.
    """
    next_links = F.filter("bundle.link", lambda link: link["relation"] == "next")
    metadata_cols = {
        "readable": F.col("bundle").isNotNull(),
        "n_resources": F.when(
            F.col("bundle").isNotNull(),
            F.coalesce(
                F.array_size(F.array_compact("bundle.entry.resource")), F.lit(0)
            ).cast("long"),
        ),
        "next_url": F.get(next_links, 0)["url"],
    }
    return _parse_bundles(pages_df).withColumns(metadata_cols).drop("body", "bundle")


def explode_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per entry that has a resource, plus one row per unreadable page.

    Entry rows hold the position within the page in `entry_pos` and the JSON in `resource`. For an
    unreadable page both are null, and the raw text is preserved in `unreadable_body`.
    """
    is_unreadable = F.col("bundle").isNull()
    parsed_df = _parse_bundles(pages_df).select(
        "page_id",
        "resource_type",
        is_unreadable.alias("unreadable"),
        F.when(is_unreadable, F.col("body")).alias("unreadable_body"),
        _extract_resource_json().alias("resources"),
    )
    entries_df = parsed_df.select(
        "*", F.posexplode_outer("resources").alias("entry_pos", "resource")
    )
    filtered_df = entries_df.filter(F.col("unreadable") | F.col("resource").isNotNull())
    return filtered_df.select(
        *PAGE_ORDER, "resource_type", "resource", "unreadable_body"
    )


def _extract_resource_json() -> Column:
    """Return the JSON text of each entry's resource.

    Parsing a JSON string as text strips its quotes, so a double-encoded resource would be mistaken for
    an object. The rare pages that contain one are reparsed with the variant type to restore the quotes.
    """

    def restore_quotes(text: Column, variant: Column) -> Column:
        return F.when(
            F.schema_of_variant(variant) == "STRING", F.to_json(variant)
        ).otherwise(text)

    body = F.col("body")
    texts = F.col("bundle.entry.resource")
    starts_with_brace = body.contains('"{') | body.contains('"\\u007')
    starts_with_whitespace = F.ascii(F.array_min(texts)) <= ord(" ")
    has_double_encoding = (starts_with_brace | starts_with_whitespace) & body.rlike(
        r'"resource"\s*:\s*"'
    )
    variants = F.from_json(body, "entry array<struct<resource variant>>")["entry"][
        "resource"
    ]
    return F.when(
        has_double_encoding, F.zip_with(texts, variants, restore_quotes)
    ).otherwise(texts)


def list_entries(pages_df: DataFrame) -> DataFrame:
    """Return the resources on readable pages with their declared type and id, without validating them."""
    entries_df = explode_pages(pages_df).filter(F.col("entry_pos").isNotNull())
    return parse_json_object(
        entries_df, F.col("resource"), "resourceType string, id string", "header"
    ).select(
        *PAGE_ORDER,
        "resource_type",
        F.col("header.resourceType").alias("declared_type"),
        F.col("header.id").alias("resource_id"),
        "resource",
    )


def explode_first_entries(pages_df: DataFrame, max_entries: int) -> DataFrame:
    """Return the output of `explode_pages`, truncated after `max_entries` entries in arrival order.

    Only the earliest pages are parsed. The page limit grows until enough entries are found.
    """
    if max_entries <= 0:
        return explode_pages(pages_df).limit(0)

    def explode_up_to(page_id: int) -> DataFrame:
        return explode_pages(
            pages_df.filter(F.col("page_id").isNull() | (F.col("page_id") <= page_id))
        )

    def summarize_first_rows(
        df: DataFrame, order_cols: Sequence[str], limit: int
    ) -> Row:
        head_df = df.select(*order_cols).dropna().orderBy(*order_cols).limit(limit)
        return head_df.agg(
            F.count("*").alias("found"), F.max(F.struct(*order_cols)).alias("last")
        ).first()

    page_limit = max_entries
    while True:
        page_stats = summarize_first_rows(pages_df, ["page_id"], page_limit)
        has_more = page_stats.found == page_limit
        entries_df = (
            explode_up_to(page_stats.last.page_id)
            if has_more
            else explode_pages(pages_df)
        )
        num_entries, last_entry = summarize_first_rows(
            entries_df, PAGE_ORDER, max_entries
        )
        if num_entries == max_entries:
            is_past_limit = F.col("page_id").eqNullSafe(last_entry.page_id) & (
                F.col("entry_pos") > last_entry.entry_pos
            )
            return explode_up_to(last_entry.page_id).filter(
                ~F.coalesce(is_past_limit, F.lit(False))
            )
        if not has_more:
            return entries_df
        page_limit *= 8


def bundle_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived page with its resource count and next-page URL."""
    return extract_page_metadata(
        read_page_archive(spark, folder).select(
            "page_id", "fetch_id", "resource_type", "body"
        )
    )
