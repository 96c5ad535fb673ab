"""Completeness checks for paginated downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.ingest.pages import extract_page_metadata
from chartmill.operators.chains import MAX_NODES_PER_ARRAY, find_reachable_nodes
from chartmill.sources.datasets import read_page_archive
from chartmill.sources.scratch import materialize


def trace_downloads(
    pages_df: DataFrame, max_pages_in_one_row: int = MAX_NODES_PER_ARRAY
) -> DataFrame:
    """Traverse each download's `next` links from its first page and report the outcome.

    The outcome is 'complete', 'unreadable', 'missing_page' or 'loop'. If a URL was fetched
    more than once, its earliest readable response is used.
    """
    response = F.struct("readable", "n_resources", "next_url")
    urls_df = materialize(
        extract_page_metadata(pages_df.select("fetch_id", "page_id", "url", "body"))
        .groupBy("fetch_id", "url")
        .agg(
            F.count("*").alias("times_landed"),
            F.min("page_id").alias("first_page_id"),
            F.min_by(response, F.struct(~F.col("readable"), "page_id")).alias("answer"),
        )
    )
    nodes_df = urls_df.select(
        F.col("fetch_id").alias("group"),
        F.col("url").alias("name"),
        F.col("answer.next_url").alias("next"),
        F.col("first_page_id").alias("rank"),
        F.col("answer").alias("value"),
    )
    outcome = (
        F.when(F.bool_or(F.col("value").isNull()), "missing_page")
        .when(~F.bool_and("value.readable"), "unreadable")
        .when(F.bool_or(F.col("value.next_url").isNull()), "complete")
        .otherwise("loop")
    )
    traversals_df = (
        find_reachable_nodes(nodes_df, max_pages_in_one_row)
        .groupBy(F.col("group").alias("fetch_id"))
        .agg(
            F.count_if("value.readable").alias("pages_reached"),
            F.coalesce(F.sum("value.n_resources"), F.lit(0)).alias("resources_reached"),
            outcome.alias("outcome"),
        )
    )
    return (
        urls_df.groupBy("fetch_id")
        .agg(F.sum("times_landed").alias("pages_landed"))
        .join(traversals_df, "fetch_id")
    )


def follow_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Report the reachable page count and completeness of each archived download."""
    return trace_downloads(read_page_archive(spark, folder))
