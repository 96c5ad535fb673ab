"""Read corpus tables and draw size-limited training samples from labelled documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return (`doc_id`, `text`, `label`) for the documents of at most `sample_size` labelled ids, sampled by hash.

    `labels_df` must contain `doc_id` and the column named by `label_col`. Null ids and null labels are dropped, and
    an id with several labels gets the minimum. Only the sampled ids are broadcast; no text is shuffled.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", F.col(label_col).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    return docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
