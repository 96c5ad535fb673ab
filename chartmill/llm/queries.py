"""Queries that apply each operator to its table in a corpus directory, using production settings."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm.corpus import read_corpus_table
from chartmill.llm.domains import OTHER_DOMAIN
from chartmill.llm.embedding_duplicates import find_embedding_duplicates
from chartmill.llm.jaccard_join import cluster_near_duplicates
from chartmill.llm.licenses import scan_licenses
from chartmill.llm.main_text import extract_main_text
from chartmill.llm.mixing import sample_copy_counts, fit_mixture
from chartmill.llm.quality_rules import evaluate_quality, learn_quality_rules
from chartmill.llm.repeated_passages import find_repeats
from chartmill.llm.sharding import assign_shards, make_shard_names
from chartmill.llm.shingles import JaccardSimilarity
from chartmill.llm.tokenizing import (
    Tokenizer,
    encode_documents,
    load_tokenizer,
    tokenizer_udf,
)
from chartmill.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Hostname keywords that indicate adult, gambling, drug, advertising and spam sites.
BLOCKED_HOST_WORDS = "adult porn xxx bet bets betting casino poker pills viagra ads adserver spam warez".split()

# Target share of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12}

VOCABULARY_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 256


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using trees trained on labels from hostname keywords."""
    pages = read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url")
    model = fit_url_model(label_by_host_words(pages, BLOCKED_HOST_WORDS))
    return classify_urls(pages, model, URL_RULES).drop("url")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    ).drop("html")


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign a `domain` to each quality-labelled document: `other` if `quality` is 0, otherwise its language."""
    labelled_docs = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality").dropna(), "doc_id"
    )
    return labelled_docs.select(
        "doc_id",
        F.when(F.col("quality") == 0, OTHER_DOMAIN)
        .otherwise(F.col("lang"))
        .alias("domain"),
    )


def mixing_rates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute sampling rates and copy counts that give high-quality text in each language its target token share."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    mixture = fit_mixture(
        docs,
        language_labels(docs, read_corpus_table(spark, corpus_dir, "labels")),
        LANGUAGE_WEIGHTS,
    )
    copy_counts = sample_copy_counts(docs, mixture).withColumn(
        "posterior", F.col("posteriors")[F.col("domain")]
    )
    return copy_counts.select(
        "doc_id", "source", "n_tokens", "domain", "posterior", "rate", "n_copies"
    )


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 100-byte windows and compute a SHA-256 digest of the remainder."""
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_repeats(_texts(spark, corpus_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's link count at cosine similarity 0.93, its cluster, and whether it is the one kept."""
    clustered = find_embedding_duplicates(
        read_corpus_table(spark, corpus_dir, "embeddings")
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def sharded_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(
        read_corpus_table(spark, corpus_dir, "documents"), make_shard_names(NUM_SHARDS)
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(VOCABULARY_FILE)
    digest_udf = tokenizer_udf(
        tokenizer,
        _digest_tokens,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    encoded = encode_documents(_texts(spark, corpus_dir), tokenizer)
    return encoded.select(
        "doc_id", digest_udf(F.col("token_ids")).alias("digests")
    ).select("doc_id", "digests.*")


def shingle_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with at least 90% Jaccard similarity over three-word shingles."""
    return cluster_near_duplicates(
        _texts(spark, corpus_dir), JaccardSimilarity(words=3, percent=90)
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned quality rules."""
    docs = _texts(spark, corpus_dir)
    return evaluate_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, corpus_dir, "labels"))
    ).drop("text")


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licenses(_texts(spark, corpus_dir)).drop("text")


def _texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")


def _digest_tokens(tokenizer: Tokenizer, token_ids: pa.Array) -> pa.Array:
    digests = {
        "n_tokens": token_ids.value_lengths().cast(pa.int64()),
        "ids_sha256": [
            sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in token_ids
        ],
        "decoded_sha256": [
            sha256(text.as_buffer()).hexdigest() for text in tokenizer.decode(token_ids)
        ],
    }
    return pa.record_batch(digests).to_struct_array()
