"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output. All but the last preserve the input columns, including any extra
ones, and all return empty output for empty input. The `labels` table is read from the corpus directory.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm.corpus import read_corpus_table
from chartmill.llm.jaccard_join import drop_near_duplicates
from chartmill.llm.mixing import fit_mixture, resample
from chartmill.llm.quality_rules import filter_by_quality, learn_quality_rules
from chartmill.llm.queries import LANGUAGE_WEIGHTS, VOCABULARY_FILE, language_labels
from chartmill.llm.repeated_passages import remove_repeats
from chartmill.llm.shingles import JaccardSimilarity
from chartmill.llm.steps import stored_steps
from chartmill.llm.tokenizing import encode_documents, load_tokenizer
from chartmill.session import build_session
from chartmill.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, such as null or empty texts. Ids are ignored."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest id in each cluster.

    One copy of a duplicate row is kept. Documents with no words or no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte passage that occurred earlier, drop documents left blank, and recompute `n_chars`.

    Null and empty texts pass through unchanged. Null ids sort first, and duplicate rows are treated identically.
    """
    deduped_df = remove_repeats(docs, window=100)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages to match the target weights, sampling without replacement.

    Null and empty texts are sampled at the rate of an average document, and duplicate rows get the same sampling
    decision. If no document has both a label and a language to fit on, all documents are kept.
    """
    labels = language_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    return resample(docs, fit_mixture(docs, labels, LANGUAGE_WEIGHTS, max_rate=1.0))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing `text` with `token_ids` and `n_tokens`. Null or empty text has no tokens."""
    encoded_df = encode_documents(docs, load_tokenizer(VOCABULARY_FILE))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_languages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with stored_steps(docs) as materialize_step:
        for _, stage in upstream_stages:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
