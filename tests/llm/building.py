"""Helpers for building small test corpora. All texts, addresses and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from chartmill.sources.scratch import materialize

# Column names that the operators use internally, plus names that need quoting.
CLASHING_COLUMN_NAMES = (
    "row node root count key keys band leader digest words hits named matches place word feature label quality "
    "text_hash start runs bucket rest exemplar constants features probability query owner col pos n_lines _salt a.b "
    "given:text"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    new_columns = [
        name
        for name in [*CLASHING_COLUMN_NAMES, *extra_columns]
        if name not in df.columns
    ]
    return materialize(
        df.select("*", *(F.lit("mine").alias(name) for name in new_columns)).coalesce(3)
    )


def collect_and_check_passthrough(
    result_df: DataFrame, *columns: str, but: Sequence[str] = ()
) -> list[tuple]:
    """Collect the given columns, asserting that all clashing columns not in `but` passed through unchanged."""
    rows = result_df.toArrow().to_pylist()
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CLASHING_COLUMN_NAMES
        if name not in but
    )
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    return [tuple(row[name] for name in columns) for row in rows]


def generate_random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnoprstué"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def generate_language_text(language: str, seed: object, num_words: int) -> str:
    """Generate text by sampling from the small vocabulary of a synthetic language."""
    return " ".join(
        random.Random(str(seed)).choices(
            generate_random_text(language, 150).split(), k=num_words
        )
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_random_text((seed, index), 1)
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null ids and texts, empty and very long texts, a duplicate row and a duplicate id."""
    return [
        (None, generate_random_text("no id", 40)),
        (None, None),
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (904, generate_random_text("long", 60_000)),
        (905, "x" * 50_000),
        (906, generate_random_text("twice", 40)),
        (906, generate_random_text("twice", 40)),
        (907, generate_random_text("one text", 40)),
        (907, generate_random_text("another text", 40)),
        (-908, "😀 漢字 İK\x00\x1c\x85 é"),
    ]
