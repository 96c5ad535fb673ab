"""Tests for intermediate table storage, task retries, small Arrow batches and column passthrough."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from chartmill.llm.columns import restore_input_columns, prefix_input_columns
from chartmill.llm.jaccard_join import drop_near_duplicates
from chartmill.llm.repeated_passages import remove_repeats
from chartmill.llm.steps import stored_steps
from chartmill.operators.skew import salted_join
from chartmill.sources.scratch import get_checkpoint_root
from tests.building import session_settings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    create_documents_df,
    replace_random_words,
    generate_random_text,
)


def test_intermediate_tables_use_checkpoint_root_and_are_cleaned_up_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError, match="power cut"), stored_steps(
        spark.range(1)
    ) as store:
        (file_uri,) = store(spark.range(3, numPartitions=1)).inputFiles()
        assert (
            get_checkpoint_root(spark) in file_uri
            and Path(urlsplit(file_uri).path).exists()
        )
        raise OSError("power cut")
    assert (
        not Path(urlsplit(file_uri).path).exists()
        and spark.conf.getAll == original_conf
    )


def test_task_retries_and_small_arrow_batches_do_not_affect_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    rows = [(doc_id, generate_random_text(doc_id, 200)) for doc_id in range(8)]
    overlapping_rows = [
        (10, replace_random_words(rows[0][1], 0, 2)),
        (11, f"{generate_random_text(11, 200)}#{rows[7][1][:150]}"),
    ]
    docs_df = create_documents_df(spark, rows + overlapping_rows).coalesce(2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        cleaned_df = remove_repeats(
            drop_near_duplicates(docs_df.mapInArrow(fail_first_attempt, docs_df.schema))
        )
        assert_same_rows(
            collect_rows(cleaned_df), [*rows, (11, f"{generate_random_text(11, 200)}#")]
        )


def test_salted_join_preserves_arbitrary_column_names_and_types(spark, as_if_huge):
    column_names = ["id", "_salt", "a.b `c`", "é%2E"]
    input_df = (
        spark.range(40)
        .select("id", F.lit(1), F.create_map("id", "id"), F.lit(None))
        .toDF(*column_names)
    )
    joined_df = restore_input_columns(
        salted_join(prefix_input_columns(input_df, id=F.lit(0)), spark.range(1), ["id"])
    )
    assert joined_df.dtypes == input_df.dtypes and sorted(
        collect_rows(joined_df)
    ) == collect_rows(input_df)
