"""Materialize a multi-step job's intermediate tables on shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from chartmill.sources import files
from chartmill.sources.scratch import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(rows: DataFrame) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to Parquet and reads it back in the session of `rows`.

    The tables are deleted on exit. A materialized step no longer needs its shuffle files, so inside the context
    Spark removes them after each query instead of waiting for garbage collection. Peak shuffle disk usage is
    then that of the largest step, not the sum of all steps. The setting does not affect plans or results.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_folder(spark, "steps") as folder:

            def materialize_step(df: DataFrame) -> DataFrame:
                path = f"{folder.path}/{files.generate_unique_name('step')}"
                df.write.parquet(path, compression="zstd")
                return spark.read.schema(df.schema).parquet(path)

            yield materialize_step
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
