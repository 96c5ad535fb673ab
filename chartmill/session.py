"""Spark session helpers, library configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SKEW_THRESHOLD_ROWS_CONF = "spark.chartmill.heavyGroupRows"
BROADCAST_THRESHOLD_BYTES_CONF = "spark.chartmill.broadcastBytes"

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. These settings do not affect results."""
    builder = SparkSession.builder.appName("chartmill")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Loading all four resource types exceeds the default codegen cache size of 100 classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column expression slows down plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session so that config and temp view changes do not affect the original."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a batch or streaming DataFrame's logical plan to another session in the same application."""
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def get_skew_threshold_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_ROWS_CONF, "250000"))


def get_broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a join input that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_THRESHOLD_BYTES_CONF, str(64 * 2**20)))


@contextmanager
def started_together(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> Iterator[list[Future[Result]]]:
    """Submit independent Spark jobs concurrently and yield their futures. Cancel unfinished jobs on exit."""
    sc = spark.sparkContext
    job_tag = f"chartmill-{uuid4().hex}"

    def run_with_tag(job: Callable[[], Result]) -> Result:
        sc.addJobTag(job_tag)
        return job()

    with ThreadPoolExecutor(thread_name_prefix="chartmill") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), job)
            for job in jobs
        ]
        try:
            yield futures
        finally:
            while wait(futures, timeout=0.2).not_done:
                sc.cancelJobsWithTag(job_tag)


def try_run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Future[Result]]:
    """Run independent Spark jobs concurrently and return their completed futures in submission order."""
    with started_together(spark, jobs) as futures:
        wait(futures)
        return futures


def get_successful_results(futures: Iterable[Future[Result]]) -> list[Result]:
    """Return the results of the futures that completed without an exception."""
    return [future.result() for future in futures if future.exception() is None]


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results, or raise the first error."""
    return [future.result() for future in try_run_concurrently(spark, jobs)]
