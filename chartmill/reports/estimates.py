"""Approximate aggregations using mergeable sketches. Each task shuffles one sketch per group instead of raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.dates import is_valid_month, month_index, extract_year_month
from chartmill.operators.frames import union_by_name
from chartmill.reports.labs import TEST_KEYS, get_numeric_results
from chartmill.schemas import EVENT_KINDS
from chartmill.sources.datasets import Tables, read_clinical_tables, read_table

# 2**14 buckets give a standard error of 0.8%, so an error of 5% is six standard errors away.
_HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}


def _patient_sketch() -> Column:
    """Build a HyperLogLog sketch of patient IDs. IDs are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col("patient_id").isNotNull(), F.xxhash64("patient_id")),
        _HLL_LG_CONFIG_K,
    )


def estimate_patients_per_test(observations: DataFrame) -> DataFrame:
    """Return the exact result count and approximate distinct patient count for each test name."""
    return (
        observations.filter(F.col("display").isNotNull())
        .groupBy(F.col("display").alias("test_name"))
        .agg(
            F.count("*").alias("total_results"),
            F.hll_sketch_estimate(_patient_sketch()).alias("approx_patients"),
        )
    )


def estimate_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate each test's median and central 95% interval. Every estimate is an observed value."""
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        get_numeric_results(observations)
        .groupBy(*TEST_KEYS)
        .agg(F.count("*").alias("total_results"), *quantile_columns)
    )


def estimate_active_patients(tables: Tables) -> DataFrame:
    """Estimate monthly and trailing 12-month active patients for each month with records.

    Records are scanned once. Each monthly sketch is then merged into the 12 rolling windows that contain it.
    """
    records = union_by_name(
        tables[kind.table].select(
            "patient_id", extract_year_month(F.col(kind.date_column)).alias("month")
        )
        for kind in EVENT_KINDS
    )
    monthly_sketches = (
        records.filter(F.col("patient_id").isNotNull() & is_valid_month(F.col("month")))
        .groupBy("month")
        .agg(F.count("*").alias("total_records"), _patient_sketch().alias("sketch"))
    )
    monthly_metrics = F.struct(
        "month",
        "total_records",
        F.hll_sketch_estimate("sketch").alias("approx_patients"),
    )
    return (
        monthly_sketches.withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.lit(11)))
        )
        .groupBy(month_index(F.col("month")) + F.col("months_later"))
        .agg(
            F.max(F.when(F.col("months_later") == 0, monthly_metrics)).alias(
                "last_month"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "approx_patients_12m"
            ),
        )
        .filter(F.col("last_month").isNotNull())
        .select("last_month.*", "approx_patients_12m")
    )


def approx_patients_per_test(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct patient count for each test."""
    return estimate_patients_per_test(read_table(spark, folder, "observations"))


def approx_lab_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles for each test, as a fallback for missing reference ranges."""
    return estimate_percentiles(read_table(spark, folder, "observations"))


def approx_active_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate monthly and trailing 12-month counts of patients with any clinical activity."""
    return estimate_active_patients(read_clinical_tables(spark, folder, EVENT_KINDS))
