"""Emit one alert for each new result that is outside its reference range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.ingest.batches import checked_batch
from chartmill.ingest.versions import ARRIVAL_ORDER
from chartmill.operators.dedup import get_new_records
from chartmill.plans.compaction import auto_compact
from chartmill.schemas import OBSERVATION, to_ddl
from chartmill.sources.tables import Table
from chartmill.streaming.sinks import LiveReport, start_foreach_batch

ALERTS_SCHEMA = {
    "arrival_id": "bigint",
    "observation_id": "string",
    "patient_id": "string",
    "test_name": "string",
    "value": "double",
    "unit": "string",
    "reference_low": "double",
    "reference_high": "double",
    "effective_date": "string",
    "direction": "string",
}


def start_alerts(
    arrivals: DataFrame,
    known: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> LiveReport:
    """Start a query that alerts on abnormal results in a stream of raw Observation resources.

    Only the first version of an id can trigger an alert, and ids in the `known` observations never do.
    Results without an id are deduplicated by arrival id. Deduplication state is stored under `output`.
    """
    spark = arrivals.sparkSession
    alerts_table = Table(spark, f"{output}/alerts", ALERTS_SCHEMA)
    seen_table = Table(
        spark,
        f"{output}/seen",
        {"identity": "string", "alert": f"struct<{to_ddl(ALERTS_SCHEMA)}>"},
        key="identity",
    )
    observation_key = F.concat(F.lit("id "), "observation_id")
    dedup_key = F.coalesce(
        observation_key, F.concat(F.lit("arrival "), F.col("arrival_id").cast("string"))
    )

    def write_alerts(raw_df: DataFrame, tag: str) -> None:
        auto_compact(seen_table)
        with checked_batch(raw_df, OBSERVATION, ARRIVAL_ORDER) as batch:
            results = batch.records().select(
                dedup_key.alias("identity"),
                "arrival_id",
                _build_alert_struct().alias("alert"),
            )
            existing_keys = (
                seen_table.read()
                .select("identity")
                .union(known.select(observation_key))
            )
            new_results = seen_table.append(
                get_new_records(
                    results, batch.accepted, existing_keys, "identity", ARRIVAL_ORDER
                ),
                tag,
            )
        alerts_table.append(
            new_results.filter(F.col("alert").isNotNull()).select("alert.*"), tag
        )

    return LiveReport(
        start_foreach_batch(arrivals, write_alerts, checkpoint, interval), alerts_table
    )


def _build_alert_struct() -> Column:
    derived_cols = {
        "test_name": F.col("display"),
        "direction": F.when(F.col("value") < F.col("reference_low"), "low").otherwise(
            "high"
        ),
    }
    return F.when(
        F.col("is_abnormal"),
        F.struct(
            *(derived_cols.get(name, F.col(name)).alias(name) for name in ALERTS_SCHEMA)
        ),
    )
