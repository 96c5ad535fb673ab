"""Patient segmentation by healthcare utilization."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.reports.patients import summarize_patients
from chartmill.sources.datasets import read_clinical_tables
from chartmill.sources.scratch import materialize

UTILIZATION_COLUMNS = (
    "observation_count",
    "abnormal_count",
    "medication_count",
    "encounter_count",
)


def segment_patients(summary: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster patients with k-means on their log1p-transformed utilization counts.

    Segments are numbered from 0 in order of increasing utilization. Patients with identical counts are
    first aggregated into one weighted point, so k-means iterates over far fewer rows than there are patients.
    """
    patients = materialize(summary.select("patient_id", *UTILIZATION_COLUMNS))
    points = materialize(
        patients.groupBy(*UTILIZATION_COLUMNS).agg(F.count("*").alias("weight"))
    )
    centres = sorted(_fit_cluster_centres(points, num_segments), key=sum)
    distances = F.array(*(_squared_distance(centre) for centre in centres))
    nearest_index = (
        F.array_position(distances, F.array_min(distances)) - 1 if centres else F.lit(0)
    )
    return patients.withColumn("segment", nearest_index.cast("int"))


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (F.log1p(name) - coordinate) ** 2
        for name, coordinate in zip(UTILIZATION_COLUMNS, centre, strict=True)
    )


def _fit_cluster_centres(points: DataFrame, num_segments: int) -> list[list[float]]:
    log_points = points.select(
        F.array(*(F.log1p(name) for name in UTILIZATION_COLUMNS)).alias("point"),
        "weight",
    )
    head_rows = log_points.take(num_segments + 1)
    if len(head_rows) <= num_segments:
        return [row.point for row in head_rows]
    vectors = log_points.withColumn("features", array_to_vector("point"))
    # k-means|| can pick too few centres when points nearly coincide, so fall back to random initialization.
    for init_mode in ("k-means||", "random"):
        model = KMeans(
            k=num_segments,
            initMode=init_mode,
            weightCol="weight",
            maxIter=100,
            tol=5e-3,
            seed=0,
        ).fit(vectors)
        if all(model.summary.clusterSizes):
            break
    return [centre.tolist() for centre in model.clusterCenters()]


def patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each patient to one of five utilization segments."""
    return segment_patients(summarize_patients(read_clinical_tables(spark, folder)))
