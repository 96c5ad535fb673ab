"""Logistic regression with a single scan of the training data."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.sources.scratch import materialize


def fit_logistic_regression(
    train_df: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a model and return the probability that `label` is true as a column expression over `features`.

    Features must be non-null and roughly unit scale. They are rounded to one decimal and identical rows are
    aggregated into one weighted row, so the cost of a solver iteration does not grow with the input. If either
    class is missing from the training data, the result is the Laplace-smoothed positive rate.
    """
    rounded_features = F.array(
        *(F.rint(feature * 10) / 10 for feature in features.values())
    )
    binned_df = materialize(
        train_df.groupBy(
            rounded_features.alias("point"), label.cast("double").alias("label")
        ).agg(F.count("*").alias("weight"))
    )
    label_counts = dict(binned_df.groupBy("label").sum("weight").collect())
    num_rows = sum(label_counts.values())
    num_positives = label_counts.get(1.0, 0)
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    estimator = LogisticRegression(weightCol="weight", regParam=1 / num_rows, tol=1e-4)
    model = estimator.fit(binned_df.withColumn("features", array_to_vector("point")))
    terms = [
        feature * float(coef)
        for feature, coef in zip(features.values(), model.coefficients, strict=True)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
