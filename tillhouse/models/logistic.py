"""Logistic regression on binned, weighted training examples."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialize

# Round coefficients for determinism: their last digits depend on task completion order.
_COEFFICIENT_PLACES = 5


def fit_probability(
    examples: DataFrame, label: str, bin_widths: Mapping[str, float]
) -> Column:
    """Fit a model of the boolean ``label`` and return its probability as a column expression.

    ``bin_widths`` maps each feature column to the step it is rounded to for training. Identical
    examples are then aggregated into one weighted row, so the input is scanned once and the
    optimizer iterates over a histogram whose size does not grow with the number of examples.
    """
    binned = [
        (F.rint(F.col(name) / width) * width).alias(name)
        for name, width in bin_widths.items()
    ]
    histogram = materialize(examples.groupBy(label, *binned).count())
    label_counts = dict(histogram.groupBy(label).sum("count").collect())
    total = sum(label_counts.values())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(True, 0) + 1) / (total + 2))

    training = histogram.select(
        F.col(label).cast("double").alias("label"),
        array_to_vector(F.array(*bin_widths)).alias("features"),
        "count",
    )
    # Use a fixed-strength prior: regularization stabilizes small samples and weakens as they grow.
    model = LogisticRegression(weightCol="count", regParam=2 / total, tol=1e-5).fit(
        training
    )
    intercept, *weights = (
        round(float(value), _COEFFICIENT_PLACES)
        for value in (model.intercept, *model.coefficients)
    )
    terms = (
        weight * F.col(name) for weight, name in zip(weights, bin_widths, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, start=F.lit(intercept))))
