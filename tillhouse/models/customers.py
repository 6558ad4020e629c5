"""Customer segmentation and repurchase prediction."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.holdout import with_age
from tillhouse.models.logistic import fit_probability
from tillhouse.operators.star import filter_dated_lines, with_customer
from tillhouse.reports.customers import build_customer_profiles
from tillhouse.scratch import materialize, materialize_with_count

_POINTS_PER_TASK = 200_000


def segments(
    fact: DataFrame, customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's recency, orders and spend, with a zero-based k-means ``segment``.

    The three features are log-transformed and standardized. Customers with identical features are
    aggregated into one weighted point.
    """
    profiles = materialize(
        build_customer_profiles(fact, customers).withColumn(
            "spend", F.col("spend").cast("double")
        )
    )
    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "orders", "spend")
    ]
    point = F.array(*_standardize(profiles, log_features))
    points, num_points = materialize_with_count(
        profiles.groupBy(point.alias("point")).count()
    )
    if num_points < 2:
        return profiles.withColumn("segment", F.lit(0))

    # Initial centroids are sampled per partition, so partition and sort by point for determinism.
    partitioned = points.repartition(
        math.ceil(num_points / _POINTS_PER_TASK) + 1, "point"
    )
    training = partitioned.sortWithinPartitions("point")
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=0.005,
    )
    model = kmeans.fit(training.withColumn("features", array_to_vector("point")))
    return model.transform(
        profiles.withColumn("features", array_to_vector(point))
    ).drop("features")


def predict_repurchase_probabilities(
    fact: DataFrame, customers: DataFrame, horizon: int = 180
) -> DataFrame:
    """Return each customer's repurchase probability as of ``horizon`` days ago, and the outcome.

    The model is trained on a snapshot from one horizon earlier, so no data after the cutoff leaks
    into its features or labels. If the history is too short for that, it is split in half instead.
    """
    purchase_days = (
        filter_dated_lines(fact).select("customer_sk", "order_date").distinct()
    )
    purchase_days = with_age(materialize(with_customer(purchase_days, customers)))
    history = purchase_days.filter(F.col("age") >= horizon)
    history_days = (history.agg(F.max("age")).first()[0] or horizon) - horizon
    training = _build_customer_features(
        history, horizon + min(horizon, history_days // 2)
    )
    bin_widths = dict.fromkeys(("quiet", "visits", "tenure"), 0.1)
    probability = fit_probability(training, "repurchased", bin_widths)
    return _build_customer_features(purchase_days, horizon).select(
        "customer_id", "repurchased", probability.alias("repurchase_probability")
    )


def _build_customer_features(purchase_days: DataFrame, cutoff_age: int) -> DataFrame:
    """Build log-scaled customer features as of the cutoff, and a label for any later purchase."""
    days_ago = F.when(F.col("age") >= cutoff_age, F.col("age") - cutoff_age)
    features = purchase_days.groupBy("customer_id").agg(
        F.log1p(F.min(days_ago) / 30).alias("quiet"),
        F.log1p(F.count(days_ago)).alias("visits"),
        F.log1p(F.max(days_ago) / 30).alias("tenure"),
        (F.min("age") < cutoff_age).alias("repurchased"),
    )
    return features.filter(F.isnotnull("quiet"))


def _standardize(df: DataFrame, columns: list[Column]) -> list[Column]:
    """Scale ``columns`` to zero mean and unit variance over ``df``. Constant columns become 0."""
    moments = df.agg(
        *(F.array(F.avg(column), F.stddev_pop(column)) for column in columns)
    ).first()
    scaled = []
    for column, column_moments in zip(columns, moments, strict=True):
        # Round for determinism: the last digits of a floating-point sum depend on row order.
        mean, stddev = (round(moment or 0.0, 9) for moment in column_moments)
        scaled.append((column - mean) / stddev if stddev else F.lit(0.0))
    return scaled
