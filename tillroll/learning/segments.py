"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.customers import compute_rfm_measures
from tillroll.operators.frames import repartition_deterministically
from tillroll.storage.scratch import materialize


def cluster_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the RFM measures with a k-means `segment`, numbered by ascending spend.

    K-means is fitted on the distinct feature vectors, each weighted by its customer count.
    """
    measures = compute_rfm_measures(orders)
    points = measures.withColumn("point", _standardised_rfm_features(measures))

    distinct_points = materialize(points.groupBy("point").count())
    if (point_count := distinct_points.count()) < 2:
        return measures.withColumn("segment", F.lit(0))
    kmeans = KMeans(k=num_segments, seed=seed, weightCol="count", tol=0.01)
    model = kmeans.fit(
        _with_features(
            repartition_deterministically(distinct_points, "point", point_count)
        )
    )

    centroid_spend = [center[-1] for center in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    predictions = model.transform(_with_features(points))
    return predictions.select(*measures.columns, segment.alias("segment"))


def _standardised_rfm_features(measures: DataFrame) -> Column:
    """Return an array of the log-transformed RFM measures, scaled to mean 0 and variance 1."""
    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "frequency", "spend")
    ]
    means, stddevs = measures.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    return F.array(*scaled_features)


def _with_features(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(F.col("point")))
