"""K-means clustering of segments by spend, ROAS and funnel rates."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from spendsieve.runtime import materialize_with_metrics
from spendsieve.schema import SEGMENT

FEATURES = {
    "log_spend": "ln(ad_spend)",
    "log_return": "log1p(double(revenue) / ad_spend)",
    "click_rate": "clicks / impressions",
    "conversion_rate": "conversions / clicks",
}

Centroids = list[Sequence[float]]


def _mean_and_stddev(feature: str) -> Column:
    """Build a ``[mean, stddev]`` aggregate. A constant feature gets a stddev of exactly 0 despite rounding error."""
    stddev = f"if(min({feature}) < max({feature}), stddev_pop({feature}), 0)"
    return expr(f"array(avg({feature}), {stddev}) AS {feature}")


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add each point's nearest centroid as ``cluster_id``, and the squared ``distance`` to it."""
    distances = (
        " + ".join(
            f"pow(features[{axis}] - {float(value)!r}D, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return points.selectExpr(
        "*", f"array({', '.join(distances)}) AS distances"
    ).selectExpr(
        *points.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_id",
        "array_min(distances) AS distance",
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, count: int
) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid.

    K-means can leave clusters empty when the input is small or has duplicate points.
    """
    while True:
        means = ", ".join(f"avg(features[{axis}])" for axis in range(len(FEATURES)))
        varies = " OR ".join(
            f"min(features[{axis}]) < max(features[{axis}])"
            for axis in range(len(FEATURES))
        )
        assigned = _assign_clusters(points, centroids)
        clusters = assigned.groupBy("cluster_id").agg(
            expr(f"array({means}) AS mean"), expr(f"{varies} AS splits")
        )
        non_empty = sorted(clusters.collect())
        if len(non_empty) == count or not any(cluster.splits for cluster in non_empty):
            return [centroids[cluster.cluster_id] for cluster in non_empty]
        centroids = [cluster.mean for cluster in non_empty]
        centroids.append(
            _assign_clusters(points, centroids)
            .orderBy(desc("distance"), "features")
            .first()
            .features
        )


def segment_clusters(facts: DataFrame, count: int = 5, seed: int = 0) -> DataFrame:
    """Compute features for each segment with spend, impressions and clicks, and assign it to one of ``count`` clusters.

    Features are standardized to mean 0 and variance 1 before distances are computed.
    """
    measures = ("ad_spend", "revenue", "impressions", "clicks", "conversions")
    segments, moments = materialize_with_metrics(
        facts.groupBy(*SEGMENT)
        .agg(*(expr(f"sum({measure}) AS {measure}") for measure in measures))
        .filter("ad_spend > 0 AND impressions > 0 AND clicks > 0")
        .selectExpr(
            *SEGMENT, *(f"{feature} AS {name}" for name, feature in FEATURES.items())
        ),
        *(_mean_and_stddev(name) for name in FEATURES),
    )
    if not any(stddev for _, stddev in moments.values()):
        return segments.selectExpr("*", "0 AS cluster_id")
    scaled = (
        f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in moments.items()
    )
    points = segments.selectExpr("*", f"array({', '.join(scaled)}) AS features")
    vectors = points.select(array_to_vector(col("features")).alias("features"))
    model = KMeans(k=count, seed=seed, maxIter=100, tol=5e-3).fit(vectors)
    centroids = _reseed_empty_clusters(points, model.clusterCenters(), count)
    return _assign_clusters(points, centroids).select(*segments.columns, "cluster_id")
