"""Cluster symbols by volatility, price and volume."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, least, lit, log, struct

from tickframe.functions.numbers import sample_stddev
from tickframe.models.learning import assemble_features
from tickframe.workspace import materialize

PROFILE = ("mean_volatility", "mean_price", "mean_volume")

Point = list[float]

_AXES = [f"{metric}_axis" for metric in PROFILE]


def build_symbol_profiles(stats: DataFrame, volatility: DataFrame) -> DataFrame:
    """Average daily volatility, price and volume per symbol, keeping symbols whose three means are all positive."""
    mean_volatility = volatility.groupBy("symbol").agg(
        avg("annualized_volatility").alias("mean_volatility")
    )
    mean_price_volume = stats.groupBy("symbol").agg(
        avg("avg_price").alias("mean_price"), avg("total_volume").alias("mean_volume")
    )
    return (
        mean_volatility.join(mean_price_volume, "symbol")
        .dropna()
        .where(least(*PROFILE) > 0)
    )


def assign_risk_clusters(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign a ``cluster`` using k-means on standardized log features, numbered by ascending volatility."""
    log_profiles = materialize(
        profiles.withColumns(
            {axis: log(metric) for axis, metric in zip(_AXES, PROFILE)}
        )
    )
    axis_stats = log_profiles.agg(
        *[array(avg(axis), sample_stddev(axis)) for axis in _AXES]
    ).first()
    if not any(stddev for _, stddev in axis_stats):
        return log_profiles.select(*profiles.columns, lit(0).alias("cluster"))
    standardized = {
        axis: (col(axis) - mean) / stddev if stddev else lit(0.0)
        for axis, (mean, stddev) in zip(_AXES, axis_stats)
    }
    points = assemble_features(log_profiles.withColumns(standardized), _AXES)
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(points)
    centers = _non_empty_centers(
        points, [center.tolist() for center in model.clusterCenters()], num_clusters
    )
    return points.select(*profiles.columns, _nearest(centers).cluster.alias("cluster"))


def _non_empty_centers(
    points: DataFrame, centers: list[Point], num_clusters: int
) -> list[Point]:
    """Return the centers of non-empty clusters, ordered by mean volatility.

    k-means can return too few clusters when most points coincide. The farthest point is then added as a center.
    """
    while True:
        cluster_stats = (
            points.withColumn("nearest", _nearest(centers))
            .groupBy("nearest.cluster")
            .agg(
                avg(_AXES[0]).alias("volatility"),
                F.max(struct("nearest.distance", array(*_AXES))).alias("farthest"),
            )
            .collect()
        )
        centers = [
            centers[row.cluster]
            for row in sorted(cluster_stats, key=lambda row: row.volatility)
        ]
        max_distance, farthest_point = max(row.farthest for row in cluster_stats)
        if len(centers) == num_clusters or max_distance == 0:
            return centers
        centers.append(farthest_point)


def _nearest(centers: list[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest center and that center's index as ``cluster``."""

    def squared_distance(center: Point) -> Column:
        return sum(
            (col(axis) - coordinate) ** 2 for axis, coordinate in zip(_AXES, center)
        ).alias("distance")

    candidates = [
        struct(squared_distance(center), lit(index).alias("cluster"))
        for index, center in enumerate(centers)
    ]
    return array_min(array(*candidates))
