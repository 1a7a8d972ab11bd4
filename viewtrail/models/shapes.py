"""Cluster 30-day view trajectories by shape, such as an early burst or a late surge."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    count,
    element_at,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from viewtrail.analytics.snapshots import FORECAST_DAYS, cumulative_views_by_day
from viewtrail.session import materialize

NUM_CLUSTERS = 4


def normalize_trajectories(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each complete trajectory as `shape`: views divided by day-30 views, clipped to [0, 1]."""
    views = sort_array(collect_list(struct("day", "views")))["views"]
    final_views = element_at("views", -1)
    shape = transform(
        "views", lambda n: least(greatest(n / final_views, lit(0.0)), lit(1.0))
    )
    return (
        cumulative_views_by_day(videos, snapshots)
        .groupBy("video_id")
        .agg(views.alias("views"))
        .filter((size("views") == FORECAST_DAYS) & (final_views > 0))
        .select("video_id", shape.alias("shape"))
    )


def with_clusters(shapes: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add each shape's k-means `cluster`."""
    features_df = materialize(shapes).withColumn("features", array_to_vector("shape"))
    if features_df.isEmpty():
        return shapes.withColumn("cluster", lit(0))
    model = KMeans(k=num_clusters, seed=0, tol=1e-3, predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size (`videos`) and centroid (`mean_shape`)."""
    mean_exprs = ", ".join(f"avg(shape[{day}])" for day in range(FORECAST_DAYS))
    return clustered.groupBy("cluster").agg(
        count("*").alias("videos"), expr(f"array({mean_exprs})").alias("mean_shape")
    )


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each video's Euclidean `distance` from its cluster centroid."""
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # `centroids` has one row per cluster, so it is safe to broadcast.
    return clustered.join(broadcast(centroids), "cluster").select(
        "video_id", "cluster", distance.alias("distance")
    )
