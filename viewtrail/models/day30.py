"""Predict a video's day-30 views from its growth in the first 48 hours.

A random forest predicts the remaining growth in log(1 + views). Growth is measured from the maximum
early view count, because a single snapshot may under-report views.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log, try_divide, when

from viewtrail.analytics.snapshots import join_videos, views_on_day
from viewtrail.functions.numbers import from_log_count, log_count
from viewtrail.functions.times import hours_between

EARLY_HOURS = 48
CHECKPOINT_HOURS = (6, 24, 36)
UNKNOWN = -1.0

FEATURES = [
    "level",
    "last_age",
    "likes",
    *(
        f"{measure}_{hours}h"
        for hours in CHECKPOINT_HOURS
        for measure in ("growth", "elasticity")
    ),
]


def build_early_features(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute `views_2d`, `views_30d` and `FEATURES` for every video with known day-2 views."""
    age_hours = hours_between("published_at", "scraped_at")

    def max_until(value: Column, until_hours: int) -> Column:
        return F.max(when(age_hours <= until_hours, value))

    max_log_views = max_until(log_count(col("view_count")), EARLY_HOURS)
    last_age = max_until(age_hours, EARLY_HOURS)
    features = {
        "level": max_log_views,
        "last_age": last_age,
        "likes": max_until(log_count(col("like_count")), EARLY_HOURS) - max_log_views,
    }
    for hours in CHECKPOINT_HOURS:
        growth = max_log_views - max_until(log_count(col("view_count")), hours)
        features[f"growth_{hours}h"] = growth
        # Elasticity is 1 while views grow in proportion to age, and 0 once they plateau.
        features[f"elasticity_{hours}h"] = try_divide(
            growth, log(last_age) - log(max_until(age_hours, hours))
        )
    return (
        join_videos(snapshots, videos)
        .groupBy("video_id", "published_at")
        .agg(
            views_on_day(2),
            views_on_day(30),
            *(coalesce(features[name], lit(UNKNOWN)).alias(name) for name in FEATURES),
        )
        .filter(col("views_2d").isNotNull())
    )


def train(features_df: DataFrame) -> PipelineModel | None:
    """Train on the rows with known day-30 views. Returns None if there are no such rows."""
    growth = greatest(log_count(col("views_30d")) - col("level"), lit(0.0))
    examples = features_df.filter(col("views_30d").isNotNull()).withColumn(
        "label", growth
    )
    if examples.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestRegressor(
        numTrees=20,
        maxDepth=5,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.6",
        seed=0,
    )
    return Pipeline(stages=[assembler, forest]).fit(examples)


def predict(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return `predicted_views` per video, at least `views_2d`. Assumes no growth without a model."""
    scored = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", lit(0.0))
    )
    predicted = greatest(
        from_log_count(col("level") + col("prediction")), col("views_2d")
    )
    return scored.select(
        "video_id", "views_2d", "views_30d", predicted.alias("predicted_views")
    )
