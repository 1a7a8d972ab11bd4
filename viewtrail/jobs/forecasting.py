"""Forecast jobs: build a curve or train a model, save it, and score with the saved copy.

The training jobs fit on videos published before `split_at` and evaluate on the later ones,
reporting their error alongside that of a simple baseline.
"""

import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, greatest, lit, when

from viewtrail.analytics.snapshots import cumulative_views_by_day
from viewtrail.functions.numbers import log_count
from viewtrail.jobs.common import JobResult
from viewtrail.models import baseline, category, day30, shapes, title_forecast
from viewtrail.models.baseline import published_before
from viewtrail.operators.grouping import top
from viewtrail.session import materialize
from viewtrail.sources.pictures import extract_thumbnail_features
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import SNAPSHOTS, THUMBNAIL_IMAGES, VIDEOS, Table, fields

BASELINE_CURVE = Table(
    "baseline_view_curve",
    key=("day",),
    fields=fields(day="int", views="bigint", videos="bigint"),
)
VIEW_FORECASTS = Table(
    "view_forecasts",
    key=("request_id", "day"),
    fields=fields(request_id="string", day="int", views="bigint"),
)
DAY30_PREDICTIONS = Table(
    "day30_predictions",
    key=("video_id",),
    fields=fields(
        video_id="string",
        views_2d="bigint",
        views_30d="bigint",
        predicted_views="bigint",
    ),
)
CATEGORY_SUGGESTIONS = Table(
    "category_suggestions",
    key=("video_id",),
    fields=fields(
        video_id="string",
        kind="string",
        category_id="string",
        predicted_category="string",
    ),
)
TRAJECTORY_SHAPES = Table(
    "trajectory_shapes",
    key=("cluster",),
    fields=fields(cluster="int", videos="bigint", mean_shape="array<double>"),
)

# Each of these single-row tables holds the path of the current model, or null if there is none.
TITLE_MODEL = Table(
    "title_model", key=(), fields=fields(path="string", curve="array<bigint>")
)
THUMBNAIL_MODEL = replace(TITLE_MODEL, name="thumbnail_model")
DAY30_MODEL = Table("day30_model", key=(), fields=fields(path="string"))
CATEGORY_MODEL = Table("category_model", key=(), fields=fields(path="string"))


def build_baseline_curve(warehouse: Warehouse) -> JobResult:
    """Write the median 30-day curve of all tracked videos to `baseline_view_curve`."""
    curve = baseline.median_curve(
        cumulative_views_by_day(warehouse.read(VIDEOS), warehouse.read(SNAPSHOTS))
    )
    written = warehouse.replace(BASELINE_CURVE, curve)
    return JobResult(written, {"table": BASELINE_CURVE.name})


def forecast_views(
    warehouse: Warehouse, requests: DataFrame, curve: DataFrame | None = None
) -> JobResult:
    """Write a 30-day view forecast per request, using `curve` if given, otherwise the baseline."""
    if curve is None:
        curve = build_baseline_curve(warehouse).rows
    forecasts = baseline.expand_by_curve_day(
        requests.select("request_id"), baseline.curve_points(curve)
    )
    written = warehouse.replace(VIEW_FORECASTS, forecasts)
    return JobResult(written, {"table": VIEW_FORECASTS.name})


def forecast_with_saved_model(warehouse: Warehouse, requests: DataFrame) -> JobResult:
    """Write a 30-day view forecast per request, using the most recently trained title model."""
    planned = requests.withColumnRenamed("scheduled_upload_time", "published_at")
    scored = title_forecast.with_predicted_residual(
        planned, load_model(warehouse, TITLE_MODEL)
    )
    forecasts = title_forecast.forecast_view_curves(
        scored, warehouse.read(TITLE_MODEL).first().curve
    )
    return JobResult(
        warehouse.replace(VIEW_FORECASTS, forecasts), {"table": VIEW_FORECASTS.name}
    )


def forecast_from_titles(
    warehouse: Warehouse, requests: DataFrame, split_at: datetime
) -> JobResult:
    """Train the title model and forecast requests (`kind` 'planned') and test videos ('test')."""
    return _train_and_forecast(
        warehouse, TITLE_MODEL, warehouse.read(VIDEOS), requests, split_at
    )


def forecast_from_thumbnails(
    warehouse: Warehouse, requests: DataFrame, split_at: datetime
) -> JobResult:
    """Train and forecast like `forecast_from_titles`, adding features from readable thumbnails."""
    thumbnail_features = materialize(
        extract_thumbnail_features(warehouse.read(THUMBNAIL_IMAGES))
    )
    videos, requests = (
        items.join(thumbnail_features, "thumbnail_url", "left")
        for items in (warehouse.read(VIDEOS), requests)
    )
    return _train_and_forecast(warehouse, THUMBNAIL_MODEL, videos, requests, split_at)


def _train_and_forecast(
    warehouse: Warehouse,
    model_table: Table,
    videos: DataFrame,
    requests: DataFrame,
    split_at: datetime,
) -> JobResult:
    videos = videos.filter("title IS NOT NULL").withColumn(
        "is_earlier", published_before(split_at)
    )
    trajectories = materialize(
        cumulative_views_by_day(
            videos, warehouse.read(SNAPSHOTS), ["is_earlier"]
        ).withColumn("views", greatest("views", lit(0)))
    )
    train_trajectories = trajectories.filter("is_earlier")
    points = baseline.curve_points(baseline.median_curve(train_trajectories))
    train_result = title_forecast.train(videos, train_trajectories, points)._asdict()
    save_model(warehouse, model_table, train_result.pop("model"), curve=points)
    model = load_model(warehouse, model_table)
    points = warehouse.read(model_table).first().curve

    feature_columns = [name for name in ("title", "picture") if name in videos.columns]
    planned = requests.selectExpr(
        "'planned'", "request_id", "scheduled_upload_time", *feature_columns
    )
    test_videos = videos.filter("NOT is_earlier").selectExpr(
        "'test'", "video_id", "published_at", *feature_columns
    )
    items = planned.union(test_videos).toDF(
        "kind", "item_id", "published_at", *feature_columns
    )
    scored = materialize(
        title_forecast.with_predicted_residual(items, model).drop(
            "published_at", *feature_columns
        )
    )

    actual = title_forecast.log_residual(points)
    errors = (
        scored.filter(col("kind") == "test")
        .withColumnRenamed("item_id", "video_id")
        .join(trajectories.filter("NOT is_earlier"), "video_id")
        .agg(
            avg(F.abs(actual - col("excess"))).alias("mean_log_error"),
            avg(F.abs(actual)).alias("median_curve_mean_log_error"),
        )
    )
    rows = title_forecast.forecast_view_curves(scored, points).select(
        "kind", "item_id", "day", "views"
    )
    return JobResult(rows, errors.first().asDict() | train_result)


def predict_day30_views(warehouse: Warehouse, split_at: datetime) -> JobResult:
    """Predict day-30 views for every test video that has a day-2 view count."""
    features = materialize(
        day30.build_early_features(warehouse.read(VIDEOS), warehouse.read(SNAPSHOTS))
    )
    is_train = published_before(split_at)
    save_model(warehouse, DAY30_MODEL, day30.train(features.filter(is_train)))
    model = load_model(warehouse, DAY30_MODEL)
    rows = warehouse.replace(
        DAY30_PREDICTIONS, day30.predict(features.filter(~is_train), model)
    )

    actual = log_count(col("views_30d"))
    errors = rows.filter(col("views_30d").isNotNull()).agg(
        avg(F.abs(actual - log_count(col("predicted_views")))).alias("mean_log_error"),
        avg(F.abs(actual - log_count(col("views_2d")))).alias(
            "no_growth_mean_log_error"
        ),
    )
    return JobResult(rows, errors.first().asDict())


def suggest_categories(warehouse: Warehouse, split_at: datetime) -> JobResult:
    """Predict categories for titled videos: unlabeled (`kind` 'missing') or held out ('test')."""
    videos = warehouse.read(VIDEOS).filter(col("title").isNotNull())
    has_category = col("category_id").isNotNull()
    is_train = has_category & published_before(split_at)
    train_videos = videos.filter(is_train)
    save_model(warehouse, CATEGORY_MODEL, category.train(train_videos))
    model = load_model(warehouse, CATEGORY_MODEL)

    kind = when(has_category, "test").otherwise("missing")
    videos_to_score = videos.filter(~is_train).withColumn("kind", kind)
    rows = warehouse.replace(
        CATEGORY_SUGGESTIONS, category.predict(videos_to_score, model)
    )

    majority_class = top(
        train_videos.groupBy("category_id").count(), [desc("count"), "category_id"], 1
    )
    predictions = {
        "accuracy": col("predicted_category"),
        "commonest_category_accuracy": majority_class.select("category_id").scalar(),
    }
    matches = (
        (name, (col("category_id") == prediction).cast("int"))
        for name, prediction in predictions.items()
    )
    accuracy = rows.agg(*(avg(is_correct).alias(name) for name, is_correct in matches))
    return JobResult(rows, accuracy.first().asDict())


def cluster_shapes(warehouse: Warehouse) -> JobResult:
    """Cluster videos by normalized trajectory and write the centroids to `trajectory_shapes`."""
    trajectories = shapes.normalize_trajectories(
        warehouse.read(VIDEOS), warehouse.read(SNAPSHOTS)
    )
    clustered = shapes.with_clusters(trajectories)
    centroids = warehouse.replace(
        TRAJECTORY_SHAPES, shapes.compute_centroids(clustered)
    )
    return JobResult(
        shapes.compute_centroid_distances(clustered, centroids),
        {"table": TRAJECTORY_SHAPES.name},
    )


def load_model(warehouse: Warehouse, model_table: Table) -> PipelineModel | None:
    """Load the latest saved model, or return None if the last training job had no training data."""
    path = warehouse.read(model_table).first().path
    return PipelineModel.load(path) if path else None


def save_model(
    warehouse: Warehouse,
    model_table: Table,
    model: PipelineModel | None,
    **metadata: object,
) -> None:
    """Save a model to a new path, then update `model_table`, so a partial save is never loaded."""
    path = None
    if model:
        path = f"{warehouse.output}/_models/{model_table.name}/{uuid.uuid4().hex}"
        model.save(path)
    row = {name: lit(value) for name, value in (metadata | {"path": path}).items()}
    warehouse.replace(
        model_table, warehouse.spark.range(1, numPartitions=1).withColumns(row)
    )
