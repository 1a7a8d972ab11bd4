"""Queries that forecast views or fit models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtrail.jobs import forecasting
from viewtrail.models import baseline, hour_effects, saturation, similar_titles
from viewtrail.plans.common import (
    SPLIT_AT,
    read,
    read_videos_and_snapshots,
    create_scratch_warehouse,
)
from viewtrail.sources.histories import LIVE
from viewtrail.tables import PLANNED_UPLOADS, SNAPSHOTS, VIDEOS


def baseline_view_curve(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Build the baseline 30-day cumulative view curve across all tracked videos."""
    return forecasting.build_baseline_curve(
        create_scratch_warehouse(spark, data_dir, history)
    ).rows


def forecast_views(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Forecast 30 days of views for each planned upload using the baseline curve."""
    warehouse = create_scratch_warehouse(spark, data_dir, history)
    return forecasting.forecast_views(warehouse, warehouse.read(PLANNED_UPLOADS)).rows


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = SPLIT_AT,
    history: str = LIVE,
) -> DataFrame:
    """Backtest the baseline curve on later videos and report the error per forecast day."""
    return baseline.backtest(
        *read_videos_and_snapshots(spark, data_dir, history), split_at
    )


def approx_view_curve_bands(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Estimate low, typical and high 30-day view curves per category."""
    return baseline.category_bands(*read_videos_and_snapshots(spark, data_dir, history))


def similar_past_videos(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Find each planned upload's most similar videos by title, with their first-week performance."""
    tables = read(spark, data_dir, PLANNED_UPLOADS, VIDEOS, SNAPSHOTS, history=history)
    return similar_titles.find_similar_past_videos(*tables)


def fit_view_curves(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Fit a growth curve per video to estimate its saturation level and growth rate."""
    return saturation.fit_view_curves(
        *read_videos_and_snapshots(spark, data_dir, history)
    )


def upload_hour_effects(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Estimate the effect of upload hour on first-week views, controlling for channel."""
    return hour_effects.fit_upload_hour_effects(
        *read_videos_and_snapshots(spark, data_dir, history)
    )


def cluster_trajectory_shapes(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Assign each video to one of four clusters by growth curve shape."""
    return forecasting.cluster_shapes(
        create_scratch_warehouse(spark, data_dir, history)
    ).rows


def forecast_views_learned(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = SPLIT_AT,
    history: str = LIVE,
) -> DataFrame:
    """Forecast 30 days of views from title and upload time for planned uploads and test videos."""
    warehouse = create_scratch_warehouse(spark, data_dir, history)
    planned_uploads = warehouse.read(PLANNED_UPLOADS)
    return forecasting.forecast_from_titles(warehouse, planned_uploads, split_at).rows


def forecast_from_thumbnails(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = SPLIT_AT,
    history: str = LIVE,
) -> DataFrame:
    """Forecast 30 days of views from title, upload time, and thumbnail brightness and colours."""
    warehouse = create_scratch_warehouse(spark, data_dir, history)
    planned_uploads = warehouse.read(PLANNED_UPLOADS)
    return forecasting.forecast_from_thumbnails(
        warehouse, planned_uploads, split_at
    ).rows


def predict_day30_views(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = SPLIT_AT,
    history: str = LIVE,
) -> DataFrame:
    """Predict day-30 views from the first 48 hours of data."""
    return forecasting.predict_day30_views(
        create_scratch_warehouse(spark, data_dir, history), split_at
    ).rows


def predict_missing_category(
    spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Predict a category for uncategorized videos and test videos."""
    return forecasting.suggest_categories(
        create_scratch_warehouse(spark, data_dir), split_at
    ).rows
