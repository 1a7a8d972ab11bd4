"""Baseline forecast that predicts the median view curve of the tracked videos for every upload."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    floor,
    greatest,
    lit,
    percentile_approx,
    zeroifnull,
)

from viewtrail.analytics.snapshots import FORECAST_DAYS, cumulative_views_by_day
from viewtrail.functions.text import empty_if_null
from viewtrail.functions.times import timestamp_literal
from viewtrail.operators.grouping import compute_group_stats
from viewtrail.session import materialize

BAND_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
BAND_ACCURACY = 1000


def median_curve(trajectories: DataFrame) -> DataFrame:
    """Aggregate `cumulative_views_by_day` output into 30 rows of `day`, `views` and `videos`.

    `views` is the running maximum of the exact daily medians, rounded down, so the curve is
    non-decreasing.
    """
    medians = compute_group_stats(trajectories, ["day"], "views")
    # The unpartitioned window is safe because there is only one row per day.
    running_max = F.max(floor("median")).over(Window.orderBy("day"))
    return (
        _all_days(trajectories.sparkSession)
        .join(medians, "day", "left")
        .select(
            "day",
            greatest(running_max, lit(0)).alias("views"),
            zeroifnull("count").alias("videos"),
        )
    )


def curve_points(curve: DataFrame) -> list[int]:
    """Collect a curve's views for days 1 to 30. Raises ValueError if the curve is invalid."""
    rows = sorted(
        curve.select("day", "views").dropna().limit(FORECAST_DAYS + 1).collect()
    )
    points = [row.views for row in rows]
    if [row.day for row in rows] != list(range(1, FORECAST_DAYS + 1)):
        raise ValueError(
            f"a curve needs one row with views for each day from 1 to {FORECAST_DAYS}"
        )
    if points[0] < 0 or points != sorted(points):
        raise ValueError("a cumulative curve cannot be negative or fall")
    return points


def expand_by_curve_day(df: DataFrame, points: list[int]) -> DataFrame:
    """Explode each row into one row per `day` of the curve, with that day's `views`."""
    day_structs = ", ".join(
        f"({day} AS day, {int(n)}L AS views)" for day, n in enumerate(points, 1)
    )
    return df.selectExpr("*", f"inline(array({day_structs}))")


def published_before(cutoff: datetime) -> Column:
    return col("published_at") < timestamp_literal(cutoff)


def backtest(videos: DataFrame, snapshots: DataFrame, split_at: datetime) -> DataFrame:
    """Fit the curve on videos published before `split_at` and report daily errors on the rest."""
    flagged_videos = videos.withColumn("is_earlier", published_before(split_at))
    trajectories = materialize(
        cumulative_views_by_day(flagged_videos, snapshots, ["is_earlier"]).drop(
            "video_id"
        )
    )
    points = curve_points(median_curve(trajectories.filter("is_earlier")))

    forecast = element_at(lit(points).cast("array<bigint>"), col("day"))
    views = col("views")
    test_df = trajectories.filter("NOT is_earlier")
    within_factor_two = views.between(forecast / 2, forecast * 2.0)
    hit_rates = test_df.groupBy("day").agg(
        avg(within_factor_two.cast("int")).alias("within_factor_two")
    )
    return (
        _all_days(videos.sparkSession)
        .join(
            compute_group_stats(test_df, ["day"], F.abs(views - forecast)),
            "day",
            "left",
        )
        .join(hit_rates, "day", "left")
        .select(
            "day",
            forecast.alias("forecast_views"),
            zeroifnull("count").alias("test_videos"),
            col("mean").alias("mean_absolute_error"),
            col("median").alias("median_absolute_error"),
            "within_factor_two",
        )
    )


def category_bands(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 views per category and day for use as forecast bands."""
    categorised = videos.withColumn("category_id", empty_if_null("category_id"))
    quantiles = percentile_approx("views", list(BAND_QUANTILES.values()), BAND_ACCURACY)
    return (
        cumulative_views_by_day(categorised, snapshots, ["category_id"])
        .groupBy("category_id", "day")
        .agg(
            count("*").alias("videos"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(BAND_QUANTILES)
            ),
        )
    )


def _all_days(spark: SparkSession) -> DataFrame:
    return spark.range(1, FORECAST_DAYS + 1, numPartitions=1).selectExpr(
        "int(id) AS day"
    )
