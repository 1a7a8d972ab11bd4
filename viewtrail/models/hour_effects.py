"""Estimate the effects of publication hour and channel on first-week views.

The model is a ridge regression of log(1 + day-7 views) on one effect per channel and per UTC hour.
Given the hour effects, each channel's effect has a closed form. Substituting it leaves 24 linear
equations whose coefficients are sums over channels, so the exact solution takes one aggregation
regardless of the number of channels.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    lit,
    log1p,
    struct,
)

from viewtrail.analytics.snapshots import with_first_week_views
from viewtrail.functions.times import utc_hour
from viewtrail.session import materialize

PENALTY = 5.0
HOURS = 24


def fit_upload_hour_effects(
    videos: DataFrame, snapshots: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Estimate the multiplicative effect of each channel and each hour on first-week views."""
    channel_hour_stats = materialize(
        with_first_week_views(videos, snapshots)
        .filter(col("views_7d") >= 0)
        .groupBy("channel_id", utc_hour("published_at").alias("hour"))
        .agg(count("*").alias("videos"), F.sum(log1p("views_7d")).alias("total"))
    )
    global_mean = (
        channel_hour_stats.agg(F.sum("total") / F.sum("videos")).first()[0] or 0.0
    )
    channel_hour_stats = channel_hour_stats.withColumn(
        "excess", col("total") - col("videos") * global_mean
    )
    hour_effect = get(
        lit(_solve_hour_effects(channel_hour_stats, penalty)), col("hour")
    )

    residual_sum = F.sum(col("excess") - col("videos") * hour_effect)
    channel_effect = residual_sum / (F.sum("videos") + penalty)
    channel_multipliers = (
        channel_hour_stats.groupBy("channel_id")
        .agg(F.sum("videos").alias("videos"), exp(channel_effect).alias("multiplier"))
        .selectExpr(
            "'channel' AS factor", "channel_id AS level", "videos", "multiplier"
        )
    )
    hour_multipliers = (
        channel_hour_stats.groupBy("hour")
        .agg(F.sum("videos").alias("videos"), exp(hour_effect).alias("multiplier"))
        .selectExpr("'hour' AS factor", "string(hour) AS level", "videos", "multiplier")
    )
    return channel_multipliers.unionByName(hour_multipliers)


def _solve_hour_effects(channel_hour_stats: DataFrame, penalty: float) -> list[float]:
    """Solve the normal equations for the 24 hour effects.

    Each channel has at most 24 rows, and at most 576 terms are collected to the driver.
    """
    channels = channel_hour_stats.groupBy("channel_id").agg(
        collect_list(struct("hour", "videos", "excess")).alias("cells"),
        (F.sum("videos") + penalty).alias("weight"),
        F.sum("excess").alias("excess"),
    )
    same_hour = (col("row.hour") == col("column.hour")).cast("int")
    hour_share = col("row.videos") / col("weight")
    terms = (
        channels.withColumn("row", explode("cells"))
        .withColumn("column", explode("cells"))
        .groupBy(
            col("row.hour").alias("row_hour"), col("column.hour").alias("column_hour")
        )
        .agg(
            F.sum((same_hour - hour_share) * col("column.videos")),
            F.sum(same_hour * (col("row.excess") - hour_share * col("excess"))),
        )
    )
    matrix = penalty * np.eye(HOURS)
    rhs = np.zeros(HOURS)
    for row, column, coefficient, rhs_term in terms.collect():
        matrix[row, column] += coefficient
        rhs[row] += rhs_term
    return np.linalg.solve(matrix, rhs).tolist()
