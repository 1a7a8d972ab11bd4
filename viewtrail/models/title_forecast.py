"""Forecast 30 days of views from a title, a publication time and optional thumbnail features.

The median curve is the baseline. A ridge regression on title words, hour, weekday and thumbnail
features predicts a per-video multiplier for that curve, so every forecast is non-decreasing.
"""

import logging
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    element_at,
    floor,
    lit,
    pmod,
    stddev,
    when,
    xxhash64,
)

from viewtrail.functions.numbers import from_log_count, log_count
from viewtrail.functions.text import words
from viewtrail.functions.times import utc_hour, utc_weekday
from viewtrail.models.baseline import expand_by_curve_day
from viewtrail.session import materialize

NUM_FEATURES = 2**16
# Regularization strengths as pseudo-counts: a word's coefficient is shrunk as if this many extra
# videos contained the word and matched the median curve. The value is selected on a 20% validation
# split; the first is the fallback when validation cannot distinguish them.
PRIOR_VIDEO_COUNTS = (10, 2, 50)
VALIDATION_FOLDS = 5

# Each fit stops at its tolerance. A fit that hits the iteration limit is reported as not converged.
TOLERANCE, TRIAL_TOLERANCE = 1e-6, 1e-4
MAX_ITERATIONS = 10_000

# Bucket widths for thumbnail brightness and contrast (luma) and for mean colour channels.
LUMA_STEP, COLOUR_STEP = 32, 64


class TrainingResult(NamedTuple):
    """A fitted model (None if the labels have no variance) and its training metadata."""

    model: PipelineModel | None
    prior_videos: int
    iterations: int = 0
    converged: bool = True


def extract_thumbnail_tokens(thumbnail: Column) -> Column:
    """Bucket the `thumbnail` measurements into tokens. Returns an empty array for null input."""

    def bucket_token(name: str, width: int, *values: Column) -> Column:
        return concat_ws(":", lit(name), *(floor(value / width) for value in values))

    tokens = array(
        bucket_token("brightness", LUMA_STEP, thumbnail["brightness"]),
        bucket_token("contrast", LUMA_STEP, thumbnail["contrast"]),
        bucket_token(
            "colour",
            COLOUR_STEP,
            *(thumbnail["colour"][channel] for channel in range(3)),
        ),
        when(thumbnail["height"] > thumbnail["width"], "shape:upright").otherwise(
            "shape:wide"
        ),
    )
    return when(thumbnail.isNotNull(), tokens).otherwise(array())


def with_tokens(df: DataFrame) -> DataFrame:
    """Add `tokens` derived from `title`, `published_at` and, if present, the `picture` column."""
    time_tokens = array(
        concat(lit("hour:"), utc_hour("published_at")),
        concat(lit("weekday:"), utc_weekday("published_at")),
    )
    thumbnail_tokens = (
        [extract_thumbnail_tokens(col("picture"))] if "picture" in df.columns else []
    )
    return df.withColumn(
        "tokens", concat(words("title"), time_tokens, *thumbnail_tokens)
    )


def log_residual(points: list[int]) -> Column:
    """Return the residual of `views` against the curve's value for `day`, in log(1 + views)."""
    return log_count(col("views")) - log_count(element_at(lit(points), col("day")))


def train(
    videos: DataFrame, trajectories: DataFrame, points: list[int]
) -> TrainingResult:
    """Fit each video's mean `log_residual`, using the penalty with the lowest validation error."""
    labels = trajectories.groupBy("video_id").agg(
        avg(log_residual(points)).alias("label")
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES
    )
    is_validation = pmod(xxhash64("video_id"), lit(VALIDATION_FOLDS)) == 0
    examples = hashing_tf.transform(with_tokens(videos.join(labels, "video_id")))
    examples = materialize(
        examples.select("features", "label", is_validation.alias("is_held_back"))
    )

    def compute_validation_mae(prior_videos: int) -> float:
        ridge = _fit_ridge(
            examples.filter("NOT is_held_back"), prior_videos, TRIAL_TOLERANCE
        )
        if ridge is None:
            return 0
        scored = ridge.transform(examples.filter("is_held_back"))
        return scored.agg(avg(F.abs(col("label") - col("prediction")))).first()[0] or 0

    with ThreadPoolExecutor(len(PRIOR_VIDEO_COUNTS)) as pool:
        errors = dict(
            zip(
                PRIOR_VIDEO_COUNTS, pool.map(compute_validation_mae, PRIOR_VIDEO_COUNTS)
            )
        )
    prior_videos = min(errors, key=errors.get)
    ridge = _fit_ridge(examples, prior_videos, TOLERANCE)
    if ridge is None:
        return TrainingResult(None, prior_videos)
    iterations = ridge.summary.totalIterations
    if iterations >= MAX_ITERATIONS:
        logging.getLogger(__name__).warning("the title model did not converge")
    return TrainingResult(
        PipelineModel([hashing_tf, ridge]),
        prior_videos,
        iterations,
        iterations < MAX_ITERATIONS,
    )


def _fit_ridge(
    examples: DataFrame, prior_videos: int, tolerance: float
) -> LinearRegressionModel | None:
    count, label_stddev = examples.agg(F.count("*"), stddev("label")).first()
    if not label_stddev:
        return None
    # Rescale the penalty: Spark applies it to the mean loss over labels scaled to unit variance.
    penalty = prior_videos * label_stddev / count
    ridge = LinearRegression(
        regParam=penalty, standardization=False, tol=tolerance, maxIter=MAX_ITERATIONS
    )
    return ridge.fit(examples)


def with_predicted_residual(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `excess`, the predicted `log_residual`, which is 0 when `model` is None."""
    if model is None:
        return df.withColumn("excess", lit(0.0))
    scored = model.transform(with_tokens(df))
    return scored.select(*df.columns, col("prediction").alias("excess"))


def forecast_view_curves(scored: DataFrame, points: list[int]) -> DataFrame:
    """Expand the output of `with_predicted_residual` into forecast `views` for each `day`."""
    views = from_log_count(log_count(col("views")) + col("excess"))
    return expand_by_curve_day(scored, points).withColumn("views", views)
