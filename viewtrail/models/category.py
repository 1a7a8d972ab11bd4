"""Naive Bayes classifier that predicts a video's category from its title, description and tags."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, concat, lit

from viewtrail.functions.text import words

NUM_FEATURES = 2**15
# Keep well below 1, or the many unused hash buckets would outweigh a small category's token counts.
SMOOTHING = 0.05


def train(labelled_videos: DataFrame) -> PipelineModel | None:
    """Train a `category_id` classifier on labelled videos. Returns None if the input is empty."""
    if labelled_videos.isEmpty():
        return None
    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(
        labelled_videos
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(_with_tokens(indexer.transform(labelled_videos)))


def predict(videos: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_category`, which is null only without a model."""
    if model is None:
        return videos.withColumn("predicted_category", lit(None).cast("string"))
    return model.transform(_with_tokens(videos)).select(
        *videos.columns, "predicted_category"
    )


def _with_tokens(videos: DataFrame) -> DataFrame:
    """Add `tokens` from the title, description and tags, counting each word once per field."""
    text_cols = ("title", "description", array_join("tags", " "))
    return videos.withColumn("tokens", concat(*map(words, text_cols)))
