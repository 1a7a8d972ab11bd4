"""Thumbnail quality checks and image features for videos and planned uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from viewtrail.functions.text import null_if_empty
from viewtrail.operators.joins import join_aggregate
from viewtrail.session import materialize
from viewtrail.sources.pictures import extract_thumbnail_features


def audit_thumbnails(
    videos: DataFrame, planned_uploads: DataFrame, images: DataFrame
) -> DataFrame:
    """Return each item's thumbnail `state` and, if 'ok', its features and identical-image count."""
    items = videos.selectExpr(
        "'video' AS kind", "video_id AS item_id", "thumbnail_url"
    ).union(planned_uploads.selectExpr("'planned'", "request_id", "thumbnail_url"))
    state = (
        when(null_if_empty("thumbnail_url").isNull(), "no_link")
        .when(col("is_fetched").isNull(), "not_fetched")
        .when(col("picture").isNull(), "unreadable")
        .otherwise("ok")
    )
    features = extract_thumbnail_features(images).withColumn("is_fetched", lit(True))
    audited = materialize(
        join_aggregate(items, features, "thumbnail_url", "left")
        .withColumn("state", state)
        .withColumn("picture", when(col("state") == "ok", col("picture")))
        .select("kind", "item_id", "state", "picture.*")
    )
    image_keys = ["width", "height", "pixel_digest"]
    usage_counts = audited.groupBy(*image_keys).agg(count("*").alias("uses"))
    return join_aggregate(audited, usage_counts, image_keys, "left").select(
        "kind", "item_id", "state", "width", "height", "brightness", "contrast", "uses"
    )
