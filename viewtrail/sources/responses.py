"""Read the raw platform API responses landed by a fetcher and flatten them into records.

Jobs read landed responses and never call the API, so task retries consume no quota.
A response is *successful* if its status is 200 and its body is a JSON object. *Landing order*
(`fetched_at`, `request_id`, item position) determines which of several results is the latest.

A well-formed body is parsed once, both to validate it and to extract its items.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    posexplode,
    struct,
    transform,
    when,
)

from viewtrail.functions.payload import (
    parse_json_array_field,
    parse_counter,
    parse_instant,
)
from viewtrail.functions.text import empty_if_null, null_if_empty
from viewtrail.operators.grouping import last_per_key
from viewtrail.session import configure
from viewtrail.tables import RESPONSES

IDS_PER_REQUEST = 50
UPLOADS_PER_CHANNEL = 50

# Thumbnail qualities, best first.
THUMBNAIL_QUALITIES = ("maxres", "standard", "high", "medium", "default")

_THUMBNAILS = ", ".join(
    f"{quality} struct<url string>" for quality in THUMBNAIL_QUALITIES
)

CHANNEL_ITEM = """
    id string,
    snippet struct<title string, description string, publishedAt string, country string>,
    statistics struct<viewCount string, subscriberCount string, videoCount string>,
    contentDetails struct<relatedPlaylists struct<uploads string>>
"""
PLAYLIST_ITEM = """
    id string,
    snippet struct<publishedAt string, resourceId struct<videoId string>>,
    contentDetails struct<videoId string>
"""
STATISTICS_ITEM = """
    id string,
    statistics struct<viewCount string, likeCount string, commentCount string>
"""
VIDEO_ITEM = f"""
    {STATISTICS_ITEM},
    snippet struct<
        publishedAt string, title string, description string, channelTitle string,
        categoryId string, liveBroadcastContent string, tags array<string>,
        thumbnails struct<{_THUMBNAILS}>
    >,
    contentDetails struct<
        duration string, dimension string, definition string, caption string,
        licensedContent boolean, projection string
    >,
    status struct<
        uploadStatus string, privacyStatus string, embeddable boolean, publicStatsViewable boolean
    >,
    topicDetails struct<topicCategories array<string>>
"""


def read_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed responses from Parquet, or from JSON Lines if `file_format` is 'json'."""
    return spark.read.schema(RESPONSES.schema).format(file_format).load(path)


def with_items(responses: DataFrame, item_schema: str = "id string") -> DataFrame:
    """Add the body's `items` as an array of nullable structs, or null for a failed response.

    The array is emitted by a generator because filtering on a plain column would parse it again.
    """
    configure(responses.sparkSession)
    items = parse_json_array_field(col("body"), "items", f"struct<{item_schema}>")
    items_if_ok = when(col("http_status") == 200, items)
    return responses.withColumn("items", explode(array(items_if_ok)))


def is_successful_response() -> Column:
    """Return a predicate that matches successful responses in the output of `with_items`."""
    return col("items").isNotNull()


def parse_successful_responses(
    responses: DataFrame, item_schema: str, job: str, endpoint: str | None = None
) -> DataFrame:
    """Return a job's successful responses with their `items`, without parsing other jobs' bodies."""
    filtered = responses.filter((col("job") == job) & (col("http_status") == 200))
    filtered = filtered.filter(col("endpoint") == endpoint) if endpoint else filtered
    return with_items(filtered, item_schema).filter(is_successful_response())


def explode_response_items(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per `item`, with its 1-based `position` and `landing` order.

    Duplicate requests produce duplicate items. This is harmless when only the latest item is used,
    and skipping deduplication avoids shuffling the bodies.
    """
    position = (col("position") + 1).alias("position")
    landing_order = struct("fetched_at", "request_id", position)
    return (
        responses.select("*", posexplode("items").alias("position", "item"))
        .withColumns({"position": position, "landing": landing_order})
        .drop("body", "items")
    )


def get_latest_results(responses: DataFrame, id_col: str, result: Column) -> DataFrame:
    """Return `result` for each requested id, evaluated on the latest response for that id."""
    exploded = responses.select(
        "fetched_at", "request_id", "requested_ids", result
    ).withColumn(id_col, explode("requested_ids"))
    latest = last_per_key(
        exploded.drop("requested_ids"), [id_col], ["fetched_at", "request_id"]
    )
    return latest.drop("fetched_at", "request_id")


def parse_request_item_ids(responses: DataFrame) -> DataFrame:
    """Return deduplicated HTTP 200 requests with their `item_ids`, or the raw body if malformed."""

    def get_item_id(item: Column) -> Column:
        video_id = coalesce(
            item.snippet.resourceId.videoId, item.contentDetails.videoId
        )
        return when(col("endpoint") == "playlistItems", video_id).otherwise(item.id)

    derived_cols = {
        "item_ids": transform("items", get_item_id),
        "body": when(~is_successful_response(), col("body")),
    }
    parsed = with_items(responses.filter(col("http_status") == 200), PLAYLIST_ITEM)
    return parsed.withColumns(derived_cols).drop("items").distinct()


def explode_item_ids(requests: DataFrame) -> DataFrame:
    """Explode the output of `parse_request_item_ids` into one row per item id."""
    items = requests.select("*", posexplode("item_ids").alias("index", "item_id"))
    return items.selectExpr(
        "request_id",
        "index + 1 AS position",
        "job",
        "run_at",
        "endpoint",
        "fetched_at",
        "item_id",
    )


def item_index(responses: DataFrame) -> DataFrame:
    """Return the item ids of all jobs' successful responses, ignoring duplicate responses."""
    return explode_item_ids(parse_request_item_ids(responses))


def channel_fields() -> dict[str, Column]:
    """Return the column expressions for a channel `item`.

    Missing text is null, except the title, which is empty. `published_at` remains a string.
    """
    return {
        "channel_id": col("item.id"),
        "channel_title": empty_if_null("item.snippet.title"),
        "channel_description": col("item.snippet.description"),
        "published_at": col("item.snippet.publishedAt"),
        "country": col("item.snippet.country"),
        "total_views": parse_counter(col("item.statistics.viewCount")),
        "subscriber_count": parse_counter(col("item.statistics.subscriberCount")),
        "video_count": parse_counter(col("item.statistics.videoCount")),
    }


def video_counters() -> dict[str, Column]:
    """Return the counter expressions for a video `item`. Missing counters default to 0."""
    return {
        "view_count": parse_counter(col("item.statistics.viewCount")),
        "like_count": parse_counter(col("item.statistics.likeCount")),
        "comment_count": parse_counter(col("item.statistics.commentCount")),
    }


def extract_video_metadata(responses: DataFrame, job: str) -> DataFrame:
    """Extract publish time and metadata from each video's latest item. Missing fields are null."""
    urls = (
        null_if_empty(f"item.snippet.thumbnails.{q}.url") for q in THUMBNAIL_QUALITIES
    )
    items = explode_response_items(
        parse_successful_responses(responses, VIDEO_ITEM, job, "videos")
    ).select(
        col("item.id").alias("video_id"),
        parse_instant(col("item.snippet.publishedAt")).alias("published_at"),
        "item.snippet.title",
        "item.snippet.description",
        coalesce(*urls).alias("thumbnail_url"),
        "item.snippet.tags",
        col("item.snippet.categoryId").alias("category_id"),
        "item.contentDetails.duration",
        "landing",
    )
    items_with_id = items.filter(col("video_id").isNotNull())
    return last_per_key(items_with_id, ["video_id"], ["landing"]).drop("landing")
