"""The warehouse as temporary views, for people who work in SQL."""

from datetime import datetime

from pyspark.sql import DataFrame

from viewtrail.analytics.channels import list_enriched_channels
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import CHANNELS, INPUT_TABLES, STORED_TABLES, VIDEOS

ENRICHED_VIEW = "channel_stats_enriched"


def register_enriched_view(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Offer `enriched_channels` as the view `channel_stats_enriched`, and return its rows."""
    videos = warehouse.read(VIDEOS, missing_ok=True)
    enriched = list_enriched_channels(warehouse.read(CHANNELS), videos, as_of)
    enriched.createOrReplaceTempView(ENRICHED_VIEW)
    return enriched


def register_views(warehouse: Warehouse, as_of: datetime) -> None:
    """Offer every stored table and raw input, as it stands now, and the enriched view."""
    for table in STORED_TABLES + INPUT_TABLES:
        warehouse.read(table, missing_ok=True).createOrReplaceTempView(table.name)
    register_enriched_view(warehouse, as_of)
