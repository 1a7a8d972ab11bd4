"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from viewtrail.plans import (
    audits,
    channels,
    forecasts,
    history,
    stages,
    streams,
    tracking,
    upkeep,
    videos,
)

AREAS = (
    channels,
    videos,
    history,
    forecasts,
    audits,
    tracking,
    upkeep,
    streams,
    stages,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in AREAS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
