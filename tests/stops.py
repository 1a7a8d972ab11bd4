"""Fault injection helpers that interrupt jobs between writes to simulate a node failure."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from viewtrail.sources import warehouse


class Stopped(Exception):
    pass


@contextmanager
def stopping_after_each_write() -> Iterator[None]:
    original_save = warehouse._save

    def save_and_stop(*args: object) -> None:
        original_save(*args)
        raise Stopped

    with patch.object(warehouse, "_save", save_and_stop):
        yield


def restart_until_done(job: Callable[[], object]) -> tuple[object, int]:
    """Interrupt and restart `job` after every write. Return its result and the restart count."""
    with stopping_after_each_write():
        for restarts in count():
            try:
                return job(), restarts
            except (Stopped, StreamingQueryException) as error:
                if "Stopped" not in repr(error) + str(error) or restarts > 20:
                    raise
