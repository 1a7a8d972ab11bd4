"""Upsert a job's changes into a shared table using optimistic concurrency control.

Only the changed keys are read, merged and written. If another job commits first (polls commit
every five minutes), the merge is retried against the updated rows. Repeated conflicts mean the
merge is too slow to finish between commits, so it continues in progressively smaller key ranges.
"""

import logging
import sys
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from viewtrail.operators.joins import broadcast_if_small
from viewtrail.sources.warehouse import (
    COMPACTION,
    REPLACE,
    Attempt,
    ConcurrentWriteError,
    Run,
    Write,
)
from viewtrail.tables import Table

log = logging.getLogger(__name__)

KEY_RANGES = 1024
MAX_CONFLICTS_IN_A_ROW = 12

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def write_changes(
    run: Run,
    table: Table,
    changes: DataFrame,
    merge: Merge,
    basis: set[Write] | None = None,
) -> int:
    """Upsert `merge(existing rows for the changed keys, changes)` and return the retry count.

    `changes` must have one row per key and should be materialized, since every retry rereads it.
    A resumed run continues after its last completed range; an `Attempt` passes only the remaining
    changes.

    Raises `ConcurrentWriteError` if another job, such as a delete or rotation, has overwritten the
    table, since the changes may be stale. `basis` is the result of `get_overwrites` from before the
    changes were computed; if omitted, only overwrites during this call are detected.
    """
    key_range = pmod(xxhash64(*table.key), lit(KEY_RANGES))
    basis = get_overwrites(run, table) if basis is None else basis
    start = _count_completed_ranges(run, table)
    step = KEY_RANGES
    conflicts = 0
    consecutive_conflicts = 0
    while start < KEY_RANGES:
        end = min(start + step, KEY_RANGES)
        range_run = type(run)(
            run.warehouse, run.name if end == KEY_RANGES else f"{run.name}.to{end}"
        )
        range_changes = changes.filter(key_range.between(start, end - 1))
        keys = broadcast_if_small(range_changes.select(*table.key))
        existing = range_run.read(table, missing_ok=True).join(
            keys, list(table.key), "left_semi"
        )
        if new_overwrites := get_overwrites(run, table) - basis:
            raise ConcurrentWriteError(
                f"{new_overwrites.pop().run} replaced {table.name} while {run.name} ran; run it again"
            )
        try:
            range_run.upsert(table, merge(existing, range_changes))
        except ConcurrentWriteError:
            conflicts, consecutive_conflicts = conflicts + 1, consecutive_conflicts + 1
            if consecutive_conflicts == MAX_CONFLICTS_IN_A_ROW:
                raise
            log.warning(
                "%s was written meanwhile; %s merges again", table.name, run.name
            )
            step = step if consecutive_conflicts == 1 else max(step // 2, 1)
            # Compacting pending upserts widens the conflict window, so leave it to the other writer.
            table = replace(table, max_pending_upserts=sys.maxsize)
        else:
            start, consecutive_conflicts = end, 0
    return conflicts


def get_overwrites(run: Run, table: Table) -> set[Write]:
    """Return the completed full-table overwrites by other jobs, excluding compactions."""
    overwrites = (
        write for write in run.warehouse.listed(table) if write.mode == REPLACE
    )
    by_other_jobs = (
        write
        for write in overwrites
        if not write.run.startswith((COMPACTION, run.name))
    )
    return set(filter(run.warehouse.is_finished, by_other_jobs))


def read_merged_ranges(run: Run, table: Table) -> DataFrame | None:
    """Read the rows `run` wrote before its final range, which it sees as existing rows on resume."""
    writes = list(_get_range_writes(run, table).values())
    return run.warehouse.combine(table, writes) if writes else None


def _get_range_writes(run: Run, table: Table) -> dict[int, Write]:
    """Return the run's completed writes keyed by range end, excluding the final range."""
    parsed_writes = (
        (write.run.rpartition(".to"), write) for write in run.writes_so_far(table)
    )
    return {
        int(end): write for (name, _, end), write in parsed_writes if name == run.name
    }


def _count_completed_ranges(run: Run, table: Table) -> int:
    if isinstance(run, Attempt):
        return 0
    return (
        KEY_RANGES
        if run.has_written(table)
        else max(_get_range_writes(run, table), default=0)
    )
