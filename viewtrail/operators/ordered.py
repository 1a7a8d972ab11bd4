"""Skew-resistant window functions.

A standard window processes each group in one task, and a single live stream can account for a third
of all snapshots. These operators use a small sample to detect large groups and range-partition them
into evenly sized slices. The window runs within each slice, and one summary row per slice carries
state forward to later slices. Sampling only sets the slice boundaries: results are exact regardless.

Empty `keys` order the whole table. `order` must be unique within each group.
The input is read more than once, so pass a table scan or a materialized DataFrame. Alternatively,
pass `sample_from`, a cheaper DataFrame with a similar distribution of key and order columns.
"""

from collections.abc import Callable, Sequence
from copy import copy
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from viewtrail.functions.numbers import floor_div

SLICES_PER_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 4
MAX_SAMPLED_ROWS = 100_000
ROWS_PER_BLOCK = 1_000

SortOrder = Sequence[Column | str]


def latest_first(moment: Column | str) -> Column:
    """Return an ascending sort key for `order` that puts the latest timestamps first."""
    return -unix_micros(moment)


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str = "position",
    *,
    size: str | None = None,
    weight: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per group and, optionally, the group's row count as column `size`.

    With `weight`, each row counts as that many rows, so its position is the running total of weights.
    """
    slices = _RangeSlices(rows, keys, order, sample_from)
    count = F.sum(weight or lit(1))
    slice_exprs = {name: count.over(slices.so_far)}
    group_exprs = {name: F.col(name) + coalesce("_before", lit(0))}
    if size:
        slice_exprs[size] = count.over(slices.entire)
        group_exprs[size] = coalesce("_overall", size)
    return slices.evaluate(slice_exprs, count, F.sum, group_exprs)


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Sequence[str],
    *,
    sample_from: DataFrame | None = None,
    slices: "SharedSlices | None" = None,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row (null for a group's first row).

    If `rows` derives from shared `slices` with the same keys and order, its partitioning is reused.
    """
    slices = (
        slices.holding(rows) if slices else _RangeSlices(rows, keys, order, sample_from)
    )
    values = struct(*columns)
    return slices.evaluate(
        {"previous": lag(values).over(slices.window)},
        F.max(struct(slices.place, values.alias("values"))),
        F.max,
        {"previous": coalesce("previous", "_before.values")},
    )


def with_earlier_max(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the maximum non-null `value` over the group's preceding rows, or null if there is none."""
    return with_preceding_maxima(rows, keys, order, {name: value})


def with_preceding_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    values: dict[str, Column],
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute `with_earlier_max` for several named `values` in one pass."""
    slices = _RangeSlices(rows, keys, order, sample_from)
    return slices.evaluate(
        {name: F.max(value).over(slices.earlier) for name, value in values.items()},
        struct(*(F.max(value).alias(name) for name, value in values.items())),
        F.max,
        {name: greatest(name, f"_before.{name}") for name in values},
        parts=list(values),
    )


def with_earlier_min(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the minimum non-null `value` over the group's preceding rows, or null if there is none."""
    slices = _RangeSlices(rows, keys, order)
    slice_exprs = {name: F.min(value).over(slices.earlier)}
    return slices.evaluate(
        slice_exprs, F.min(value), F.min, {name: least(name, "_before")}
    )


def with_preceding_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    count: int,
    name: str,
) -> DataFrame:
    """Add an array of the non-null values of `column` from up to `count` preceding rows.

    Groups are split into blocks by row number. Each block's last `count` rows are replicated into
    the next block so that window frames are complete at block boundaries.
    """
    block_size = max(ROWS_PER_BLOCK, count)
    block_id = floor_div(F.col("_position"), block_size)
    last_block_id = floor_div(F.col("_position") + count, block_size)
    window = (
        Window.partitionBy(*keys, "_block").orderBy("_position").rowsBetween(-count, -1)
    )
    return (
        with_position(rows, keys, order, "_position")
        .withColumn("_block", explode(sequence(block_id, last_block_id)))
        .withColumn(name, collect_list(column).over(window))
        .filter(F.col("_block") == block_id)
        .drop("_position", "_block")
    )


class _RangeSlices:
    """Rows tagged with `_slice`, a range partition id within large groups and 0 in all others."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        sample_from: DataFrame | None = None,
    ):
        group_hash = f"xxhash64({', '.join(keys)})" if keys else "0"
        sort_cols = [F.col(col) if isinstance(col, str) else col for col in order]
        self.keys = list(keys)
        self.place = struct(
            expr(group_hash).alias("group"),
            *(c.alias(f"order_{n}") for n, c in enumerate(sort_cols)),
        )
        boundaries = _choose_slice_boundaries(
            (rows if sample_from is None else sample_from).select(
                self.place.alias("place")
            )
        )
        large_groups = ", ".join(
            dict.fromkeys(str(boundary.group) for boundary in boundaries)
        )
        self.is_large = expr(
            f"{group_hash} IN ({large_groups})" if boundaries else "false"
        )
        self.rows = _with_slice(
            rows, when(self.is_large, self.place), [b.place for b in boundaries]
        )

        self.window = Window.partitionBy(*keys, "_slice").orderBy(*order)
        self.earlier = self.window.rowsBetween(Window.unboundedPreceding, -1)
        self.so_far = self.window.rowsBetween(Window.unboundedPreceding, 0)
        self.entire = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def evaluate(
        self,
        slice_exprs: dict[str, Column],
        summary: Column,
        merge: Callable[[str], Column],
        group_exprs: dict[str, Column],
        parts: Sequence[str] = (),
    ) -> DataFrame:
        """Evaluate `slice_exprs` per slice, then apply `group_exprs` to get group-level results.

        `summary` aggregates a slice and `merge` combines summaries. `group_exprs` may reference
        `_before` and `_overall`, the merged summaries of the group's preceding slices and of all its
        slices. Both are null for unsplit groups. For a struct summary, `parts` lists the fields to
        merge individually.
        """
        summary_window = Window.partitionBy("_group", *self.keys).orderBy("_slice")
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        slice_key = struct(*self.keys, "_slice")

        def merge_summaries(frame_end: int) -> Column:
            frame = summary_window.rowsBetween(start, frame_end)
            fields = [
                merge(f"_summary.{part}").over(frame).alias(part) for part in parts
            ]
            return struct(*fields) if parts else merge("_summary").over(frame)

        # One row per slice of a large group, so fewer than MAX_SAMPLED_ROWS regardless of input size.
        # Partitioning by `_group` avoids Spark's unpartitioned window warning when `keys` is empty.
        slice_summaries = (
            self.rows.filter(self.is_large)
            .groupBy(*self.keys, "_slice")
            .agg(summary.alias("_summary"), F.max(self.place["group"]).alias("_group"))
            .select(
                slice_key.alias("_key"),
                merge_summaries(-1).alias("_before"),
                merge_summaries(end).alias("_overall"),
            )
        )
        return (
            self.rows.withColumns(slice_exprs)
            .withColumn("_key", slice_key)
            .join(broadcast(slice_summaries), "_key", "left")
            .withColumns(group_exprs)
            .drop("_key", "_slice", "_before", "_overall")
        )


class SharedSlices(_RangeSlices):
    """Range slices that retain `_slice` so later steps can reuse a window's shuffle and sort."""

    def holding(self, rows: DataFrame) -> "SharedSlices":
        """Return a copy bound to `rows`, which must derive from these slices and retain `_slice`."""
        derived = copy(self)
        derived.rows = rows
        return derived

    def evaluate(
        self,
        slice_exprs: dict[str, Column],
        summary: Column,
        merge: Callable[[str], Column],
        group_exprs: dict[str, Column],
        parts: Sequence[str] = (),
    ) -> DataFrame:
        rows = super().evaluate(
            slice_exprs, summary, merge, group_exprs | {"_kept": F.col("_slice")}, parts
        )
        return rows.withColumnRenamed("_kept", "_slice")

    def join(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner join `lookup` on the keys, preserving the partitioning and sort order of `rows`.

        `lookup` should be narrow, with about one row per key. Rows for large groups, whose number is
        bounded by the sample size, are broadcast; the rest are shuffled to their group's only slice.
        Hash joins preserve order, whereas a sort-merge join would force the next window to re-sort.
        """
        values = struct(*lookup.drop(*self.keys).columns)
        target_slice = explode(when(~self.is_large, array(lit(0))))
        small_groups = lookup.select(
            *self.keys, target_slice.alias("_slice"), values.alias("_small")
        )
        large_groups = lookup.filter(self.is_large).select(
            *self.keys, values.alias("_large")
        )
        return (
            rows.join(small_groups.hint("shuffle_hash"), [*self.keys, "_slice"], "left")
            .join(broadcast(large_groups), self.keys, "left")
            .withColumn("_found", coalesce("_small", "_large"))
            .filter(F.col("_found").isNotNull())
            .select(*rows.columns, "_found.*")
        )


def _choose_slice_boundaries(places: DataFrame) -> list[Row]:
    """Return sorted, evenly spaced boundary keys (as JSON) for groups larger than one slice."""
    spark = places.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    sample_size = min(
        num_partitions * SLICES_PER_PARTITION * SAMPLED_ROWS_PER_SLICE,
        MAX_SAMPLED_ROWS // 2,
    )
    sampled = (
        places.sample(sample_size / max(places.count(), sample_size), seed=0)
        .limit(MAX_SAMPLED_ROWS)
        .orderBy("place")
        .select("place.group", to_json("place").alias("place"))
        .collect()
    )
    step = SAMPLED_ROWS_PER_SLICE
    groups = (
        list(group_rows) for _, group_rows in groupby(sampled, lambda row: row.group)
    )
    return [boundary for group_rows in groups for boundary in group_rows[step::step]]


def _with_slice(rows: DataFrame, sort_key: Column, boundaries: list[str]) -> DataFrame:
    """Add `_slice`, the number of sorted `boundaries` at or before `sort_key` (0 for a null key).

    The binary search uses one projection per bit so that it stays in generated code. Each bit's
    midpoints come from a scalar subquery, so they are parsed once and not inlined in the plan.
    """
    rows = rows.withColumns({"_place": sort_key, "_slice": lit(0)})
    boundaries_schema = ArrayType(rows.schema["_place"].dataType)
    one_row = rows.sparkSession.sql("VALUES (0)")
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 2**bit
        midpoints_json = lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]")
        midpoints = one_row.select(
            from_json(midpoints_json, boundaries_schema).alias("cuts")
        ).scalar()
        in_upper_half = F.col("_place") >= get(midpoints, F.col("_slice"))
        rows = rows.withColumn(
            "_slice", F.col("_slice") * 2 + in_upper_half.eqNullSafe(True).cast("int")
        )
    return rows.drop("_place")
