"""Tests for the generic operators against brute-force results on skewed data."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, row_number, struct

from tests.comparison import assert_same_rows
from tests.rows import NOW, at, channel, columns, make_df, values
from viewtrail.operators import grouping, merge, ordered, similarity
from viewtrail.operators.components import connected_components
from viewtrail.operators.constraints import with_validation_errors
from viewtrail.operators.spacing import downsample_by_min_gap
from viewtrail.tables import CHANNELS, VIDEOS

ORDER = ["moment", "name"]


@pytest.fixture(scope="module")
def events(spark):
    """Build skewed events with many timestamp ties; half share a hot key, a sixth have null keys."""
    rng, num_rows = random.Random(1), 3000
    return columns(
        spark,
        key=[
            rng.choice(["hot", "hot", "hot", None, f"k{n % 9}", f"own{n}"])
            for n in range(num_rows)
        ],
        moment=[
            at(microseconds=rng.choice([0, rng.randrange(5000)]))
            for _ in range(num_rows)
        ],
        name=[f'{rng.choice("aZ😀ｱ")}"{n}' for n in range(num_rows)],
        amount=[
            rng.choice([None, 5, rng.randrange(-50, 900)]) for _ in range(num_rows)
        ],
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("partitions", [1, 37])
def test_sliced_windows_match_native_windows(events, settings, keys, partitions):
    settings({"spark.sql.shuffle.partitions": partitions})
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "position": row_number().over(window).cast("bigint"),
        "size": F.count("*").over(Window.partitionBy(*keys)),
    }
    assert_same_rows(
        ordered.with_position(events, keys, ORDER, size="size"),
        events.withColumns(expected_columns),
    )
    assert_same_rows(
        ordered.with_previous_row(events, keys, ORDER, ["amount"]),
        events.withColumn("previous", lag(struct("amount")).over(window)),
    )
    for sliced_fn, agg_fn in (
        (ordered.with_earlier_max, F.max),
        (ordered.with_earlier_min, F.min),
    ):
        assert_same_rows(
            sliced_fn(events, keys, ORDER, col("amount"), "extreme"),
            events.withColumn("extreme", agg_fn("amount").over(preceding_frame)),
        )


def test_unrepresentative_sample_does_not_change_results(events):
    filtered_df = events.filter("amount > 880")
    actual_df = ordered.with_previous_row(
        filtered_df, ["key"], ORDER, ["name"], sample_from=events
    )
    assert_same_rows(
        actual_df, ordered.with_previous_row(filtered_df, ["key"], ORDER, ["name"])
    )


def test_preceding_values_span_block_boundaries(events, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 7)
    frame = Window.partitionBy("key").orderBy(*ORDER).rowsBetween(-5, -1)
    assert_same_rows(
        ordered.with_preceding_values(events, ["key"], ORDER, "name", 5, "names"),
        events.withColumn("names", collect_list("name").over(frame)),
    )


def test_group_stats_are_exact(events):
    amounts = defaultdict(list)
    for key, amount in values(events.dropna(subset="amount"), "key", "amount"):
        amounts[key].append(amount)
    stats_df = grouping.compute_group_stats(events, ["key"], "amount").select(
        "key", "count", "sum", "median"
    )
    assert {key: tuple(stats) for key, *stats in stats_df.collect()} == {
        key: (len(group), sum(group), statistics.median(group))
        for key, group in amounts.items()
    }


def test_downsampling_matches_sequential_scan_per_key(spark):
    rng = random.Random(2)
    times_by_key = {
        "dense": sorted(rng.sample(range(300), 200)),
        "bursts": sorted(rng.sample(range(2000), 200)),
        "exact": [0, 10, 20, 21, 31],
        "single": [4],
    }
    expected = []
    for key, times in times_by_key.items():
        for timestamp in times:
            if timestamp == times[0] or timestamp > expected[-1][1] + 10:
                expected.append((key, timestamp))
    rows = [
        (key, curr, prev)
        for key, times in times_by_key.items()
        for prev, curr in pairwise([None, *times])
    ]
    points_df = columns(spark, **dict(zip(["key", "moment", "previous"], zip(*rows))))
    assert values(
        downsample_by_min_gap(points_df, "key", 10), "key", "moment"
    ) == sorted(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain_nodes = random.Random(3).sample(range(100, 200), 100)
    star_edges = [(350, leaf) for leaf in range(300, 350)]
    src, dst = zip(*pairwise(chain_nodes), *star_edges, (1, 2), (2, 3), (3, 1), (2, 1))
    components_df = connected_components(columns(spark, low=src, high=dst))
    expected_groups = ([1, 2, 3], range(100, 200), range(300, 351))
    assert values(components_df, "node", "component") == [
        (n, group[0]) for group in expected_groups for n in group
    ]


@pytest.mark.parametrize("bucket_size", [1, 20])
def test_top_matches_are_exact_with_oversized_buckets(spark, monkeypatch, bucket_size):
    monkeypatch.setattr(similarity, "BUCKET_SIZE", bucket_size)
    rng = random.Random(4)

    def make_word_sets(prefix: str, count: int) -> dict[str, list[str]]:
        common_sets = (list("abcde"), [*"abcde", f"episode{count}"])
        return {
            f"{prefix}{n}": rng.choice(
                [*common_sets, *[rng.sample("abcdefghijkl", rng.randrange(9))] * 4]
            )
            for n in range(count)
        }

    probes = make_word_sets("p", 80)
    candidates = make_word_sets("c", 300)
    expected = []
    for probe, probe_words in probes.items():
        scores = sorted(
            (
                -len({*probe_words} & {*words}) / max(len({*probe_words, *words}), 1),
                candidate,
            )
            for candidate, words in candidates.items()
        )
        expected += [
            (probe, n, c, -s) for n, (s, c) in enumerate(scores[:3], 1) if -s >= 0.4
        ]

    input_dfs = (
        columns(spark, id=list(s), words=list(s.values())) for s in (probes, candidates)
    )
    matches_df = similarity.find_top_matches(
        *input_dfs, count=3, threshold=Fraction(2, 5)
    )
    assert values(matches_df, "probe", "position", "candidate", "similarity") == sorted(
        expected
    )


def test_comparisons_scale_near_linearly_with_small_vocabulary(spark, monkeypatch):
    rng = random.Random(5)
    comparison_counts = []
    original_similar_pairs = similarity._similar_pairs

    def count_and_compare(probes_df, candidates_df, depth):
        comparison_counts[-1] += probes_df.join(candidates_df, "bucket").count()
        return original_similar_pairs(probes_df, candidates_df, depth)

    def make_titles(count: int):
        words = [rng.sample("abcdefghijklmnopqrstuvwx", 8) for _ in range(count)]
        return columns(spark, id=[str(n) for n in range(count)], words=words)

    monkeypatch.setattr(similarity, "_similar_pairs", count_and_compare)
    for size in (8_000, 16_000):
        comparison_counts.append(0)
        similarity.find_top_matches(
            make_titles(size // 40), make_titles(size), 5, Fraction(2, 5)
        )
    assert comparison_counts[1] < 2.5 * comparison_counts[0], comparison_counts


def test_upsert_overwrites_with_nulls_and_applies_defaults_on_insert(spark):
    target_df = make_df(
        spark, CHANNELS, [channel("known", country="LK", title="old"), channel("other")]
    )
    updates_df = columns(
        spark, channel_id=["known", "new"], title=[None, "t"], country=["US", "US"]
    )
    merged_df = merge.upsert(
        target_df, updates_df, CHANNELS, NOW, insert_only=["country"]
    )
    assert values(
        merged_df, "channel_id", "title", "country", "video_count", "created_at"
    ) == [
        ("known", None, "LK", 1, at(days=-9)),
        ("new", "t", "US", 0, NOW),
        ("other", None, None, 1, at(days=-9)),
    ]
    assert_same_rows(
        merge.upsert(merged_df, updates_df, CHANNELS, NOW, ["country"]), merged_df
    )


def test_defaults_do_not_replace_explicit_nulls(spark):
    result_df = merge.apply_defaults(
        columns(spark, status=[None, "deleted"]), VIDEOS, NOW
    )
    assert values(result_df, "status", "current_interval_hours") == [
        ("deleted", 6),
        (None, 6),
    ]


@pytest.mark.parametrize("order", [None, ["name"]])
def test_new_ids_are_unique_and_exceed_existing_max(events, order):
    ids = values(merge.assign_ids(events, "id", 2**40, order), "id")
    assert ids[0] > 2**40 and len(set(ids)) == events.count()


def test_validation_reports_every_violated_constraint(spark):
    df = columns(spark, channel_title=[None, "😀" * 255], video_count=[2**31, 0])
    assert values(with_validation_errors(df, CHANNELS), "problem") == [
        "channel_title: not_null, video_count: counter_range",
        None,
    ]
