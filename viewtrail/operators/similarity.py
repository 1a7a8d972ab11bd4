"""Exact top-k Jaccard similarity join between two collections of token sets.

Tokens are sorted by ascending frequency. Two sets are compared in the bucket of their rarest shared
token, which must occur early in both if they are similar (prefix filtering; see Chaudhuri et al.,
"A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Within a bucket, similarity
depends only on the sets' sizes and suffixes (`tail`, the tokens after the bucket's token). Four
properties avoid an all-pairs join within each bucket:

- Candidates with the same size and suffix are equivalent, so only the first k by id can qualify.
  This collapses duplicates and episodes of a series.
- Among candidates whose suffix does not overlap a probe's, the smallest sets are the most
  similar, so an oversized bucket compares only its smallest candidates.
- Pairs with overlapping suffixes are compared again in the sub-bucket for their next shared token.
- A probe is pruned from buckets where no candidate could be as similar as its current top matches.

Buckets are refined until none is oversized, so no match is missed and no large bucket is joined in
full. Probes with identical tokens are deduplicated before matching.
"""

import itertools
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from viewtrail.operators.grouping import top_n_per_group, union_all
from viewtrail.operators.joins import join_aggregate
from viewtrail.session import materialize

BUCKET_SIZE = 32


def find_top_matches(
    probes: DataFrame, candidates: DataFrame, count: int, threshold: Fraction
) -> DataFrame:
    """Return each probe's top `count` candidates with similarity of at least `threshold`.

    Both inputs have a string `id` and `words`, an array of distinct tokens without spaces. The result
    has `probe`, `candidate`, `similarity` and `position`. Ties are broken by candidate id.
    """
    probes = probes.select(
        "id", "words", array_join(sort_array("words"), " ").alias("probe")
    )
    distinct_probes = probes.selectExpr(
        "probe AS id", "sort_array(words) AS words"
    ).distinct()
    token_sets = materialize(_order_tokens_by_frequency(distinct_probes, candidates))
    token_sets = token_sets.withColumn("needed", lit(float(threshold)))
    probe_sets, candidate_sets = token_sets.filter("is_probe"), token_sets.filter(
        "NOT is_probe"
    )
    bucket_limit = max(BUCKET_SIZE, count)
    top_matches = []
    for depth in itertools.count(1):
        probe_sets = materialize(_refine_buckets(probe_sets, depth))
        if top_matches and probe_sets.isEmpty():
            break
        bucket_thresholds = probe_sets.groupBy("bucket").agg(
            F.min("needed").alias("needed")
        )
        candidate_sets = join_aggregate(
            _refine_buckets(candidate_sets, depth).drop("needed"),
            bucket_thresholds,
            "bucket",
        )
        candidate_sets = candidate_sets.filter(
            _can_reach_threshold(depth + size("tail"))
        )
        candidate_sets = materialize(
            top_n_per_group(candidate_sets, ["bucket", "size", "tail"], ["id"], count)
        )
        smallest = materialize(
            top_n_per_group(
                candidate_sets, ["bucket"], ["size", "id"], bucket_limit + 1
            )
        )
        top_matches = [
            materialize(
                _select_top_matches(
                    [*top_matches, _similar_pairs(probe_sets, smallest, depth)], count
                )
            )
        ]

        oversized = smallest.filter(col("position") > bucket_limit).select("bucket")
        if oversized.isEmpty():
            break
        kth_matches = (
            top_matches[0]
            .filter(col("position") == count)
            .selectExpr("probe AS id", "similarity")
        )
        new_threshold = coalesce("similarity", "needed")
        probe_sets = probe_sets.join(kth_matches, "id", "left").withColumn(
            "needed", new_threshold
        )
        probe_sets, candidate_sets = (
            df.join(oversized, "bucket", "left_semi")
            for df in (probe_sets, candidate_sets)
        )
    matched = probes.join(top_matches[0], "probe")
    return matched.selectExpr("id AS probe", "candidate", "similarity", "position")


def _select_top_matches(match_dfs: list[DataFrame], count: int) -> DataFrame:
    pairs = union_all(df.select("probe", "candidate", "similarity") for df in match_dfs)
    pairs = pairs.groupBy("probe", "candidate").agg(
        F.max("similarity").alias("similarity")
    )
    return top_n_per_group(pairs, ["probe"], [desc("similarity"), "candidate"], count)


def _can_reach_threshold(max_overlap: Column) -> Column:
    """Check whether a set sharing at most `max_overlap` tokens can reach the `needed` similarity."""
    return max_overlap / col("size") >= col("needed")


def _order_tokens_by_frequency(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all non-empty sets with `is_probe`, an empty bucket key and `tail` sorted rarest first."""
    tokens = union_all(
        df.select(lit(is_probe).alias("is_probe"), "id", explode("words").alias("word"))
        for is_probe, df in ((True, probes), (False, candidates))
    )
    sorted_tokens = sort_array(collect_list(struct("count", "word")))["word"]
    return (
        join_aggregate(tokens, tokens.groupBy("word").count(), "word")
        .groupBy("is_probe", "id")
        .agg(
            sorted_tokens.alias("tail"),
            F.count("*").alias("size"),
            lit("").alias("bucket"),
        )
    )


def _refine_buckets(entries: DataFrame, depth: int) -> DataFrame:
    """Extend each bucket key with every suffix token that leaves enough tokens for a match."""
    suffix_length = size("tail") - col("index") - 1
    return (
        entries.select("*", posexplode("tail").alias("index", "word"))
        .filter(_can_reach_threshold(depth + suffix_length))
        .select(
            "id",
            "size",
            "needed",
            concat_ws(" ", "bucket", "word").alias("bucket"),
            F.slice("tail", col("index") + 2, suffix_length).alias("tail"),
        )
    )


def _similar_pairs(asking: DataFrame, offered: DataFrame, depth: int) -> DataFrame:
    """Return pairs with a lower bound on `similarity`, exact in their rarest shared tokens' bucket."""

    def jaccard(suffix_overlap: Column) -> Column:
        overlap = depth + suffix_overlap
        return overlap / (col("probe_size") + col("size") - overlap)

    upper_bound = jaccard(least(size("probe_tail"), size("tail")))
    lower_bound = jaccard(size(array_intersect("probe_tail", "tail")))
    return (
        asking.withColumnsRenamed(
            {"id": "probe", "size": "probe_size", "tail": "probe_tail"}
        )
        .join(offered.selectExpr("bucket", "id AS candidate", "size", "tail"), "bucket")
        .filter((upper_bound >= col("needed")) & (lower_bound >= col("needed")))
        .select("probe", "candidate", lower_bound.alias("similarity"))
    )
