from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import array, lit

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    random_text,
    query_documents,
    table,
    words,
)
from tests.rows import values
from viewtrail.llm import near_dedup, queries
from viewtrail.llm.definitions import NEAR_DUPLICATES_SQL
from viewtrail.llm.minhash import MinHash


class SingleBucketHasher(MinHash):
    """Assigns every text to one LSH bucket, so grouping relies entirely on star comparisons."""

    def sketch(self, text):
        return super().sketch(text).withField("buckets", array(lit(0).cast("long")))


def brute_force_near_dedup(
    texts: list[str], threshold: str, width: int = 5
) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {tuple(w[pos : pos + width]) for pos in range(max(len(w) - width + 1, 1))}
        for w in tokenized
    ]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if len(shingles[i] & shingles[j]) >= Fraction(threshold) * len(
            shingles[i] | shingles[j]
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def replace_random_words(original: list[str], count: int, rng: Random) -> list[str]:
    positions = set(rng.sample(range(len(original)), count))
    return [
        rng.choice("abc") if n in positions else word for n, word in enumerate(original)
    ]


def collect_dedup_results(groups_df) -> list[tuple]:
    return values(groups_df, "doc_id", "n_shingles", "component_id", "kept")


def test_edit_chains_near_threshold_match_brute_force(spark):
    rng, variants = Random(1), []
    for length in (3, 12, 40, 90, 150):
        variants.append(words(rng, length))
        for _ in range(20):
            parent = variants[-rng.randint(1, min(2, len(variants)))]
            extended = parent + words(rng, 1)
            variants.append(
                rng.choice(
                    [extended, replace_random_words(parent, rng.randint(1, 2), rng)]
                )
            )
    rng.shuffle(variants)
    texts = [" ".join(variant) for variant in variants]
    assert collect_dedup_results(
        near_dedup.find_groups(make_documents_df(spark, texts))
    ) == brute_force_near_dedup(texts, "0.8")


def test_later_rounds_find_edges_missed_by_first_centre(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CENTRE_GROWTH", 5)
    rng = Random(2)
    vocabulary = words(rng, 14)
    texts = [
        " ".join(
            rng.sample(vocabulary, rng.randint(4, 9)) + words(rng, rng.randrange(2))
        )
        for _ in range(70)
    ]
    expected = brute_force_near_dedup(texts, "0.7", width=1)
    assert 10 < sum(row[-1] for row in expected) < 65
    assert (
        collect_dedup_results(
            near_dedup.find_groups(
                make_documents_df(spark, texts), 0.7, SingleBucketHasher(1)
            )
        )
        == expected
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    comparison_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(candidates_df, *args):
        comparison_counts.append(candidates_df.distinct().count())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    rng = Random(3)
    base_words = words(rng, 140)
    texts = [" ".join(replace_random_words(base_words, n % 6, rng)) for n in range(600)]
    groups_df = near_dedup.find_groups(make_documents_df(spark, texts), 0.85)
    assert collect_dedup_results(groups_df) == brute_force_near_dedup(texts, "0.85")
    assert sum(comparison_counts) < 10 * len(texts)


def test_templated_text_comparisons_scale_linearly_without_duplicate_pairs(
    spark, monkeypatch
):
    pairs_by_run = []
    original_confirm = near_dedup._confirm

    def confirm_spy(candidates_df, *args):
        pairs = values(candidates_df.distinct(), "node.doc_id", "centre.doc_id")
        pairs_by_run[-1] += map(frozenset, pairs)
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    monkeypatch.setattr(near_dedup, "CENTRES_PER_TILE", 50)
    rng = Random(5)
    template_slots = [words(rng, 2 if n % 10 == 5 else 1) for n in range(200)]
    for count in (300, 600):
        pairs_by_run.append([])
        texts = [" ".join(map(rng.choice, template_slots)) for _ in range(count)]
        groups_df = near_dedup.find_groups(make_documents_df(spark, texts), 0.85)
        assert collect_dedup_results(groups_df) == brute_force_near_dedup(texts, "0.85")
        assert len(set(pairs_by_run[-1])) == len(pairs_by_run[-1]) < 30 * count
    assert len(pairs_by_run[1]) < 2.5 * len(pairs_by_run[0])


def test_compares_texts_with_same_id_only_if_id_has_external_candidates(
    spark, monkeypatch
):
    fetched_ids = set()
    original_confirm = near_dedup._confirm

    def confirm_spy(candidates_df, texts_df, *args):
        fetched_ids.update(values(texts_df, "node.doc_id"))
        return original_confirm(candidates_df, texts_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    rng = Random(6)
    base_words = words(rng, 144)
    unrelated_text = random_text(rng, 100)
    # The second text of doc_id 2 matches doc_id 1 only transitively, through its first text.
    rows = [
        (doc_id, " ".join(base_words[:size]))
        for doc_id, size in [(1, 104), (2, 124), (2, 144)]
    ]
    rows += [
        (3, unrelated_text),
        (3, f"{unrelated_text} more"),
        (4, f"{unrelated_text} more"),
    ]
    assert collect_dedup_results(
        near_dedup.find_groups(table(spark, DOCUMENTS_SCHEMA, rows))
    ) == [
        (1, 100, 1, True),
        (2, 120, 1, False),
        (2, 140, 1, False),
        (3, 96, 3, True),
        (3, 97, 3, True),
        (4, 97, 3, False),
    ]
    assert fetched_ids == {1, 2}


@pytest.mark.parametrize("size", [8, 400])
def test_bin_match_rate_estimates_jaccard_even_with_sparse_bins(spark, size):
    rng, texts = Random(size), []
    for _ in range(60):
        shared_prefix = random_text(rng, size // 2)
        texts += [f"{shared_prefix} {random_text(rng, size // 4)}" for _ in range(2)]
    sketches_df = make_documents_df(spark, texts).withColumn(
        "sketch", MinHash(1, 240, 1).sketch("text")
    )
    bins = [
        set(buckets) for _, buckets in values(sketches_df, "doc_id", "sketch.buckets")
    ]
    n_matches = sum(len(left & right) for left, right in zip(bins[::2], bins[1::2]))
    assert n_matches / (60 * 240) == pytest.approx(0.5, abs=0.02)


def test_handles_edge_case_rows(spark):
    rng = Random(4)
    long_text = random_text(rng, 100_000)
    base_words = words(rng, 24)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "Two\twords"),
        (4, "two words"),
        (None, "two words"),
    ]
    rows += [(5, "É"), (5, "É"), (6, "é"), (7, long_text), (8, f"{long_text} more")]
    rows += [
        (9, " ".join(base_words)),
        (10, " ".join(base_words[:21])),
        (11, " ".join(base_words[4:])),
    ]
    input_df = table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(["node", "kept"], lit("x"))
    )
    assert collect_dedup_results(near_dedup.find_groups(input_df, 0.85)) == [
        *[(n, 0, n, True) for n in range(3)],
        (3, 1, 3, True),
        (4, 1, 3, False),
        *[(5, 1, 5, True)] * 2,
        (6, 1, 6, True),
        (7, 99_996, 7, True),
        (8, 99_997, 7, False),
        (9, 20, 9, True),
        (10, 17, 9, False),
        (11, 16, 11, True),
        (None, 1, None, True),
    ]
    deduped_df = near_dedup.drop_near_duplicates(input_df.filter("length(text) < 20"))
    assert deduped_df.columns == input_df.columns
    assert values(deduped_df, "doc_id") == [1, 2, 3, 5, 6, None]


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_documents(NEAR_DUPLICATES_SQL, sample_dir)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
