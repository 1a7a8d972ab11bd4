import base64
import os
import struct
from collections import ChainMap, Counter, defaultdict
from fractions import Fraction
from functools import reduce
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    random_text,
    table,
    words,
)
from tests.rows import values
from viewtrail.llm import queries, tokens
from viewtrail.llm.mixing import Recipe, allocate_budget, mix, plan_mix

AVAILABLE_TOKENS = {
    ("en", "a"): 6000,
    ("en", "b"): 50,
    ("fr", "a"): 40,
    ("en", "wiki"): 700,
}
DOMAIN_CONFIG = {
    "domain_of_source": {"wiki": "curated"},
    "domain_weights": {"general": 3},
}


@pytest.fixture
def corpus(spark):
    leaves = [
        leaf
        for leaf, n_tokens in AVAILABLE_TOKENS.items()
        for _ in range(n_tokens // 10)
    ]
    return table(
        spark, DOCUMENTS_SCHEMA, [(n, "x" * 10, *leaf) for n, leaf in enumerate(leaves)]
    )


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "bpe",
        pat_str=tokens.PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def water_fill_allocation(
    budget: float, capacities: dict[tuple, int], weights: tuple, depth: int = 0
) -> dict:
    """Return the token budget for each leaf using recursive weighted water-filling."""
    if depth == len(weights):
        return dict.fromkeys(capacities, budget)
    children = {
        name: {
            leaf: capacity
            for leaf, capacity in capacities.items()
            if leaf[depth] == name
        }
        for name in {leaf[depth] for leaf in capacities}
    }
    low, high = 0, 1e12
    for _ in range(80):
        mid = (low + high) / 2
        shares = {
            name: min(mid * weights[depth].get(name, 1), sum(subtree.values()))
            for name, subtree in children.items()
        }
        low, high = (mid, high) if sum(shares.values()) < budget else (low, mid)
    allocations = (
        water_fill_allocation(shares[name], subtree, weights, depth + 1)
        for name, subtree in children.items()
    )
    return dict(ChainMap(*allocations))


def chained_hash(*parts: bytes) -> int:
    """Compute Spark's `xxhash64` over the given byte-encoded values."""
    state = reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)
    return state - 2**64 * (state >= 2**63)


def used_tokens_by_leaf(plan_df) -> list[int]:
    tokens_used = Counter()
    for lang, source, count in values(plan_df, "lang", "source", "tokens_used"):
        tokens_used[lang, source] += count
    return [tokens_used[leaf] for leaf in AVAILABLE_TOKENS]


@given(
    st.integers(0, 10**15),
    st.lists(st.tuples(st.integers(1, 99), st.integers(0, 10**14))),
)
def test_allocates_budget_by_weight_up_to_capacity(budget, siblings):
    weights = [Fraction(w) for w, _ in siblings]
    capacities = [capacity for _, capacity in siblings]
    shares = allocate_budget(budget, weights, capacities)
    assert sum(shares) == min(budget, sum(capacities))
    fill_level = max(
        (share / weight for share, weight in zip(shares, weights)), default=0
    )
    for share, weight, capacity in zip(shares, weights, capacities):
        assert (
            share == capacity
            or 0 <= share < capacity
            and fill_level - share / weight <= len(shares)
        )


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"total_tokens": 80}, [15, 15, 30, 20]),
        ({"total_tokens": 800}, [510, 50, 40, 200]),
        ({"total_tokens": 4000}, [3210, 50, 40, 700]),
        ({"total_tokens": 4000, "max_epochs": 2.5}, [2775, 125, 100, 1000]),
        ({"corpus_share": 9, "language_weights": {"fr": 0}}, [6000, 50, 0, 700]),
    ],
)
def test_redistributes_unused_budget_to_siblings_before_ancestors(
    corpus, options, expected
):
    recipe = Recipe(**DOMAIN_CONFIG | {"max_epochs": 1} | options)
    assert used_tokens_by_leaf(plan_mix(corpus, length("text"), recipe)) == expected


def test_leaf_sample_is_prefix_of_seeded_epoch_shuffles(spark):
    rng = Random(1)
    leaf_df = make_documents_df(spark, ["x" * rng.randint(1, 40) for _ in range(300)])

    def collect_plan(df, **options) -> list[tuple]:
        plan_df = plan_mix(df, length("text"), Recipe(**options))
        return values(plan_df, "epoch", "draw", "doc_id", "tokens_used")

    samples = collect_plan(leaf_df, corpus_share=3)
    epoch_orders = [
        [sample[2] for sample in samples if sample[0] == epoch] for epoch in range(3)
    ]
    assert (
        all(sorted(order) == list(range(300)) for order in epoch_orders)
        and epoch_orders[0] != epoch_orders[1]
    )

    budget = sum(sample[3] for sample in samples[:450]) + 1
    assert collect_plan(leaf_df.repartition(5), total_tokens=budget) == [
        *samples[:450],
        (*samples[450][:3], 1),
    ]
    assert [sample[2] for sample in collect_plan(leaf_df, seed=1)] != epoch_orders[0]


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "twice", "en", "a"),
        (2, "twice", "en", "a"),
        (None, "no leaf"),
    ]
    input_df = table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(["EPOCH", "row"], lit("x"))
    )
    mixed_df = mix(input_df, length("text"), Recipe(max_epochs=1))
    assert values(mixed_df, "doc_id", "text", "row", "epoch", "tokens_used") == [
        (2, "twice", "x", 0, 5),
        (None, "no leaf", "x", 0, 7),
    ]
    assert mix(make_documents_df(spark, []), length("text"), Recipe()).collect() == []
    with pytest.raises(ValueError, match="negative"):
        Recipe(source_weights={"a": -1})


def test_token_counts_match_full_text_encoding(spark, encoding):
    rng = Random(2)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "it",
        "'s",
        "Été",
        "12",
        "?!",
        "😀",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    texts += [None, random_text(rng, 30_000)]
    texts += [
        "\n".join(words(rng, 20_000)),
        "".join(rng.choices(fragments[2:], k=20_000)),
    ]
    texts += ["".join(words(rng, 8_000)), " " * 2**17]
    texts += ["x" + unit * 30_001 for unit in ("a", "=", "\n", "0", "漢", "abc")]
    counts_df = make_documents_df(spark, texts).withColumn(
        "n", tokens.count_tokens("text")
    )
    actual = [count for _, count in values(counts_df, "doc_id", "n")]
    assert actual == [len(encoding.encode_ordinary(text or "")) for text in texts]


def test_query_matches_domain_weights_within_one_token(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir)
    tokens_by_domain = dict(plan_df.groupBy("domain").sum("tokens_used").collect())
    for domain, weight in queries.DEFAULT_RECIPE.domain_weights.items():
        assert tokens_by_domain[domain] == pytest.approx(
            weight * sum(tokens_by_domain.values()), abs=1
        )


def test_query_matches_reference_allocation_and_sampling(spark, sample_dir, encoding):
    recipe = queries.DEFAULT_RECIPE
    samples_by_leaf = defaultdict(list)
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        domain = recipe.domain_of_source.get(row["source"], recipe.default_domain)
        n_tokens = len(encoding.encode_ordinary(row["text"]))
        for epoch in range(recipe.max_epochs if n_tokens else 0):
            hash_inputs = (epoch, row["doc_id"], chained_hash(row["text"].encode()))
            sort_key = chained_hash(
                bytes(4), *(struct.pack("<q", value) for value in hash_inputs)
            )
            samples_by_leaf[domain, row["lang"], row["source"]].append(
                (epoch, sort_key, row["doc_id"], n_tokens)
            )
    capacities = {
        leaf: sum(sample[3] for sample in samples)
        for leaf, samples in samples_by_leaf.items()
    }
    expected_budgets = water_fill_allocation(
        sum(capacities.values()) / recipe.max_epochs, capacities, recipe.weights
    )

    plan_rows = queries.source_mix(spark, sample_dir).collect()
    budgets = {
        (sample.domain, sample.lang, sample.source): sample.leaf_budget
        for sample in plan_rows
    }
    assert budgets == pytest.approx(expected_budgets, abs=2)
    expected = []
    for leaf, remaining_budget in budgets.items():
        for epoch, _, doc_id, n_tokens in sorted(samples_by_leaf[leaf]):
            expected += (
                [(doc_id, epoch, min(n_tokens, remaining_budget))]
                if remaining_budget > 0
                else []
            )
            remaining_budget -= n_tokens
    assert sorted(
        (sample.doc_id, sample.epoch, sample.tokens_used) for sample in plan_rows
    ) == sorted(expected)
