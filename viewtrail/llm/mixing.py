"""Mix sources to target weights by allocating token budgets down a domain/language/source tree.

Each node splits its budget among its children by weight. A child that cannot fill its share is
capped at its capacity, and the shortfall is redistributed to its siblings; only a shortfall they
cannot cover goes to the parent's siblings. Each leaf then repeats its documents over epochs, with
a separate seeded shuffle per epoch, and takes exactly its budgeted number of tokens from the start
of that sequence.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

from viewtrail.llm.common import document_key, pack_rows, checkpoint_and_cleanup
from viewtrail.operators.ordered import with_position

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"
MAX_LEAVES = 200_000


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix. Weights are relative to sibling nodes and default to 1.

    The budget is `total_tokens` if set, otherwise `corpus_share` times the corpus token count. A
    weight of 0 excludes a node, and no leaf is read more than `max_epochs` times.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "general"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 4
    seed: int = 0

    def __post_init__(self):
        weights = [weight for level in self.weights for weight in level.values()]
        if (
            min(*weights, self.total_tokens or 0, self.corpus_share, self.max_epochs)
            < 0
        ):
            raise ValueError("weights, budget and epochs must not be negative")

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.language_weights, self.source_weights


def plan_mix(documents: DataFrame, token_count: Column, recipe: Recipe) -> DataFrame:
    """Build a sampling plan with one row per occurrence of a document in the mix.

    Returns the `document` key, `doc_id`, the leaf (`domain`, `lang`, `source`) with its
    `leaf_tokens` and `leaf_budget`, `epoch` (from 0), `draw` (the sort key within the epoch),
    `n_tokens` (from `token_count`) and `tokens_used`. The last two differ only in a leaf's last
    row, which is truncated to fit. The tokens used sum to exactly the budget, or to the maximum
    that `max_epochs` allows if that is lower.

    A null language or source is treated as `unknown`. Documents without tokens are skipped. Rows
    with the same id and text are deduplicated to their first leaf in sort order. Other columns are
    ignored. Budgets are computed on the driver, so exceeding `MAX_LEAVES` leaves raises an error.
    """
    metadata = struct(
        *_leaf_columns(recipe), token_count.cast("long").alias("n_tokens")
    )
    doc_sizes = checkpoint_and_cleanup(
        documents.select(document_key().alias("document"), metadata.alias("described"))
        .groupBy("document")
        .agg(F.min("described").alias("described"))
        .select("document", "described.*")
    ).filter("n_tokens > 0")
    budgeted = doc_sizes.join(broadcast(_leaf_budgets(doc_sizes, recipe)), list(LEVELS))
    budgeted = budgeted.withColumn("whole_epochs", expr("leaf_budget DIV leaf_tokens"))

    def sort_key(epoch_col: str) -> Column:
        return xxhash64(lit(recipe.seed), epoch_col, "document")

    # Full epochs include every document, so only the last epoch needs running totals.
    order_by = [sort_key("whole_epochs"), "document"]
    cumulative = with_position(
        budgeted, LEVELS, order_by, "tokens_through", weight="n_tokens"
    )
    remaining_budget = expr(
        "leaf_budget - epoch * leaf_tokens - (tokens_through - n_tokens)"
    )
    return (
        cumulative.withColumn(
            "epoch", explode(sequence(lit(0).cast("long"), "whole_epochs"))
        )
        .filter(remaining_budget > 0)
        .select(
            "document",
            "document.doc_id",
            *LEVELS,
            "leaf_tokens",
            "leaf_budget",
            "epoch",
            sort_key("epoch").alias("draw"),
            "n_tokens",
            least(remaining_budget, "n_tokens").alias("tokens_used"),
        )
    )


def mix(documents: DataFrame, token_count: Column, recipe: Recipe) -> DataFrame:
    """Return the untruncated rows of `documents`, once per occurrence in the `plan_mix` plan.

    Adds or replaces the columns `domain`, `epoch`, `draw`, `n_tokens` and `tokens_used`.
    """
    plan_cols = ["domain", "epoch", "draw", "n_tokens", "tokens_used"]
    rows = pack_rows(documents).dropDuplicates(["document"])
    sampled = rows.join(plan_mix(documents, token_count, recipe), "document")
    other_cols = (name for name in documents.columns if name.lower() not in plan_cols)
    return sampled.select(
        *(col("row")[name].alias(name) for name in other_cols), *plan_cols
    )


def allocate_budget(
    budget: int, weights: Sequence[Fraction], capacities: Sequence[int]
) -> list[int]:
    """Split `budget` into integer shares by positive `weights`, capping each at its capacity.

    Shares are assigned by ascending capacity-to-weight ratio, so later ones absorb any shortfall.
    """
    shares = [0] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(range(len(weights)), key=lambda i: capacities[i] / weights[i]):
        shares[index] = min(
            capacities[index], round(budget * weights[index] / remaining_weight)
        )
        budget -= shares[index]
        remaining_weight -= weights[index]
    return shares


def _leaf_columns(recipe: Recipe) -> list[Column]:
    lang, source = (
        coalesce(col(name).cast("string"), lit(UNKNOWN)) for name in LEVELS[1:]
    )
    domain_map = create_map(
        *(lit(name) for pair in recipe.domain_of_source.items() for name in pair)
    )
    mapped_domain = try_element_at(domain_map.cast("map<string, string>"), source)
    domain = coalesce(mapped_domain, lit(recipe.default_domain))
    return [column.alias(name) for column, name in zip((domain, lang, source), LEVELS)]


def _leaf_budgets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    leaf_totals = doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("leaf_tokens"))
    leaves = sorted(leaf_totals.take(MAX_LEAVES + 1))
    if len(leaves) > MAX_LEAVES:
        raise ValueError(
            f"a mix can have at most {MAX_LEAVES} pairs of language and source"
        )
    total = recipe.total_tokens
    if total is None:
        total = int(
            Fraction(str(recipe.corpus_share))
            * sum(leaf.leaf_tokens for leaf in leaves)
        )
    schema = "domain string, lang string, source string, leaf_tokens bigint, leaf_budget bigint"
    return doc_sizes.sparkSession.createDataFrame(
        _propagate_budget(total, leaves, recipe, 0), schema
    )


def _propagate_budget(
    budget: int, leaves: list[Row], recipe: Recipe, level: int
) -> list[tuple]:
    """Split the `budget` of a node at `level` among its sorted `leaves`, omitting excluded ones."""
    if level == len(LEVELS):
        return [(*leaves[0], budget)]
    included = (
        leaf
        for leaf in leaves
        if all(w.get(n, 1) for w, n in zip(recipe.weights, leaf))
    )
    children = {
        name: list(group) for name, group in groupby(included, lambda leaf: leaf[level])
    }
    max_epochs = Fraction(str(recipe.max_epochs))
    shares = allocate_budget(
        budget,
        [Fraction(str(recipe.weights[level].get(name, 1))) for name in children],
        [
            sum(int(max_epochs * leaf.leaf_tokens) for leaf in group)
            for group in children.values()
        ],
    )
    return [
        budgeted_leaf
        for share, group in zip(shares, children.values())
        for budgeted_leaf in _propagate_budget(share, group, recipe, level + 1)
    ]
