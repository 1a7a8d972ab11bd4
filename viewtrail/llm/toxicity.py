"""Toxicity severity scoring with ordinal regression on word and stem features.

Every term in the labelled texts is a candidate feature, and only the lasso penalty selects among
them. Training uses an active-set method: Spark computes the log-likelihood gradient for all terms,
terms whose gradient exceeds the penalty are added to the set, and the model is refitted until none
remain. Weights are non-negative, so adding harmless text cannot mask an insult. The fitted model is
applied as a column expression, so scoring needs no Python UDF or shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    exp,
    explode,
    from_json,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from viewtrail.llm.common import (
    bind,
    bounded_sample,
    checkpoint_and_cleanup,
    with_fields,
)
from viewtrail.llm.ordinal import Examples, fit_ordinal
from viewtrail.operators.joins import join_aggregate

WORD = r"[\p{L}\p{M}]+"
STEM_CHARS = 5
STEM_LEVELS = 3

# Maximum number of terms added to the active set in the first pass; doubles with each later pass.
FIRST_ENTRANTS = 256
SLOPE_TOLERANCE = 1e-3
MIN_MARKER_PRECISION = 0.9


@dataclass(frozen=True)
class SeverityModel:
    """Term `weights`, ascending `grades`, and the `thresholds` between adjacent grades."""

    weights: dict[str, float]
    grades: list[int]
    thresholds: list[float]


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    escalate_at: Sequence[int] = (),
    max_examples: int = 30_000,
    lasso: float = 1.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> SeverityModel:
    """Fit a severity model to `labels` (doc_id, grade), where 0 is harmless and higher is worse.

    Trains on the full text of a seeded sample of at most `max_examples` labelled documents. Each
    document contributes less than 1 to a weight's gradient, so with `lasso` at 1 no term is learned
    from a single document. Use `escalate_at` to refine binary labels: a toxic document's grade is
    raised by one for each threshold reached by its count of distinct toxic marker words.

    Labels with a missing id, grade or text are skipped. Ids are deduplicated, keeping the highest
    grade and the last text in sort order. If only one grade is present, the model always predicts
    it; if there are none, it predicts 0.
    """
    valid_labels = labels.select("doc_id", col("grade").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sample = checkpoint_and_cleanup(
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(bounded_sample(valid_labels, max_examples, seed)), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "grade", _extract_terms(col("text")).alias("terms"))
    )
    if escalate_at:
        sample = _escalate_grades(sample, escalate_at)
    active_terms, max_new_terms = [], FIRST_ENTRANTS
    while True:
        examples = _build_examples(sample, active_terms)
        weights, thresholds = fit_ordinal(examples, lasso, ridge)
        model = SeverityModel(
            {
                term: weight
                for term, weight in zip(active_terms, weights.tolist())
                if weight > 0
            },
            np.unique(examples.grades).tolist() or [0],
            thresholds.tolist(),
        )
        candidates = _find_candidate_terms(sample, model, lasso).filter(
            ~col("term").isin(active_terms)
        )
        if not (new_terms := [row.term for row in candidates.take(max_new_terms)]):
            return model
        active_terms, max_new_terms = [*active_terms, *new_terms], 2 * max_new_terms


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add `expected_severity`, the median `grade`, `p_toxic` (P(grade > 0)) and `toxic` columns.

    Each row is scored independently on its full `text`, with null treated as empty. Existing
    columns are preserved unless an output column has the same name.
    """
    score = _score(_extract_terms(coalesce("text", lit(""))), model)
    return with_fields(
        documents, bind(score, lambda bound_score: _predict(bound_score, model))
    )


def _score(terms: Column, model: SeverityModel) -> Column:
    weights = from_json(lit(json.dumps(model.weights)), "map<string, double>")
    known_terms = _filter_to_vocabulary(terms, list(model.weights))
    return aggregate(known_terms, lit(0.0), lambda acc, term: acc + weights[term])


def _predict(score: Column, model: SeverityModel) -> Column:
    min_grade = model.grades[0]
    expected = lit(float(min_grade))
    grade = lit(min_grade)
    p_toxic = lit(float(min_grade > 0))
    for threshold, (lower_grade, upper_grade) in zip(
        model.thresholds, pairwise(model.grades)
    ):
        p_above = 1 / (1 + exp(threshold - score))
        expected += (upper_grade - lower_grade) * p_above
        grade = when(score > threshold, upper_grade).otherwise(grade)
        p_toxic = p_above if lower_grade <= 0 < upper_grade else p_toxic
    return struct(
        expected.alias("expected_severity"),
        grade.alias("grade"),
        p_toxic.alias("p_toxic"),
        (grade > 0).alias("toxic"),
    )


def _extract_terms(text: Column) -> Column:
    """Extract distinct lowercase words and their stems, suffixed with one `*` per matching word.

    A stem shared by three words yields terms with one, two and three asterisks, so several variants
    of an insult can outweigh a single harmless word that happens to have the same stem.
    """

    def build_level_terms(sorted_stems: Column, level: int) -> Column:
        shared_stems = F.filter(
            sorted_stems, lambda stem, i: stem == get(sorted_stems, i + (level - 1))
        )
        return transform(
            array_distinct(shared_stems), lambda stem: concat(stem, lit("*" * level))
        )

    def build_stem_terms(sorted_stems: Column) -> Column:
        return concat(
            *(
                build_level_terms(sorted_stems, level)
                for level in range(1, STEM_LEVELS + 1)
            )
        )

    def append_stems(words: Column) -> Column:
        long_words = F.filter(words, lambda word: length(word) >= STEM_CHARS)
        stems = transform(long_words, lambda word: word.substr(1, STEM_CHARS))
        return concat(words, bind(sort_array(stems), build_stem_terms))

    return bind(
        array_distinct(regexp_extract_all(lower(text), lit(WORD), 0)), append_stems
    )


def _filter_to_vocabulary(terms: Column, vocabulary: list[str]) -> Column:
    return F.filter(terms, lambda term: term.isin(vocabulary))


def _find_candidate_terms(
    sample: DataFrame, model: SeverityModel, lasso: float
) -> DataFrame:
    """Return the terms whose log-likelihood gradient exceeds `lasso`, most significant first."""

    def compute_gradient(score: Column) -> Column:
        """Differentiate the log-likelihood by `score`, giving P(lower grade) - P(higher grade)."""
        cdf = [
            lit(0),
            *(1 / (1 + exp(score - threshold)) for threshold in model.thresholds),
            lit(1),
        ]
        grade_gradients = array(
            *(p_below + p_at_most - 1 for p_below, p_at_most in pairwise(cdf))
        )
        return element_at(
            grade_gradients, array_position(lit(model.grades), grade).cast("int")
        )

    grade = col("grade")
    gradients = struct(
        bind(_score(col("terms"), model), compute_gradient).alias("slope")
    )
    candidates = checkpoint_and_cleanup(
        with_fields(sample, gradients)
        .select("slope", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("slope").alias("slope"), count("*").alias("texts"))
        .filter(col("slope") > lasso + SLOPE_TOLERANCE)
    )
    return candidates.orderBy(((col("slope") - lasso) / sqrt("texts")).desc(), "term")


def _build_examples(sample: DataFrame, terms: list[str]) -> Examples:
    """Build training examples restricted to `terms`, aggregating the many duplicates into counts."""
    known_terms = sort_array(_filter_to_vocabulary(col("terms"), terms)).alias("terms")
    groups = sorted(
        sample.select(known_terms, "grade").groupBy("terms", "grade").count().collect()
    )
    term_to_index = {term: index for index, term in enumerate(terms)}
    return Examples(
        np.array(
            [row_index for row_index, group in enumerate(groups) for _ in group.terms],
            int,
        ),
        np.array(
            [term_to_index[term] for group in groups for term in group.terms], int
        ),
        np.array([group.grade for group in groups], int),
        np.array([group["count"] for group in groups], float),
        len(terms),
    )


def _escalate_grades(sample: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Raise each toxic document's grade by the number of `thresholds` its marker count reaches."""
    is_toxic = col("grade") > 0
    words = sample.select("doc_id", "grade", explode("terms").alias("term"))
    words = words.filter(~col("term").endswith("*"))
    precision = (count_if(is_toxic) / (count("*") + 1)).alias("precision")
    markers = (
        words.groupBy("term")
        .agg(precision)
        .filter(col("precision") >= MIN_MARKER_PRECISION)
    )
    increment = sum(
        (count("*") >= threshold).cast("int") for threshold in thresholds
    ).alias("rise")
    increments = checkpoint_and_cleanup(
        join_aggregate(words.filter(is_toxic), markers, "term")
        .groupBy("doc_id")
        .agg(increment)
    )
    # Safe to broadcast: at most one row per sampled document.
    joined = sample.join(broadcast(increments), "doc_id", "left")
    return joined.select((col("grade") + zeroifnull("rise")).alias("grade"), "terms")
