from collections import Counter
from itertools import compress, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import make_documents_df, random_text, words
from tests.rows import values
from viewtrail.llm import queries
from viewtrail.llm.ordinal import Examples, fit_ordinal, negative_log_likelihood
from viewtrail.llm.toxicity import SeverityModel, fit_severity, score_severity

# Synthetic placeholders for offensive terms.
INSULTS = ["zork", "wyxel", "vuzz", "jinxqua"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, grade int")


def simulate_examples(
    weights: np.ndarray, thresholds: np.ndarray, n_samples: int
) -> Examples:
    rng = np.random.default_rng(0)
    features = rng.random((n_samples, len(weights))) < 0.3
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=n_samples)
    )
    return Examples(*features.nonzero(), grades, np.ones(n_samples), len(weights))


def make_toxic_text(rng: Random, n_insults: int) -> str:
    benign_words = rng.sample(words(Random(0), 60), 25)
    return " ".join(
        benign_words + [word.upper() + "!" for word in rng.sample(INSULTS, n_insults)]
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    weights = np.array([0, 0.5, 1, 3])
    thresholds = np.array([0.5, 2, 4])
    fitted_params = fit_ordinal(
        simulate_examples(weights, thresholds, 20_000), lasso=0, ridge=0.01
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_gradient_matches_finite_differences():
    params = np.array([0.2, 1, 2, -1, 0.5, 3])
    examples = simulate_examples(params[:3], params[3:], 200)

    def loss(theta: np.ndarray) -> tuple:
        return negative_log_likelihood(examples, examples.grades, theta[:3], theta[3:])

    numerical_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert loss(params)[1] == pytest.approx(numerical_grad, abs=1e-5)


@pytest.mark.parametrize("flags_only", [False, True])
def test_predicts_grades_for_unseen_texts(spark, flags_only):
    rng = Random(1)
    insult_counts = [0, 0, 0, 0, 1, 2, 3] * 40
    grades = [
        (n, min(count, 1) if flags_only else count)
        for n, count in enumerate(insult_counts)
    ]
    corpus_df = make_documents_df(
        spark, [make_toxic_text(rng, count) for count in insult_counts] + [None]
    )
    edge_case_labels = [
        (None, 3),
        (0, None),
        (len(insult_counts), 3),
        (9999, 3),
        (6, 0),
        grades[6],
    ]
    model = fit_severity(
        corpus_df.union(corpus_df),
        labels(spark, grades + edge_case_labels),
        (2, 3) * flags_only,
    )
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)

    texts = [make_toxic_text(rng, count) for count in range(4)]
    texts += [None, "", f"{random_text(rng, 100_000)} {texts[2]}"]
    scored_df = score_severity(
        make_documents_df(spark, texts).withColumn("Toxic", lit("old")), model
    )
    rows = values(scored_df, "doc_id", "grade", "expected_severity", "toxic", "p_toxic")
    assert [row[1] for row in rows] == [0, 1, 2, 3, 0, 0, 2]
    for _, grade, expected_severity, toxic, p_toxic in rows:
        assert expected_severity == pytest.approx(grade, abs=0.2) and toxic == (
            grade > 0
        ) == (p_toxic > 0.5)


def test_fit_and_scores_match_dense_reference_over_full_vocabulary(spark, monkeypatch):
    monkeypatch.setattr("viewtrail.llm.toxicity.FIRST_ENTRANTS", 2)
    vocabulary = ["".join(pair) for pair in product("abcde", "vwxyz")]
    examples = simulate_examples(
        np.r_[np.linspace(0.3, 2, 10), np.zeros(15)], np.array([3, 5]), 200
    )
    features = np.zeros((200, 25))
    grades = examples.grades
    features[examples.rows, examples.columns] = 1

    def predict_proba(params: np.ndarray) -> np.ndarray:
        cumulative_probs = 1 / (
            1 + np.exp((features @ params[:25])[:, None] - params[25:])
        )
        return np.diff(cumulative_probs, prepend=0, append=1)

    def loss(params: np.ndarray) -> float:
        penalty = params[:25].sum() + 0.01 * params[:25] @ params[:25] / 2
        return penalty - np.log(predict_proba(params)[np.arange(200), grades]).sum()

    params = np.r_[np.zeros(25), 0, 1]
    for _ in range(4000):
        params -= (
            0.003
            * np.array([loss(params + h) - loss(params) for h in 1e-7 * np.eye(27)])
            / 1e-7
        )
        params[:25] = params[:25].clip(0)

    corpus_df = make_documents_df(
        spark, [" ".join(compress(vocabulary, row)) for row in features]
    )
    model = fit_severity(corpus_df, labels(spark, list(enumerate(grades.tolist()))))
    fitted_params = [
        *(model.weights.get(term, 0) for term in vocabulary),
        *model.thresholds,
    ]
    assert fitted_params == pytest.approx(params, abs=0.01)
    scores = values(score_severity(corpus_df, model), "doc_id", "expected_severity")
    assert [row[1] for row in scores] == pytest.approx(
        predict_proba(params) @ [0, 1, 2], abs=0.01
    )


def test_expected_severity_is_probability_weighted_mean_of_grades(spark):
    model = SeverityModel(
        {"zork": np.log(3), "wyxel*": 99.0}, [0, 1, 5], [0.0, float(np.log(9))]
    )
    scored_df = score_severity(
        make_documents_df(spark, ["zork zork", "wyxeling"]), model
    )
    assert values(scored_df, "expected_severity") == pytest.approx(
        [0.5 * 1 + 0.25 * 5, 5]
    )


@pytest.mark.parametrize("given, severity", [([], 0), ([(0, 2)], 2)])
def test_prediction_is_constant_with_fewer_than_two_grades(spark, given, severity):
    corpus_df = make_documents_df(spark, ["some text"])
    model = fit_severity(corpus_df, labels(spark, given), escalate_at=(2,))
    assert values(score_severity(corpus_df, model), "expected_severity") == [severity]
    assert score_severity(make_documents_df(spark, []), model).collect() == []


def test_query_has_high_recall_and_specificity_on_held_out_documents(spark, larger_dir):
    labels_df = spark.read.parquet(f"{larger_dir}/labels.parquet").filter(
        queries.is_held_out()
    )
    scored_df = queries.document_severity(spark, larger_dir).withColumnRenamed(
        "toxic", "found"
    )
    confusion_counts = Counter(
        values(scored_df.join(labels_df, "doc_id"), "toxic", "found", "quality")
    )

    def count_outcomes(label: int, predicted: bool) -> int:
        return (
            confusion_counts[label, predicted, 0]
            + confusion_counts[label, predicted, 1]
        )

    # Some low-quality documents are labelled toxic even though no offensive terms remain in them.
    assert confusion_counts[1, True, 1] > 19 * confusion_counts[1, False, 1]
    assert count_outcomes(1, True) > 9 * count_outcomes(1, False)
    assert count_outcomes(0, False) > 199 * count_outcomes(0, True)
