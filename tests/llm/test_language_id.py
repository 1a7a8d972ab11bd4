import re
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    physical_plan,
    random_text,
    table,
)
from tests.rows import values
from viewtrail.llm import language_id, queries

# Synthetic languages with partially overlapping alphabets.
ALPHABETS = {"xa": "aeinrst", "xb": "aéioulm", "xc": "абвгдеa"}


def ranked_grams(text: str) -> list[str]:
    counts = Counter(
        f" {word} "[start : start + size]
        for word in re.findall(r"[^\W\d_]+", text.lower())
        for size in (1, 2, 3)
        for start in range(len(word) + 3 - size)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda gram: (-counts[gram], len(gram), gram)
    )


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = Random(1)
    languages = enumerate([*ALPHABETS] * 5)
    return [
        (n, random_text(rng, 80, ALPHABETS[lang]).title(), lang)
        for n, lang in languages
    ]


def test_predictions_and_scores_match_reference_profiles(spark, labelled, monkeypatch):
    monkeypatch.setattr(language_id, "CHUNK_CHARS", 37)
    profile_size, top_k, rng = 120, 50, Random(2)
    reference_profiles = {
        lang: ranked_grams(
            " ".join(text for _, text, label in labelled if label == lang)
        )[:profile_size]
        for lang in ALPHABETS
    }
    texts = [
        random_text(rng, count, letters + "1,")
        for letters in ALPHABETS.values()
        for count in (1, 40)
    ]
    expected = []
    for grams in (ranked_grams(text)[:top_k] for text in texts):
        distance, lang = min(
            (
                sum(
                    abs(profile.index(g) - rank) if g in profile else profile_size
                    for rank, g in enumerate(grams)
                ),
                lang,
            )
            for lang, profile in reference_profiles.items()
        )
        expected.append(
            (
                len(expected),
                lang,
                pytest.approx(1 - distance / (profile_size * len(grams))),
            )
        )
    fitted_profiles = language_id.fit_profiles(
        table(spark, DOCUMENTS_SCHEMA, labelled), profile_size
    )
    result_df = language_id.identify(
        make_documents_df(spark, texts), fitted_profiles, top_k
    )
    assert values(result_df, "doc_id", "lang_pred", "score") == expected


def test_handles_edge_case_rows(spark, labelled):
    rng = Random(3)
    invalid_rows = [(20, None, "no"), (21, "123", "digits"), (22, "unlabelled", None)]
    relabelled_rows = [(n, text, "xz") for n, text, lang in labelled if lang == "xa"]
    profiles = language_id.fit_profiles(
        table(spark, DOCUMENTS_SCHEMA, labelled + invalid_rows + relabelled_rows)
    )
    assert sorted(profiles.grams) == [*ALPHABETS, "xz"]

    long_text = f"{random_text(rng, 2_000, ALPHABETS['xa'])} {random_text(rng, 100_000, ALPHABETS['xb'])}"
    texts = [None, "", "12 ?! 😀", labelled[0][1], long_text, "未知の文字"]
    input_df = make_documents_df(spark, texts).withColumn("Score", lit("old"))
    actual = values(
        language_id.identify(input_df.union(input_df), profiles),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual[::2] == actual[1::2]
    assert [row[1] for row in actual[::2]] == ["und", "und", "und", "xa", "xb", "xa"]
    assert [row[2] == 0 for row in actual[::2]] == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]

    filtered_df = language_id.filter_identified(input_df, profiles, min_score=0.3)
    assert values(filtered_df, "doc_id", "lang", "Score") == [
        (3, "xa", "old"),
        (4, "xb", "old"),
    ]
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_language_is_undetermined_without_training_data(spark):
    profiles = language_id.fit_profiles(make_documents_df(spark, []))
    assert values(
        language_id.identify(make_documents_df(spark, ["text"]), profiles), "lang_pred"
    ) == ["und"]
    assert language_id.identify(make_documents_df(spark, []), profiles).collect() == []


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_lang = when(queries.is_held_out(), "hidden").otherwise(col("lang"))
    sample_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.document_languages(spark, str(tmp_path)).join(
        sample_df, "doc_id"
    )
    rows = values(result_df, "doc_id", "held_out", "lang_pred", "lang", "score")
    assert all(
        row[1] == (zlib.crc32(b"%d" % row[0]) % 5 == 0) and 0 <= row[4] <= 1
        for row in rows
    )
    hits = [
        predicted == actual for _, held_out, predicted, actual, _ in rows if held_out
    ]
    assert sum(hits) >= 0.98 * len(hits) > 100
