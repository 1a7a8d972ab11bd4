import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, physical_plan, query_documents, words
from tests.rows import values
from viewtrail.llm import queries
from viewtrail.llm.definitions import DOCUMENT_QUALITY_SQL
from viewtrail.llm.quality import Rule, apply_rules

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SORTS_PER_TEXT = 2


def reference_counts(text: str) -> tuple[int, ...]:
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_sentence(n_words: int) -> list[str]:
    return [
        "the" if n % 5 == 0 else word
        for n, word in enumerate(words(Random(n_words), n_words))
    ]


def test_counts_match_reference_implementation(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "\x0b",
        "é😀",
        " ",
        " ",
        "#|",
        "a b a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n\t",
        "a a a a",
        " ".join(words(rng, 100_000, "abc")),
        "x" * 10**6,
    ]
    actual = values(
        apply_rules(make_documents_df(spark, texts)), "doc_id", *BASE_COUNTS
    )
    assert actual == [
        (n, *reference_counts(text or "")) for n, text in enumerate(texts)
    ]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    n_words = 300_000
    trigram_cols = [(col("id") + offset).cast("string") for offset in range(3)]
    assert (
        spark.range(n_words - 2).select(F.hash(*trigram_cols)).distinct().count()
        < n_words - 2
    )
    result_df = apply_rules(
        make_documents_df(spark, [" ".join(map(str, range(n_words)))])
    )
    assert values(result_df, "n_repeat_words", "n_letterless_words") == [(0, n_words)]


def test_reports_failed_rules_per_document(spark):
    clean_words = make_sentence(60)
    lines = [" ".join(clean_words[start : start + 6]) for start in range(0, 60, 6)]
    cases = {
        " ".join(make_sentence(50)): [],
        " ".join(make_sentence(49)): ["n_words"],
        " ".join(clean_words + clean_words[:20]): [],
        " ".join(clean_words + clean_words[:21]): ["repeat_word_ratio"],
        " ".join(clean_words + ["x" * 400]): ["mean_word_length"],
        " ".join(clean_words) + "#" * 6: [],
        " ".join(clean_words) + "#" * 7: ["symbol_ratio"],
        " ".join([*clean_words, *map(str, range(100, 116))]): ["letterless_word_ratio"],
        " ".join(clean_words).upper(): ["capital_ratio"],
        " ".join(words(Random(0), 60, "qxz")): ["stop_word_ratio"],
        "\n".join(lines + ["again"] * 6): ["dup_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}…" for line in lines): ["ellipsis_line_ratio"],
    }
    result_df = apply_rules(make_documents_df(spark, list(cases)))
    assert values(result_df, "doc_id", "failed_rules") == list(
        enumerate(cases.values())
    )
    assert values(result_df.filter("kept"), "doc_id") == [0, 2, 5]
    assert values(result_df.filter("base_failed"), "doc_id") == [1, 3]


def test_custom_rules_replace_defaults(spark):
    input_df = make_documents_df(spark, ["a", "a b", "a b c"])
    result_df = apply_rules(
        input_df, [Rule("n_words", 2, 2)], base_rules=[], stop_words=[]
    )
    assert values(result_df.filter("kept"), "doc_id") == [1]
    with pytest.raises(ValueError, match="beauty"):
        apply_rules(input_df, [Rule("beauty", 1)])


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    input_df = make_documents_df(spark, [None]).withColumns(
        {"KEPT": lit("old"), "a.b": lit(7)}
    )
    result_df = apply_rules(input_df.union(input_df))
    assert values(result_df, "`a.b`", "kept", "base_failed") == [(7, False, True)] * 2
    assert apply_rules(make_documents_df(spark, [])).collect() == []


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, sample_dir):
    plan = physical_plan(
        queries.document_quality(spark, sample_dir).filter("kept AND n_words > 9")
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("sort_array") == SORTS_PER_TEXT


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_documents(DOCUMENT_QUALITY_SQL, sample_dir)
    assert_same_rows(queries.document_quality(spark, sample_dir), expected)
