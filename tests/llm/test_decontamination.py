import hashlib
import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_documents_df,
    random_text,
    table,
)
from tests.metrics import collect_operator_metrics
from tests.rows import values
from viewtrail.llm import decontamination, queries
from viewtrail.session import get_shared_dir


def split(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def sliding_windows(items: list[tuple], window: int) -> list[tuple]:
    return [
        (item_id, start, tuple(words[start : start + window]))
        for item_id, words in ((item_id, split(text)) for item_id, text in items)
        for start in range(max(len(words) - window + 1, bool(words)))
    ]


def brute_force_matches(
    texts: list[str], items: list[tuple], window: int, slop: int
) -> list[tuple]:
    matches = []
    for doc_id, words in enumerate(map(split, texts)):
        for item_id, item_start, phrase in sliding_windows(items, window):
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                for gaps in range(slop + 1):
                    passage = iter(words[start : start + len(phrase) + gaps])
                    if all(word in passage for word in phrase):
                        end = start + len(phrase) + gaps
                        matches.append((doc_id, item_id, item_start, start, end, gaps))
                        break
    return sorted(matches)


def test_searches_on_shared_index_match_brute_force(spark, tmp_path):
    rng = Random(2)

    def make_text(count: int) -> str:
        vocabulary = ["a", "A", "b", "c", "d7", "é", "É", "😀x"]
        return "".join(
            word + rng.choice(" ,\n_") for word in rng.choices(vocabulary, k=count)
        )

    texts = [make_text(rng.randrange(150)) for _ in range(30)]
    items = [(n, make_text(count)) for n, count in enumerate([0, 1, 3, 4, 5, 12, 20])]
    corpus_df = make_documents_df(spark, texts)
    benchmark_df = table(spark, BENCHMARK_SCHEMA, items)
    index_df = decontamination.write_index(corpus_df, str(tmp_path / "index"))
    assert index_df.count() == sum(len(split(text)) for text in texts)
    for window, slop, num_lists in [(4, 0, 1), (5, 3, 3)]:
        matches_df = decontamination.search(
            index_df, corpus_df, benchmark_df, window, slop, num_lists
        ).by_window()
        actual = values(
            matches_df, "doc_id", "item_id", "item_start", "start", "end", "gaps"
        )
        assert actual == brute_force_matches(texts, items, window, slop)


def test_handles_edge_case_rows(spark, checkpointed_plans):
    rng = Random(3)
    words = random_text(rng, 12).split()
    leak = " ".join(words).upper()
    gapped_leak = " ".join([*words[:5], "aside", *words[5:10]])
    items = [
        (10, leak),
        (10, leak),
        (9, leak),
        (None, "nameless item"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        (0, None),
        (1, ""),
        (2, leak),
        (2, leak),
        (2, "clean"),
        (None, "a nameless item"),
    ]
    rows += [
        (3, gapped_leak),
        (4, " ".join(words[:9])),
        (5, f"{random_text(rng, 100_000)} {leak}"),
    ]
    corpus_df = table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(["term", "items"], lit(1))
    )
    matches = decontamination.find_matches(
        corpus_df, table(spark, BENCHMARK_SCHEMA, items)
    )
    result_df = decontamination.measure_contamination(corpus_df, matches)
    assert values(result_df, *result_df.columns) == [
        (0, 0, 0, 0, [], False),
        (1, 0, 0, 0, [], False),
        (2, 1, 0, 0, [], False),
        *[(2, 12, 12, 0, ["10", "9"], True)] * 2,
        (3, 11, 0, 11, [], False),
        (4, 9, 0, 0, [], False),
        (5, 100_012, 12, 0, ["10", "9"], True),
        (None, 3, 2, 0, [], True),
    ]
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", "".join(checkpointed_plans)
    )


@pytest.mark.parametrize("scale", [1, 2])
def test_repeated_terms_on_both_sides_do_not_cause_join_explosion(
    spark, monkeypatch, scale
):
    monkeypatch.setattr(decontamination, "POSITIONS_PER_STRETCH", 512)
    corpus_df = make_documents_df(spark, ["0 " * 2000 * scale])
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, [(n, "0 " * 100 * scale) for n in range(3)]
    )
    matches = decontamination.find_matches(corpus_df, benchmark_df)
    assert matches.occurrences.count() == 2000 * scale - 9
    result_df = decontamination.measure_contamination(corpus_df, matches)
    assert (
        max(collect_operator_metrics(result_df, "BroadcastHashJoin", "numOutputRows"))
        < 2000 * scale
    )
    assert values(result_df, "n_hit", "items") == [(2000 * scale, ["0", "1", "2"])]


def test_benchmark_too_large_to_broadcast_returns_same_rows(
    spark, monkeypatch, settings
):
    monkeypatch.setattr("viewtrail.llm.common.MAX_BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    corpus_df = make_documents_df(
        spark, ["so one two three", "one and two three", None]
    )
    corpus_df = corpus_df.withColumn("row", lit("kept"))
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    scratch_paths_before = set(shared_dir.glob("scratch-*"))
    clean_df = decontamination.decontaminate(
        corpus_df, table(spark, BENCHMARK_SCHEMA, [(1, "One, two, three")])
    )
    assert clean_df.columns == corpus_df.columns and values(clean_df, "doc_id") == [
        1,
        2,
    ]
    assert set(shared_dir.glob("scratch-*")) == scratch_paths_before


@pytest.mark.parametrize("texts, items", [([], [(1, "a")]), (["a"], [])])
def test_empty_corpus_or_benchmark_has_no_matches(spark, texts, items):
    clean_df = decontamination.decontaminate(
        make_documents_df(spark, texts), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert values(clean_df, "text") == texts


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    def read_texts(table_name: str, id_column: str) -> list[tuple]:
        rows = pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
        return [(row[id_column], row["text"]) for row in rows]

    item_ids_by_phrase = {}
    for item_id, _, phrase in sliding_windows(read_texts("benchmark", "item_id"), 10):
        item_ids_by_phrase.setdefault(phrase, set()).add(str(item_id))
    expected = []
    for doc_id, text in read_texts("documents", "doc_id"):
        words = tuple(split(text))
        hit_positions = set()
        item_ids = set()
        for size in {len(phrase) for phrase in item_ids_by_phrase}:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_phrase:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_phrase[words[start : start + size]]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert values(result_df, *result_df.columns[:6]) == sorted(expected)
