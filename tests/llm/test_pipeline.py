from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_arrow_table,
    random_text,
)
from tests.rows import values


def run(spark, data_dir, document_rows: list[tuple], benchmark_rows: list[tuple]):
    extra_fields = [
        ("n_chars", pa.int64()),
        ("score", pa.string()),
        ("document", pa.string()),
    ]
    pq.write_table(
        make_arrow_table(pa.schema([*DOCUMENTS_SCHEMA, *extra_fields]), document_rows),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, benchmark_rows),
        data_dir / "benchmark.parquet",
    )
    return corpus_pipeline.run(spark, str(data_dir), str(data_dir / "stages"))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    footer = random_text(rng, 8)
    benchmark_text = random_text(rng, 12)
    body = random_text(rng, 200)
    unique_texts = [random_text(rng, 60) for _ in range(4)]
    texts = [
        f"{body}\n{footer}",
        f"{unique_texts[0]}\n{footer}!",
        body,
        f"{body} and more",
        f"{unique_texts[1]} {benchmark_text}",
    ]
    rows = [(n, text, "en", "src0", len(text)) for n, text in enumerate(texts)]
    rows += [(5, None), (6, "12 34"), (7, "未知の文字")]
    rows += [(8, unique_texts[2], None, "src0")] * 2 + [
        (None, unique_texts[3], None, "src0")
    ]
    mixed_df = run(spark, tmp_path, rows, [(1, benchmark_text)])

    input_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    *stage_dfs, _ = (
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_dfs)
    assert [values(stage_df, "doc_id") for stage_df in stage_dfs] == [
        [0, 1, 2, 3, 4, 8, 8, None],
        [0, 1, 3, 4, 8, 8, None],
        [0, 1, 4, 8, None],
        [0, 1, 8, None],
    ]
    assert values(
        mixed_df.filter("epoch = 0"), "doc_id", "text", "lang", "n_chars"
    ) == [
        (doc_id, text, "en", len(text))
        for doc_id, text in [
            (0, texts[0]),
            (1, unique_texts[0]),
            (8, unique_texts[2]),
            (None, unique_texts[3]),
        ]
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, [], []).collect() == []


def test_near_duplicate_with_one_edited_line_is_dropped_entirely(spark, tmp_path):
    rng = Random(2)
    lines = [random_text(rng, 15) for _ in range(20)]
    long_text = random_text(rng, 100_000)
    near_duplicate = [*lines[:7], random_text(rng, 15), *lines[8:]]
    partial_overlap = [lines[0], random_text(rng, 80)]
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (lines, near_duplicate, partial_overlap, [long_text])
    ]
    mixed_df = run(
        spark, tmp_path, [(n, text, "en", "src0") for n, text in enumerate(texts)], []
    )
    actual = values(mixed_df.filter("epoch = 0"), "doc_id", "text")
    assert actual == [(0, texts[0]), (2, partial_overlap[1]), (3, long_text)]


def test_rejects_corpus_without_language_labels(spark, tmp_path):
    with pytest.raises(ValueError, match="learn the languages"):
        run(spark, tmp_path, [(1, "some text")], [])
