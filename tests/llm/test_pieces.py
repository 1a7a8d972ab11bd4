import os
import struct
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents_df, physical_plan, table
from tests.rows import columns, values
from viewtrail.llm import merge_rounds, pieces, queries
from viewtrail.llm.piece_model import DEFAULT_MODEL, USER_DEFINED, read_model


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def merger(model):
    return merge_rounds.Merger(model)


def test_query_matches_sentencepiece(spark, sample_dir, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        id_bytes = struct.pack(f"<{len(ids)}I", *ids)
        text_bytes = library.decode(ids).encode()
        return (
            row["doc_id"],
            len(ids),
            sha256(id_bytes).hexdigest(),
            sha256(text_bytes).hexdigest(),
        )

    result_df = queries.document_pieces(spark, sample_dir)
    input_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert values(result_df, *result_df.columns) == sorted(
        map(build_expected_row, input_rows)
    )
    assert physical_plan(result_df).count(
        "to_ids("
    ) == 1 and "Exchange" not in physical_plan(result_df)


def test_edge_case_and_long_texts_match_sentencepiece(spark, library, model):
    rng = Random(0)
    texts = [
        None,
        "",
        " ",
        "  a  b ",
        "\n",
        "\ta\r\n\r\r",
        "\0",
        "<s></s><unk><0x41>",
        "▁a▁▁",
    ]
    texts += [
        "සිංහල 😀🫠 漢字かな",
        "é﻿�\U0010ffff",
        "ﬁ Ⅳ ½",
        "1234.5",
        "same",
        "same",
    ]
    texts += ["x" + unit * 60_000 for unit in (" ", "a", "=", "ab", "the", "-=", "漢")]
    texts += ["".join(rng.choices("etaoinsr", k=100_000))]
    texts += ["".join(rng.choice(" a-.*") * rng.randrange(300) for _ in range(200))]
    texts += ["".join(chr(rng.randrange(0xD800)) for _ in range(5000))]
    encoded_df = pieces.encode(
        make_documents_df(spark, texts), model, add_begin=False, add_end=False
    )
    result_df = encoded_df.withColumn("text", pieces.decode("ids", model))
    expected = library.encode([text or "" for text in texts])
    assert values(result_df, "doc_id", "ids", "text") == [
        (n, ids, library.decode(ids)) for n, ids in enumerate(expected)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("  aaeinst-=.\r", max_size=60), max_size=5),
    st.sampled_from([1, 3, 128]),
)
def test_encoding_is_independent_of_chunk_size(library, merger, texts, chunk_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merge_rounds, "CHUNK_SYMBOLS", chunk_size)
        merged = merger.encode([" " + text if text else "" for text in texts])
    assert [merged.row(n).tolist() for n in range(len(texts))] == list(
        map(library.encode, texts)
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, model):
    rng = Random(1)
    sample_pieces = [
        "▁",
        "▁▁",
        "▁the",
        "in",
        "<0x20>",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
        "<0xC3>",
        "<0xED>",
    ]
    id_pool = [0, 1, 2, *map(library.piece_to_id, sample_pieces)]
    rows = [rng.choices(id_pool, k=rng.randrange(1, 7)) for _ in range(3000)]
    expected = [*library.decode(rows), "", None, library.decode([0] * 3)]
    rows += [[], None, [-5, None, 10**6]]
    df = columns(spark, n=range(len(rows)), ids=rows)
    df = df.withColumn("text", pieces.decode("ids", model))
    assert values(df, "n", "text") == list(enumerate(expected))


def test_invalid_utf8_becomes_replacement_characters(spark, library, model):
    # Synthetic input containing invalid UTF-8.
    raw = b"a\xe2\x96 b\xff"
    input_df = columns(spark, text=[raw]).select(col("text").cast("string"))
    assert values(pieces.encode(input_df, model), "ids") == [
        [1, *library.encode(raw), 2]
    ]


def test_handles_duplicates_column_collisions_small_batches_and_empty_input(
    spark, library, model, monkeypatch
):
    monkeypatch.setattr(pieces, "BATCH_CHARS", 4)
    input_df = table(spark, DOCUMENTS_SCHEMA, [(None, "one two")] * 5).coalesce(1)
    result_df = pieces.encode(
        input_df.withColumns(dict.fromkeys(["IDS", "a.b"], lit("x"))), model
    )
    assert result_df.columns == [*DOCUMENTS_SCHEMA.names, "a.b", "ids"]
    assert values(result_df, "ids") == [[1, *library.encode("one two"), 2]] * 5
    assert pieces.encode(make_documents_df(spark, []), model).collect() == []


def test_rejects_model_with_unsupported_normaliser(model_file, tmp_path):
    # Append a synthetic normaliser spec that collapses repeated spaces.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="squeezes spaces"):
        read_model(str(tmp_path / "other.model"))


def test_user_defined_pieces_match_sentencepiece(spark, model_file, tmp_path):
    def serialize_piece(piece: str) -> bytes:
        body = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + bytes([0x18, USER_DEFINED])
        )
        return bytes([0x0A, len(body)]) + body

    # Append synthetic user-defined pieces to the model; some overlap and some contain spaces.
    user_pieces = [
        "<|im_start|>",
        "<|im",
        "|><|",
        "[a+]",
        "\n\n",
        "▁the▁end",
        "🫠",
        "x y",
    ]
    path = tmp_path / "marked.model"
    path.write_bytes(
        model_file.read_bytes() + b"".join(map(serialize_piece, user_pieces))
    )
    processor = SentencePieceProcessor(model_file=str(path))
    model = read_model(str(path))

    rng = Random(2)
    fragments = [*user_pieces, " ", "\n", "the", " end", "<", "|", ">", "in", "漢"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(2000)]
    texts += ["<|im_", "start|>", "<|im_start|>" * 20_000]
    result_df = pieces.encode(make_documents_df(spark, texts).coalesce(2), model)
    result_df = result_df.withColumn("text", pieces.decode("ids", model))
    expected = processor.encode(texts, add_bos=True, add_eos=True)
    assert values(result_df, "doc_id", "ids", "text") == [
        (n, ids, processor.decode(ids)) for n, ids in enumerate(expected)
    ]
