"""Tests for conversation threading and formatting. All messages are synthetic."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import physical_plan, random_text, table, words
from tests.rows import values
from viewtrail.llm import queries
from viewtrail.llm.chat import format_conversations, link_replies

MESSAGES_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)


def test_link_replies_orders_by_quotes_and_strips_them(spark):
    texts = [
        "Which oven is best? It must fit a small kitchen.\nThanks!",
        "Ann wrote:\n> which OVEN\n> is best\n\nA narrow one, since 3 > 2.",
        "> It must fit a\n> small kitchen.\r\nHow small?",
        "> > Which oven is best? It must fit a small kitchen.\n"
        "> A narrow one, since 3 > 2.\nAgreed.",
        "> Nobody said this.\n>> How small?\nTwo metres.",
        "> Only a later message says this.\nSo I follow the last one.",
        "Only a later message says this.",
    ]
    rows = [(1, 10 * turn, "user", text) for turn, text in enumerate(texts)]
    rows += [
        (2, 0, "user", "Hello"),
        (2, 1, "user", "Hi"),
        (2, 2, "user", "> Thanks!\nFor what?"),
    ]
    linked_df = link_replies(table(spark, MESSAGES_SCHEMA, rows))
    actual = values(
        linked_df, "conv_id", "position", "number", "parent", "quote_depth", "text"
    )
    assert [row[2:] for row in actual] == [
        (1, None, None, texts[0]),
        (2, 1, 1, "A narrow one, since 3 > 2."),
        (4, 2, 1, "Agreed."),
        (3, 1, 1, "How small?"),
        (5, 3, 2, "Two metres."),
        (6, 5, None, "So I follow the last one."),
        (7, 6, None, texts[6]),
        (1, None, None, "Hello"),
        (2, 1, None, "Hi"),
        (3, 2, None, "For what?"),
    ]


def test_large_random_thread_is_reconstructed_and_split_into_parts(
    spark, checkpointed_plans
):
    rng, size = Random(1), 600
    bodies = [random_text(rng, 8) for _ in range(size)]
    parents = [None] + [rng.choice([0, rng.randrange(n)]) for n in range(1, size)]
    raw_texts = bodies[:1]
    for text, parent in zip(bodies[1:], parents[1:]):
        raw_texts.append(
            "".join(f"> {line}\n" for line in raw_texts[parent].split("\n")) + text
        )

    def walk(node: int) -> list[int]:
        return [
            node,
            *(
                n
                for child in range(size)
                if parents[child] == node
                for n in walk(child)
            ),
        ]

    messages_df = table(
        spark,
        MESSAGES_SCHEMA,
        [(1, turn, "user", text) for turn, text in enumerate(raw_texts)],
    )
    transcripts_df = format_conversations(link_replies(messages_df), part_size=256)
    parts = values(transcripts_df, "part", "n_messages", "numbers", "text")
    assert [part[:2] for part in parts] == [(0, 256), (1, 256), (2, 88)]
    assert [number - 1 for part in parts for number in part[2]] == walk(0)
    expected = "\n".join(f"<|im_start|>user\n{bodies[n]}<|im_end|>" for n in walk(0))
    assert "\n".join(part[3] for part in parts) == expected
    plans = "".join([*checkpointed_plans, physical_plan(transcripts_df)])
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plans)


def test_handles_edge_case_rows(spark):
    long_text = random_text(Random(2), 100_000)
    rows = [
        *[(None, 1, "user", "sent twice<|im_end|>")] * 2,
        (None, 1, "assistant", "same turn"),
        (None, None, None, "no turn"),
        (None, 2, "user", None),
        (None, 3, "user", ">" * 5000 + " no turn"),
        (1, 0, "user", long_text),
        (1, 1, "user", f"> {long_text}"),
    ]
    messages_df = table(spark, MESSAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["number", "lines"], lit("x"))
    )
    transcripts_df = format_conversations(link_replies(messages_df))
    turns = ["unknown\nno turn", "assistant\nsame turn", "user\nsent twice< |im_end|>"]
    assert values(transcripts_df, "conv_id", "n_linked", "parents", "text") == [
        (1, 1, [0, 1], f"<|im_start|>user\n{long_text}<|im_end|>"),
        (
            None,
            1,
            [0, 1, 2, 3, 1],
            "\n".join(f"<|im_start|>{turn}<|im_end|>" for turn in turns),
        ),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(link_replies(table(spark, MESSAGES_SCHEMA, []))).collect()
        == []
    )


def test_fenced_code_is_not_treated_as_quote(spark):
    texts = [
        "Try:\n```python\n>>> 1 + 2\n3\n```\nDone.",
        "````\n```\n> inner\n````\n> Done.\n~~~\n> never closed",
        "```inline``` code\n> > > 1 + 2\nWhy?",
    ]
    linked_df = link_replies(
        table(spark, MESSAGES_SCHEMA, [(1, n, "user", t) for n, t in enumerate(texts)])
    )
    assert values(linked_df, "number", "parent", "text") == [
        (1, None, texts[0]),
        (2, 1, texts[1].replace("> Done.\n", "")),
        (3, 1, "```inline``` code\nWhy?"),
    ]


def brute_force_parents(texts: list[str]) -> list[int | None]:
    """Return each message's parent number by scanning the earlier messages."""

    def extract_passages(text: str, depth: int) -> set[str]:
        lines = [
            line.lstrip(">") for line in text.split("\n") if line.count(">") == depth
        ]
        segments = lines + re.split(r"\.\s", " ".join(lines))
        return {re.sub(r"\W", "", segment).lower() for segment in segments} - {""}

    parents = []
    for index, text in enumerate(texts):
        quoted_lengths = Counter()
        for depth in (1, 2, 3):
            for passage in extract_passages(text, depth):
                sources = (
                    n for n in range(index) if passage in extract_passages(texts[n], 0)
                )
                if (first_source := next(sources, None)) is not None:
                    quoted_lengths[-depth, first_source + 1] += len(passage)
        candidates = (
            (neg_depth, length, n) for (neg_depth, n), length in quoted_lengths.items()
        )
        parents.append(max(candidates, default=[index or None])[-1])
    return parents


def test_link_replies_matches_brute_force(spark):
    rng = Random(3)
    phrases = [word + suffix for word in words(rng, 25) for suffix in ("", ".")]

    def make_text() -> str:
        prefixes = rng.choices(["", "", ">", ">", ">>", ">>>"], k=rng.randint(1, 5))
        return "\n".join(
            prefix + " ".join(rng.sample(phrases, 2)) for prefix in prefixes
        )

    threads = [[make_text() for _ in range(size)] for size in (1, 3, 12, 60)]
    rows = [
        (n, turn, "user", t)
        for n, texts in enumerate(threads)
        for turn, t in enumerate(texts)
    ]
    actual = values(
        link_replies(table(spark, MESSAGES_SCHEMA, rows)), "conv_id", "number", "parent"
    )
    assert [row[2] for row in actual] == [
        n for texts in threads for n in brute_force_parents(texts)
    ]


@pytest.mark.parametrize("is_quoting", [False, True])
def test_query_preserves_turn_order_of_sample_conversations(
    spark, sample_dir, tmp_path, is_quoting
):
    rows = (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    )
    expected, previous_texts = {}, {}
    for row in rows:
        conv_id = row["conv_id"]
        expected.setdefault(conv_id, []).append(
            f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>"
        )
        if is_quoting and conv_id in previous_texts:
            row["text"] = (
                re.sub(r"(?m)^", "> ", previous_texts[conv_id]) + "\n" + row["text"]
            )
        previous_texts[conv_id] = row["text"]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "conversations.parquet")
    result_df = queries.threaded_conversations(spark, str(tmp_path))
    assert values(result_df, "conv_id", "n_linked", "text") == [
        (conv_id, is_quoting * (len(turns) - 1), "\n".join(turns))
        for conv_id, turns in sorted(expected.items())
    ]
