import re
from os.path import commonprefix
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_arrow_table,
    make_documents_df,
    physical_plan,
    random_text,
    table,
)
from tests.rows import values
from viewtrail.llm import queries
from viewtrail.llm.line_dedup import dedup_lines, drop_repeated_lines

RESULTS = ["doc_id", "text", "n_lines", "n_exact_lines", "n_near_lines"]


def is_within_edit_distance(left: str, right: str, edits: int) -> bool:
    if left == right or not edits or abs(len(left) - len(right)) > edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    steps = [(1, 1), (1, 0), (0, 1)]
    return any(
        is_within_edit_distance(
            left[prefix_len + m :], right[prefix_len + n :], edits - 1
        )
        for m, n in steps
    )


def brute_force_line_dedup(texts: list[str], edits: int, min_chars: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            candidates = [
                other for other in seen if min(len(other), len(line)) >= min_chars
            ]
            if line in seen:
                n_exact += 1
            elif line.strip() and any(
                is_within_edit_distance(line, other, edits) for other in candidates
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen |= {line} if line.strip() else set()
        n_lines = sum(bool(line.strip()) for line in text.split("\n"))
        results.append((doc_id, "\n".join(retained_lines), n_lines, n_exact, n_near))
    return results


def apply_random_edit(line: str, rng: Random) -> str:
    pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
    return (
        line[:pos] + rng.choice(["", "a", "é", "😀"]) + line[pos + rng.randrange(2) :]
    )


@pytest.mark.parametrize("edits, min_chars", [(1, 1), (1, 16), (2, 1), (3, 16)])
def test_results_match_brute_force(spark, edits, min_chars):
    rng = Random(min_chars)
    lines = ["", " \t"] * 5
    for length in [*range(1, 70), 200, 1000]:
        lines.append("".join(rng.choices("ab é😀", k=length)))
        for _ in range(6):
            edited_line = apply_random_edit(lines[-rng.randint(1, 2)], rng)
            lines.append(rng.choice([edited_line, apply_random_edit(edited_line, rng)]))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    expected = brute_force_line_dedup(texts, edits, min_chars)
    assert sum(row[-1] for row in expected) > 80
    assert expected != brute_force_line_dedup(texts, edits - 1, min_chars)
    assert (
        values(dedup_lines(make_documents_df(spark, texts), edits, min_chars), *RESULTS)
        == expected
    )


def test_query_applies_edit_threshold_regardless_of_line_length(spark, tmp_path):
    rng = Random(6)
    texts = ["Read more here!", "Read more here!!", "x", "y", "xyz", "xy"]
    texts += ["".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(200)]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, list(enumerate(texts))),
        tmp_path / "documents.parquet",
    )
    result_df = queries.deduplicated_lines(spark, str(tmp_path))
    assert values(result_df, *RESULTS) == brute_force_line_dedup(
        texts, edits=1, min_chars=1
    )


def test_detects_single_edit_at_any_position_but_not_transposition(spark):
    rng, texts = Random(3), []
    for pos in range(33):
        line = random_text(rng, 12)[:33]
        texts += [
            line,
            line[:pos] + line[pos + 1 :],
            line[::-1][:pos] + "#" + line[::-1][pos:],
            line[::-1],
        ]
    texts += ["the quick brown fox ab jumps", "the quick brown fox ba jumps"]
    near_duplicates_df = dedup_lines(make_documents_df(spark, texts)).filter(
        "n_near_lines = 1"
    )
    assert values(near_duplicates_df, "doc_id") == list(range(1, 132, 2))


def test_detects_two_edits_in_long_and_periodic_lines(spark):
    line = random_text(Random(5), 4_000)
    texts = [line, f"#{line[1:]}#", line[:9_000] + "###" + line[9_003:]]
    texts += ["=" * 20_000, "=" * 20_002, "=" * 20_005]
    near_duplicates_df = dedup_lines(
        make_documents_df(spark, texts), max_edits=2
    ).filter("n_near_lines = 1")
    assert values(near_duplicates_df, "doc_id") == [1, 4]


def test_handles_edge_case_rows(spark):
    long_line = random_text(Random(4), 30_000)
    rows = [
        (5, None),
        (6, ""),
        (7, "aa\n\naa"),
        (7, "aa\n\naa"),
        (None, "b"),
        (8, "b\nc\ndd"),
    ]
    rows += [(9, long_line), (10, long_line[:99_999] + "#" + long_line[99_999:])]
    input_df = table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(["near", "N_LINES"], lit("x"))
    )
    result_df = dedup_lines(input_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "near",
        *RESULTS[2:],
    ]
    assert values(result_df, *RESULTS) == [
        (5, None, 0, 0, 0),
        (6, "", 0, 0, 0),
        *[(7, "aa\n", 2, 1, 0)] * 2,
        (8, "dd", 3, 1, 1),
        (9, long_line, 1, 0, 0),
        (10, "", 1, 0, 1),
        (None, "b", 1, 0, 0),
    ]


def test_drops_empty_documents_and_uses_exact_matching_at_zero_edits(spark):
    texts = [
        "a line that is long enough",
        "a line that is long enough\n ",
        "A line that is long enough",
    ]
    input_df = make_documents_df(spark, [*texts, None, ""])
    deduped_df = drop_repeated_lines(input_df, max_edits=0)
    assert deduped_df.columns == input_df.columns and values(deduped_df, "doc_id") == [
        0,
        2,
    ]
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(input_df, max_edits=-1)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_deduplicates_large_cluster_without_python_udfs_or_cross_joins(
    spark, checkpointed_plans
):
    texts = [f"this visitor has the mark {chr(0x4E00 + n)}" for n in range(3000)]
    deduped_df = drop_repeated_lines(make_documents_df(spark, texts))
    assert values(deduped_df, "doc_id") == [0]
    plans = "".join([*checkpointed_plans, physical_plan(deduped_df)])
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plans)
