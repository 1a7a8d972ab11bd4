"""Unoptimized DuckDB reference SQL for the near-duplicate and document quality queries."""

from viewtrail.llm.quality import STOP_WORDS

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT doc_id, unnest(list_distinct([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 4, 1) + 1)
    ])) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS linked_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reachable.doc_id, linked_id FROM reachable JOIN links ON reached_id = links.doc_id
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(reached_id) AS component_id,
    doc_id = min(reached_id) AS kept
FROM reachable
GROUP BY doc_id
"""

DOCUMENT_QUALITY_SQL = rf"""
WITH parts AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
windows AS (
    SELECT row_id, unnest(
        [(start, words[start:start + 2])::STRUCT(start BIGINT, phrase TEXT[])
         FOR start IN range(1, len(words) - 1)],
        max_depth := 2
    )
    FROM parts
),
repeats AS (
    SELECT row_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1), range(3) AS _(step)
    GROUP BY row_id
),
judged AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        concat_ws(
            ',',
            CASE WHEN n_words < 50 THEN 'n_words' END,
            CASE WHEN 2 * n_repeat_words > n_words THEN 'repeat_word_ratio' END,
            CASE WHEN word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 10
                THEN 'mean_word_length' END,
            CASE WHEN 10 * n_symbols > n_words THEN 'symbol_ratio' END,
            CASE WHEN 5 * len([1 FOR word IN words IF NOT regexp_matches(word, '\pL')]) > n_words
                THEN 'letterless_word_ratio' END,
            CASE WHEN 5 * len(regexp_extract_all(whole, '\p{{Lu}}')) > 2 * word_chars
                THEN 'capital_ratio' END,
            CASE WHEN 25 * len([1 FOR word IN words IF lower(word) IN {list(STOP_WORDS)}])
                < greatest(n_words, 1) THEN 'stop_word_ratio' END,
            CASE WHEN 10 * n_dup_lines > 3 * len(lines) THEN 'dup_line_ratio' END,
            CASE WHEN 10 * len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')])
                > 9 * len(lines) THEN 'bullet_line_ratio' END,
            CASE WHEN 10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')])
                > 3 * len(lines) THEN 'ellipsis_line_ratio' END
        ) AS failed_rules
    FROM parts LEFT JOIN repeats USING (row_id)
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM judged
"""
