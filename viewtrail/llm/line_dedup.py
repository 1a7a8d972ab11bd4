"""Exact and near-duplicate line removal.

Near duplicates are found with a deletion-neighbourhood join (Bocek et al., "Fast Similarity Search
in Large Dictionaries", 2007). Two lines are within k edits if and only if deleting at most one
character from each, at each of the same k positions, yields the same variant. All lines sharing a
variant and its positions are therefore neighbours, and each is only compared with the earliest.

A line of n characters has about n**k variants. Two lossless filters prune those that no other line
can share. First, a single edit leaves the prefix or the suffix intact. Second, k edits leave
everything outside k blocks intact, so positions are refined from wide blocks to single characters,
continuing only where some lines match outside the blocks and differ within each one.
"""

from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    arrays_zip,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from viewtrail.llm.common import bind, document_key, pack_rows, checkpoint_and_cleanup
from viewtrail.operators.joins import join_aggregate

AFFIX_LENGTH_STEP = 8


def dedup_lines(
    documents: DataFrame, max_edits: int = 1, min_near_chars: int = 1
) -> DataFrame:
    """Remove each line of `text` that is within `max_edits` of an earlier line.

    An edit inserts, deletes or replaces a character. Each additional edit multiplies the cost.

    Lines are split on line feeds and ordered by `doc_id`, nulls first, then by line number; an
    earlier line counts even if it is itself removed. Blank lines are always kept. The edit
    threshold applies to lines of any length, except that those shorter than `min_near_chars` must
    match exactly.

    Returns every row with the deduplicated `text` and the counts `n_lines` (non-blank, before
    removal), `n_exact_lines` and `n_near_lines` (removed). Null text stays null. Rows with the same
    ID and text count as one document and get the same result; different texts with the same ID are
    ordered by hash. Other columns are preserved unless an output column has the same name.
    """
    line_numbers = _classify_lines(documents, max_edits, min_near_chars)
    row = col("row")
    columns = {name.lower(): row[name].alias(name) for name in documents.columns}
    columns |= {
        name: value.alias(name) for name, value in _rebuild_document(row).items()
    }
    return (
        pack_rows(documents)
        .join(line_numbers, "document", "left")
        .select(*columns.values())
    )


def drop_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_near_chars: int = 1
) -> DataFrame:
    """Like `dedup_lines`, but keep the input schema and drop rows with no non-blank lines left."""
    line_numbers = _classify_lines(documents, max_edits, min_near_chars).filter(
        "size(first) > size(near)"
    )
    row = col("row")
    rebuilt = row.withField("text", _rebuild_document(row)["text"]).alias("row")
    return (
        pack_rows(documents)
        .join(line_numbers, "document")
        .select(rebuilt)
        .select("row.*")
    )


def find_original_texts(deduplicated: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up the original `text` in `documents` for each deduplicated `document` that lost lines.

    An original is a longer text with the same ID that contains the document's first non-blank line.
    """
    first_line = get(F.filter(split("text", "\n"), _has_content), 0)
    fingerprints = deduplicated.filter(first_line.isNotNull()).select(
        "doc_id",
        document_key().alias("document"),
        xxhash64(first_line).alias("first_line"),
        octet_length("text").alias("remaining_bytes"),
    )
    has_first_line = exists(
        split("text", "\n"), lambda line: xxhash64(line) == col("first_line")
    )
    return (
        join_aggregate(
            documents.select("doc_id", "text"), fingerprints.distinct(), "doc_id"
        )
        .filter((octet_length("text") > col("remaining_bytes")) & has_first_line)
        .select("document", "text")
    )


def _classify_lines(
    documents: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """Return each document's `first` occurrence line numbers and their `near` duplicate subset."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = documents.select(document_key().alias("document"), "text")
    first_occurrences = checkpoint_and_cleanup(
        _first_occurrences(texts, min_near_chars)
    )
    line_flags = first_occurrences.select("place.*", lit(False).alias("is_near"))
    for edits in range(1, max_edits + 1):
        locations = (
            _filter_shared_affixes(first_occurrences)
            if edits == 1
            else first_occurrences.filter("ends IS NOT NULL")
        )
        lines = checkpoint_and_cleanup(_fetch_lines(texts, locations))
        line_flags = line_flags.union(
            _find_near_duplicates(lines, edits).select("place.*", lit(True))
        )
    line_numbers = line_flags.groupBy("document").agg(
        collect_set("number").alias("first"),
        collect_set(when(col("is_near"), col("number"))).alias("near"),
    )
    return checkpoint_and_cleanup(line_numbers)


def _has_content(line: Column) -> Column:
    return btrim(line, lit(" \t\r\f\v")) != ""


def _first_occurrences(texts: DataFrame, min_near_chars: int) -> DataFrame:
    """Deduplicate lines by 128-bit hash, returning the first `place` and affix hashes (`ends`)."""
    line, length = col("line"), col("length")
    location = struct("document", "number").alias("place")
    affixes = when(length >= min_near_chars, _affix_hashes(line, length)).alias("ends")
    return (
        texts.select(
            "document", posexplode(split("text", "\n")).alias("number", "line")
        )
        .filter(_has_content(line))
        .withColumn("length", F.length(line))
        .select(
            xxhash64(line).alias("hash"),
            xxhash64("length", line).alias("second_hash"),
            struct(location, affixes).alias("occurrence"),
        )
        .groupBy("hash", "second_hash")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _affix_hashes(line: Column, length: Column) -> Column:
    """Hash the first and last halves of the line's variants, assuming no deletion in that half.

    Affix lengths are rounded down to a multiple of `AFFIX_LENGTH_STEP`, so most lines have the same
    prefix and suffix for both variant lengths.
    """

    def affix_length(size: Column) -> Column:
        half = shiftright(size, 1)
        return when(half < AFFIX_LENGTH_STEP, half).otherwise(
            half - half % AFFIX_LENGTH_STEP
        )

    def hash_affixes(width: Column) -> list[Column]:
        prefix = line.substr(lit(1), width)
        suffix = line.substr(length - width + 1, width)
        return [xxhash64(lit("head"), prefix), xxhash64(lit("tail"), suffix)]

    full_width = affix_length(length)
    short_width = affix_length(length - 1)
    same_width_case = when(full_width == short_width, array(*hash_affixes(full_width)))
    return same_width_case.otherwise(
        array(*hash_affixes(full_width), *hash_affixes(short_width))
    )


def _filter_shared_affixes(first_occurrences: DataFrame) -> DataFrame:
    affixes = first_occurrences.select("place", explode("ends").alias("key"))
    shared_keys = affixes.groupBy("key").count().filter("count > 1").select("key")
    return join_aggregate(affixes, shared_keys, "key", "left_semi")


def _fetch_lines(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up the `line` at each distinct `place`."""
    line_numbers = locations.groupBy("place.document").agg(
        collect_set("place.number").alias("number")
    )
    selected_lines = bind(
        split("text", "\n"), lambda lines: transform("number", lambda n: get(lines, n))
    )
    return (
        join_aggregate(texts, line_numbers, "document")
        .select("document", inline(arrays_zip("number", selected_lines.alias("line"))))
        .select(struct("document", "number").alias("place"), "line")
        .distinct()
    )


def _find_near_duplicates(lines: DataFrame, edits: int) -> DataFrame:
    """Return the `place` of each distinct line at edit distance `edits` from an earlier line.

    Lines at a smaller distance may or may not be included.
    """
    variants = _generate_variants(lines, edits)
    earliest = variants.groupBy("key").agg(F.min("place").alias("earlier"))
    return (
        join_aggregate(variants, earliest, "key")
        .filter("earlier < place")
        .selectExpr(
            "place", "earlier", "start_0 AS head", f"size - start_{edits - 1} AS tail"
        )
        .distinct()
        .join(lines.selectExpr("place AS earlier", "line AS earlier_line"), "earlier")
        .join(lines, "place")
        .filter(_is_within_edit_distance(col("line"), col("earlier_line"), edits))
        .select("place")
    )


def _is_within_edit_distance(left: Column, right: Column, edits: int) -> Column:
    """Check that two lines share `head` and `tail` characters and the rest is within `edits`.

    The prefix and suffix are stripped because Spark's Levenshtein is quadratic even with a threshold.
    """
    head, tail = col("head"), col("tail")
    affixes = [
        concat(F.left(line, head), F.right(line, tail)) for line in (left, right)
    ]
    middles = (
        substr(line, head + 1, F.length(line) - head - tail) for line in (left, right)
    )
    return (affixes[0] == affixes[1]) & (levenshtein(*middles, edits) >= 0)


def _generate_variants(lines: DataFrame, edits: int) -> DataFrame:
    """Generate the join `key` and positions of each variant that may match another line.

    `shifts` holds the cumulative deletions before each position, followed by the total. Two rounds
    per edit keep each row's refinement fan-out near the square root of the line length.
    """
    shift_patterns = [
        list(accumulate(deleted, initial=0))
        for deleted in product((0, 1), repeat=edits)
    ]
    start_cols = [f"start_{edit}" for edit in range(edits)]
    variants = lines.withColumn("shifts", explode(lit(shift_patterns)))
    variants = variants.withColumn(
        "size", F.length("line") - col("shifts")[edits]
    ).filter("size >= 0")
    variants = variants.withColumns(dict.fromkeys(start_cols, lit(0)))
    rounds = 2 * edits
    n_splits = ceil(F.pow(col("size") + 1, 1 / rounds))
    for rounds_left in reversed(range(rounds)):
        width = F.pow(n_splits, rounds_left).cast("int")
        blocks = checkpoint_and_cleanup(
            _filter_candidate_blocks(
                _refine_blocks(variants, start_cols, n_splits, width), start_cols, width
            )
        )
        variants = blocks.drop("key").join(lines, "place")
    return blocks


def _refine_blocks(
    variants: DataFrame, start_cols: list[str], n_splits: Column, width: Column
) -> DataFrame:
    """Split blocks into `n_splits` sub-blocks of `width` and emit all non-decreasing start tuples."""
    previous = lit(0)
    for start in start_cols:
        last = least(col(start) + (n_splits - 1) * width, "size").cast("int")
        candidate_starts = sequence(greatest(start, previous), last, width)
        variants = variants.withColumn(start, explode(candidate_starts))
        previous = col(start)
    return variants


def _filter_candidate_blocks(
    variants: DataFrame, start_cols: list[str], width: Column
) -> DataFrame:
    """Hash the text outside the blocks as `key`, and keep keys whose lines differ in every block.

    Some minimal edit script only changes positions where two lines differ, so dropping the other
    keys loses no pairs. `size`, `start_cols` and `width` are measured in variant characters. A
    block's last character follows its deletion, so at width 1 the key covers the whole variant.
    """

    def variant_substr(edit: int, start: Column, length: Column) -> Column:
        return substr("line", start + col("shifts")[edit] + 1, length)

    starts = [col(start) for start in start_cols]
    gaps = zip(
        [lit(0), *(start + width - 1 for start in starts)], [*starts, col("size")]
    )
    gap_texts = (
        variant_substr(edit, start, end - start)
        for edit, (start, end) in enumerate(gaps)
    )
    block_hashes = {
        f"block_{n}": xxhash64(variant_substr(n, start, width))
        for n, start in enumerate(starts)
    }
    keyed = variants.withColumns(
        {"key": xxhash64("size", *start_cols, *gap_texts), **block_hashes}
    )
    all_blocks_differ = array_min(
        array(*(F.min(block) != F.max(block) for block in block_hashes))
    )
    candidate_keys = (
        keyed.groupBy("key")
        .agg(all_blocks_differ.alias("differ"))
        .filter("differ")
        .select("key")
    )
    projected = keyed.select("place", "shifts", "size", *start_cols, "key")
    return join_aggregate(projected, candidate_keys, "key", "left_semi")


def _rebuild_document(row: Column) -> dict[str, Column]:
    """Build the deduplicated text and line counts from the `first` and `near` line numbers."""
    empty_array = array().cast("array<int>")
    first = coalesce("first", empty_array)
    near = coalesce("near", empty_array)

    def rebuild_text(lines: Column) -> Column:
        blank = transform(lines, lambda line, number: when(~_has_content(line), number))
        line_numbers = sort_array(array_except(concat(first, blank), near))
        return concat_ws(
            "\n", transform(line_numbers, lambda number: get(lines, number))
        )

    lines = split(coalesce(row["text"], lit("")), "\n")
    n_lines = F.size(F.filter(lines, _has_content)).cast("long")
    return {
        "text": when(row["text"].isNotNull(), bind(lines, rebuild_text)),
        "n_lines": n_lines,
        "n_exact_lines": n_lines - F.size(first),
        "n_near_lines": F.size(near).cast("long"),
    }
