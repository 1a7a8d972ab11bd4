"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

The metrics and default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
No shuffle is required, and a text of n words takes O(n log n) time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from viewtrail.llm.common import bind, with_fields

WORD = r"\S+"
SYMBOL = r"[#*$%&|<>]"
SPACE_AND_LETTERLESS_WORD = r"\s[^\s\p{L}]++(?!\S)"
BULLET_LINE = r"^\s*+[-*•‣◦]\s"
ELLIPSIS_LINE = r"(\.\.\.|…)\s*+$"

POSITION_BITS = 32

# The most common function words in English, French, German and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this are from have
    le la les de des du un une et en que qui dans pour par sur avec pas
    der die das den dem und ist zu von mit nicht ein eine für auf sich als
    el los las del y una por con para se no su al es
    """.split())


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds that a text's `measure`, a count or ratio metric, must satisfy."""

    measure: str
    minimum: float = float("-inf")
    maximum: float = float("inf")


# Maps each ratio to its (numerator, denominator). A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(dict.fromkeys(count for pair in RATIOS.values() for count in pair))

BASE_RULES = (Rule("n_words", minimum=50), Rule("repeat_word_ratio", maximum=0.5))

DEFAULT_RULES = (
    Rule("mean_word_length", minimum=3, maximum=10),
    Rule("symbol_ratio", maximum=0.1),
    Rule("letterless_word_ratio", maximum=0.2),
    Rule("capital_ratio", maximum=0.4),
    Rule("stop_word_ratio", minimum=0.04),
    Rule("dup_line_ratio", maximum=0.3),
    Rule("bullet_line_ratio", maximum=0.9),
    Rule("ellipsis_line_ratio", maximum=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` and `RATIOS` metrics for `text` and evaluate the rules against them.

    `base_failed` is true if any base rule fails, `failed_rules` lists the metric of every failed
    rule, and `kept` is true if all rules pass. Rows are evaluated independently, so duplicates get
    identical results. Null text is treated as empty. Other columns pass through unless an output
    column has the same name. The default `stop_words` cover four languages, so good text in any
    other language fails the stop word rule.
    """
    unknown_metrics = {rule.measure for rule in (*base_rules, *rules)} - {
        *COUNTS,
        *RATIOS,
    }
    if unknown_metrics:
        raise ValueError(f"no such measure: {', '.join(sorted(unknown_metrics))}")
    text = coalesce("text", lit(""))
    counts_expr = bind(
        _split_words_and_lines(text),
        lambda parts: _compute_counts(text, parts, stop_words),
    )
    return with_fields(
        documents,
        bind(counts_expr, lambda counts: _evaluate_rules(counts, base_rules, rules)),
    )


def _split_words_and_lines(text: Column) -> Column:
    return struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )


def _compute_counts(text: Column, parts: Column, stop_words: Sequence[str]) -> Column:
    words, lines = parts["words"], parts["lines"]
    padded = concat(lit(" "), text)
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_letterless_words": regexp_count(padded, lit(SPACE_AND_LETTERLESS_WORD)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(BULLET_LINE))),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Each trigram is packed into a long (hash in the high bits, position in the low bits), which is
    much cheaper to sort than text. Only trigrams that share a hash are then compared by text.
    """

    def pack_trigram(last_word: Column, start: Column) -> Column:
        digest = F.hash(get(words, start), get(words, start + 1), last_word).cast(
            "long"
        )
        return shiftleft(digest, POSITION_BITS).bitwiseOR(start)

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        phrase = concat_ws(" ", *(get(words, start + offset) for offset in range(3)))
        return struct(phrase.alias("phrase"), start.alias("start"))

    sort_keys = transform(F.slice(words, 3, size(words)), pack_trigram)
    candidates = _filter_repeated(sort_keys, lambda key: shiftright(key, POSITION_BITS))
    starts = _filter_repeated(
        transform(candidates, unpack_trigram), lambda trigram: trigram["phrase"]
    )["start"]
    positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(positions))


def _filter_repeated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the `items` whose `key` occurs more than once. `key` must be their primary sort key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def equals_neighbour(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, equals_neighbour)

    return bind(sort_array(items), filter_sorted)


def _evaluate_rules(
    counts: Column, base_rules: Sequence[Rule], rules: Sequence[Rule]
) -> Column:
    metrics = {name: counts[name] for name in COUNTS} | {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }

    def find_failures(rule_set: Sequence[Rule]) -> Column:
        names = (
            when(~metrics[r.measure].between(r.minimum, r.maximum), r.measure)
            for r in rule_set
        )
        return F.filter(
            array(*names).cast("array<string>"), lambda name: name.isNotNull()
        )

    failed_rules = find_failures([*base_rules, *rules])
    return struct(
        *(metric.alias(name) for name, metric in metrics.items()),
        (size(find_failures(base_rules)) > 0).alias("base_failed"),
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )
