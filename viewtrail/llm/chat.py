"""Build chat transcripts from messages with quoted replies, such as emails and forum posts.

Outside fenced code blocks, a line starting with `>` is a quote, and the number of markers is its
depth. Quoted lines and sentences are normalised, hashed and joined to the message they first
appeared in. This identifies each message's parent, and the conversation is then ordered by its
reply tree with the quotes stripped. Linking and ordering shuffle only hashes and numbers; the text
is joined back at the end. Only built-in functions are used, and no task holds a whole conversation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from viewtrail.llm.common import (
    bind,
    broadcast_if_small,
    checkpoint_and_cleanup,
    with_fields,
)
from viewtrail.operators.grouping import union_all
from viewtrail.operators.joins import join_aggregate
from viewtrail.operators.ordered import with_position

# LINE matches one line, or a whole fenced code block up to its closing fence or the end of text.
FENCED_CODE = r" {0,3}(`{3,}+(?![^\n]*`)|~{3,}+).*?(?:\n {0,3}\1[`~]*+[ \t]*+$|\z)"
LINE = rf"(?dms)^(?:{FENCED_CODE}|[^\n]*+)"
QUOTE_MARKS = r"^[ \t]*+>[> \t]*+"
ATTRIBUTION = r"(?i)^.{0,200}\b(wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$"
SENTENCE_END = r"[.!?。]\s"
NOT_WORD = r"[^\p{L}\p{N}]+"

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_ROLE = "unknown"


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each of `messages` (conv_id, turn, role, text) to its parent and strip its quotes.

    The parent is the earlier message in the conversation that is quoted most, at the lowest quote
    depth with a match; ties go to the later message. If no quote matches, the parent is the previous
    message. Attribution lines such as "Ann wrote:" directly above a quote are also removed.
    Fenced code blocks are preserved, even if their lines start with quote markers.

    Returns the four input columns, with quotes stripped from `text`, plus `number` (1-based, in
    turn order), `parent` (the parent's number; null for the first message), `position` (1-based, in
    depth-first order), `n_quoted_lines` and `quote_depth` (of the linking quote; null if none).

    Rows are deduplicated. Null turns sort first, and ties on turn are broken by role and text hash.
    Null text is treated as empty, and rows with a null `conv_id` form one conversation.
    Other columns are ignored.
    """
    message_key = struct("turn", "role", xxhash64("text").alias("text_hash"))
    texts = messages.select(
        struct("conv_id").alias("thread"), message_key.alias("message"), "text"
    )
    join_keys = ["thread", "message"]
    distinct_keys = checkpoint_and_cleanup(texts.select(*join_keys).distinct())
    numbered = checkpoint_and_cleanup(
        with_position(distinct_keys, ["thread"], ["message"], "number")
    )
    quote_origins = checkpoint_and_cleanup(_find_quote_origins(texts, numbered))
    previous = nullif(col("number") - 1, lit(0))
    links = numbered.join(quote_origins, join_keys, "left").withColumn(
        "parent", coalesce("origin", previous)
    )

    # Linear threads are already in reply order, so only branching threads need a traversal.
    branching = broadcast_if_small(
        links.filter("parent != number - 1").select("thread").distinct()
    )
    tree = checkpoint_and_cleanup(
        links.join(branching, "thread", "left_semi").select(
            *join_keys, "number", "parent"
        )
    )
    positions = tree.join(
        _compute_preorder_positions(tree.drop("message")), ["thread", "number"]
    )
    ordered = links.join(positions.select(*join_keys, "position"), join_keys, "left")
    unquoted_lines = F.filter("lines", lambda line: line["depth"] == 0)
    return _with_lines(texts.dropDuplicates(join_keys).join(ordered, join_keys)).select(
        "thread.conv_id",
        "message.turn",
        "message.role",
        btrim(concat_ws("\n", unquoted_lines["text"]), lit(" \t\r\n")).alias("text"),
        "number",
        "parent",
        coalesce("position", "number").alias("position"),
        (size("lines") - size(unquoted_lines)).alias("n_quoted_lines"),
        "quote_depth",
    )


def format_conversations(linked_messages: DataFrame, part_size: int = 256) -> DataFrame:
    """Format `link_replies` output as transcripts, split into parts of up to `part_size` messages.

    Returns `conv_id`, `part` (0-based), `n_messages`, `n_linked` (messages linked by a quote),
    `numbers` and `parents` in reply order (0 for no parent), and `text` in ChatML. Messages with no
    unquoted text appear in the arrays but not in `text`. Null roles default to `unknown`. `<|` is
    escaped as `< |` so that a message cannot inject an end-of-turn token.
    """

    def escape_tokens(text: Column) -> Column:
        return replace(text, lit("<|"), lit("< |"))

    role = escape_tokens(coalesce("role", lit(UNKNOWN_ROLE)))
    turn = concat(
        lit(TURN_START), role, lit("\n"), escape_tokens(col("text")), lit(TURN_END)
    )
    rendered = when(col("text") != "", turn).alias("shown")
    message = struct(
        "position", "number", zeroifnull("parent").alias("parent"), rendered
    )
    return (
        linked_messages.groupBy(
            "conv_id", expr(f"(position - 1) DIV {int(part_size)}").alias("part")
        )
        .agg(
            sort_array(collect_list(message)).alias("messages"),
            count("*").alias("n_messages"),
            count("quote_depth").alias("n_linked"),
        )
        .select(
            "conv_id",
            "part",
            "n_messages",
            "n_linked",
            col("messages.number").alias("numbers"),
            col("messages.parent").alias("parents"),
            concat_ws("\n", "messages.shown").alias("text"),
        )
    )


def _with_lines(texts: DataFrame) -> DataFrame:
    return with_fields(
        texts, struct(_parse_lines(coalesce("text", lit(""))).alias("lines"))
    )


def _parse_lines(text: Column) -> Column:
    """Parse lines into (`depth`, `text`) structs, dropping quote markers and attribution lines."""

    def parse_line(line: Column) -> Column:
        depth = regexp_count(regexp_extract(line, QUOTE_MARKS, 0), lit(">"))
        return struct(
            depth.alias("depth"), regexp_replace(line, QUOTE_MARKS, "").alias("text")
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            is_above_quote = zeroifnull(get(lines, index + 1)["depth"]) > line["depth"]
            return ~(is_above_quote & line["text"].rlike(ATTRIBUTION))

        return F.filter(lines, should_keep)

    lines = regexp_extract_all(replace(text, lit("\r\n"), lit("\n")), lit(LINE), 0)
    return bind(transform(lines, parse_line), drop_attributions)


def _extract_passages(texts: DataFrame, depth_filter: Column) -> DataFrame:
    """Return the `passage` hash and `length` of distinct lines and sentences passing `depth_filter`.

    Sentences can span lines, so rewrapped or truncated quotes still match.
    """
    lines = F.filter("lines", lambda line: line["depth"] == col("depth"))["text"]
    passages = bind(
        concat_ws("\n", lines),
        lambda text: concat(split(text, "\n"), split(text, SENTENCE_END)),
    )
    normalised = transform(
        passages, lambda passage: lower(regexp_replace(passage, NOT_WORD, ""))
    )
    return (
        _with_lines(texts)
        .withColumn("depth", explode(array_distinct("lines.depth")))
        .filter(depth_filter)
        .select(
            "thread",
            "message",
            "depth",
            explode(array_distinct(normalised)).alias("text"),
        )
        .filter("text != ''")
        .selectExpr(
            "thread",
            "message",
            "depth",
            "xxhash64(text) AS passage",
            "length(text) AS length",
        )
    )


def _find_quote_origins(texts: DataFrame, numbered: DataFrame) -> DataFrame:
    """Return the `origin` and `quote_depth` of each message's best-matching quote, if any."""
    join_keys = ["thread", "passage"]
    depth = col("depth")
    quotes = checkpoint_and_cleanup(
        _extract_passages(texts.filter(col("text").contains(">")), depth > 0).distinct()
    )
    originals = (
        _extract_passages(texts, depth == 0)
        .join(
            broadcast_if_small(quotes.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(F.min("message").alias("original"))
    )
    rank_key = struct((-depth).alias("shallowness"), "length", "original", "depth")
    origins = numbered.selectExpr("thread", "message AS original", "number AS origin")
    return (
        join_aggregate(quotes, originals, join_keys)
        .filter("original < message")
        .groupBy("thread", "message", "depth", "original")
        .agg(F.sum("length").alias("length"))
        .groupBy("thread", "message")
        .agg(F.max(rank_key).alias("best"))
        .selectExpr("thread", "message", "best.original", "best.depth AS quote_depth")
        .join(origins, ["thread", "original"])
        .drop("original")
    )


def _compute_preorder_positions(tree: DataFrame) -> DataFrame:
    """Compute each message's `position` in a preorder traversal, ordering siblings by `number`.

    A message's offset from its parent is one plus the subtree sizes of its earlier siblings. Sizes
    are summed up the tree and offsets down it using pointer jumping (1, 2, 4... levels), so the
    number of passes is logarithmic in the depth of the tree.
    """
    join_keys = ["thread", "number"]
    jumps = _build_ancestor_jumps(tree)

    def propagate_up(subtree_sizes: DataFrame, jump: DataFrame) -> DataFrame:
        return subtree_sizes.join(jump, join_keys).selectExpr(
            "thread", "ancestor AS number", "total"
        )

    def propagate_down(offsets: DataFrame, jump: DataFrame) -> DataFrame:
        ancestor_offsets = offsets.withColumnRenamed("number", "ancestor")
        return jump.join(ancestor_offsets, ["thread", "ancestor"]).drop("ancestor")

    subtree_sizes = _accumulate_over_jumps(
        tree.select(*join_keys, lit(1).alias("total")), jumps, propagate_up
    )
    tree_with_sizes = checkpoint_and_cleanup(tree.join(subtree_sizes, join_keys))
    offsets = with_position(
        tree_with_sizes, ["thread", "parent"], ["number"], "through", weight="total"
    )
    offsets = checkpoint_and_cleanup(
        offsets.selectExpr(*join_keys, "through - total + 1 AS total")
    )
    return _accumulate_over_jumps(offsets, jumps, propagate_down).withColumnRenamed(
        "total", "position"
    )


def _accumulate_over_jumps(
    totals: DataFrame,
    jumps: list[DataFrame],
    propagate: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Add the values from `propagate` to `total` at each jump. Shallower threads finish early."""
    finished = []
    for jump in jumps:
        active_threads = broadcast_if_small(jump.select("thread").distinct())
        finished.append(totals.join(active_threads, "thread", "left_anti"))
        combined = totals.join(active_threads, "thread", "left_semi").unionByName(
            propagate(totals, jump)
        )
        totals = checkpoint_and_cleanup(
            combined.groupBy("thread", "number").agg(F.sum("total").alias("total"))
        )
    return union_all([*finished, totals])


def _build_ancestor_jumps(tree: DataFrame) -> list[DataFrame]:
    """Build jump tables mapping each message to its `ancestor` 1, 2, 4... levels up, if any."""
    jumps = []
    jump = tree.selectExpr("thread", "number", "parent AS ancestor").filter(
        "ancestor IS NOT NULL"
    )
    while not jump.isEmpty():
        jumps.append(jump)
        first_hop = jump.selectExpr("thread", "number", "ancestor AS middle")
        second_hop = jump.selectExpr("thread", "number AS middle", "ancestor")
        jump = checkpoint_and_cleanup(
            first_hop.join(second_hop, ["thread", "middle"]).drop("middle")
        )
    return jumps
