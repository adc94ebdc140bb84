"""Render chat logs as training text, after deduplicating successive snapshots of the same conversation.

Each turn gets a rolling 128-bit hash of the conversation up to that turn. If a conversation's final hash matches
a prefix hash of another conversation, it is dropped by an anti-join. Only the remaining conversations are rendered.
This module uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from quotemill.distributed.joins import join_lookup
from quotemill.distributed.ordering import with_position
from quotemill.storage.scratch import stored

_HASH_COLUMNS = ("high", "low")
_TURN_KEY = ("conv_id", "unnumbered", "turn", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `after_role`, text and `closing`. Defaults to ChatML.

    Conversations are rendered in parts of `turns_per_part` turns to limit row size.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"
    turns_per_part: int = 1024


def _with_turn_digest(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    normalized_turns = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        zeroifnull("turn").alias("turn"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return normalized_turns.withColumn(
        "digest", unhex(md5(concat_ws(":", length("role"), "role", "text")))
    )


def _assign_turn_positions(hashed_turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return distinct turns with their zero-based `depth`, `part` and rolling hash term, omitting the text."""
    ordered_turns = with_position(
        hashed_turns.select(*_TURN_KEY).distinct(), *_TURN_KEY
    )
    conversation_stats = ordered_turns.groupBy("conv_id").agg(
        F.min("position").alias("first"), count("*").alias("n_turns")
    )
    indexed_turns = join_lookup(
        ordered_turns, conversation_stats, ["conv_id"]
    ).withColumn("depth", col("position") - col("first"))
    hash_terms = [
        xxhash64(lit(hash_col), "depth", "digest").alias(hash_col)
        for hash_col in _HASH_COLUMNS
    ]
    part = floor(col("depth") / turns_per_part).alias("part")
    return stored(
        indexed_turns.select(*_TURN_KEY, "n_turns", "depth", part, *hash_terms)
    )


def _compute_prefix_hashes(indexed_turns: DataFrame) -> DataFrame:
    """Compute the rolling hash before each turn, within and then across parts to keep window partitions small."""

    def xor_preceding(window: Window, hash_col: str) -> Column:
        return zeroifnull(
            bit_xor(hash_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    part_hashes = indexed_turns.groupBy("conv_id", "part").agg(
        *(bit_xor(hash_col).alias(hash_col) for hash_col in _HASH_COLUMNS)
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    part_prefixes = part_hashes.select(
        "conv_id",
        "part",
        *(
            xor_preceding(conversation_window, hash_col).alias(f"carried_{hash_col}")
            for hash_col in _HASH_COLUMNS
        ),
    )
    turns = join_lookup(
        indexed_turns,
        part_prefixes.filter(col("part") > 0),
        ["conv_id", "part"],
        "left",
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("depth")
    return turns.select(
        *(
            xor_preceding(part_window, hash_col)
            .bitwiseXOR(zeroifnull(f"carried_{hash_col}"))
            .alias(hash_col)
            for hash_col in _HASH_COLUMNS
        )
    )


def _drop_prefix_conversations(indexed_turns: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of another. Common prefixes are deduplicated on both sides of the anti-join."""
    conversation_hashes = indexed_turns.groupBy("conv_id", "n_turns").agg(
        *(bit_xor(hash_col).alias(hash_col) for hash_col in _HASH_COLUMNS)
    )
    deduplicated = conversation_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("n_turns").alias("n_turns"),
        count("*").alias("n_copies"),
    )
    return deduplicated.join(
        _compute_prefix_hashes(indexed_turns).distinct(), list(_HASH_COLUMNS), "anti"
    ).drop(*_HASH_COLUMNS)


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Render an array of turns, returning the text and the character spans written by the trained role."""

    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn["role"], lit(template.after_role))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(render_header(turn))
        end = start + length(turn["text"]) + len(template.closing)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    text = array_join(
        transform(
            turns, lambda t: concat(render_header(t), t["text"], lit(template.closing))
        ),
        "",
    )
    initial_state = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return text.alias("text"), aggregate(turns, initial_state, accumulate_spans)[
        "spans"
    ].alias("trained_spans")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render conversations from (`conv_id`, `turn`, `role`, `text`) rows, dropping prefixes of longer conversations.

    The result has `conv_id`, `part`, the conversation's `n_turns` and `n_copies`, `text`, and `trained_spans`: the
    half-open character ranges of the trained role's messages, including closing markers. Text is rendered verbatim.

    Conversations are deduplicated by their sequence of roles and texts, regardless of turn numbering, keeping the
    smallest ID. Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by hash,
    and rows with a null turn number sort last. Null text becomes an empty string and a null role becomes
    `missing_role`. Rows with a null `conv_id` are dropped. Other columns are ignored.
    """
    hashed_turns = _with_turn_digest(turns, template)
    indexed_turns = _assign_turn_positions(hashed_turns, template.turns_per_part)
    last_part = floor((col("n_turns") - 1) / template.turns_per_part)
    retained_parts = _drop_prefix_conversations(indexed_turns).withColumn(
        "part", explode(sequence(lit(0), last_part))
    )

    # Few turns fall beyond the first part. Limiting the lookup to those usually avoids shuffling the text.
    overflow_turns = indexed_turns.filter(col("part") > 0).select(*_TURN_KEY, "part")
    turns_with_part = join_lookup(
        hashed_turns, overflow_turns, _TURN_KEY, "left"
    ).fillna(0, "part")
    sorted_turns = sort_array(
        collect_set(struct("unnumbered", "turn", F.hex("digest"), "role", "text"))
    )
    parts = (
        turns_with_part.groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
        .join(retained_parts, ["conv_id", "part"])
    )
    return parts.select(
        "conv_id", "part", "n_turns", "n_copies", *_render_turns(col("turns"), template)
    )
