"""Format chat logs as training text, deduplicating earlier snapshots of each conversation.

A service that logs the full history with every request stores a conversation once per reply.
Training on every snapshot would overweight the opening turns. This module computes a rolling hash
for every conversation prefix and renders only maximal conversations: those that are not a prefix
of a longer one. It uses only built-in Spark SQL functions, and no aggregation collects more than
one part of a conversation per group.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, lookup_materialized
from tillbook.operators.ordered import number_in_order, with_running_values
from tillbook.workspace import checkpoint

TURNS_PER_PART = 512
UNKNOWN_ROLE = "unknown"

_TURN_KEY = ["conv_id", "turn", "digest"]
_PREFIX_KEY = ["position", "running_high", "running_low"]


class ChatTemplate(NamedTuple):
    """Turn format: `opening` + role + `separator` + text + `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations from (`conv_id`, `turn`, `role`, `text`) rows.

    Returns `conv_id`, `part`, `n_turns`, `copies`, `text` and `loss_spans`. Loss spans are
    end-exclusive code point ranges covering the trained role's text and closing delimiters. Each
    conversation yields one row, unless it exceeds `turns_per_part` turns and is split into
    zero-indexed parts that concatenate to the full text. Identical conversations are deduplicated
    to the lowest ID and counted in `copies`.

    Conversations are compared by the role and full text of each turn; turn numbers only determine
    order. Null roles become `UNKNOWN_ROLE`, null text becomes empty and null turn numbers sort
    first. Rows with a null ID form one conversation. Duplicate rows are dropped, and ties on turn
    number are broken by digest. Other columns are ignored, and empty input yields empty output.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    hashed = normalized.withColumn("digest", _digest(F.col("role"), F.col("text")))
    long_conv_ids = checkpoint(
        normalized.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )

    def filter_turn_keys(join_type: str) -> DataFrame:
        keys = hashed.select(*_TURN_KEY)
        return lookup_materialized(
            keys, long_conv_ids, ["conv_id"], join_type, nulls_match=True
        )

    prefixes = _hash_in_windows(filter_turn_keys("left_anti"))
    chunked = normalized.selectExpr("*", "0L AS part")
    if not long_conv_ids.isEmpty():
        long_prefixes = checkpoint(_hash_in_slices(filter_turn_keys("left_semi")))
        prefixes = prefixes.unionByName(long_prefixes)
        parts = long_prefixes.selectExpr(
            *_TURN_KEY, f"(position - 1) div {turns_per_part} AS part"
        )
        chunked = lookup_materialized(
            hashed, parts, _TURN_KEY, "left", nulls_match=True
        )
    deduplicated = lookup(
        chunked, _find_maximal_conversations(prefixes), ["conv_id"], nulls_match=True
    )
    return _render(deduplicated.fillna(0, ["part"]), template)


def _digest(role: Column, text: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))


def _terms() -> dict[str, Column]:
    """Return two 64-bit hashes of position and content, whose running sums form the prefix hash.

    Unlike a hash chain, partial sums can be combined across partitions.
    """
    position = F.col("position").cast("bigint")
    return {
        lane: F.xxhash64(F.lit(lane), position, "digest").cast("decimal(20, 0)")
        for lane in ("high", "low")
    }


def _hash_in_windows(turns: DataFrame) -> DataFrame:
    """Add the prefix hash and an `is_last` flag to each turn of short conversations."""
    window = Window.partitionBy("conv_id").orderBy("turn", "digest")
    running_sums = {
        f"running_{lane}": F.sum(term).over(window) for lane, term in _terms().items()
    }
    return (
        turns.repartition("conv_id")
        .distinct()
        .withColumn("position", F.row_number().over(window))
        .withColumns(
            running_sums | {"is_last": F.isnull(F.lead("digest").over(window))}
        )
    )


def _hash_in_slices(turns: DataFrame) -> DataFrame:
    """Compute the same result as `_hash_in_windows` for conversations that may span partitions."""
    numbered = number_in_order(
        turns.distinct(), ["conv_id"], ["turn", "digest"], "position"
    )
    hashed = checkpoint(numbered).withColumns(_terms() | {"turns": F.lit(1)})
    prefixes = with_running_values(
        hashed, ["conv_id"], ["position"], summed=[*_terms(), "turns"]
    )
    return prefixes.select(
        *_TURN_KEY, *_PREFIX_KEY, F.expr("position = total_turns AS is_last")
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Find the distinct conversations that are not a prefix of a longer one.

    Both sides of the anti join have one row per hash, so common prefixes don't cause skew.
    """
    by_full_hash = prefixes.filter("is_last").groupBy(*_PREFIX_KEY)
    conversations = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    proper_prefixes = prefixes.filter("NOT is_last").select(*_PREFIX_KEY).distinct()
    return conversations.join(proper_prefixes, _PREFIX_KEY, "left_anti").select(
        "conv_id", "copies"
    )


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(msg: Column) -> Column:
        return F.struct(
            msg.turn.alias("turn"),
            _digest(msg.role, msg.text).alias("digest"),
            F.concat(
                F.lit(template.opening), msg.role, F.lit(template.separator)
            ).alias("head"),
            F.concat(msg.text, F.lit(template.closing)).alias("body"),
            (msg.role == template.trained_role).alias("trained"),
        )

    distinct_turns = F.collect_set(F.struct("turn", "role", "text"))
    parts = turns.groupBy("conv_id", "part", "copies").agg(
        F.sort_array(F.transform(distinct_turns, render_turn)).alias("turns")
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        "copies",
        F.expr(
            "concat_ws('', transform(turns, turn -> concat(turn.head, turn.body))) AS text"
        ),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["trained"], appended).otherwise(acc["spans"])
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial_value = F.struct(
        F.lit(0).cast("bigint").alias("length"),
        F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
    )
    return F.aggregate(turns, initial_value, accumulate_spans, lambda acc: acc["spans"])
