"""Render chat logs as training text, dropping conversations that are a prefix of a longer one.

A chat service that logs the full history on every request stores many growing snapshots of the same conversation.
A rolling hash identifies every prefix of every conversation. An anti-join keeps the conversations whose full hash
matches no proper prefix of another, and only those are rendered. The texts are shuffled once, for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from spokeflow.llm.columns import text_or_empty
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, scratch_scope
from spokeflow.plans.running import GroupSum, RunningSum, with_running_columns

MAX_TURNS_PER_PART = 512

_TURN = ["conv_id", "turn", "digest"]
_PREFIX = ["position", "low_hash", "high_hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role`` + role + ``after_role`` + text + ``after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render maximal conversations as ``text``, with the trained role's code point ranges in ``loss_spans``.

    Conversations longer than ``part_turns`` turns are split across rows, numbered from 0 in ``part``, so no row or
    task has to hold a huge conversation. See ``maximal_conversations`` for deduplication rules and edge cases.
    """
    turns = _with_digests(turns)
    prefixes = _prefix_hashes(turns)
    # Few turns fall outside the first part, so the lookup join usually avoids a shuffle.
    part = expr(f"(position - 1) div {part_turns} AS part")
    turns_with_part = lookup_join(
        turns, materialize(prefixes.select(*_TURN, part).filter("part > 0")), _TURN
    )
    last_part = expr(f"(n_turns - 1) div {part_turns}")
    maximal = _filter_maximal_conversations(prefixes).withColumn(
        "part", explode(sequence(lit(0), last_part))
    )

    header = concat(lit(template.before_role), "role", lit(template.after_role))
    body = concat("text", lit(template.after_text))
    is_trained_role = col("role") == template.trained_role
    turn_struct = struct(
        "turn",
        "digest",
        header.alias("head"),
        body.alias("body"),
        is_trained_role.alias("trained"),
    )
    parts = turns_with_part.groupBy("conv_id", expr("coalesce(part, 0) AS part"))
    parts = parts.agg(sort_array(collect_set(turn_struct)).alias("pieces")).join(
        maximal, ["conv_id", "part"]
    )
    return parts.select(
        "conv_id",
        "part",
        size("pieces").cast("long").alias("n_turns"),
        "n_copies",
        concat_ws(
            "", transform("pieces", lambda turn: concat(turn["head"], turn["body"]))
        ).alias("text"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the ``conv_id`` and ``n_turns`` of each conversation that is not a proper prefix of another.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their sequence of roles
    and texts, regardless of numbering. Duplicates collapse to the lowest id and are counted in ``n_copies``. A null
    role or text is treated as empty, null turn numbers sort first, and ties on turn number are broken by SHA-256.
    Duplicate rows count as one turn. Rows with a null ``conv_id`` are dropped.
    """
    return _filter_maximal_conversations(_prefix_hashes(_with_digests(turns)))


def _with_digests(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role")
    text = text_or_empty()
    digest = substring(
        unhex(sha2(concat_ws(":", length(role), role, text), 256)), 1, 16
    )
    return turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("digest"),
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each conversation prefix as two running sums of (position, digest) hashes."""
    low, high = (
        RunningSum(f"CAST(xxhash64({seed}, position, digest) AS DECIMAL(20))")
        for seed in (0, 1)
    )
    with scratch_scope() as keep_only:
        distinct = turns.select(*_TURN).distinct()
        numbered = with_running_columns(
            distinct,
            ["conv_id"],
            _TURN[1:],
            position=RunningSum("1"),
            length=GroupSum("1"),
        )
        prefixes = materialize(
            with_running_columns(
                numbered, ["conv_id"], ["position"], low_hash=low, high_hash=high
            )
        )
        keep_only(prefixes)
    return prefixes


def _filter_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    convs = prefixes.filter("position = length").groupBy(*_PREFIX)
    convs = convs.agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    partials = prefixes.filter("position < length").select(*_PREFIX).distinct()
    return materialize(
        convs.join(partials, _PREFIX, "anti").selectExpr(
            "conv_id", "position AS n_turns", "n_copies"
        )
    )


def _loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        new_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            end.alias("length"),
            when(turn["trained"], new_spans).otherwise(acc["spans"]).alias("spans"),
        )

    initial = expr(
        "named_struct('length', 0, 'spans', CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>))"
    )
    return aggregate(turns, initial, add_turn)["spans"]
