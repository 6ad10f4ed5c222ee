"""Chat formatting that renders each conversation from every participant's perspective."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from reelrank.llm.columns import null_safe_key, null_to_empty
from reelrank.operators.joins import lookup_join
from reelrank.operators.windows import with_running_sums
from reelrank.sources.scratch import materialize

# ChatML special tokens that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"

# Per-message overhead added to the text length when sizing parts.
MESSAGE_OVERHEAD_CHARS = 50

_MESSAGES_PER_BATCH = 100
_SORT_COLUMNS = ("turn", "speaker", "content")


def render_perspectives(
    messages: DataFrame,
    speaker_column: str = "role",
    system_speaker: str = "system",
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Render ``messages`` (``conv_id``, ``turn``, the speaker, ``text``) for each participant.

    The participant gets the ``assistant`` role and everyone else gets ``user name=<speaker>``.
    ``system_speaker`` keeps the system role and has no rendering of its own. Returns ``conv_id``,
    ``assistant``, ``part``, ``n_messages``, ``text``, ``mask`` and ``n_trained_chars``. The loss
    mask lists the spans to train on (``start``, ``end``; code points, end exclusive): the text of
    each assistant message and its end token.

    Each rendering is one row, part 0, unless the conversation exceeds ``part_chars``. In that case
    it is split at message boundaries into parts that concatenate, in order, to the full rendering.

    Messages are ordered by turn (nulls first), then speaker and text. Duplicate rows are all
    rendered. Null text is treated as empty, a null speaker is an unnamed user in every rendering,
    and rows with a null ``conv_id`` form one conversation. A conversation without participants
    produces no rows. Special tokens in names and texts are escaped as ``<\\|im_...`` to prevent
    message injection.
    """
    normalized_df = messages.select(
        null_safe_key("conv_id").alias("dialogue"),
        "turn",
        col(speaker_column).cast("string").alias("speaker"),
        null_to_empty("text").alias("content"),
    )
    message_size = length("content") + MESSAGE_OVERHEAD_CHARS
    # Each message may add a participant, which requires another rendering of the conversation.
    estimated_cost = F.sum(message_size) * ceil(count("*") / _MESSAGES_PER_BATCH)
    costs_df = normalized_df.groupBy("dialogue").agg(estimated_cost.alias("load"))
    skewed_keys_df = materialize(
        costs_df.filter(col("load") > part_chars).select("dialogue")
    )
    small_df, large_df = (
        lookup_join(normalized_df, skewed_keys_df, "dialogue", how)
        for how in ("left_anti", "left_semi")
    )
    participant = when(col("speaker") != system_speaker, col("speaker"))

    # Small conversations are shuffled once, then exploded by participant within the task.
    participants = collect_set(participant).over(Window.partitionBy("dialogue"))
    small_df = small_df.withColumns(
        {"assistant": participants, "part": lit(0).cast("long")}
    )
    small_df = small_df.withColumn("assistant", explode("assistant"))

    # Split large conversations by cumulative size so each rendering's parts can run in parallel.
    participants_df = (
        large_df.select("dialogue", participant.alias("assistant")).dropna().distinct()
    )
    large_df = with_running_sums(
        large_df, _SORT_COLUMNS, ["dialogue"], part=message_size
    )
    large_df = large_df.withColumn(
        "part", floor((col("part") - message_size) / part_chars)
    )
    return _render_conversations(small_df, system_speaker).union(
        _render_conversations(
            lookup_join(large_df, participants_df, "dialogue"), system_speaker
        )
    )


def _render_conversations(messages: DataFrame, system_speaker: str) -> DataFrame:
    is_assistant = col("speaker") == col("assistant")
    speaker_name = regexp_replace(_escape_special_tokens("speaker"), r"\s", "_")
    role = (
        when(is_assistant, "assistant")
        .when(col("speaker") == system_speaker, "system")
        .otherwise(concat_ws(" name=", lit("user"), speaker_name))
    )
    group_keys = ("dialogue", "assistant", "part")
    cumulative_window = Window.partitionBy(*group_keys).orderBy(*_SORT_COLUMNS)
    cumulative_window = cumulative_window.rowsBetween(Window.unboundedPreceding, 0)
    spans_df = (
        messages.withColumn("body", concat(_escape_special_tokens("content"), lit(END)))
        .withColumn("line", concat(lit(START), role, lit("\n"), "body", lit("\n")))
        .withColumn("end", F.sum(length("line")).over(cumulative_window) - 1)
        .withColumn("start", col("end") - length("body"))
    )
    lines = sort_array(collect_list(struct("end", "line")))["line"]
    return (
        spans_df.groupBy(*group_keys)
        .agg(
            count("*").alias("n_messages"),
            array_join(lines, "").alias("text"),
            sort_array(collect_list(when(is_assistant, struct("start", "end")))).alias(
                "mask"
            ),
            F.sum(when(is_assistant, length("body")).otherwise(0)).alias(
                "n_trained_chars"
            ),
        )
        .withColumn("dialogue", col("dialogue.field0"))
        .withColumnRenamed("dialogue", "conv_id")
    )


def _escape_special_tokens(column_name: str) -> Column:
    return replace(col(column_name), lit("<|im_"), lit("<\\|im_"))
