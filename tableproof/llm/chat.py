"""Convert multi-speaker conversations into one training example per speaker."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableproof.functions.expressions import (
    is_one_of,
    literal,
    alias_columns,
    quoted,
    named_struct,
)
from tableproof.llm.support.arrays import list_array
from tableproof.llm.support.frames import Columns, add_columns, text_bytes
from tableproof.llm.support.spans import SPANS_TYPE
from tableproof.llm.support.storage import checkpoint_result
from tableproof.llm.tokens.tokenizer import BatchTokenizer
from tableproof.operators.joins import lookup_join
from tableproof.operators.ordering import add_running_totals

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. Defaults to ChatML, with the speaker's name after the user role."""

    message_start: str = "<|im_start|>"
    name_prefix: str = " name="
    header_end: str = "\n"
    message_end: str = "<|im_end|>"
    separator: str = "\n"


def render_chats_per_speaker(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    system_speakers: Sequence[str] = ("system",),
    max_turns: int = 512,
    conv_id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Other participants become named users; `system_speakers` take the system role and get no
    example of their own. Returns `conv_id`, `part`, `speaker` and:

    * `messages`: the `role`, `name`, `content` and `trained` flag of each turn;
    * `text`: the messages rendered with the template;
    * `loss_spans`: the code point ranges of `text` to train on, covering the participant's
      message content and end markers. Offsets are computed from lengths, so template delimiters
      inside a message cannot shift them;
    * `n_trained_chars`: the total length of those spans.

    Conversations longer than `max_turns` are split into consecutive parts, numbered from 0, and
    each part is rendered once per participant in it. A part with only system speakers produces
    one row with a null speaker and no loss spans.

    Exact duplicate rows are treated as redeliveries and deduplicated. Null turn numbers sort
    last, and ties are broken by a hash of speaker and text. A null speaker becomes `unknown`,
    null text becomes empty, and rows with a null conversation ID form a single conversation.
    """
    if max_turns < 1:
        raise ValueError(f"a part must hold at least one turn, not {max_turns}")
    speaker_expr = (
        f"coalesce(string({quoted(speaker_column)}), {literal(UNKNOWN_SPEAKER)})"
    )
    content_expr = f"coalesce(string({quoted(text_column)}), '')"
    turn_expr = quoted(turn_column)
    # Wrap keys in structs to make joins and grouping null-safe.
    sort_key = named_struct(
        unnumbered=f"{turn_expr} IS NULL",
        turn=turn_expr,
        tie=f"xxhash64({speaker_expr}, {content_expr})",
    )
    keyed_df = turns_df.select(
        *alias_columns(
            conversation=named_struct(id=quoted(conv_id_column)),
            place=sort_key,
            speaker=speaker_expr,
            content=content_expr,
        )
    )
    conversations_df = (
        _split_long_conversations(keyed_df, max_turns)
        .groupBy("conversation", "part")
        .agg(
            *alias_columns(
                turns="sort_array(collect_set(struct(place, speaker, content)))"
            )
        )
    )
    participants_expr = f"filter(array_distinct(turns.speaker), s -> NOT {is_one_of('s', system_speakers)})"
    examples_df = conversations_df.selectExpr(
        "*", f"explode_outer({participants_expr}) AS speaker"
    ).select(
        *alias_columns(conv_id="conversation.id"),
        "part",
        "speaker",
        *alias_columns(messages=_messages_expr(system_speakers)),
    )
    rendered_df = examples_df.select(
        "*", *alias_columns(text=_text(template), loss_spans=_loss_spans_expr(template))
    )
    trained_chars_expr = (
        "aggregate(loss_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return rendered_df.select("*", *alias_columns(n_trained_chars=trained_chars_expr))


def add_token_masks(examples_df: DataFrame, tokenizer: BatchTokenizer) -> DataFrame:
    """Add `token_ids` and a per-token `loss_mask` to rendered examples.

    Each text is encoded in full. A token contributes to the loss if it overlaps `loss_spans`.
    """
    broadcast_tokenizer = examples_df.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_mask(texts: pa.Array, spans: pa.Array) -> Columns:
        tokens = broadcast_tokenizer.value.encode_placed(texts)
        text_offsets = np.repeat(
            tokens.text_starts[:-1], spans.value_lengths().to_numpy()
        )
        starts, ends = (
            text_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
        )
        num_spans_started = np.searchsorted(starts, tokens.ends, "left")
        loss_mask = num_spans_started > np.searchsorted(ends, tokens.starts, "right")
        return [
            list_array(values, tokens.offsets) for values in (tokens.ids, loss_mask)
        ]

    schema = "token_ids array<int>, loss_mask array<boolean>"
    return add_columns(
        examples_df, [text_bytes("text"), "loss_spans"], tokenize_and_mask, schema
    )


def _split_long_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add `part`, numbering long conversations' turns by range partition, without their text."""
    turn_counts_df = turns_df.groupBy("conversation").count()
    long_ids_df = checkpoint_result(
        turn_counts_df.filter(f"count > {max_turns}").select("conversation")
    )
    if long_ids_df.isEmpty():
        return turns_df.select("*", *alias_columns(part="0L"))
    long_chats_df = lookup_join(turns_df, long_ids_df, "conversation", "left_semi")
    turn_keys_df = (
        long_chats_df.select("conversation", "place")
        .distinct()
        .select("*", *alias_columns(turns="1"))
    )
    parts_df = add_running_totals(
        turn_keys_df, ["conversation"], "place", ["turns"]
    ).select(
        "conversation", "place", *alias_columns(part=f"turns_before div {max_turns}")
    )
    short_chats_df = lookup_join(
        turns_df, long_ids_df, "conversation", "left_anti"
    ).select("*", *alias_columns(part="0L"))
    return short_chats_df.unionByName(
        lookup_join(
            long_chats_df, checkpoint_result(parts_df), ["conversation", "place"]
        )
    )


def _messages_expr(system_speakers: Sequence[str]) -> str:
    is_system = is_one_of("t.speaker", system_speakers)
    is_assistant = "t.speaker <=> speaker"
    message = named_struct(
        role=f"CASE WHEN {is_system} THEN 'system' WHEN {is_assistant} THEN 'assistant' ELSE 'user' END",
        name=f"if({is_system} OR {is_assistant}, NULL, t.speaker)",
        content="t.content",
        trained=is_assistant,
    )
    return f"transform(turns, t -> {message})"


def _header_expr(template: ChatTemplate) -> str:
    """Build the SQL expression for the header of message `m`.

    Whitespace in names is replaced with underscores because it could end the header early.
    """
    name = rf"coalesce({literal(template.name_prefix)} || regexp_replace(m.name, r'\s', '_'), '')"
    start = literal(template.message_start)
    end = literal(template.header_end)
    return f"concat({start}, m.role, {name}, {end})"


def _text(template: ChatTemplate) -> str:
    suffix = literal(template.message_end + template.separator)
    message = f"concat({_header_expr(template)}, m.content, {suffix})"
    return f"array_join(transform(messages, m -> {message}), '')"


def _loss_spans_expr(template: ChatTemplate) -> str:
    start = f"so_far.length + length({_header_expr(template)})"
    end = f"{start} + length(m.content) + {len(template.message_end)}"
    spans = f"if(m.trained, so_far.spans || array({named_struct(start=start, end=end)}), so_far.spans)"
    initial_state = named_struct(length="0", spans=f"CAST(array() AS {SPANS_TYPE})")
    next_state = named_struct(length=f"{end} + {len(template.separator)}", spans=spans)
    return f"aggregate(messages, {initial_state}, (so_far, m) -> {next_state}, done -> done.spans)"
