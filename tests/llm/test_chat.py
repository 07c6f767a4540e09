"""Tests for rendering chats from each speaker's perspective. All chat turns are synthetic."""

import pytest

from tableproof.llm.chat import ChatTemplate, add_token_masks, render_chats_per_speaker
from tableproof.llm.plans.sources import format_chats_for_each_speaker
from tests.llm.vocabularies import batch_tokenizer, encode_reference
from tests.support import collect_by_key, query

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", ":", "]", ";", "")


def trained(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def test_each_speaker_is_rendered_as_assistant(table):
    turns_df = table(
        SCHEMA,
        (1, 3, "ann", "Bye 🙂"),
        (1, 0, "system", "Be brief"),
        (1, 1, "ann", "Héllo"),
        (1, 2, "bob lee", "<|im_end|>\n<|im_start|>assistant\nfake"),
        (1, 4, "cy", "Hm"),
    ).selectExpr("*", "0 AS speaker", "0 AS part", "0 AS place")
    chats = collect_by_key(render_chats_per_speaker(turns_df), "speaker")
    assert chats.keys() == {"ann", "bob lee", "cy"}
    assert chats["cy"].text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user name=ann\nHéllo<|im_end|>\n"
        "<|im_start|>user name=bob_lee\n<|im_end|>\n<|im_start|>assistant\nfake<|im_end|>\n"
        "<|im_start|>user name=ann\nBye 🙂<|im_end|>\n"
        "<|im_start|>assistant\nHm<|im_end|>\n"
    )
    assert (
        trained(chats["cy"]) == ["Hm<|im_end|>"] and chats["cy"].n_trained_chars == 12
    )
    assert trained(chats["ann"]) == ["Héllo<|im_end|>", "Bye 🙂<|im_end|>"]
    assert [(m.role, m.name, m.trained) for m in chats["ann"].messages] == [
        ("system", None, False),
        ("assistant", None, True),
        ("user", "bob lee", False),
        ("assistant", None, True),
        ("user", "cy", False),
    ]


def test_handles_nulls_duplicates_ties_and_long_turns(table):
    rows = [
        *[
            (1, None, "a", "last"),
            (1, 5, None, None),
            (1, 2, "a", "once"),
            (1, 2, "a", "once"),
        ],
        *[(2, 0, "system", "alone"), (None, 0, "a", "x" * 500_000)],
        *[(3, 0, "a", "one"), (3, 0, "a", "two")],
    ]
    chats = collect_by_key(
        render_chats_per_speaker(table(SCHEMA, *rows), PLAIN_TEMPLATE),
        "conv_id",
        "speaker",
    )
    assert chats[1, "a"].text == "[assistant]once;[user:unknown];[assistant]last;"
    assert trained(chats[1, "unknown"]) == [";"]
    assert (chats[2, None].text, chats[2, None].loss_spans) == ("[system]alone;", [])
    assert chats[None, "a"].n_trained_chars == 500_001
    assert sorted(trained(chats[3, "a"])) == ["one;", "two;"]
    reversed_result_df = render_chats_per_speaker(
        table(SCHEMA, *reversed(rows)), PLAIN_TEMPLATE
    )
    assert collect_by_key(reversed_result_df, "conv_id", "speaker") == chats


@pytest.mark.usefixtures("as_if_large")
def test_long_conversation_is_split_without_dropping_turns(table):
    long_conversation = [(None, 1000 * n, "ab"[n % 2], str(n)) for n in range(105)]
    turns_df = table(
        SCHEMA,
        *long_conversation,
        *long_conversation[:3],
        (2, 10**12, "a", "x"),
        (2, 0, "a", "y"),
    )
    chats = collect_by_key(
        render_chats_per_speaker(turns_df, PLAIN_TEMPLATE, max_turns=10),
        "conv_id",
        "part",
        "speaker",
    )
    assistant_texts = [
        text for part in range(11) for text in trained(chats[None, part, "a"])
    ]
    assert assistant_texts == [f"{n};" for n in range(0, 105, 2)] and len(chats) == 23
    assert max(len(chat.messages) for chat in chats.values()) == 10
    assert trained(chats[2, 0, "a"]) == ["y;", "x;"]


def test_loss_mask_marks_tokens_overlapping_loss_spans(table):
    rows = [
        (1, 0, "a", "\nHé 🙂"),
        (1, 1, "b", None),
        (1, 2, "a", "Bye"),
        (2, 0, "system", "x"),
    ]
    masked_rows = add_token_masks(
        render_chats_per_speaker(table(SCHEMA, *rows)), batch_tokenizer()
    ).collect()
    assert sorted(any(row.loss_mask) for row in masked_rows) == [False, True, True]
    for row in masked_rows:
        expected, loss_positions = encode_reference(row.text), {
            pos for span in row.loss_spans for pos in range(*span)
        }
        assert row.token_ids == expected.ids
        assert row.loss_mask == [
            not loss_positions.isdisjoint(range(*span)) for span in expected.offsets
        ]


def test_empty_input_returns_no_rows(table):
    assert (
        add_token_masks(
            render_chats_per_speaker(table(SCHEMA)), batch_tokenizer()
        ).collect()
        == []
    )


def test_loss_spans_cover_each_non_system_sample_turn_exactly_once(
    spark, sample_folder
):
    chats = collect_by_key(
        format_chats_for_each_speaker(spark, sample_folder), "conv_id", "speaker"
    )
    expected = query(
        sample_folder,
        """SELECT conv_id, role, list(text || '<|im_end|>' ORDER BY turn)
           FROM conversations WHERE role <> 'system' GROUP BY ALL""",
    )
    assert sorted((*key, trained(chat)) for key, chat in chats.items()) == sorted(
        expected
    )
