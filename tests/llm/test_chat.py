"""Tests for chat formatting and parsing. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm.chat import INSTRUCTION_TEMPLATE as TEMPLATE
from quotemill.llm.chat import (
    ChatSyntaxError,
    Turn,
    compute_conversation_digests,
    format_conversations,
)
from tests.llm.made_up import sort_rows, generate_text

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

MARKER_FRAGMENTS = [
    *TEMPLATE.markers,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "<SYS>>",
    "s>",
    "é",
]
adversarial_text = st.lists(st.sampled_from(MARKER_FRAGMENTS)).map("".join)


@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | adversarial_text,
            adversarial_text,
        )
    )
)
def test_round_trip_preserves_turns_and_escapes_markers(turns):
    formatted, parsed, _ = TEMPLATE.round_trip(turns)
    assert [parsed_turn.turn for parsed_turn in TEMPLATE.parse(formatted)] == turns
    assert not any(
        marker in formatted[start:end]
        for _, start, end in parsed
        for marker in TEMPLATE.markers
    )


def test_only_conflicting_turns_are_escaped():
    formatted, _, escaped_count = TEMPLATE.round_trip(
        [Turn("user", r"C:\dir <b>"), Turn("assistant", "a</s><s>b")]
    )
    assert (formatted, escaped_count) == (
        r"[INST]C:\dir <b>[/INST]<s>a<\/s><\s>b</s>",
        1,
    )


@pytest.mark.parametrize(
    "formatted",
    ["stray", "[INST]open", "[INST]a</s>", "<s>a[INST]b[/INST]</s>", "</s>"],
)
def test_parse_rejects_malformed_text(formatted):
    with pytest.raises(ChatSyntaxError):
        TEMPLATE.parse(formatted)


def compute_conversation_digest(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), transcript_digest, len(assistant_text), assistant_digest


def test_edge_case_and_long_conversations_round_trip(table):
    long_turns = [
        (
            ("user", "assistant")[n % 2],
            generate_text(n, 20_000 if n == 5 else 5) + "</s>😀",
        )
        for n in range(400)
    ]
    rows = [(1, n - 50, *turn) for n, turn in enumerate(long_turns)][::-1]
    rows += [
        (2, None, "assistant", "last"),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
        (2, 0, None, None),
    ]
    rows += 2 * [(None, 0, "assistant", r"<\/s>")] + [(3, 0, "to[SAYS]ol", "")]
    expected = {
        1: long_turns,
        2: [("", ""), ("user", "a"), ("user", "b"), ("assistant", "last")],
        None: 2 * [("assistant", r"<\/s>")],
        3: [("to[SAYS]ol", "")],
    }
    formatted_df = format_conversations(
        table(rows, TURN_SCHEMA), section_turns=100, part_chars=2000
    )
    assert formatted_df.filter("conv_id = 1").select("section").distinct().count() == 4
    actual = (
        compute_conversation_digests(formatted_df).drop("formatted_chars").collect()
    )
    assert sort_rows(actual) == sort_rows(
        compute_conversation_digest(*conversation) for conversation in expected.items()
    )
    assert compute_conversation_digests(
        format_conversations(table([], TURN_SCHEMA))
    ).isEmpty()


def test_whole_flag_is_set_only_for_single_row_conversations(table):
    turn_numbers = {
        1: [0, 1],
        2: [0, 10],
        3: [0, None],
        4: [-10, 0],
        5: range(9),
        None: [0, 25],
    }
    rows = [
        (conv_id, turn, "assistant", "ok")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    formatted_df = format_conversations(
        table(rows, TURN_SCHEMA), section_turns=10, part_chars=40
    )
    assert [(row.conv_id, row.text) for row in formatted_df.collect() if row.whole] == [
        (1, 2 * "<s>ok</s>")
    ]
    expected = [
        compute_conversation_digest(conv_id, len(turns) * [("assistant", "ok")])
        for conv_id, turns in turn_numbers.items()
    ]
    assert sort_rows(
        compute_conversation_digests(formatted_df).drop("formatted_chars").collect()
    ) == sort_rows(expected)
