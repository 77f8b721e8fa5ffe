"""Tests for formatting conversations with black-box templates. All turns are synthetic."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from rowgauge.llm.chat_formatting import (
    format_conversations,
    locate_turns,
    compute_verification_digests,
)
from rowgauge.llm.chat_template import Turn, parse, render, unescape
from rowgauge.llm.queries import chat_digests
from rowgauge.scale.scratch import spill
from tests.llm.corpora import make_df, sort_rows, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"

FRAGMENTS = [
    *"01&#;<[\n😀 \ue000",
    "</s>",
    "[INST]",
    "[/ROLE]",
    "&#60;",
    "/s>",
    "INST]",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        digest(transcript),
        len(assistant_text),
        digest(assistant_text),
    )


def texts_at_spans(result):
    return [result["text"][start:end] for _, _, start, end, _, _ in result["spans"]]


@settings(max_examples=300)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        min_size=1,
    )
)
def test_conversation_round_trips_and_spans_cover_output(turns):
    result = locate_turns(turns, render)
    assert parse(result["text"]) == turns and result["first_rewrite"] is None
    assert list(map(unescape, texts_at_spans(result))) == [turn.text for turn in turns]
    assert (
        "".join(result["text"][span[1] : span[4]] for span in result["spans"])
        == result["text"]
    )


def test_locates_spans_when_template_transforms_text_resembling_delimiters():
    def render_numbered(turns):
        return "".join(
            f"{index} {role}: {text.strip().upper()}\n"
            for index, (role, text) in enumerate(turns)
        )

    result = locate_turns(
        [Turn("user", " 0 user: "), Turn("assistant", "1"), Turn("user", "")],
        render_numbered,
    )
    assert texts_at_spans(result) == ["0 USER:", "1", ""]
    assert result["spans"][1] == ("assistant", 16, 29, 30, 31, True)


def test_detects_templates_that_rewrite_earlier_turns(spark):
    def render_without_past_reasoning(turns):
        earlier_texts = [re.sub(r"\(.*\)", "", text) for _, text in turns[:-1]]
        return "".join(f"<{text}>" for text in [*earlier_texts, turns[-1].text])

    messages = [
        ("user", "a"),
        ("assistant", "(hm)b"),
        ("user", "c"),
        ("assistant", "(so)d"),
    ]
    df = make_df(
        spark, SCHEMA, [(1, index, *turn) for index, turn in enumerate(messages)]
    )
    result = format_conversations(df, render_without_past_reasoning).first()
    assert (result.text, result.first_rewrite) == ("<a><b><c><(so)d>", 2)
    assert texts_at_spans(result) == ["a", "b", "c", "(so)d"]

    turns = [Turn(*turn) for turn in messages]
    last_two = locate_turns(
        turns, lambda turns: "|".join(text for _, text in turns[-2:]) + "<end>"
    )
    assert (last_two["first_rewrite"], texts_at_spans(last_two)) == (
        1,
        ["", "", "c", "(so)d"],
    )


def test_edge_case_rows_and_long_conversations_round_trip(spark, as_if_large):
    long_conversation = [
        (["user", "assistant"][index % 2], f"turn {index}") for index in range(1000)
    ]
    long_text = "word </s> " * 100_000
    rows = [(None, 7 * index, *turn) for index, turn in enumerate(long_conversation)]
    rows += [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "assistant", "z"),
    ]
    rows += [(2, 0, "assistant", long_text)] * 2
    df = with_clashing_columns(make_df(spark, SCHEMA, rows[::-1]))
    formatted = spill(format_conversations(df, stint_chars=2**24))
    result = formatted.filter("conv_id IS NULL").first()
    assert result.text == render(long_conversation)
    assert (
        list(map(tuple, result.spans))
        == locate_turns([Turn(*turn) for turn in long_conversation], render)["spans"]
    )
    conversations = {
        1: [("", ""), ("assistant", "z"), ("user", "b"), ("user", "last")],
        2: [("assistant", long_text)] * 2,
        None: long_conversation,
    }
    expected = [
        expected_digests(*conversation) for conversation in conversations.items()
    ]
    assert (
        sort_rows(row[:5] for row in compute_verification_digests(formatted).collect())
        == expected
    )
    assert (
        compute_verification_digests(format_conversations(df.limit(0))).collect() == []
    )


def test_detects_late_rewrite_in_conversation_split_across_tasks(spark):
    def render_sliding_window(turns):
        return "".join(f"<{role}>{text}</>" for role, text in turns[-280:])

    turns = [
        Turn(["user", "assistant"][index % 2], f"t{index}") for index in range(300)
    ]
    df = make_df(spark, SCHEMA, [(1, index, *turn) for index, turn in enumerate(turns)])
    result = format_conversations(
        df, render_sliding_window, stint_chars=100_000
    ).first()
    assert (result.text, result.first_rewrite) == (render_sliding_window(turns), 280)
    assert texts_at_spans(result) == [""] * 20 + [turn.text for turn in turns[20:]]
    assert (
        list(map(tuple, result.spans))
        == locate_turns(turns, render_sliding_window)["spans"]
    )


def test_renders_twice_per_turn_unless_template_escapes_sentinel():
    turns = [Turn("user", "a"), Turn("assistant", "é")] * 5
    calls = []
    locate_turns(turns, lambda messages: calls.append(messages) or render(messages))
    assert len(calls) == 2 * len(turns)
    json_result = locate_turns(
        turns[:2], lambda messages: "".join(json.dumps(turn) for turn in messages)
    )
    assert texts_at_spans(json_result) == ["a", "\\u00e9"]


def test_query_digests_match_source_conversations(spark, data_root):
    data_dir = data_root / "sf0.01"
    conversations = defaultdict(list)
    for row in (
        pq.read_table(data_dir / "conversations.parquet").sort_by("turn").to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    expected = [
        expected_digests(*conversation) for conversation in conversations.items()
    ]
    assert sorted(
        row[:5] for row in chat_digests(spark, str(data_dir)).collect()
    ) == sorted(expected)
