"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from peerrank.llm.chat import (
    MARKER_TOKENS,
    conversation_digests,
    format_conversations,
    loss_text,
    parse_turns,
    windows_by_length,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import get_physical_plan, make_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_windows(windows):
    return (
        windows.selectExpr(
            "*",
            f"{parse_turns('left(text, repeated_chars)')} AS context",
            f"{parse_turns('substr(text, repeated_chars + 1)')} AS new",
            f"{loss_text('text', 'loss_spans')} AS loss",
        )
        .sort("conv_id", "first_turn")
        .collect()
    )


def test_conversation_within_budget_yields_one_window_with_assistant_loss_spans(table):
    turns = [
        (1, 2, "assistant", "Hi ###"),
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello"),
    ]
    (window,) = format_conversations(
        with_conflicting_columns(table(turns, TURNS_SCHEMA))
    ).collect()
    assert window.text == (
        "### system\nBe kind.</turn>\n### user\nHello</turn>\n### assistant\nHi \\h</turn>\n"
    )
    assert [window.text[start : start + n] for start, n in window.loss_spans] == [
        "Hi \\h"
    ]
    assert (window.repeated_chars, window.over_budget) == (0, False)


def test_windows_respect_budget_and_keep_system_turn_and_history_that_fits(table):
    budget = 100
    history_budget = 30
    rng = random.Random(1)
    conversations = {}
    for conv_id, n_turns in enumerate([2500, 1, 2, 9, 40, 41, 60]):
        sizes = rng.choices([0, 1, 3, 8, 20, 60, 150], [2, 4, 4, 4, 3, 2, 1], k=n_turns)
        messages = [
            (("user", "assistant")[n % 2], make_text(n, size))
            for n, size in enumerate(sizes)
        ]
        conversations[conv_id] = [("system", "be brief")] * (
            conv_id % 2 == 0
        ) + messages
    rows = [
        (c, n, *turn)
        for c, messages in conversations.items()
        for n, turn in enumerate(messages)
    ]
    windows = parse_windows(
        format_conversations(table(rows, TURNS_SCHEMA), budget, history_budget)
    )

    def count_tokens(turns):
        return sum(len(text.split()) + MARKER_TOKENS for _, text in turns)

    for conv_id, messages in conversations.items():
        conv_windows = [window for window in windows if window.conv_id == conv_id]
        system_turns = messages[:1] if messages[0][0] == "system" else []
        assert [
            tuple(turn) for window in conv_windows for turn in window.new
        ] == messages
        assert "".join(w.loss for w in conv_windows) == "".join(
            t for r, t in messages if r == "assistant"
        )
        for window in conv_windows:
            assert window.n_tokens == count_tokens(window.context + window.new)
            assert window.over_budget == (window.n_tokens > budget)
            if window.over_budget:
                assert len(window.context + window.new) == len(system_turns) + 1
        for window in conv_windows[1:]:
            history = messages[len(system_turns) : window.first_turn][-history_budget:]
            available_tokens = max(
                0, min(history_budget, budget - count_tokens(system_turns + window.new))
            )
            while count_tokens(history) > available_tokens:
                del history[0]
            assert list(map(tuple, window.context)) == system_turns + history


def test_marker_like_texts_and_roles_round_trip(table):
    rng = random.Random(2)
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>",
        "</turn",
        ">",
        "\n",
        "s",
        "h",
        "e",
        "n",
        "0",
        " ",
        "😀",
    ]
    messages = [
        (rng.choice(["assistant", None, "".join(rng.choices(fragments, k=2))]), text)
        for text in ("".join(rng.choices(fragments, k=n % 9)) for n in range(400))
    ]
    turns = table([(1, n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA)
    windows = parse_windows(format_conversations(turns))
    assert [tuple(turn) for window in windows for turn in window.new] == messages
    assert "".join(w.loss for w in windows) == "".join(
        t for r, t in messages if r == "assistant"
    )


def test_digests_handle_nulls_ties_duplicates_and_long_turns(table):
    long_text = make_text(0, 50_000)
    rows = [
        (None, None, "assistant", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 1, "assistant", None),
        (None, 2, "assistant", long_text),
        (None, 2, "assistant", long_text),
        (7, 5, "system", "alone"),
    ]
    digests = conversation_digests(format_conversations(table(rows, TURNS_SCHEMA)))
    transcript = "user\na\nuser\nb\nassistant\n\n"
    transcript += f"assistant\n{long_text}\n" * 2 + "assistant\nlast\n"

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert collect_sorted_rows(digests.drop("formatted_chars", "n_windows")) == [
        (
            None,
            6,
            sha256_hex(transcript),
            2 * len(long_text) + 4,
            sha256_hex(long_text + long_text + "last"),
        ),
        (7, 1, sha256_hex("system\nalone\n"), 0, sha256_hex("")),
    ]


def test_windows_are_independent_of_block_size(table, monkeypatch):
    rng = random.Random(3)
    roles = ["system", "user", "assistant", None]
    turn_indices = [None, *range(12)]
    rows = [(conv_id, -1, "system", "be brief") for conv_id in (None, 1, 9)]
    rows += [
        (
            rng.choice([None, 1, 2]),
            rng.choice(turn_indices),
            rng.choice(roles),
            make_text(n, n % 14),
        )
        for n in range(90)
    ]
    expected = collect_sorted_rows(
        format_conversations(table(rows, TURNS_SCHEMA), 50, 20)
    )
    monkeypatch.setattr("peerrank.llm.chat._BLOCK_TURNS", 3)
    assert (
        collect_sorted_rows(format_conversations(table(rows, TURNS_SCHEMA), 50, 20))
        == expected
    )


def test_formatting_and_digests_use_one_shuffle_for_short_conversations(table):
    (windows,) = windows_by_length(
        table([(1, 0, "user", "a"), (2, 0, "user", "b")], TURNS_SCHEMA)
    )
    assert (
        get_physical_plan(conversation_digests(windows)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_formatting_avoids_python_udfs_and_accepts_empty_input(table):
    plan = get_physical_plan(
        format_conversations(table([(1, 0, "user", "a")], TURNS_SCHEMA))
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert conversation_digests(format_conversations(table([], TURNS_SCHEMA))).isEmpty()
    with pytest.raises(ValueError):
        format_conversations(table([], TURNS_SCHEMA), budget=0)
