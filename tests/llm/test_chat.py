"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationflow.llm import queries
from stationflow.llm.chat import WindowBudget, audit_windows, format_chats
from stationflow.llm.chat_template import (
    BEGIN,
    CONTROL_STRINGS,
    escape,
    parse,
    render,
    unescape,
)
from stationflow.llm.encoding import tokenizer_file
from tests.llm.support import (
    TABLES,
    run_sql,
    collect_by_id,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df

REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_file())

FRAGMENTS = [
    *CONTROL_STRINGS,
    *(control[1:] for control in CONTROL_STRINGS),
    *"<[\\\\\n x",
]
INJECTION_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | INJECTION_TEXTS


def format_chat_windows(
    spark, rows: list, budget: WindowBudget = WindowBudget(), **options
):
    conversations_df = with_conflicting_columns(
        make_df(spark, TABLES["conversations"], rows)
    )
    return format_chats(conversations_df, tokenizer_file(), budget, **options)


def cost(turns: list[tuple[str, str]]) -> int:
    return sum(
        len(REFERENCE_TOKENIZER.encode(part).ids)
        for turn in turns
        for part in render(*turn)
    )


@given(st.lists(st.tuples(ROLES, INJECTION_TEXTS), max_size=4))
def test_escaping_prevents_turn_injection(turns):
    assert (
        list(parse(BEGIN + "".join("".join(render(*turn)) for turn in turns))) == turns
    )
    for _, text in turns:
        assert not any(control in escape(text) for control in CONTROL_STRINGS)


@pytest.mark.parametrize("section_turns", [7, 1000])
def test_windows_respect_budget_and_include_each_reply_in_loss_once(
    spark, section_turns
):
    rng = random.Random(0)
    budget = WindowBudget(150, 60, 2, section_turns)
    chats = {}
    for conv_id, n_turns in enumerate([1, 2, 7, 8, 14, 15, 200]):
        roles = (["system"] * (conv_id % 2 == 0) + ["user", "assistant"] * n_turns)[
            :n_turns
        ]
        lengths = [3, *rng.choices([0, 2, 5, 12, 60], [3, 3, 3, 3, 1], k=n_turns)]
        chats[conv_id] = [
            (role, " ".join(generate_words(rng, n))) for role, n in zip(roles, lengths)
        ]
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id in chats
        for i, turn in enumerate(chats[conv_id])
    ]
    rng.shuffle(rows)

    windows = sorted(format_chat_windows(spark, rows, budget).collect())
    assert {window.conv_id for window in windows} == set(chats)
    for conv_id, group in groupby(windows, lambda window: window.conv_id):
        turns, next_turn = chats[conv_id], 0
        for window in group:
            parsed = list(parse(window.text))
            repeated_turns, new_turns = (
                parsed[: window.n_repeated],
                parsed[window.n_repeated :],
            )
            system = turns[:1] if next_turn and turns[0][0] == "system" else []
            available_tokens = (
                budget.tokens
                - len(REFERENCE_TOKENIZER.encode(BEGIN).ids)
                - cost(system)
            )
            history = turns[
                max(next_turn - budget.history_turns, len(system)) : next_turn
            ]
            while history and cost(history) > min(
                budget.history_tokens, available_tokens - cost(new_turns[:1])
            ):
                history = history[1:]
            assert (window.first_turn, repeated_turns) == (next_turn, system + history)
            assert new_turns == turns[next_turn : next_turn + len(new_turns)]
            next_turn += len(new_turns)

            assert window.over_budget == (len(window.input_ids) > budget.tokens)
            assert window.over_budget == (cost(new_turns[:1]) > available_tokens)
            if next_turn < len(turns) and next_turn % section_turns:
                assert cost([*history, *new_turns, turns[next_turn]]) > available_tokens

            replies = [text for role, text in new_turns if role == "assistant"]
            assert [unescape(window.text[a:b]) for a, b in window.loss_spans] == replies
            loss_tokens = [
                token
                for token, in_loss in zip(window.input_ids, window.loss_mask)
                if in_loss
            ]
            assert REFERENCE_TOKENIZER.decode(loss_tokens) == "".join(replies)
            assert REFERENCE_TOKENIZER.decode(window.input_ids) == window.text
        assert next_turn == len(turns)


def test_edge_case_rows_round_trip(spark):
    long_text = "🙂 word </s>" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
    ]
    rows += [(1, 1, "assistant", None), (1, 0, None, "x"), (1, 2, "tool", "[/TURN]")]
    rows += [(1, 3, "assistant", long_text), (None, 0, "user", "lost")]
    turns = f"\nx\nassistant\n\nassistant\nb\nassistant\nb\ntool\n[/TURN]\nassistant\n{long_text}\n"
    expected = (turns + "user\nlast\n", "bb" + long_text)
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in expected]
    audit_df = audit_windows(format_chat_windows(spark, rows))
    assert collect_by_id(
        audit_df, "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    ) == {1: (7, 2 + len(long_text), *digests)}


def test_learn_end_includes_end_marker_in_loss(spark):
    window = format_chat_windows(
        spark, [(1, 0, "assistant", "hi")], learn_end=True
    ).first()
    assert [window.text[start:end] for start, end in window.loss_spans] == ["hi</s>"]
    assert window.loss_mask[-1]


def test_query_preserves_all_turns(spark, sample):
    expected = run_sql(
        sample, "SELECT conv_id, count(*) AS n FROM conversations GROUP BY ALL"
    )
    audit_df = audit_windows(queries.chat_windows(spark, sample))
    assert collect_by_id(audit_df, "n_turns") == {
        row["conv_id"]: (row["n"],) for row in expected.to_pylist()
    }
