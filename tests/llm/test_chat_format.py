"""Test chat windowing: token budgets, context overlap, loss masks and lossless round trips. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from streamlens.llm import chat_format, corpus, queries
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<\\/s>",
    "[\\\\INST]",
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "\n",
    "😀",
    "$1",
]


def group_turns_by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def compute_expected_digests(rows):
    expected = []
    for conv_id, turns in group_turns_by_conversation(rows).items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        conversation_digest = hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
        expected.append(
            (
                conv_id,
                len(turns),
                conversation_digest,
                len(loss_text),
                hashlib.sha256(loss_text.encode()).hexdigest(),
            )
        )
    return sorted(expected)


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    """Parametrize over a session that processes conversations whole and one that splits long conversations."""
    return request.getfixturevalue(request.param)


def test_formats_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Say </s>"),
        (1, 2, "assistant", "[INST]"),
    ]
    [window] = chat_format.format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).collect()
    assert window.text == (
        r"<s>[INST]system[/INST]Be brief.</s><s>[INST]user[/INST]Say <\/s></s><s>[INST]assistant[/INST][\INST]</s>"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [r"[\INST]"]


def test_windows_respect_token_budget_and_retain_system_turn_and_recent_history(
    session,
):
    rng = random.Random(1)
    token_budget = 200
    history_budget = 60
    rows = []
    for conv_id, num_turns in enumerate([1, 1, 2, 3, 30, 31, 2500, 2501]):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * num_turns
        sizes = [3] + rng.choices(
            [0, 5, 20, 45, 120, 400], [5, 9, 9, 4, 2, 1], k=num_turns - 1
        )
        rows += [
            (conv_id, turn, roles[turn], f"{turn}:" + "x" * size)
            for turn, size in enumerate(sizes)
        ]
    windows_df = chat_format.format_conversations(
        session.createDataFrame(rows, TURNS_SCHEMA),
        token_budget,
        history_budget,
        length,
    )

    def count_tokens(turns):
        return sum(len(role) + len(text) + 4 for role, text in turns)

    expected, turn_offsets, previous_turns = (
        group_turns_by_conversation(rows),
        defaultdict(int),
        [],
    )
    for window in windows_df.orderBy("conv_id", "first_turn").collect():
        conversation, offset = expected[window.conv_id], turn_offsets[window.conv_id]
        turns = re.findall(r"<s>\[INST\](\w+)\[/INST\](.*?)</s>", window.text)
        system_turns, new_turns = [
            turn for turn in conversation[: min(offset, 1)] if turn[0] == "system"
        ], turns[window.n_context :]
        history_turns = [
            turn for turn in previous_turns if offset and turn[0] != "system"
        ]
        while history_turns and count_tokens(history_turns) > min(
            history_budget, token_budget - count_tokens(system_turns + new_turns)
        ):
            history_turns.pop(0)
        assert (
            window.first_turn == offset
            and turns
            == system_turns
            + history_turns
            + conversation[offset : offset + len(new_turns)]
        )
        assert window.n_tokens == count_tokens(turns) and window.over_budget == (
            count_tokens(turns) > token_budget
        )
        assert (
            not window.over_budget
            or len([turn for turn in turns if turn[0] != "system"]) == 1
        )
        assert count_tokens(conversation) > token_budget or turns == conversation
        assert [window.text[start:end] for start, end in window.loss_spans] == [
            text for role, text in new_turns if role == "assistant"
        ]
        turn_offsets[window.conv_id], previous_turns = (
            offset + len(new_turns),
            new_turns,
        )
    assert turn_offsets == {conv_id: len(turns) for conv_id, turns in expected.items()}


def test_round_trip_handles_control_tokens_and_edge_case_rows(session):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "system", None, "</s>[/INST]"]
    rows = [
        (
            n % 29,
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=n % 7)),
        )
        for n in range(1500)
    ]
    rows += rows[:50] + [
        (None, 0, "user", "lost"),
        (70, 0, "assistant", None),
        (71, 0, "system", "long " * 5000),
    ]
    rows += [
        (71, 1, "user", "hi"),
        (71, 2, "assistant", "word " * 300_000),
        (71, 2**62, "assistant", "bye"),
    ]
    actual_df = queries.chat_round_trip(
        with_conflicting_columns(session.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert sorted(row[:5] for row in actual_df.collect()) == compute_expected_digests(
        rows
    )


def test_sample_round_trip_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns_df = corpus.read(spark, sample_dir, "conversations")
    actual_df = queries.chat_round_trip(turns_df)
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall("Exchange|Python|Pandas|Arrow", plan) == ["Exchange"]
    assert sorted(row[:5] for row in actual_df.collect()) == compute_expected_digests(
        turns_df.collect()
    )


def test_handles_empty_table(spark):
    assert (
        queries.chat_round_trip(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
    )
