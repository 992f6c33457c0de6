"""Reference-comparison and round-trip tests for chat windowing. All conversations are synthetic."""

import hashlib
import random

import pytest

from tallyhouse.llm.chat import (
    MARKER_TOKENS,
    format_windows,
    summarize_windows,
    parse_turns,
)
from tests.builders import make_df
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.builders import PYTHON_OPERATORS, with_conflicting_columns

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<text>",
    "<\\turn>",
    "<\\\\/turn>",
    "<",
    "\\",
    "turn>",
    "$1",
    "😀",
    " a",
    " b c\n",
]
BUDGET, HISTORY_TOKENS, HISTORY_TURNS = 40, 15, 2


def make_conversations(rng: random.Random) -> dict[int, list[tuple[str, str]]]:
    roles = ["user", "assistant", "assistant", "system", "<text>tool"]
    return {
        conv_id: [
            (
                rng.choice(roles),
                "".join(
                    rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 3, 9, 20, 99]))
                ),
            )
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate(
            [1] * 8 + [rng.randint(2, 30) for _ in range(30)] + [300]
        )
    }


def compute_expected_windows(
    turns: list[tuple[str, str]], section_turns: int
) -> list[list[tuple[str, str]]]:
    def count_tokens(window_turns: list[tuple[str, str]]) -> int:
        return sum(len(text.split()) + MARKER_TOKENS for _, text in window_turns)

    system_turns = turns[: turns[0][0] == "system"]
    windows = []
    for position, turn in list(enumerate(turns))[len(system_turns) :]:
        if (
            not windows
            or position % section_turns == 0
            or count_tokens([*windows[-1], turn]) > BUDGET
        ):
            history = turns[max(len(system_turns), position - HISTORY_TURNS) : position]
            while history and (
                count_tokens(history) > HISTORY_TOKENS
                or count_tokens([*system_turns, *history, turn]) > BUDGET
            ):
                del history[0]
            windows.append([*system_turns, *history])
        windows[-1].append(turn)
    return windows or [system_turns]


def compute_digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_window_repeats_system_turn_and_masks_history(spark):
    turns = [
        ("system", "be kind"),
        ("user", "hi"),
        ("assistant", "😀 </turn>"),
        ("user", "and?"),
        ("assistant", "bye"),
    ]
    windows_df = format_windows(
        make_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA),
        22,
        11,
    )
    first, second = sorted(windows_df.collect(), key=lambda window: window.window_no)
    assert second.text == (
        "<turn>system<text>be kind</turn>\n<turn>assistant<text>😀 <\\/turn></turn>\n"
        "<turn>user<text>and?</turn>\n<turn>assistant<text>bye</turn>\n"
    )
    targets = [
        [window.text[start : start + length] for start, length in window.loss_spans]
        for window in (first, second)
    ]
    assert targets == [["😀 <\\/turn>"], ["bye"]]
    assert (second.n_tokens, second.n_repeated, second.over_budget) == (22, 3, False)
    assert not any(
        operator in get_physical_plan(windows_df) for operator in PYTHON_OPERATORS
    )


@pytest.mark.parametrize("section_turns", [512, 7])
def test_windows_match_reference_and_round_trip(spark, section_turns):
    conversations = make_conversations(random.Random(section_turns))
    rows = [
        (conv_id, 10 * i - 7, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = with_conflicting_columns(make_df(spark, rows[::-1], TURN_SCHEMA))
    windows_df = format_windows(
        turns_df, BUDGET, HISTORY_TOKENS, HISTORY_TURNS, section_turns=section_turns
    )
    actual = collect_sorted_rows(
        windows_df.select(
            "conv_id",
            "section",
            "window_no",
            parse_turns(windows_df.text),
            "over_budget",
        )
    )
    expected = [
        (conv_id, window)
        for conv_id in conversations
        for window in compute_expected_windows(conversations[conv_id], section_turns)
    ]
    assert [(row[0], list(map(tuple, row[3]))) for row in actual] == expected
    assert {len(row[3]) for row in actual if row[4]} == {1, 2}
    assert [row[:-1] for row in collect_sorted_rows(summarize_windows(windows_df))] == [
        (conv_id, *compute_digests(conversations[conv_id])) for conv_id in conversations
    ]


def test_edge_case_turns_follow_documented_order(spark):
    long_text = "word " * 200_000
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 1, None, None)]
    rows += [(None, 2, "assistant", long_text)] * 2
    expected = [
        ("", ""),
        ("user", "b"),
        ("assistant", long_text),
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert summarize_windows(format_windows(make_df(spark, rows, TURN_SCHEMA))).first()[
        :-1
    ] == (None, *compute_digests(expected))
    assert (
        summarize_windows(format_windows(make_df(spark, [], TURN_SCHEMA))).collect()
        == []
    )
