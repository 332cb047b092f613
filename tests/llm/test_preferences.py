"""Test preference formatting against a pure-Python renderer. All chat turns are synthetic."""

import re

import pytest

from reeltally.llm.preferences import format_preferences
from tests.llm.helpers import physical_plan, table

OPENING = [(0, "system", "Be brief."), (1, "user", "Hi 🙂"), (2, "assistant", "Hello.")]
LONG = [(n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(23)]
ODD = [
    (None, "user", "last"),
    (0, None, None),
    (1, "user", "b"),
    *[(1, "user", "a")] * 2,
]
PAIRS = {
    1: (
        [*OPENING, (3, "assistant", "Güt"), (4, "user", "?"), (5, "assistant", "")],
        OPENING,
    ),
    2: (OPENING, [(10 * turn, role, text) for turn, role, text in OPENING]),
    3: (OPENING, [(0, "user", "Be brief."), *OPENING[1:]]),
    4: (OPENING, []),
    5: ([], OPENING),
    6: (LONG, [*LONG[:9], (9, "assistant", "x" * 200_000), *LONG[10:]]),
    7: (LONG[:8], LONG),
    None: (ODD, [*ODD[1:4], (2, "assistant", None)]),
}


def side(spark, side_index, pairs=PAIRS):
    rows = [
        (conv_id, *turn) for conv_id, pair in pairs.items() for turn in pair[side_index]
    ]
    return table(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def in_order(turns):
    unique_turns = {
        (n is None, n, role or "unknown", text or "") for n, role, text in turns
    }
    return [turn[2:] for turn in sorted(unique_turns)]


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [1_000, 4])
def test_prompts_completions_and_masks(spark, turns_per_part):
    formatted_df = format_preferences(
        side(spark, 0), side(spark, 1), turns_per_part=turns_per_part
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(formatted_df))
    rows = formatted_df.orderBy("part").collect()
    for conv_id, pair in PAIRS.items():
        parts = [row for row in rows if row.conv_id == conv_id]
        chosen, rejected = map(in_order, pair)
        n_common = [*(a == b for a, b in zip(chosen, rejected)), False].index(False)
        assert len(parts) == -(-max(len(chosen), len(rejected)) // turns_per_part)
        assert sum(part.n_prompt_turns for part in parts) == n_common
        assert "".join(part.prompt for part in parts) == render_turns(chosen[:n_common])
        for name, turns in {
            "chosen": chosen[n_common:],
            "rejected": rejected[n_common:],
        }.items():
            assert "".join(part[name] for part in parts) == render_turns(turns)
            loss_spans = [
                part[name][start:end]
                for part in parts
                for start, end in part[f"{name}_mask"]
            ]
            assert loss_spans == [
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            ]


def test_empty_tables(spark):
    assert format_preferences(side(spark, 0, {}), side(spark, 1, {})).isEmpty()
