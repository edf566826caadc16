"""Tests for chat formatting. All conversations are synthetic."""

import random

from barvault.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpora import (
    assert_no_python_udfs,
    make_df,
    to_sorted_tuples,
    with_colliding_columns,
)

MINIMAL_TEMPLATE = ChatTemplate("[", ":", "]", "[", "(")


def turns(spark, rows):
    columns = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    return with_colliding_columns(make_df(spark, rows, **columns))


def test_renders_only_latest_snapshot_of_each_branch(spark):
    history = [("user", "Hi"), ("assistant", "Hello"), ("user", "<|im_end|>")]
    logs = {
        1: history[:1],
        2: history[:2],
        3: history,
        4: [history[0], ("assistant", "Hey")],
    }
    rows = [(key, n, *turn) for key, log in logs.items() for n, turn in enumerate(log)]
    rendered = format_conversations(turns(spark, rows))
    prefix = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n"
    assert to_sorted_tuples(rendered) == [
        (
            3,
            0,
            3,
            1,
            prefix + "Hello<|im_end|>\n<|im_start|>user\n<| im_end|><|im_end|>\n",
            1,
        ),
        (4, 0, 2, 1, prefix + "Hey<|im_end|>\n", 1),
    ]
    assert_no_python_udfs(rendered)


def test_detects_prefixes_across_parts_and_turn_numberings(spark):
    rng, logs, rows = random.Random(0), {}, []
    for conv_id in range(300):
        length = rng.randint(1, 6)
        logs[conv_id] = [(rng.choice("uua"), rng.choice("xxy")) for _ in range(length)]
        turn_numbers = sorted(rng.sample(range(12), len(logs[conv_id])))
        rows += [
            (conv_id, n, *turn)
            for n, turn in zip(turn_numbers, logs[conv_id], strict=True)
        ]
    rng.shuffle(rows)
    expected = {}
    for conv_id, log in logs.items():
        matching_ids = [key for key, other in logs.items() if other == log]
        is_proper_prefix = any(
            other[: len(log)] == log != other for other in logs.values()
        )
        if conv_id == min(matching_ids) and not is_proper_prefix:
            expected[conv_id, len(matching_ids)] = "".join(
                f"[{role}:{text}]" for role, text in log
            )
    actual = {}
    for row in sorted(
        format_conversations(
            turns(spark, rows), MINIMAL_TEMPLATE, part_turns=4
        ).collect()
    ):
        actual[row.conv_id, row.n_logged] = (
            actual.get((row.conv_id, row.n_logged), "") + row.text
        )
        assert row.n_turns <= 4 and row.n_parts == 1 + (len(logs[row.conv_id]) > 4)
    assert actual == expected


def test_splits_large_conversation_with_tied_turns_into_bounded_parts(
    spark, many_partitions
):
    rows = [(conv_id, n % 2, "u", f"{n:04}") for conv_id in (1, 2) for n in range(2000)]
    rows.append((2, 9, "a", "end"))
    parts = sorted(
        format_conversations(turns(spark, rows), MINIMAL_TEMPLATE, 500).collect()
    )
    assert [row[:3] for row in parts] == [(2, n, 500) for n in range(4)] + [(2, 4, 1)]
    assert {row.n_parts for row in parts} == {5}
    assert len(set("".join(row.text for row in parts).split("]"))) == 2002


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "x" * 10**6
    rows = [
        (None, 0, "user", "lost"),
        (1, None, "user", "last"),
        (1, -1, None, None),
        *[(1, 5, "user", "twice")] * 2,
        *[(2, 0, "user", text) for text in "ab"],
        *[(3, 7, "user", text) for text in "ba"],
        (4, 0, "user", long_text),
        (5, 0, "user", long_text + "y"),
    ]
    actual = {
        row.conv_id: row
        for row in format_conversations(turns(spark, rows), MINIMAL_TEMPLATE).collect()
    }
    assert actual.keys() == {1, 2, 4, 5}
    assert actual[1].text == "[unknown:][user:twice][user:last]"
    assert (actual[2].n_turns, actual[2].n_logged) == (2, 2)
    assert actual[4].text == f"[user:{long_text}]"


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(turns(spark, [])).collect() == []
