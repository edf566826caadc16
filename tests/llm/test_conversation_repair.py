"""Tests for conversation repair. All turns are synthetic, and most are deliberately corrupted."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest

from barvault.llm import edit_lattice as lattice
from barvault.llm.conversation_repair import TURNS_PER_BLOCK, ConversationRepair
from tests.llm.corpora import (
    make_df,
    generate_prose,
    split,
    to_sorted_tuples,
    with_colliding_columns,
)


def make_turns_df(spark, rows):
    types = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    return with_colliding_columns(make_df(spark, rows, **types))


def reference_repair(turns):
    """Repair `(role, text, fault)` turns by exhaustive search. Return the cost, audit and turns."""

    @cache
    def repair_suffix(pos, initials, n_inserted):
        if not re.fullmatch("s?(ua)*u?", initials):
            return None
        initials = re.sub("^s?(ua)+", "ua", initials)
        candidates = (
            [(0, "", ())] if pos == len(turns) and initials in ("", "ua") else []
        )
        edits = [
            (5, "I", [(new_role, "")])
            for new_role in ("user", "assistant")
            if n_inserted < 3
        ]
        for role, text, fault in turns[pos : pos + 1]:
            edits.append((2, "D", []))
            if fault in "-t":
                edits.append((5 * (fault == "t"), "K", [(role, text)]))
                edits += [
                    (1 + 5 * (fault == "t"), "R", [(x, text)])
                    for x in ("user", "assistant")
                ]
        for cost, edit, emitted in edits:
            prefix = initials + "".join(role[:1] or "?" for role, _ in emitted)
            if tail := repair_suffix(
                pos + (edit != "I"), prefix, (n_inserted + 1) * (edit == "I")
            ):
                candidates.append(
                    (
                        cost + tail[0],
                        edit + tail[1],
                        (*[(*x, edit) for x in emitted], *tail[2]),
                    )
                )
        return min(candidates, default=None)

    return repair_suffix(0, "", 0)


def brute_force(rows):
    """Return the expected report rows and repaired turn rows."""
    conversations = defaultdict(list)
    report = []
    repaired = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, raw_turns in conversations.items():
        turns, turn_numbers = [], {
            turn for has_turn, turn, _, _ in raw_turns if has_turn
        }
        for _, _, role, text in sorted(raw_turns):
            is_seen = any(earlier[:2] == (role, text) for earlier in turns)
            last_char = "".join(split(text))[-1:]
            fault = (
                "b"
                if not last_char
                else "d" if is_seen else "-" if last_char in ".!?" else "t"
            )
            turns.append((role, text, fault))
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [sum(turn[2] == fault for turn in turns) for fault in "bdt"]
        n_illegal = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, result = reference_repair(turns)
        report.append((conv_id, gaps, *fault_counts, n_illegal, cost, audit))
        repaired += [(conv_id, number, *turn) for number, turn in enumerate(result)]
    return report, repaired


def assert_matches_brute_force(spark, rows, block_turns=TURNS_PER_BLOCK):
    repair = ConversationRepair(make_turns_df(spark, rows), block_turns)
    expected_report, expected_turns = brute_force(rows)
    assert to_sorted_tuples(repair.report()) == to_sorted_tuples(expected_report)
    assert to_sorted_tuples(repair.turns()) == to_sorted_tuples(expected_turns)


@pytest.mark.parametrize(
    ("turns", "cost", "audit"),
    [
        ("", 0, ""),
        ("s- u- a-", 0, "KKK"),
        ("s-", 2, "D"),
        ("u- u-", 1, "KR"),
        ("u- at", 4, "DD"),
        ("u- u- a-", 2, "DKK"),
        ("s- u- ab", 4, "RRD"),
    ],
)
def test_min_cost_edits_match_known_examples(turns, cost, audit):
    assert lattice.find_min_cost_edits(
        turns.split(), lattice.START, lattice.FINISHED
    ) == (cost, audit)


def test_search_minimizes_cost_and_breaks_ties_lexicographically():
    turn_types = ["s-", "u-", "a-", "?-", "st", "ut", "at", "ub"]
    rng = random.Random(0)
    short_cases = [
        turns for size in range(5) for turns in product(turn_types, repeat=size)
    ]
    long_cases = [rng.choices(turn_types, k=rng.randrange(5, 40)) for _ in range(200)]
    for turns in short_cases + long_cases:
        expected = reference_repair([(role, "", fault) for role, fault in turns])
        assert (
            lattice.find_min_cost_edits(turns, lattice.START, lattice.FINISHED)
            == expected[:2]
        )


@pytest.mark.parametrize("block_turns", [1, 4, TURNS_PER_BLOCK])
def test_repairs_match_brute_force_for_any_block_size(
    spark, many_partitions, block_turns
):
    rng, rows = random.Random(0), []
    for conv_id in range(120):
        for turn in range(200 if conv_id == 7 else rng.randrange(14)):
            expected_role = ["user", "assistant"][turn % 2]
            role = rng.choice(
                [expected_role] * 6 + ["user", "assistant", "system", "tool"]
            )
            text = rng.choice(
                [f"Turn {turn}."] * 6 + ["Again! \n", " \t", f"Cut {turn}", None]
            )
            rows += [(conv_id, turn, role, text)] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
    rng.shuffle(rows)
    assert_matches_brute_force(spark, rows, block_turns)


@pytest.mark.parametrize("block_turns", [1, TURNS_PER_BLOCK])
def test_handles_edge_case_rows(spark, block_turns):
    rows = [
        (None, 1, "user", "Who?"),
        (None, None, "system", "Be brief."),
        (None, 5, None, generate_prose(1, 100_000) + "."),
        (1, None, "user", "Tied, so second."),
        (1, None, "assistant", "Tied, so first."),
        *[(2, 0, "user", "Many times.")] * 30,
        (2, -(2**62), "unnamed", "Not a space: .\xa0"),
        (3, 0, None, None),
    ]
    assert_matches_brute_force(spark, rows, block_turns)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])
