"""Test conversation repair against an exhaustive search over edit sequences. All chat turns are synthetic."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pytest

from binderlake.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from binderlake.llm.turn_grammar import EditCosts, RepairParser, get_min_cost_repair
from tests.llm.corpora import prose, table
from tests.support import assert_same_rows, rows_of

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def reference_repair(
    turns: list[tuple[str, str, str | None]], costs: EditCosts = EditCosts()
) -> tuple[int, str, str]:
    """Return the cost, audit string and transcript of the minimum-cost repair of ``role, text, fault`` turns.

    Uses uniform-cost search over edit sequences, breaking ties by audit string.
    """
    frontier, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, role_codes, lines = heapq.heappop(frontier)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes) in visited
        ):
            continue
        visited.add((position, role_codes))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, "\n".join(lines)
        transitions = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            role, text, fault = turns[position]
            heapq.heappush(
                frontier,
                (cost + costs.delete, audit + "D", position + 1, role_codes, lines),
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                transitions += [
                    ("R", costs.rerole + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
                transitions += [("K", penalty, role, text)] if role else []
        for edit, edit_cost, role, text in transitions:
            next_state = (
                position + (edit != "I"),
                role_codes + role[0],
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(frontier, (cost + edit_cost, audit + edit, *next_state))


def reference_repair_report(rows: list[tuple]) -> list[tuple]:
    """Compute the expected ``build_repair_report`` output for ``conv_id, turn, role, text`` rows."""
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [], {
            turn for is_numbered, turn, *_ in conv_rows if is_numbered
        }
        for *_, role, text in sorted(conv_rows):
            stripped = text.strip(" \t\n\x0b\x0c\r")
            is_duplicate = (role, text) in [turn[:2] for turn in turns]
            fault_checks = {
                "blank": not stripped,
                "duplicate": is_duplicate,
                "truncated": not stripped.endswith(tuple(".!?")),
            }
            turns.append(
                (
                    role,
                    text,
                    next(
                        (fault for fault, applies in fault_checks.items() if applies),
                        None,
                    ),
                )
            )
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = (
            [turn[2] for turn in turns].count(fault)
            for fault in ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, transcript = reference_repair(turns)
        digest = sha256(transcript.encode()).hexdigest()
        report.append(
            (
                conv_id,
                gaps if gaps < 2**63 else None,
                *fault_counts,
                invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
    return report


def make_messy_rows(seed: int, lengths: list[int]) -> list[tuple]:
    """Generate malformed conversations of approximately the given lengths.

    Includes nulls, duplicate and missing turn numbers, invalid roles, and blank, truncated and duplicate texts.
    """
    rng, rows = Random(seed), []
    for conv_id, length in enumerate(lengths):
        for turn in range(length):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 8
                + [*ROLES.values(), "User", "usher", "", None]
            )
            text = rng.choice(
                [
                    f"{prose(rng.random(), 3)}{suffix}"
                    for suffix in (".", "!\n", "? ", ".", "", "é")
                ]
            )
            text = rng.choice([text] * 9 + ["Again.", " \t\x0b", " ", None])
            rows.append(
                (conv_id, rng.choice([2 * turn] * 12 + [turn, None]), role, text)
            )
    rows += rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=4, insert=1, truncated=0)]
)
def test_parser_minimizes_cost_and_breaks_ties_by_audit(costs):
    rng, parser = Random(0), RepairParser(costs)
    exhaustive_cases = (
        "".join(symbols)
        for length in (1, 2, 3)
        for symbols in product("suaoSUAOx", repeat=length)
    )
    random_cases = (
        "".join(rng.choices("suauauaoSUAx", k=rng.randint(4, 20))) for _ in range(150)
    )
    for symbols in (*exhaustive_cases, *random_cases):
        faults = (
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in symbols
        )
        turns = [
            (ROLES.get(symbol.lower()), "", fault)
            for symbol, fault in zip(symbols, faults)
        ]
        assert (
            get_min_cost_repair(parser.parse(symbols))
            == reference_repair(turns, costs)[:2]
        ), symbols


def test_hierarchical_parse_matches_single_chart_parse():
    rng = Random(1)
    single_chart_parser = RepairParser(EditCosts(), width=30)
    for width in (2, 3, 8):
        symbols = "".join(rng.choices("suaoSUAx", k=30))
        assert RepairParser(EditCosts(), width).parse(
            symbols
        ) == single_chart_parser.parse(symbols)


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "user", "Hello?"),
        (3, "user", "Hi there!"),
        (6, "user", "And the"),
        (7, "assistant", " "),
    ]
    repairs_df = repair_conversations(
        table(spark, SCHEMA, [(1, *turn) for turn in turns])
    )
    assert rows_of(build_repair_report(repairs_df).drop("repaired_sha256")) == [
        (1, 2, 1, 1, 1, 3, 7, "KKDRDD")
    ]
    assert rows_of(explode_repaired_turns(repairs_df)) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Hello?", "K", 1),
        (1, 2, "assistant", "Hi there!", "R", 3),
    ]


@pytest.mark.parametrize("section_bytes", [4 << 20, 7_000, 1])
def test_report_matches_reference_across_section_sizes(spark, section_bytes):
    rows = make_messy_rows(2, [*range(1, 14)] * 3 + [70])
    rows += [
        (None, 0, "user", "Whose?"),
        (None, None, None, None),
        (-1, 5, "user", prose("long", 30_000) + "."),
    ]
    rows += [(-2, 3, "user", "Same.")] * 40 + [
        (-3, -(2**63), "user", "First."),
        (-3, 2**63 - 1, "assistant", "Last."),
    ]
    repairs_df = repair_conversations(
        table(spark, SCHEMA, rows, partitions=3), section_bytes=section_bytes
    )
    assert_same_rows(build_repair_report(repairs_df), reference_repair_report(rows))


def test_sectioned_repair_matches_unsplit_repair_including_insertions(spark):
    turns_df = table(spark, SCHEMA, make_messy_rows(3, [2, 9, 200]))
    costs = EditCosts(rerole=3, delete=4, insert=1)
    unsplit_df, sectioned_df = (
        repair_conversations(turns_df, costs, size) for size in (4 << 20, 10_000)
    )
    expected = rows_of(explode_repaired_turns(unsplit_df))
    assert {
        (edit, text, source) for *_, text, edit, source in expected if edit == "I"
    } == {("I", "", None)}
    assert rows_of(explode_repaired_turns(sectioned_df)) == expected
    assert (
        max(len(audit.replace("I", "")) for (audit,) in rows_of(sectioned_df, "audit"))
        <= 10
    )
    assert_same_rows(build_repair_report(sectioned_df), build_repair_report(unsplit_df))


def test_empty_input_returns_empty_report(spark):
    assert build_repair_report(repair_conversations(table(spark, SCHEMA, []))).isEmpty()


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="inserting must cost"):
        EditCosts(insert=0)
