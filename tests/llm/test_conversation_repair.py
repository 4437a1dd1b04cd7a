"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest
import regex

from firmatlas.llm.conversation_repair import repair_conversations, build_repair_report
from firmatlas.llm.repair_tables import RepairTables
from tests.llm.corpus import with_conflicting_columns
from tests.support import as_dicts, assert_same_rows

VALID_ROLE_PATTERN = regex.compile("(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_min_cost_repair(
    turns: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Find the cheapest edit sequence that makes (role, text, fault) turns match the role pattern; ties break alphabetically."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not VALID_ROLE_PATTERN.fullmatch(initials, partial=True)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(turns) and VALID_ROLE_PATTERN.fullmatch(initials):
            return cost, audit, repaired
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in turns[position : position + 1]:
            edits.append((2, "D", 1, []))
            if fault not in ("blank", "duplicate"):
                penalty = 5 * (fault == "truncated")
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + 1, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op_code, consumed, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op_code,
                    position + consumed,
                    (*repaired, *added),
                ),
            )


def brute_force_report(conv_id: int | None, rows: list[tuple]) -> dict:
    """Compute the expected repair report for one conversation's (turn, role, text) rows."""
    filled_rows = [(turn, role or "", text or "") for turn, role, text in rows]
    turns, seen = [], set()
    for _, role, text in sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        faults = {
            "blank": not re.search(r"[^ \t-\r]", text),
            "duplicate": (role, text) in seen,
            "truncated": not re.search(r"[.!?][ \t-\r]*\Z", text),
        }
        turns.append((role, text, next(filter(faults.get, faults), None)))
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(turns)
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            fault: sum(turn[2] == fault for turn in turns)
            for fault in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }


def random_noisy_turns(rng: random.Random, num_turns: int) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [None, "", " \n", "Again.", "\xa0", "ünï?\t", "cut off"]
    return [
        (
            rng.choice([None, *[rng.randrange(2 * num_turns)] * 9]),
            rng.choice(roles),
            rng.choice([*texts, *[f"Text {number}{rng.choice('.!?,')}"] * 12]),
        )
        for number in range(num_turns)
    ]


def test_lookup_tables_match_brute_force_on_short_and_long_conversations():
    rng = random.Random(1)
    repair_tables = RepairTables()
    turn_by_symbol = [
        (role, "", fault) for fault in (None, "truncated") for role in "tsua"
    ] + [("u", "", "blank")]
    cases = [
        symbols for length in range(4) for symbols in product(range(9), repeat=length)
    ]
    for symbols in cases + [
        rng.choices(range(9), k=rng.randint(4, 18)) for _ in range(1_500)
    ]:
        assert (
            repair_tables.repair("".join(map(str, symbols)))[:2]
            == find_min_cost_repair([turn_by_symbol[symbol] for symbol in symbols])[:2]
        )


@pytest.mark.parametrize("part_turns", [1_024, 9])
def test_report_matches_brute_force_regardless_of_part_size(spark, part_turns):
    rng = random.Random(2)
    conversations = {
        conv_id: random_noisy_turns(rng, rng.randint(1, 12)) for conv_id in range(150)
    }
    conversations |= {
        None: random_noisy_turns(rng, 30),
        -1: random_noisy_turns(rng, 400),
        -2: [(1, "user", "Same.")] * 40,
    }
    conversations |= {
        -3: [(None, None, None)],
        -4: [(0, "user", "long " * 300_000 + "?"), (1, "assistant", "Yes.")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    rng.shuffle(rows)
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).repartition(3),
        "part",
        "talk",
        "rows",
        "cost",
    )
    repaired_df = repair_conversations(turns_df, part_turns)
    assert_same_rows(
        build_repair_report(repaired_df),
        [brute_force_report(*conversation) for conversation in conversations.items()],
    )
    assert (
        max(
            len(row["audit"].replace("I", ""))
            for row in as_dicts(repaired_df.select("audit"))
        )
        <= part_turns
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (2, "user", "Hello."),
        (5, "user", "A"),
    ]
    (row,) = as_dicts(
        repair_conversations(
            spark.createDataFrame([(7, *turn) for turn in turns], SCHEMA)
        )
    )
    assert [tuple(turn.values()) for turn in row.pop("turns")] == [
        *turns[:2],
        (2, "assistant", "Hello."),
    ]
    expected_metrics = {
        "gaps": 2,
        "blank": 0,
        "duplicate": 1,
        "truncated": 1,
        "illegal": 3,
        "cost": 5,
    }
    assert row == {
        "conv_id": 7,
        "part": 0,
        "is_whole": True,
        **expected_metrics,
        "audit": "KKDRD",
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        as_dicts(
            build_repair_report(repair_conversations(spark.createDataFrame([], SCHEMA)))
        )
        == []
    )
