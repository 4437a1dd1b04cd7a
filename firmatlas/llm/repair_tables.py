"""Find minimum-cost edits that make roles alternate, using Four Russians lookup tables (Masek and Paterson, 1980).

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. This defines a
four-state automaton. A cost vector holds the cost of completing the conversation from each state. After subtracting
the minimum there are only a few dozen distinct vectors, so the effect of any block of turns on any vector can be
precomputed.

A backward pass does the lookups from the last block to the first. The traceback then runs forward, expanding each block
into its turns. It knows the exact remaining cost at every turn, so it can break ties lexicographically as it goes.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# Each turn is encoded as one decimal digit: the 1-based index of its role in ROLE_INITIALS (0 for other roles), plus 4
# if it is truncated. WORTHLESS marks a turn that must be deleted, and NO_TURN pads the last block.
ROLE_INITIALS = "sua"
TRUNCATED, WORTHLESS, NO_TURN = 4, 8, 9

TURNS_PER_BLOCK = 4

# A state is the digit of the previous role, or 0 at the start. The end-of-conversation cost vector has index 0.
START, SYSTEM, USER, ASSISTANT = _STATES = range(4)
AT_END = 0

_ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
_EXPECTED_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_CLOSING_ROLES = {
    START: (),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}


class RepairStep(NamedTuple):
    """The edits that consume one turn, their cost and the state after each. All edits but the last are insertions."""

    audit: str
    cost: int
    states: tuple[int, ...]


class Repair(NamedTuple):
    """An edit script, its cost and the resulting turns.

    Each turn is a pair of its input index (None if inserted) and its new role (None if unchanged).
    """

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


class RepairTables:
    """Lookup tables for conversation repair. Each task builds them lazily, which takes a few milliseconds."""

    def repair(
        self,
        encoded_turns: str,
        state: int = START,
        vector_id: int = AT_END,
        is_final: bool = True,
    ) -> Repair:
        """Return the minimum-cost repair of a segment of turns, given its entry state and the cost vector after it."""
        (vectors, prev_vector, _), (block_prev_vector, block_added_cost) = (
            self._turn_tables,
            self._block_tables,
        )
        blocks = _split_into_blocks(encoded_turns)
        vector_stack = [vector_id]
        cost = 0
        for block in map(int, reversed(blocks)):
            cost += block_added_cost.item(block, vector_stack[-1])
            vector_stack.append(block_prev_vector.item(block, vector_stack[-1]))
        cost += vectors[vector_stack.pop()][state]

        audit, turns, turn_index = [], [], 0
        for block in blocks:
            symbols = [int(digit) for digit in block.rstrip(str(NO_TURN))]
            turn_vector_stack = [vector_stack.pop()]
            for symbol in symbols[:0:-1]:
                turn_vector_stack.append(prev_vector[symbol][turn_vector_stack[-1]])
            for symbol in symbols:
                move = self._best_moves[symbol][turn_vector_stack.pop()][state]
                audit.append(move.audit)
                for edit, state in zip(move.audit, move.states):
                    if edit != DELETE:
                        turns.append(
                            (
                                None if edit == INSERT else turn_index,
                                None if edit == KEEP else _ROLE_NAMES[state],
                            )
                        )
                turn_index += 1
        if not is_final:
            return Repair(cost - vectors[vector_id][state], "".join(audit), turns)
        closing_turns = [(None, _ROLE_NAMES[role]) for role in _CLOSING_ROLES[state]]
        return Repair(
            cost, "".join(audit) + INSERT * len(closing_turns), turns + closing_turns
        )

    def passage(self, encoded_turns: str) -> np.ndarray:
        """Return the transition table of a segment of turns, which is all that adjacent segments need from it.

        There is one row per cost vector after the segment. Each row holds the exit state for every entry state,
        followed by the index of the cost vector before the segment.
        """
        prev_vector = self._block_tables[0]
        transitions = []
        for block in map(int, _split_into_blocks(encoded_turns)):
            transitions.append(
                np.column_stack([self._block_exits[block], prev_vector[block]])
            )
        return compose_transitions(transitions)

    @cached_property
    def _turn_tables(
        self,
    ) -> tuple[list[tuple[int, ...]], list[list[int]], list[list[int]]]:
        """The reachable cost vectors, plus previous-vector and added-cost tables indexed by symbol and next vector."""
        vectors = [
            tuple(EDIT_COSTS[INSERT] * len(_CLOSING_ROLES[state]) for state in _STATES)
        ]
        prev_vector, added_cost = ([[] for _ in range(NO_TURN + 1)] for _ in range(2))
        for costs_after in vectors:
            for symbol, moves_by_state in enumerate(self._moves):
                costs = [
                    min(move.cost + costs_after[move.states[-1]] for move in moves)
                    for moves in moves_by_state
                ]
                costs_before = tuple(cost - min(costs) for cost in costs)
                if costs_before not in vectors:
                    vectors.append(costs_before)
                prev_vector[symbol].append(vectors.index(costs_before))
                added_cost[symbol].append(min(costs))
        return vectors, prev_vector, added_cost

    @cached_property
    def _block_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The previous-vector and added-cost tables for blocks, indexed by the block's digits read as an integer."""
        prev_vector, added_cost = turn_prev_vector, turn_added_cost = [
            np.array(table, np.uint8) for table in self._turn_tables[1:]
        ]
        for _ in range(TURNS_PER_BLOCK - 1):
            prev_vector, added_cost = np.vstack(
                turn_prev_vector[:, prev_vector]
            ), np.vstack(turn_added_cost[:, prev_vector] + added_cost)
        return prev_vector, added_cost

    @cached_property
    def _block_exits(self) -> np.ndarray:
        """The exit state of each block, indexed by block, next cost vector and entry state."""
        turn_prev_vector = np.array(self._turn_tables[1])
        exits_by_symbol = [
            [[move.states[-1] for move in moves] for moves in by_vector]
            for by_vector in self._best_moves
        ]
        exits = turn_exits = np.array(exits_by_symbol, np.uint8)
        for _ in range(TURNS_PER_BLOCK - 1):
            exits = np.vstack(
                np.take_along_axis(
                    turn_exits[None], exits[:, turn_prev_vector], axis=-1
                )
            )
        return exits

    @cached_property
    def _moves(self) -> list[list[list[RepairStep]]]:
        """The candidate moves, indexed by symbol and state and sorted lexicographically by edit script."""
        return [
            [sorted(_moves(symbol, state)) for state in _STATES]
            for symbol in range(NO_TURN + 1)
        ]

    @cached_property
    def _best_moves(self) -> list[list[list[RepairStep]]]:
        """The minimum-cost move, indexed by symbol, next cost vector and state. Ties are broken lexicographically."""

        def select_best_move(
            moves: list[RepairStep], costs_after: tuple[int, ...]
        ) -> RepairStep:
            return min(moves, key=lambda move: move.cost + costs_after[move.states[-1]])

        return [
            [
                [select_best_move(moves, costs_after) for moves in moves_by_state]
                for costs_after in self._turn_tables[0]
            ]
            for moves_by_state in self._moves
        ]


def as_passage(stored: bytes) -> np.ndarray:
    """Deserialize a transition table from bytes."""
    return np.frombuffer(stored, np.uint8).reshape(-1, len(_STATES) + 1)


def compose_transitions(transitions: Sequence[np.ndarray]) -> np.ndarray:
    """Compose the transition tables of consecutive segments into a single table."""
    composed, *remaining = transitions
    for transition in remaining:
        composed = composed[transition[:, -1]]
        composed[:, :-1] = transition[
            np.arange(len(transition))[:, None], composed[:, :-1]
        ]
    return composed


def iter_boundary_states(
    transitions: Sequence[np.ndarray], state: int, vector_id: int
) -> Iterator[tuple[int, int]]:
    """Yield the entry state and next cost vector of each consecutive segment, given those of the whole sequence."""
    vector_ids = [vector_id]
    for transition in transitions[:0:-1]:
        vector_ids.append(transition.item(vector_ids[-1], -1))
    for transition, next_vector_id in zip(transitions, reversed(vector_ids)):
        yield state, next_vector_id
        state = transition.item(next_vector_id, state)


def _split_into_blocks(encoded_turns: str) -> list[str]:
    return [
        encoded_turns[start : start + TURNS_PER_BLOCK].ljust(
            TURNS_PER_BLOCK, str(NO_TURN)
        )
        for start in range(0, len(encoded_turns), TURNS_PER_BLOCK)
    ]


def _moves(symbol: int, state: int) -> Iterator[RepairStep]:
    """Yield the candidate moves that consume one turn.

    At most one insertion precedes the turn, because a second would only return to the originally expected role.
    """
    if symbol == NO_TURN:
        yield RepairStep("", 0, (state,))
        return
    role = symbol % TRUNCATED
    penalty = TRUNCATED_COST * (symbol >= TRUNCATED)
    for inserted_roles, current_state in (
        ((), state),
        ((_EXPECTED_NEXT_ROLE[state],), _EXPECTED_NEXT_ROLE[state]),
    ):
        next_state_by_edit = (
            {DELETE: current_state}
            if symbol == WORTHLESS
            else {DELETE: current_state, REROLE: _EXPECTED_NEXT_ROLE[current_state]}
        )
        if role == _EXPECTED_NEXT_ROLE[current_state] or (current_state, role) == (
            START,
            SYSTEM,
        ):
            next_state_by_edit[KEEP] = role
        for edit, next_state in next_state_by_edit.items():
            audit = INSERT * len(inserted_roles) + edit
            yield RepairStep(
                audit,
                sum(map(EDIT_COSTS.get, audit)) + penalty * (edit != DELETE),
                (*inserted_roles, next_state),
            )
