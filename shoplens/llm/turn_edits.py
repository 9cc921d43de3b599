"""The cheapest edits that make a conversation alternate between user and assistant.

A conversation is valid if it is empty, or an optional system turn and then pairs of a
user and an assistant turn. What is left to do after a turn depends only on the last
role so far, one of four states. A turn's edits are a table of costs from state to
state; tables chain by adding costs and taking the least (min-plus). Equal turns in a
row are one run, and powers of two of its table, computed once, carry the costs from
the end of a run of any length to its start.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

Costs = tuple[float, ...]  # one for each state

NEVER = float("inf")
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # whose turn comes after each state
AT_END = ("", "II", "I", "")  # what completes a conversation that stops in each state
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

ROLES = " sua"  # initials; a blank for any other role
SOUND, CUT_OFF, USELESS = range(3)  # a useless turn must go


def symbol(initial: str, fault: int) -> int:
    """A turn as one byte: its role's initial and its fault."""
    return 3 * max(ROLES.find(initial or " "), 0) + fault


@lru_cache(maxsize=None)
def ways(turn: int, state: int) -> tuple[tuple[int, str, int], ...]:
    """``cost, edits, new state`` of all that may be done at a turn in ``state``."""
    role, fault = divmod(turn, 3)
    found = []
    for inserted in range(3):  # a third insertion would only repeat the first
        price, edits, expected = INSERT * inserted, "I" * inserted, NEXT[state]
        found.append((price + DELETE, edits + "D", state))
        if fault != USELESS:
            price += TRUNCATED * (fault == CUT_OFF)
            found.append((price + REROLE, edits + "R", expected))
            if role == expected or (role == SYSTEM and state == START):
                found.append((price + KEEP, edits + "K", role))
        state = expected
    return tuple(found)


@lru_cache(maxsize=None)
def power(turn: int, doublings: int) -> tuple[Costs, ...]:
    """The least cost from state to state over 2 ** ``doublings`` turns of one kind."""
    if not doublings:
        return tuple(tuple(min((cost for cost, _, new in ways(turn, old) if new == end), default=NEVER) for end in STATES) for old in STATES)
    half = power(turn, doublings - 1)
    return tuple(tuple(min(half[old][mid] + half[mid][end] for mid in STATES) for end in STATES) for old in STATES)


@lru_cache(maxsize=1 << 16)
def before_run(turn: int, count: int, after: Costs) -> tuple[float, Costs]:
    """What is left to pay in each state before ``count`` equal turns, given the same after them.

    The least of these comes apart from the others, so that few different ones turn up.
    """
    for doublings in range(count.bit_length()):
        if count >> doublings & 1:
            after = tuple(min(cost + left for cost, left in zip(row, after)) for row in power(turn, doublings))
    least = min(after)
    return least, tuple(cost - least for cost in after)


@lru_cache(maxsize=1 << 16)
def choose(turn: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits at a turn, the first in ASCII order among equals, and the state that they lead to."""
    _, edits, new = min((cost + after[new], edits, new) for cost, edits, new in ways(turn, state))
    return edits, new


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost to repair a conversation and its edits: D(elete), I(nsert), K(eep) and R(erole)."""
    runs = [(turn, sum(1 for _ in equal)) for turn, equal in groupby(turns)]
    total, after = 0, tuple(float(INSERT * len(edits)) for edits in AT_END)
    behind = []
    for turn, count in reversed(runs):
        behind.append(after)
        least, after = before_run(turn, count, after)
        total += least
    total += after[START]
    state, audit = START, []
    for (turn, count), after in zip(runs, reversed(behind)):
        for left in range(count - 1, -1, -1):
            edits, state = choose(turn, state, before_run(turn, left, after)[1])
            audit.append(edits)
    return int(total), "".join(audit) + AT_END[state]
