"""Find the minimum-cost edits that make a conversation's role order valid, using iterative-deepening A* (Korf, 1985).

A valid conversation is either empty, or an optional system turn followed by alternating user and assistant turns,
ending with the assistant. An edit script (``audit``) has one letter per edit: Delete, Insert, Keep or Rerole. Each
state expects exactly one role, so the script also determines the role of every inserted or reassigned turn.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple

# The state records the previous turn: none, system, user or assistant.
STATES = START, PRIMED, ASKED, ANSWERED = range(4)
EXPECTED_ROLES = ("user", "user", "assistant", "user")

DELETE = 3
INSERT = 2
KEEP = 0
REROLE = 2
LEFT_TRUNCATED = 1
FATAL_DEFECTS = ("blank", "duplicate")


class Step(NamedTuple):
    """A turn as input to the search: the first letter of its role, and its defect, if any."""

    initial: str
    fault: str | None

    @property
    def least_cost(self) -> int:
        return (
            DELETE
            if self.fault in FATAL_DEFECTS
            else LEFT_TRUNCATED if self.fault else 0
        )


class Route(NamedTuple):
    audit: str
    cost: int


def next_state(state: int, role_initial: str) -> int | None:
    """Return the state after a turn with the given role, or None if that role is not allowed next."""
    if role_initial == EXPECTED_ROLES[state][0]:
        return ANSWERED if state == ASKED else ASKED
    return PRIMED if (state, role_initial) == (START, "s") else None


class RouteSearch:
    """Search for edit paths that complete a conversation or, for a segment of one, reach ``end_state``.

    A path through a segment stops at its last turn. Any later insertions belong to the next segment.
    """

    def __init__(self, steps: Sequence[Step], end_state: int | None = None):
        self._steps, self._end = steps, end_state
        self._unavoidable = [
            *accumulate((step.least_cost for step in reversed(steps)), initial=0)
        ][::-1]
        # Transposition table: maps each failed (position, state) to a lower bound on its remaining cost.
        self._failed: dict[tuple[int, int], float] = {}

    def cheapest(self, state: int = START) -> Route | None:
        """Return the minimum-cost path from ``state``, breaking ties in ASCII order, or None if no path exists.

        Edits are tried in that order and the bound never exceeds the minimum cost, so the first path found is optimal.
        """
        while (bound := self._estimate(0, state)) < inf:
            if (edit_script := self._within(0, state, bound)) is not None:
                return Route(edit_script, bound)
        return None

    def _within(self, position: int, state: int, budget: int) -> str | None:
        if self._estimate(position, state) > budget:
            return None
        if position == len(self._steps) and (
            state in (START, ANSWERED) if self._end is None else state == self._end
        ):
            return ""
        lower_bound = inf
        for edit, cost, new_state in self._edits(position, state):
            new_position = position + (edit != "I")
            if (
                remaining_edits := self._within(new_position, new_state, budget - cost)
            ) is not None:
                return edit + remaining_edits
            lower_bound = min(
                lower_bound, cost + self._estimate(new_position, new_state)
            )
        self._failed[position, state] = lower_bound
        return None

    def _estimate(self, position: int, state: int) -> float:
        """Return a lower bound on the remaining cost (an admissible heuristic)."""
        if (position, state) in self._failed:
            return self._failed[position, state]
        if self._end in (START, PRIMED):
            # These states are only reachable by deleting every turn except, at most, one system turn.
            return (
                inf
                if state > self._end
                else DELETE * max(len(self._steps) - position - (state != self._end), 0)
            )
        return self._unavoidable[position]

    def _edits(self, position: int, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield (edit, cost, resulting state) for each allowed edit, in ASCII order."""
        step = self._steps[position] if position < len(self._steps) else None
        expected_state = next_state(state, EXPECTED_ROLES[state][0])
        if step:
            yield "D", DELETE, state
        if step or self._end is None:
            yield "I", INSERT, expected_state
        if step and step.fault not in FATAL_DEFECTS:
            if (state_if_kept := next_state(state, step.initial)) is not None:
                yield "K", KEEP + step.least_cost, state_if_kept
            yield "R", REROLE + step.least_cost, expected_state
