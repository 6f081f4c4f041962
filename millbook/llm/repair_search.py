"""Depth-first branch and bound search for the minimum-cost edits that make a conversation's roles alternate.

A search node consists of the number of turns consumed and a state that determines the next expected role. An edit
script (the *audit*) has one letter per edit: D (delete), I (insert), K (keep) or R (reassign the role).

The gap between the lower bound and the true cost grows with conversation length. Long conversations are therefore
solved in *segments*, last to first, and each segment's optimal costs tighten the bounds of the preceding one (Russian
doll search; Verfaillie et al., 1996).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

# Per-turn fault codes.
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"

_DELETE = 3
_INSERT = 2
_REROLE = 2
_TRUNCATION = 1
# Minimum cost that an edit adds on top of the turn's unavoidable cost.
_MIN_EDIT_COST = min(_DELETE - _TRUNCATION, _INSERT, _REROLE)

# The state is the role initial of the last repaired turn. Only the start state also accepts a system turn.
_START = ""
_NEXT_ROLE = {_START: "u", "s": "u", "u": "a", "a": "u"}
_ACCEPTING_STATES = (_START, "a")
_ROLES = {"u": "user", "a": "assistant"}


class RepairSearch:
    """Minimum-cost repair search for a conversation encoded as one role initial and one fault code per turn."""

    def __init__(self, initials: str, faults: str, segment_size: int = 64):
        self._initials = initials
        self._faults = faults
        self._stretch = segment_size
        self._bounds = self._suffix_bounds()
        # End boundary of the current segment (None for the last), and the optimal remaining cost from each state there.
        self._border: int | None = None
        self._beyond: dict[str, float] = {}
        # Smallest gap between those costs and their lower bounds.
        self._surplus = 0
        #: Number of nodes expanded by ``solve``.
        self.expanded = 0

    def solve(self) -> tuple[int, str]:
        """Return the minimum cost and its lexicographically smallest edit script. Neither depends on segment size."""
        self._border, self._surplus = None, 0
        boundaries = range(self._stretch, len(self._faults), self._stretch)
        upper_bound = self._dive(0, _START)[0] if boundaries else None
        solutions = []
        for boundary in reversed(boundaries):
            # A path with no user or assistant turn yet must have deleted all but at most one of the preceding turns.
            bounds, deletion_cost = self._bounds[boundary], _DELETE * (boundary - 1)
            states = [
                state
                for state in bounds
                if state in _ROLES or deletion_cost + bounds[state] <= upper_bound
            ]
            solutions.append({state: self._search(boundary, state) for state in states})
            self._border, self._beyond = boundary, {
                state: cost for state, (cost, _, _) in solutions[-1].items()
            }
            self._surplus = min(
                cost - bounds[state] for state, cost in self._beyond.items()
            )

        cost, audit, state = self._search(0, _START)
        audits = [audit]
        for best_by_state in reversed(solutions):
            _, audit, state = best_by_state[state]
            audits.append(audit)
        return cost, "".join(audits)

    def _search(self, position: int, state: str) -> tuple[int, str, str]:
        """Return a node's minimum remaining cost, the first optimal edit script to the boundary, and the state there.

        Branches are explored in lexicographic order, so later paths lose ties. A path is pruned unless it is strictly
        cheaper than any earlier path to the same node or to the end.
        """
        incumbent = self._dive(position, state)
        upper_bound = incumbent[0]
        min_cost_by_node: dict[tuple[int, str], int] = {}
        audit: list[str] = []
        stack = [("", 0, position, state, 0)]
        while stack:
            edit, cost, position, state, depth = stack.pop()
            lower_bound = cost + self._bound(position, state)
            if lower_bound > upper_bound or cost >= min_cost_by_node.get(
                (position, state), math.inf
            ):
                continue
            min_cost_by_node[position, state] = cost
            audit[depth:] = [edit]
            if self._is_settled(position, state):
                incumbent = min(incumbent, (lower_bound, "".join(audit), state))
                upper_bound = lower_bound - 1
                continue
            self.expanded += 1
            for edit, edit_cost, *node in reversed(self._branches(position, state)):
                stack.append((edit, cost + edit_cost, *node, depth + 1))
        return incumbent

    def replay(self, audit: str) -> Iterator[tuple[int | None, str | None]]:
        """Yield each repaired turn's original index (None if inserted) and new role (None if unchanged)."""
        position, state = 0, _START
        for edit in audit:
            if edit != "D":
                state = self._initials[position] if edit == "K" else _NEXT_ROLE[state]
                yield None if edit == "I" else position, (
                    None if edit == "K" else _ROLES[state]
                )
            position += edit != "I"

    def _is_settled(self, position: int, state: str) -> bool:
        return position == self._border or (
            position == len(self._faults) and state in _ACCEPTING_STATES
        )

    def _bound(self, position: int, state: str) -> float:
        """Return a lower bound on the remaining cost from a node.

        No edit reduces a suffix bound by more than its cost, so the gap at the boundary applies to all earlier nodes.
        """
        if position == self._border:
            return self._beyond.get(state, math.inf)
        return self._bounds[position][state] + self._surplus

    def _branches(self, position: int, state: str) -> list[tuple[str, int, int, str]]:
        """Return the valid edits in lexicographic order, as (edit, cost, next position, next state) tuples."""
        expected = _NEXT_ROLE[state]
        insert = ("I", _INSERT, position, expected)
        if position == len(self._faults):
            return [insert]
        branches = [("D", _DELETE, position + 1, state), insert]
        initial = self._initials[position]
        fault = self._faults[position]
        if fault not in (BLANK, DUPLICATE):
            penalty = _TRUNCATION * (fault == TRUNCATED)
            if initial == expected or (initial == "s" and state == _START):
                branches.append(("K", penalty, position + 1, initial))
            if initial != expected:
                branches.append(("R", _REROLE + penalty, position + 1, expected))
        return branches

    def _suffix_bounds(self) -> list[dict[str, int]]:
        """Compute a lower bound on the remaining cost for each position and state.

        Faults have an unavoidable cost. In addition, each role conflict needs an edit: a turn that is neither user nor
        assistant, two consecutive turns with the same role, or an unanswered final user turn. Conflicts that share no
        turn cannot be fixed by the same edit.
        """
        fault_cost, conflicts, conflicts_after = 0, 0, {"u": 1, "a": 0}
        bounds = [{_START: 0, "s": 2 * _INSERT, "u": _INSERT, "a": 0}]
        for initial, fault in zip(reversed(self._initials), reversed(self._faults)):
            if fault in (BLANK, DUPLICATE):
                fault_cost += _DELETE
            else:
                fault_cost += _TRUNCATION * (fault == TRUNCATED)
                new_conflicts = conflicts_after.get(initial, conflicts + 1)
                conflicts_after = {
                    role: conflicts + 1 if role == initial else new_conflicts
                    for role in conflicts_after
                }
                conflicts = new_conflicts
            user_bound, assistant_bound = (
                fault_cost + _MIN_EDIT_COST * conflicts_after[role] for role in "ua"
            )
            # The start state also expects a user turn, unless it keeps this system turn or deletes up to a later one.
            start_bound = min(assistant_bound, _DELETE + bounds[-1][_START])
            if initial == "s" and fault not in (BLANK, DUPLICATE):
                start_bound = min(
                    start_bound, _TRUNCATION * (fault == TRUNCATED) + bounds[-1]["s"]
                )
            bounds.append(
                {
                    _START: start_bound,
                    "s": assistant_bound,
                    "u": user_bound,
                    "a": assistant_bound,
                }
            )
        return bounds[::-1]

    def _dive(self, position: int, state: str) -> tuple[int, str, str]:
        """Find an initial incumbent by greedily taking the branch with the lowest bound, choosing the last on ties."""
        cost, audit = 0, []
        while not self._is_settled(position, state):
            # Two consecutive inserts return to the same node, so disallow a third to avoid an infinite loop.
            branches = [
                b
                for b in self._branches(position, state)
                if [*audit[-2:], b[0]] != ["I"] * 3
            ]
            edit, edit_cost, position, state = min(
                reversed(branches), key=lambda b: b[1] + self._bound(*b[2:])
            )
            cost += edit_cost
            audit.append(edit)
        return cost + self._bound(position, state), "".join(audit), state
