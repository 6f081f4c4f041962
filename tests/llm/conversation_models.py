"""Pure-Python reference implementations used to verify the conversation operators."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def create_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Group rows by conversation ID into sorted lists of ``(turn, role, text)``."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in conversations.items()
    }


def build_reference_trie(
    conversations: Iterable[tuple[int | None, Sequence[tuple]]],
) -> list[tuple]:
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations:
        path = tuple(turn[-2:] for turn in turns)
        terminal_ids[path] += [] if conv_id is None else [conv_id]
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]] |= {path[: depth + 1]} - {path[:depth]}

    def min_conv_id(node: tuple) -> int | None:
        return min(set(members[node]) - {None}, default=None)

    n_leaves, words_saved, nodes = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        n_leaves[node] = sum(n_leaves[child] for child in children[node]) or 1
        words_saved[node] = (
            sum(words_saved[child] for child in children[node])
            + (len(members[node]) - 1) * n_words
        )
        position = (
            min_conv_id(node),
            len(node),
            min_conv_id(node[:-1]) if node else None,
        )
        digest = sha256(",".join(map(str, sorted(terminal_ids[node]))))
        nodes.append(
            (
                *position,
                len(members[node]),
                len(children[node]),
                n_leaves[node],
                words_saved[node],
                digest,
            )
        )
    return sorted(nodes, key=repr)


def find_reference_faults(turns: Sequence[tuple]) -> str:
    faults, seen = "", set()
    for _, role, text in turns:
        non_space = re.findall(r"[^\x20\x09-\x0D]", text)
        faults += (
            "b"
            if not non_space
            else "d" if (role, text) in seen else "-" if non_space[-1] in ".!?" else "t"
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: Sequence[tuple], faults: str
) -> tuple[int, str, tuple[str, ...]]:
    """Return the minimum cost, audit string and repaired lines, using backward dynamic programming over the turns."""
    best = {
        "": (0, "", ()),
        "a": (0, "", ()),
        "u": (2, "I", ("assistant:",)),
        "s": (4, "II", ("user:", "assistant:")),
    }

    def prepend_edit(suffix: tuple, cost: int, edit: str, *lines: str) -> tuple:
        return cost + suffix[0], edit + suffix[1], (*lines, *suffix[2])

    for (_, role, text), fault in reversed(list(zip(turns, faults))):
        candidates = {state: [prepend_edit(best[state], 3, "D")] for state in best}
        for state in candidates if fault in "-t" else ():
            for edit, cost, new_role in (
                ("K", 0, role),
                ("R", 2, "user"),
                ("R", 2, "assistant"),
            ):
                if new_role and new_role[0] in _ALLOWED_NEXT_ROLES[state]:
                    candidates[state].append(
                        prepend_edit(
                            best[new_role[0]],
                            cost + (fault == "t"),
                            edit,
                            f"{new_role}:{text}",
                        )
                    )
        for state in [*candidates] * 3:
            new_role = "assistant" if state == "u" else "user"
            candidates[state].append(
                prepend_edit(min(candidates[new_role[0]]), 2, "I", f"{new_role}:")
            )
        best = {state: min(options) for state, options in candidates.items()}
    return best[""]


def compute_reference_repair(conv_id: int | None, turns: Sequence[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    faults = find_reference_faults(turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in zip(turns, turns[1:])
    )
    cost, audit, lines = find_min_cost_repair(turns, faults)
    return (
        conv_id,
        gaps,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        sha256("\n".join(lines)),
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
