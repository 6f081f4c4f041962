"""Tests for conversation repair. All chat turns are synthetic and deliberately corrupted."""

import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest

from millbook.llm.conversation_repair import repair_conversations
from millbook.llm.queries import conversation_repairs, repair_summary
from millbook.llm.repair_search import RepairSearch
from tests.llm.conversation_models import (
    find_min_cost_repair,
    group_sorted_turns,
    compute_reference_repair,
    sha256,
    collect_sorted_rows,
    create_turns_df,
)
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import get_physical_plan


def enumerate_repairs(initials, faults, inserts_left=2):
    """Yield the cost, audit and resulting role initials of every edit sequence with at most two consecutive inserts."""
    candidates = [("I", 2, role, 0) for role in "ua" if inserts_left]
    if not initials:
        yield 0, "", ""
    else:
        candidates.append(("D", 3, "", 1))
        if faults[0] in "-t":
            penalty = int(faults[0] == "t")
            candidates += [
                ("K", penalty, initials[0], 1),
                *(("R", 2 + penalty, role, 1) for role in "ua"),
            ]
    for edit, edit_cost, role, step in candidates:
        for cost, audit, roles in enumerate_repairs(
            initials[step:], faults[step:], 2 if step else inserts_left - 1
        ):
            if re.fullmatch("s?a?(ua)*", role + roles):
                yield edit_cost + cost, edit + audit, role + roles


def repair_with_dp(initials, faults):
    return find_min_cost_repair([(None, initial, "") for initial in initials], faults)[
        :2
    ]


def test_search_matches_brute_force():
    for size in range(3):
        for initials, faults in product(
            product("sua?", repeat=size), product("-tb", repeat=size)
        ):
            valid = (
                repair[:2]
                for repair in enumerate_repairs(initials, faults)
                if re.fullmatch("(s?(ua)+)?", repair[2])
            )
            assert RepairSearch("".join(initials), "".join(faults)).solve() == min(
                valid
            )


def test_search_matches_dynamic_programming_on_random_conversations():
    rng = random.Random(5)
    for size in [*range(3, 13)] * 400 + [300] * 5:
        initials = "".join(rng.choices("sua?", [1, 4, 4, 1], k=size))
        faults = "".join(rng.choices("-tbd", [6, 3, 1, 1], k=size))
        assert RepairSearch(initials, faults).solve() == repair_with_dp(
            initials, faults
        ), (initials, faults)


@pytest.mark.parametrize("initials", ["u", "a", "s", "?", "ua", "uua"])
def test_lower_bounds_keep_search_linear_on_long_conversations(initials):
    rng = random.Random(1)
    initials = initials * 10_000
    search = RepairSearch(
        initials, "".join(rng.choices("-tb", [18, 1, 1], k=len(initials)))
    )
    search.solve()
    assert search.expanded < 5 * len(initials)


def test_lower_bound_heuristic_is_consistent():
    for initials, faults in product(
        product("sua?", repeat=4), product("-tb", repeat=4)
    ):
        search = RepairSearch("".join(initials), "".join(faults))
        for position, state in product(range(5), ["", *"sua"]):
            min_cost = min(
                cost + search._bound(*node)
                for _, cost, *node in search._branches(position, state)
            )
            assert search._bound(position, state) <= min_cost, (
                initials,
                faults,
                position,
                state,
            )


@pytest.mark.parametrize("stretch", [1, 2, 5])
def test_segment_length_does_not_affect_cost_or_audit(stretch):
    rng = random.Random(stretch)
    for size in [*range(16)] * 200:
        initials = "".join(
            rng.choices("sua?", [rng.random() ** 2 for _ in range(4)], k=size)
        )
        faults = "".join(
            rng.choices("-tb", [rng.random() ** 2 for _ in range(3)], k=size)
        )
        assert RepairSearch(initials, faults, stretch).solve() == repair_with_dp(
            initials, faults
        )


def test_search_scales_linearly_on_conversations_with_unknown_roles():
    def expansions_per_turn(size):
        rng = random.Random(7)
        initials, faults = (
            "".join(rng.choices(choices, k=size)) for choices in ("sua??", "----ttb")
        )
        search = RepairSearch(initials, faults)
        search.solve()
        return search.expanded / size

    assert expansions_per_turn(10_000) < 1.5 * expansions_per_turn(1000) < 100


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (1, "user", "Why?"),
        (2, "user", "Because"),
        (3, "user", "And then? \n"),
        (6, "assistant", " "),
    ]
    [row] = repair_conversations(
        create_turns_df(spark, [(1, *turn) for turn in turns])
    ).collect()
    # KKDRKDI also costs 11, but ties are broken lexicographically.
    assert row[:-1] == (1, 2, 1, 1, 1, 3, 11, "KKDDRD")
    assert list(map(tuple, row.turns)) == [*turns[:2], (3, "assistant", "And then? \n")]


def test_edge_case_rows_match_reference(spark):
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "User",
        "agent",
        "",
        " ",
        None,
        "b",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Yes.",
        "No!\t",
        "Why? ",
        "語。",
        *(f"Line {n}." for n in range(20)),
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(300)]
        for _ in range(rng.randint(1, 9))
    ]
    rows += rows[:20] + [
        (-1, turn, "user", "word " * 300_000 + end)
        for turn, end in enumerate(["a.", "b.", "a."])
    ]
    input_df = add_conflicting_columns(
        create_turns_df(spark, rows), "copy", "shape", "turns", "plan", "cost"
    )
    expected = [
        compute_reference_repair(*conversation)
        for conversation in group_sorted_turns(rows).items()
    ]
    assert collect_sorted_rows(repair_summary(input_df)) == sorted(expected, key=repr)


def test_empty_input_returns_only_expected_conversations(spark):
    empty_df = create_turns_df(spark, [])
    assert repair_conversations(empty_df).count() == 0
    expected = create_turns_df(
        spark, [(1, 0, None, None), (1, 1, None, None), (None, 0, None, None)]
    )
    assert collect_sorted_rows(repair_summary(empty_df, expected)) == [
        (key, *[0] * 6, "", sha256("")) for key in (1, None)
    ]


def test_gap_count_is_null_on_bigint_overflow(spark):
    turns_df = create_turns_df(
        spark, [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    )
    assert collect_sorted_rows(
        repair_conversations(turns_df).select("gaps", "audit")
    ) == [(None, "KK")]


def test_sample_matches_reference_with_single_shuffle(spark, sample):
    rows = zip(*pq.read_table(f"{sample}/conversations.parquet").to_pydict().values())
    result = conversation_repairs(spark, sample)
    assert get_physical_plan(result).count("Exchange") == 1
    assert collect_sorted_rows(result) == sorted(
        (compute_reference_repair(*pair) for pair in group_sorted_turns(rows).items()),
        key=repr,
    )
