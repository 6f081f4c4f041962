"""Hand-computed test cases for quality and task reports: boundaries, ties, duplicates and nulls."""

from millbook.reports.maintenance.hours import hours_by_beneficiary
from millbook.reports.projects.task_trees import task_roots, task_subtree_hours
from millbook.reports.quality.inspections import supplier_scorecard
from millbook.reports.quality.warranty import (
    sales_by_warehouse_grade,
    warranty_quota_lookup,
)
from millbook.reports.quality.warranty_sheet import warranty_rate_sheet
from tests.support import collect_rows


def test_scorecard_uses_inclusive_earliest_due_date_and_strict_rejection_threshold(
    spark, extracts
):
    line = {"order_type": "B", "party_id": 1, "order_no": 1, "item_code": "A"}
    lines = [
        {**line, "kind": "ORDER", "due_on": day, "quantity": 2, "unit_price": 5}
        for day in ("2025-01-10", "2025-01-20")
    ]
    lines += [
        {**line, "kind": "ORDER", "order_no": 2, "quantity": 2},
        {**lines[0], "doc_line_id": 1},
    ]
    lines += [
        {**line, "kind": "NOTE", "created_at": ts}
        for ts in ("2025-01-10 23:59", "2025-01-11", None)
    ]
    lines += [
        {**line, "kind": "NOTE", "created_at": "2025-01-01", "order_no": n}
        for n in (2, 3)
    ]
    lot = {"kind": "INSPECTION", "is_active": True, "status": "COMPLETE"}
    counts = {1: 40, 2: 39}
    lots = [
        {**lot, "party_id": party, "outcome": "OK" if n else "NG"}
        for party in counts
        for n in range(counts[party])
    ]
    lots += [{**lots[0], "status": "complete"}, {**lots[0], "is_active": None}]
    parties = [{"party_id": n, "kind": "SUPPLIER"} for n in (1, 2, 3)] + [
        {"party_id": 4, "kind": "CARRIER"}
    ]
    expected = [
        (1, 2, 20, 5, 1, 40, 1, False),
        (2, 0, 0, 0, 0, 39, 1, True),
        (3, 0, 0, 0, 0, 0, 0, False),
    ]
    assert (
        collect_rows(
            supplier_scorecard(
                spark,
                extracts(document_lines=lines, request_lines=lots, parties=parties),
            )
        )
        == expected
    )


def test_old_warehouse_code_matches_only_in_current_year_and_once_per_warehouse(
    spark, extracts
):
    warehouses = [
        ("W1", "W1", "A"),
        ("W2", "old", "D"),
        ("W3", "W1", "B"),
        ("W4", None, "K"),
    ]
    shipped = [
        ("W1", "2024-12-31 23:59", 1),
        ("W1", "2025-01-01", 2),
        ("old", "2024-01-01", 4),
        ("old", "2025-12-31", 8),
    ]
    shipped += [
        ("W3", "2024-01-01", 16),
        ("W4", "2025-01-01", 32),
        ("W1", "2023-12-31", 64),
        (None, "2025-01-01", 128),
    ]
    note = {"kind": "NOTE", "order_type": "V", "item_code": "A"}
    lines = [
        {**note, "warehouse": code, "created_at": ts, "quantity": qty}
        for code, ts, qty in shipped
    ]
    source_dir = extracts(
        document_lines=[
            *lines,
            {**lines[0], "item_code": "B", "quantity": None},
            {**lines[0], "item_code": None},
        ],
        master_codes=[
            {"kind": "WAREHOUSE", "code": code, "old_code": old, "grade": grade}
            for code, old, grade in warehouses
        ],
    )
    assert collect_rows(sales_by_warehouse_grade(spark, source_dir)) == [
        ("A", 1, 16, 10, 2),
        ("B", 0, 0, 0, 0),
    ]


def test_warranty_sheet_all_time_totals_span_all_years_but_do_not_add_items(
    spark, extracts
):
    note = {
        "kind": "NOTE",
        "order_type": "V",
        "warehouse": "W",
        "party_id": 1,
        "item_code": "A",
    }
    notes = [
        {**note, "created_at": day, "quantity": 2**n}
        for n, day in enumerate(["2025-01-01", "2020-01-01", None])
    ]
    notes += [
        {**notes[0], "warehouse": "old", "quantity": 8},
        {**notes[1], "item_code": "B"},
    ]
    source_dir = extracts(
        document_lines=notes,
        monthly_figures=[
            {"kind": "SELLOUT", "item_code": "A", "cost_center": "C ", "quantity": n}
            for n in (0.5, 0.5, 2.4, -0.5)
        ],
        item_master=[
            {"item_code": code, "is_off": False, "industry": "unlisted"}
            for code in "AB"
        ],
        parties=[{"party_id": 1, "chain": "CH01"}],
        master_codes=[
            {"kind": "WAREHOUSE", "code": "W", "old_code": "old", "grade": "A"},
            {"kind": "COST_CENTER", "code": "C", "channel": "MT"},
        ],
    )
    assert collect_rows(
        warranty_rate_sheet(spark, source_dir),
        "item_code",
        "a_now",
        "key_sold",
        "mt_sellout",
    ) == [("A", 9, 7, 3)]


def test_quota_lookup_prefers_exact_match_then_latest_then_lowest(spark, extracts):
    quotas = [
        ("C", "S", "2020-01-01", None),
        ("C", "", "2025-01-01", 2),
        ("C", None, "2025-01-01", 3),
    ]
    quotas += [("C", None, "2024-01-01", 4)]
    quotas += [("D", "S", "2025-01-01", 5), (None, None, "2025-01-01", 6)]
    item_classes = {
        "exact": ("C", "S"),
        "other": ("C", "s"),
        "blank": ("C", ""),
        "none": ("D", None),
        "classless": (None, None),
    }
    source_dir = extracts(
        dated_terms=[
            {
                "kind": "QUOTA",
                **dict(zip(("class1", "class3", "created_at", "rate"), quota)),
            }
            for quota in quotas
        ],
        item_master=[
            {"item_code": code, "class1": main, "class3": sub}
            for code, (main, sub) in item_classes.items()
        ],
    )
    assert collect_rows(warranty_quota_lookup(spark, source_dir)) == [
        ("blank", "WILDCARD", 2, 2),
        ("classless", "NONE", None, 0),
        ("exact", "EXACT", 1, 0),
        ("none", "NONE", None, 0),
        ("other", "WILDCARD", 2, 2),
    ]


def test_blank_beneficiaries_count_in_denominator_and_duplicates_each_get_a_share(
    spark, extracts
):
    cases = [("A,,B", 10, "2025-01-31"), ("A, A ", 0.01, "2025-01-01"), ("a", 1, None)]
    cases += [(" ,", 5, None), ("A", 0, None), (None, 5, None)]
    tasks = [
        {
            "task_id": n,
            "is_active": True,
            "beneficiaries": beneficiaries,
            "work_hours": hours,
            "end_on": day,
        }
        for n, (beneficiaries, hours, day) in enumerate(cases)
    ]
    tasks.append({**tasks[0], "task_id": "inactive", "is_active": None})
    expected = [
        ("A", "2025-01-01", 3.35, 2),
        ("B", "2025-01-01", 3.33, 1),
        ("a", None, 1, 1),
    ]
    assert (
        collect_rows(hours_by_beneficiary(spark, extracts(work_tasks=tasks)))
        == expected
    )


def test_tasks_inherit_hierarchy_status_from_ancestors(spark, extracts):
    parents = {
        "Root": None,
        "b": "rOOT",
        "c": "B",
        "d": "",
        "e": "d",
        "f": "f",
        "g": "h",
        "h": "G",
        "i": "h",
    }
    result = task_roots(
        spark,
        extracts(
            work_tasks=[
                {"task_id": task, "parent_id": parent}
                for task, parent in parents.items()
            ]
        ),
    )
    assert collect_rows(result) == [
        *(
            (task, "ROOTED", "Root", depth)
            for depth, task in enumerate(("Root", "b", "c"))
        ),
        *((task, "ORPHAN", None, None) for task in "de"),
        *((task, "LOOP", None, None) for task in "fghi"),
    ]


def test_subtree_rollup_stops_at_inactive_tasks_and_counts_cycle_members_once(
    spark, extracts
):
    def task(task_id, parent_id, work_hours, **overrides):
        return {
            "task_id": task_id,
            "parent_id": parent_id,
            "work_hours": work_hours,
            "is_active": True,
            **overrides,
        }

    tasks = [
        task("a", None, 1, end_on="2025-01-01"),
        task("b", "A", None, end_on="2025-02-01", completed_on="2025-02-01"),
    ]
    tasks += [task("cut", "b", 2, is_active=False), task("d", "cut", 4)]
    tasks += [task("x", "y", 8), task("y", "X", 16), task("z", "y", 32)]
    assert collect_rows(task_subtree_hours(spark, extracts(work_tasks=tasks))) == [
        ("a", 2, 1, 1, "2025-02-01", False),
        ("b", 1, 0, 0, "2025-02-01", True),
        ("d", 1, 1, 4, None, True),
        ("x", 3, 3, 56, None, False),
        ("y", 3, 3, 56, None, False),
        ("z", 1, 1, 32, None, True),
    ]
