"""Hand-computed test cases for warranty, maintenance and project reports. The run date is 2025-06-18."""

from millbook.reports.maintenance.machines import machine_reliability
from millbook.reports.projects.development import plan_steps
from millbook.reports.projects.task_trees import task_history
from millbook.reports.quality.warranty import warranty_faults_by_route, warranty_rate
from millbook.reports.quality.warranty_sheet import warranty_rate_sheet
from tests.support import collect_rows

ITEM = {
    "item_code": "A",
    "is_off": False,
    "industry": "IND1",
    "class1": "C02",
    "stock_account": "156100",
}


def intake(*lines):
    defaults = {
        "item_code": "A",
        "created_at": "2025-01-01",
        "is_covered": True,
        "fault_group": "TECH",
        "status": "OK",
    }
    return [
        {**defaults, "line_id": n, "kind": kind, "quantity": 2**n, **overrides}
        for n, (kind, overrides) in enumerate(lines)
    ]


def test_warranty_rate_uses_calendar_years_and_excludes_void_visits(spark, extracts):
    last_year = {"created_at": "2024-12-31 23:59:59"}
    note = {"kind": "NOTE", "order_type": "V", "item_code": "A", "warehouse": "W"}
    shipped = {"2023-12-31": 1, "2024-01-01": 2, "2025-12-31": 4, "2026-01-01": 8}
    returned = {
        "sub_type": "H",
        "trans_type": "C",
        "account": "156100 ",
        "item_code": "A",
        "posted_on": "2025-01-01",
    }
    source_dir = extracts(
        item_master=[ITEM, {**ITEM, "item_code": "B", "is_off": None}],
        master_codes=[
            {"kind": "WAREHOUSE", "code": "W", "grade": "B", "purpose": "RETURNS"}
        ],
        document_lines=[
            {**note, "created_at": day, "quantity": qty} for day, qty in shipped.items()
        ],
        ledger_entries=[
            {**returned, "warehouse": "W", "quantity": qty} for qty in (3, 3, -1)
        ],
        request_lines=intake(
            ("CENTRE", last_year),
            ("EXCHANGE", last_year),
            ("EXCHANGE", {}),
            ("ONSITE", {"status": None}),
            ("ONSITE", {"status": "CANCEL"}),
            ("ONSITE", {"sub_type": "IMPORT"}),
            ("CENTRE", {"item_code": "B"}),
        ),
    )
    assert collect_rows(warranty_rate(spark, source_dir)) == [
        ("2025-06-18", "A", "IND1", 2, 4, 6, 1, 12)
    ]


def test_warranty_faults_count_all_tied_findings_and_only_visits_with_repairs(
    spark, extracts
):
    def finding(line_id, day, outcome=None):
        defaults = {"kind": "WARRANTY", "action_key": "OK", "fault_group": "TECH"}
        return {
            **defaults,
            "line_id": line_id,
            "acted_at": day and f"2025-01-0{day}",
            "outcome": outcome,
        }

    source_dir = extracts(
        item_master=[ITEM, {"item_code": "featured", "class1": "C01"}],
        request_lines=intake(
            ("CENTRE", {"chain": "CH02"}),
            ("CENTRE", {}),
            ("CENTRE", {"is_covered": None}),
            ("ONSITE", {"chain": ""}),
            ("ONSITE", {"outcome": "ChangeNew"}),
            ("ONSITE", {"sub_type": "Services"}),
            ("ONSITE", {"outcome": "ChangeNew", "item_code": "featured"}),
            ("EXCHANGE", {"is_covered": False}),
        ),
        process_steps=[
            finding(0, 1),
            finding(0, 2),
            finding(0, 2, "Advisory"),
            finding(1, None),
            finding(2, 1),
        ],
    )
    assert collect_rows(warranty_faults_by_route(spark, source_dir)) == [
        ("A", "CENTRE", 8, 1, 1),
        ("A", "EXCHANGE", 128, 128, 0),
        ("A", "ONSITE", 56, 8, 0),
        ("featured", "ONSITE", 64, 64, 0),
    ]


def test_warranty_sheet_reports_technical_returns_and_levels_of_matched_quota(
    spark, extracts
):
    returned = {
        "kind": "RETURN",
        "item_code": "A",
        "fault_group": "TECH",
        "received_on": "2025-01-01",
    }
    variants = [
        {},
        {"division": 223},
        {"division": 223, "cost_center": "gone"},
        {"fault_group": "tech"},
    ]
    variants.append({"received_on": "2024-12-31"})
    codes = {"CLASS1": "C02", "INDUSTRY": "IND1", "COST_CENTER": "C"}
    source_dir = extracts(
        item_master=[ITEM],
        master_codes=[{"kind": kind, "code": code} for kind, code in codes.items()],
        warranty_records=[
            {**returned, "cost_center": "C", "quantity": 2**n, **v}
            for n, v in enumerate(variants)
        ],
        dated_terms=[
            {"kind": "QUOTA", "class1": "C02", "rate": n, "created_at": f"2025-01-0{n}"}
            for n in (1, 2)
        ],
        term_levels=[
            {"term_id": 1, "improve_pct": 8, "max_pct": 9},
            {"term_id": 2, "max_pct": 3},
        ],
        request_lines=[
            {"kind": "CENTRE", "item_code": "A", "created_at": "2025-01-01"}
        ],
    )
    columns = ("tech_returns", "key_returns", "quota_pct", "improve_pct", "max_pct")
    assert collect_rows(warranty_rate_sheet(spark, source_dir), *columns) == [
        (19, 6, 2, 0, 3)
    ]


def test_reliability_excludes_rejected_requests_and_negative_repair_durations(
    spark, extracts
):
    def repair(machine, start, end, status="OK"):
        timestamps = {
            "created_at": f"2025-01-01 {start:02d}:00",
            "approved_at": end and f"2025-01-01 {end:02d}:00",
        }
        return {
            "kind": "REPAIR",
            "is_active": True,
            "machine": machine,
            "status": status,
            **timestamps,
        }

    repairs = [
        repair("busy", 1, 4),
        repair("busy", 5, 5),
        repair("busy", 9, 2),
        repair("busy", 20, 23, "REJECTED"),
    ]
    machines = [
        {"kind": "MACHINE", "code": code, "is_active": True}
        for code in ("busy", "once", "sound")
    ]
    source_dir = extracts(
        request_lines=[*repairs, repair("once", 1, None)], master_codes=machines
    )
    expected = [
        ("busy", 3, 0, 4, 1.5),
        ("once", 1, 1, None, None),
        ("sound", 0, 0, None, None),
    ]
    assert collect_rows(machine_reliability(spark, source_dir)) == expected


def test_plan_deadlines_propagate_through_unknown_performers_and_cycles(
    spark, extracts
):
    dates = {
        "start_on": "2025-06-20",
        "end_on": "2025-06-25",
        "completed_on": "2025-06-19",
    }
    plan = {"kind": "DEVELOPMENT", "is_active": True}
    source_dir = extracts(
        master_codes=[{"kind": "USER", "code": "u", "cost_center": "C"}],
        request_lines=[
            {**plan, "line_id": 1, "due_on": "2025-12-31"},
            {**plan, "line_id": 2},
        ],
        work_tasks=[
            {"task_id": "a", "parent_id": "b", "line_id": 1, "performer": "u", **dates},
            {"task_id": "b", "parent_id": "A", "performer": "outsider"},
            {"task_id": "c", "parent_id": "b", "line_id": 2, "performer": "u"},
            {"task_id": "unplanned", "performer": "u"},
        ],
        process_steps=[
            {"kind": "DEADLINE", "action_key": "APPROVAL", "task_id": task}
            for task in "aaA"
        ],
    )
    assert [row[1:] for row in collect_rows(plan_steps(spark, source_dir))] == [
        ("a", "2025-12-31", "C", 2, 5, -2, -1),
        ("c", None, "C", 0, None, None, 0),
        ("c", "2025-12-31", "C", 0, None, None, 0),
    ]


def test_leaf_task_is_allocated_one_beneficiary_share_of_hours(spark, extracts):
    def task(task_id, parent_id, **overrides):
        defaults = {
            "is_active": True,
            "task_type": "Project",
            "status": "Done",
            "performer": "u",
            "manager": "u",
        }
        return {
            **defaults,
            "task_id": task_id,
            "task_name": task_id,
            "parent_id": parent_id,
            **overrides,
        }

    source_dir = extracts(
        master_codes=[
            {"kind": "USER", "code": "u", "region": "NM", "cost_center": "own"}
        ],
        work_tasks=[
            task("root", None, status="Doing"),
            task("leaf", "ROOT", beneficiaries=", X,,Y", work_hours=0.25),
            task("failed", "leaf", status="Fail"),
            task("orphan", "lost", beneficiaries=","),
        ],
    )
    assert [row[1:-1] for row in collect_rows(task_history(spark, source_dir))] == [
        ("leaf", "u", " X", 0.13, "root", "root", "Doing"),
        ("orphan", "u", "own", None, None, None, None),
    ]
