"""Business rule tests with hand-calculated results, to catch bugs shared by a report and its reference SQL."""

import datetime as dt

import pytest

from millbook import Rules
from millbook.reports.finance.receivables import debt_summary, receivables_aging
from millbook.reports.inventory.balances import item_position
from millbook.reports.logistics.freight import delivery_cost, truck_load
from millbook.reports.logistics.fulfilment import fulfilment_sla, shipment_listing
from millbook.reports.logistics.transfers import branch_transfers
from millbook.reports.maintenance.hours import maintenance_hours
from millbook.reports.planning.trend import sales_trend
from millbook.reports.projects.development import (
    development_requests,
    development_tracking,
)
from millbook.reports.projects.staff import staff_performance
from millbook.reports.quality.inspections import inspection_summary
from millbook.reports.quality.warranty_sheet import warranty_rate_sheet
from millbook.reports.sales.prices import order_price_check
from millbook.reports.sales.results import revenue_per_m3
from millbook.reports.sales.stores import store_coverage
from tests.support import collect_rows


def codes(**code_by_kind):
    return [
        {"kind": kind, "code": code, "is_active": True}
        for kind, code in code_by_kind.items()
    ]


def test_revenue_per_m3_is_zero_for_invalid_volume(spark, extracts):
    volumes = {"A": "0.25", "B": "n/a"}
    sale = {"kind": "SALE", "cost_center": "CC", "quantity": 10, "amount": 500}
    folder = extracts(
        item_master=[
            {"item_code": c, "item_group": 100, "class1": "C", "unit_volume": v}
            for c, v in volumes.items()
        ],
        monthly_figures=[{**sale, "item_code": code} for code in volumes],
        master_codes=[
            *codes(GROUP="100", CLASS1="C", COST_CENTER="CC"),
            {"kind": "INDUSTRY", "code": "IND2", "group_min": 0, "group_max": 100},
            {"kind": "INDUSTRY", "code": "IND1", "group_min": 100, "group_max": 900},
        ],
    )
    columns = ("item_code", "industry", "volume_m3", "revenue_per_m3")
    assert collect_rows(revenue_per_m3(spark, folder), *columns) == [
        ("A", "IND1", 2.5, 200),
        ("B", "IND1", 0, 0),
    ]


def test_trend_thresholds_are_inclusive_and_exact(spark, extracts):
    sales = {
        "up": [1000, 1150, 1322.5, 1520.875],
        "almost": [1000, 1150, 1322.5, 1520.8749],
        "gap": [0, 1150, 1322.5, 1520.875],
        "down": [1000, 850, 722.5, 614.125],
        "down but above average": [2000, 1700, 1400, 1100],
    }
    sell_out = {"up": [1000, 1100, 1210, 1331], "down": [1000, 800, 640, 0]}
    shipment = {
        "kind": "NOTE",
        "order_type": "V",
        "created_at": "2025-05-31",
        "quantity": 5000,
    }
    folder = extracts(
        item_master=[
            {"item_code": code, "item_group": 100, "class1": "down" in code}
            for code in sales
        ],
        document_lines=[{**shipment, "item_code": code} for code in sales],
        monthly_figures=[
            {
                "kind": kind,
                "item_code": code,
                "month_date": f"2025-0{month}-15",
                "quantity": units,
            }
            for kind, units_by_item in {"SALE": sales, "SELLOUT": sell_out}.items()
            for code, monthly_units in units_by_item.items()
            for month, units in enumerate(monthly_units, 2)
        ],
    )
    trends = dict(collect_rows(sales_trend(spark, folder), "item_code", "trend"))
    assert trends == dict.fromkeys(sales, "") | {"up": "UpTrend", "down": "DownTrend"}


def test_opening_stock_excludes_run_date_movements(spark, extracts):
    entry = {"trans_type": "N", "account": "156", "item_code": "A", "warehouse": "W"}
    movements = [
        ("2030-01-01", 100),
        ("2030-01-02", 20),
        ("2030-01-02", -5),
        ("2030-01-03", 999),
    ]
    folder = extracts(
        item_master=[
            {
                "item_code": "A",
                "item_status": "A",
                "item_type": "S",
                "stock_account": "156",
            }
        ],
        ledger_entries=[
            {**entry, "posted_on": day, "quantity": units} for day, units in movements
        ],
    )
    position_df = item_position(spark, folder, run_date=dt.date(2030, 1, 2))
    columns = ("data_date", "previous", "received", "issued", "actual")
    assert collect_rows(position_df, *columns) == [("2030-01-02", 100, 20, -5, 115)]


def test_partial_loads_under_half_m3_are_charged_flat_rate(spark, extracts):
    line = {
        "carrier_id": 1,
        "province": "P",
        "charge_type": "ODD",
        "delivered_on": "2025-01-10",
    }
    loads = [
        {"cost_center": "north", "volume_m3": 0.4, "is_urban": False, "region": "MB"},
        {"cost_center": "south", "volume_m3": 2, "is_urban": False, "region": "MN"},
        {"cost_center": "town", "volume_m3": 0.5, "is_urban": True, "region": "MB"},
    ]
    folder = extracts(
        delivery_lines=[
            {**line, **load, "delivery_no": n, "party_id": n}
            for n, load in enumerate(loads)
        ],
        dated_terms=[
            {
                "kind": "TARIFF",
                "party_id": 1,
                "province": "P",
                "volume_from": 0,
                "volume_to": 2,
                "rate": 100,
            }
        ],
    )
    rules = Rules(
        freight_reassignments=((1, "moved", "2025-01-10"), (2, "expired", "2025-01-09"))
    )
    costs = dict(
        collect_rows(delivery_cost(spark, folder, rules=rules), "cost_center", "cost")
    )
    assert costs == pytest.approx({"north": 140, "moved": 260, "town": 50})


def test_truck_load_uses_capacity_as_of_delivery_date(spark, extracts):
    capacities = {"2025-01-01": 10, "2025-07-01": 12}
    delivery = {
        "delivery_type": "TRUCK",
        "delivery_no": 1,
        "delivered_on": "2025-06-10",
        "tonnage": 5,
        "volume_m3": 8,
    }
    folder = extracts(
        delivery_lines=[delivery],
        dated_terms=[
            {"kind": "TRUCK", "tonnage": 5, "valid_from": day, "rate": m3}
            for day, m3 in capacities.items()
        ],
    )
    assert collect_rows(truck_load(spark, folder), "load_pct") == [(80,)]


def test_join_fanout_does_not_inflate_delivery_volume(spark, extracts):
    document_keys = {"order_no": 1, "note_no": 1}
    line = {
        **document_keys,
        "direction": "IN",
        "order_type": "SO",
        "carrier_id": 1,
        "delivery_no": 1,
    }
    folder = extracts(
        parties=[{"party_id": 1}],
        delivery_lines=[{**line, "volume_m3": 1}, {**line, "volume_m3": 2}],
        document_lines=[
            {**document_keys, "kind": "NOTE", "order_type": "V", "quantity": units}
            for units in (4, -1)
        ],
    )
    columns = ("section", "deliveries", "volume_m3", "units")
    assert collect_rows(branch_transfers(spark, folder), *columns) == [
        ("DETAIL", 1, 3, 10),
        ("TOTAL", 1, 3, 10),
    ]


def test_late_invoice_fails_sla_unless_shipment_is_low_value(spark, extracts):
    line = {
        "order_type": "V",
        "order_no": 1,
        "party_id": 1,
        "item_code": "A",
        "warehouse": "W",
        "quantity": 1,
    }
    folder = extracts(
        parties=[{"party_id": 1, "province": " P01"}],
        item_master=[{"item_code": "A"}],
        master_codes=[
            {"kind": "WAREHOUSE", "code": "W", "division": 101, "grade": "A"}
        ],
        document_lines=[
            {
                **line,
                "kind": kind,
                "created_at": time,
                "note_no": millions,
                "unit_price": millions * 10**6,
            }
            for kind, time in {
                "NOTE": "2025-06-01 12:00",
                "INVOICE": "2025-06-06 11:59",
            }.items()
            for millions in (2, 4)
        ],
    )
    columns = ("note_no", "elapsed", "allowed", "passed", "rate")
    assert collect_rows(fulfilment_sla(spark, folder), *columns) == [
        (2, 4, 2, True, 100),
        (4, 4, 3, False, 133),
    ]


def test_debt_summary_excludes_zero_balances_only_for_second_company(spark, extracts):
    entry = {"party_id": 1, "cost_center": "CC", "voucher_no": 1, "reminder_count": 0}
    entries = [
        {**entry, "division": division, "amount": amount}
        for division in (101, 102)
        for amount in (50, -50)
    ]
    assert collect_rows(
        debt_summary(spark, extracts(ledger_entries=entries)), "division", "debt"
    ) == [(101, 0)]


def test_payments_settle_oldest_charges_first(spark, extracts):
    entry = {"division": 101, "trans_type": "N", "account": "131"}
    postings = [
        (1, "2025-01-01", 100),
        (1, "2025-05-18", 50),
        (1, "2025-05-19", 20),
        (1, "2024-01-01", -120),
    ]
    postings.append((2, "2025-06-01", -5))
    entries = [
        {**entry, "party_id": party, "posted_on": day, "amount": amount}
        for party, day, amount in postings
    ]
    assert collect_rows(receivables_aging(spark, extracts(ledger_entries=entries))) == [
        (101, 1, 50, 20, 30, 0, 0, 0),
        (101, 2, -5, 0, 0, 0, 0, 5),
    ]


def test_list_price_falls_back_to_previous_version_after_offer_expires(spark, extracts):
    term = {"kind": "PRICE", "price_list": "BASE", "item_code": "A "}
    order = {"kind": "ORDER", "order_type": "V", "item_code": "A", "unit_price": 10}
    orders = [
        (1, "2025-02-28 23:00"),
        (1, "2025-03-01"),
        (2, "2025-02-10"),
        (1, "2023-01-01"),
    ]
    folder = extracts(
        dated_terms=[
            {**term, "rate": 10, "valid_from": "2025-01-01"},
            {**term, "rate": 8, "valid_from": "2025-02-01", "valid_to": "2025-02-28"},
            {**term, "rate": 11, "valid_from": "2024-01-01", "party_id": 2},
        ],
        document_lines=[
            {**order, "party_id": party, "created_at": time} for party, time in orders
        ],
    )
    assert collect_rows(
        order_price_check(spark, folder), "doc_line_id", "list_price", "verdict"
    ) == [
        (1, 8, "ABOVE"),
        (2, 10, "EQUAL"),
        (3, 11, "BELOW"),
        (4, None, "UNKNOWN"),
    ]


def test_store_coverage_counts_each_store_and_target_once(spark, extracts):
    figure = {"item_code": "A", "cost_center": "CC"}
    stores = list(enumerate(["LARGE", "MEDIUM", "SMALL"]))
    folder = extracts(
        item_master=[{"item_code": "A"}],
        parties=[
            {"party_id": n, "chain": "CH", "promoter": "u", "store_size": size}
            for n, size in stores
        ],
        monthly_figures=[
            {**figure, "kind": "COVER", "party_id": 0, "quantity": 10},
            *(
                {**figure, "kind": "SELLOUT", "party_id": n, "display_stock": k}
                for n, _ in stores
                for k in (1, 2)
            ),
        ],
    )
    assert collect_rows(
        store_coverage(spark, folder), "covered", "covered_weight", "target"
    ) == [(3, 6, 10)]


def test_iso_week_one_in_late_december_keeps_calendar_year(spark, extracts):
    lot = {
        "kind": "INSPECTION",
        "is_active": True,
        "status": "COMPLETE",
        "user_name": "u",
        "created_at": "2024-12-30",
    }
    summary_df = inspection_summary(
        spark, extracts(request_lines=[lot], master_codes=codes(USER="u"))
    )
    labels = dict(collect_rows(summary_df, "sort_key", "label"))
    assert labels == {
        "2024": "2024",
        "2024/12": "T12",
        "2024/W1": "W1",
        "2024/12/30": "30/12",
    }


def test_approval_status_precedence(spark, extracts):
    workflows = {
        "STOP": [("STOP", 1), ("REJECT", 4)],
        "DISAGREE": [("REJECT", 1), ("REJECT", 4)],
        "APPROVAL": [("NEW", 1)],
        "WAIT": [("REJECT", None), ("WAIT", 2)],
        "WAITSEND": [],
    }
    line = {"kind": "DEVELOPMENT", "is_active": True, "cost_center": "CC"}
    folder = extracts(
        master_codes=codes(COST_CENTER="CC"),
        request_lines=[
            {**line, "line_id": n, "request_id": n} for n in range(len(workflows))
        ],
        process_steps=[
            {
                "kind": "WORKFLOW",
                "request_id": n,
                "action_key": action,
                "step_level": level,
            }
            for n, steps in enumerate(workflows.values())
            for action, level in steps
        ],
    )
    assert collect_rows(
        development_requests(spark, folder), "line_id", "request_status"
    ) == list(enumerate(workflows))


def test_schedule_efficiency_of_late_unfinished_and_unplanned_tasks(spark, extracts):
    completions = {1: "2025-01-16", 2: None, 3: "2025-01-16"}
    task = {"is_active": True, "performer": "u", "start_on": "2025-01-01"}
    deadline = {"kind": "DEADLINE", "action_key": "APPROVAL", "due_on": "2025-01-11"}
    folder = extracts(
        master_codes=[
            *codes(COST_CENTER="CC"),
            {"kind": "USER", "code": "u", "cost_center": "CC"},
        ],
        request_lines=[
            {"kind": "DEVELOPMENT", "is_active": True, "line_id": n}
            for n in completions
        ],
        work_tasks=[
            {**task, "task_id": n, "line_id": n, "completed_on": day}
            for n, day in completions.items()
        ],
        process_steps=[{**deadline, "task_id": n} for n in (1, 2)],
    )
    assert collect_rows(
        development_tracking(spark, folder), "line_id", "efficiency"
    ) == [(1, 67), (2, 50), (3, 100)]


def test_maintenance_hours_exclude_descendants_of_zero_hour_tasks(spark, extracts):
    task = {
        "is_active": True,
        "status": "Done",
        "task_type": "Normal",
        "beneficiaries": "CC17",
    }
    folder = extracts(
        request_lines=[{"kind": "REPAIR", "is_active": True, "line_id": 1}],
        work_tasks=[
            {
                **task,
                "task_id": "seed",
                "line_id": 1,
                "work_hours": 10,
                "beneficiaries": "CC01,,CC17",
            },
            {**task, "task_id": "child", "parent_id": "SEED", "work_hours": 2},
            {**task, "task_id": "idle", "parent_id": "child", "work_hours": 0},
            {**task, "task_id": "cut off", "parent_id": "idle", "work_hours": 100},
        ],
    )
    columns = ("repair_hours", "own_hours", "service_hours", "rate")
    assert collect_rows(maintenance_hours(spark, folder), *columns) == [
        (8.66, 5.33, 3.33, 38)
    ]


def test_dealer_status_applies_only_to_listed_industry(spark, extracts):
    fact = {
        "item_code": "A",
        "created_at": "2025-01-01",
        "cost_center": "CC",
        "quantity": 1,
    }
    folder = extracts(
        item_master=[
            {"item_code": "A", "is_off": False, "industry": "IND1", "class1": "C"}
        ],
        master_codes=[
            *codes(INDUSTRY="IND1", CLASS1="C"),
            {"kind": "COST_CENTER", "code": "CC", "channel": "GT"},
            {"kind": "WAREHOUSE", "code": "W", "grade": "A"},
        ],
        document_lines=[
            {**fact, "kind": "NOTE", "order_type": "V", "warehouse": "W", "party_id": n}
            for n in (1, 2, 3, None)
        ],
        request_lines=[
            {**fact, "kind": "EXCHANGE", "fault_group": "TECH", "party_id": party}
            for party in (1, 1, 2)
        ],
        warranty_records=[
            {"kind": "DEALER", "party_id": n, "industry": f"IND{n}"} for n in (1, 1, 2)
        ],
    )
    sheet_df = warranty_rate_sheet(spark, folder)
    columns = (
        "gt_sold_dealer",
        "gt_sold_other",
        "gt_technical_dealer",
        "gt_technical_other",
    )
    assert collect_rows(sheet_df, *columns) == [(1, 3, 2, 1)]


def test_listings_are_sorted_in_display_order(spark, messy):
    scores = [row.score for row in staff_performance(spark, messy).collect()]
    assert None in scores and scores == sorted(
        scores, key=lambda score: (score is None, -(score or 0))
    )
    row_numbers = [row.row_no for row in shipment_listing(spark, messy).collect()]
    assert row_numbers == list(range(1, len(row_numbers) + 1))
