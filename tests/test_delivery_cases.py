"""Freight and online order report tests with hand-computed results: boundaries, ties, duplicates and nulls."""

import datetime as dt

from millbook.reports.logistics.freight import (
    delivery_document_lists,
    freight_audit,
    truck_load,
)
from millbook.reports.logistics.online_orders import (
    bundle_component_demand,
    order_handling,
    order_status,
)
from tests.support import collect_rows

USERS = [
    {"kind": "USER", "code": "an", "name": "An "},
    {"kind": "USER", "code": "bo", "name": "Bo"},
]


def online(order_no, created_at, **overrides):
    return {
        "kind": "ONLINE",
        "order_no": order_no,
        "item_code": "A",
        "created_at": created_at,
        **overrides,
    }


def step(kind, order_no, user_name, acted_at, action_key=None):
    return {
        "kind": kind,
        "order_no": order_no,
        "user_name": user_name,
        "acted_at": acted_at,
        "action_key": action_key,
    }


def test_truck_load_writes_distinct_cost_centers_and_carriers(
    spark, extracts, tmp_path
):
    accounts = [
        (1, "C2 ", 9),
        (1, "C1", 10),
        (1, "C2", 9),
        (1, None, None),
        (2, None, None),
    ]
    lines = [
        {
            "delivery_type": "TRUCK",
            "delivery_no": n,
            "cost_center": code,
            "carrier_id": carrier,
        }
        for n, code, carrier in accounts
    ]
    lines.append(
        {
            "delivery_type": "RAIL",
            "delivery_no": 1,
            "cost_center": "C3",
            "carrier_id": 3,
        }
    )
    report_df = truck_load(
        spark, extracts(delivery_lines=lines), target_dir=str(tmp_path)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/truck_load")
    assert collect_rows(stored_df, "delivery_no", "cost_centers", "carrier_ids") == [
        (1, ["C1", "C2"], [9, 10]),
        (2, [], []),
    ]
    assert set(stored_df.columns) - set(report_df.columns) == {
        "loaded_at",
        "cost_centers",
        "carrier_ids",
    }


def test_order_status_writes_first_line_warehouse_and_top_ranked_event_user(
    spark, extracts, tmp_path
):
    item_warehouses = [("A", "W1"), ("A", "W2"), ("B", None)]
    source_dir = extracts(
        document_lines=[
            online(1, None, item_code=item, warehouse=code, marketplace="MK1")
            for item, code in item_warehouses
        ],
        process_steps=[
            step("PACK", 1, "an", "2025-06-18 08:00", "End"),
            step("PICK", 1, "bo", "2025-06-18 09:00"),
        ],
        item_master=[{"item_code": "A"}, {"item_code": "B"}],
        master_codes=USERS,
    )
    assert (
        "warehouse"
        not in order_status(spark, source_dir, target_dir=str(tmp_path)).columns
    )
    stored_df = spark.read.parquet(f"{tmp_path}/order_status/data_date=2025-06-18")
    expected = [("A", "MK1", "W1", "an"), ("B", "MK1", None, "an")]
    assert (
        collect_rows(
            stored_df, "ordered_item", "marketplace", "warehouse", "handled_by"
        )
        == expected
    )


def test_order_handling_uses_latest_known_user_per_stage_and_truncates_minutes(
    spark, extracts
):
    steps = [step("PICK", 1, user, "2025-06-10 08:01:59") for user in ("bo", "an")]
    steps += [step("PICK", 1, "bo", None), step("PICK", 1, "stranger", "2025-06-11")]
    steps += [
        step("PACK", 1, "bo", "2025-06-10 08:00:00", "End"),
        step("PACK", 1, "an", "2025-06-11", "Start"),
    ]
    steps += [
        step("HANDOVER", 1, "an", "2025-06-11", "IN"),
        step("HANDOVER", 2, "an", None, "OUT"),
    ]
    steps += [step("PICK", 4, "an", None)]
    lines = [
        online(1, "2025-06-10 08:00", warehouse="W1"),
        online(1, "2025-06-09", warehouse="W2"),
    ]
    lines += [online(2, None), online(3, None)]
    handling_df = order_handling(
        spark, extracts(document_lines=lines, process_steps=steps, master_codes=USERS)
    )
    columns = (
        "warehouse",
        "picked_name",
        "packed_by",
        "handed_by",
        "last_handler",
        "pick_minutes",
        "pack_minutes",
    )
    assert collect_rows(handling_df, "order_no", *columns, "handover_minutes") == [
        (1, "W1", "An ", "bo", None, "bo", 1, -1, None),
        (2, None, None, None, "an", "an", None, None, None),
        (3, *[None] * 8),
    ]


def test_incremental_run_loads_new_and_updated_orders_with_all_steps(
    spark, extracts, tmp_path
):
    lines = [online(n, "2025-06-01") for n in (1, 2, 3)] + [
        online(3, "2025-06-18"),
        online(4, "2025-06-18"),
    ]
    steps = [
        step("PICK", 1, "an", "2025-06-02"),
        step("HANDOVER", 1, "bo", "2025-06-18", "OUT"),
    ]
    steps += [
        step("PICK", 2, "an", "2025-06-17 23:59:59"),
        step("PICK", 2, "stranger", "2025-06-18"),
    ]
    source_dir = extracts(document_lines=lines, process_steps=steps, master_codes=USERS)
    for day in (17, 18):
        batch_df = order_handling(
            spark, source_dir, run_date=dt.date(2025, 6, day), target_dir=str(tmp_path)
        )
    assert collect_rows(batch_df, "order_no", "picked_by", "handed_by") == [
        (1, "an", "bo"),
        (4, None, None),
    ]


def test_tariff_is_allocated_by_absolute_volume_across_delivery_types(spark, extracts):
    def make_line(delivery_no, volume_m3, **overrides):
        defaults = {
            "delivery_type": "TRUCK",
            "charge_type": "ODD",
            "party_id": 1,
            "carrier_id": 9,
            "province": "P",
        }
        defaults |= {"allocated_cost": 100, "vehicle_m3": 16}
        return {
            **defaults,
            "delivery_no": delivery_no,
            "volume_m3": volume_m3,
            **overrides,
        }

    # The first consignment is 4 m3 and costs 400. The second has zero volume and is charged the tariff rate once.
    lines = [
        make_line(1, 4, trip_no=1),
        make_line(1, -2),
        make_line(1, 2, delivery_type="RAIL"),
        make_line(1, 1, trip_no=1, province="Q"),
    ]
    lines += [
        make_line(1, 3, trip_no=1, charge_type="NET", carrier_id=8),
        make_line(2, 0),
        make_line(2, None, delivery_type="RAIL"),
    ]
    lines += [make_line(3, 1, party_id=None)] * 2
    tariff = {
        "kind": "TARIFF",
        "party_id": 9,
        "province": "P",
        "volume_from": 0,
        "volume_to": 8,
        "rate": 100,
    }
    source_dir = extracts(
        delivery_lines=lines,
        dated_terms=[tariff],
        parties=[{"party_id": 9, "party_name": "Nine"}],
    )
    columns = (
        "carrier_name",
        "load_pct",
        "allocated_cost",
        "priced_charge",
        "tariff_cost",
        "charged_pct",
        "unpriced_lines",
    )
    assert collect_rows(
        freight_audit(spark, source_dir), "delivery_no", "trip_no", *columns
    ) == [
        (1, None, "Nine", -12.5, 100, 100, 100, 100, 0),
        (1, 1, None, 18.75, 100, 0, None, None, 0),
        (1, 1, "Nine", 31.25, 200, 100, 200, 50, 1),
        (2, None, "Nine", 0, 100, 100, 50, 200, 0),
        (3, None, "Nine", 12.5, 200, 0, None, None, 2),
    ]


def test_document_lists_are_sorted_by_value_not_lexicographically(spark, extracts):
    base_line = {"delivery_no": 1, "note_no": 10, "order_no": 7, "cost_center": "b "}
    base_line |= {"delivered_on": "2025-01-02", "volume_m3": 2}
    lines = [
        base_line,
        base_line,
        {
            **base_line,
            "note_no": 9,
            "cost_center": "C",
            "delivered_on": "2024-12-31",
            "volume_m3": None,
        },
    ]
    lines += [
        {"delivery_no": 1, "cost_center": "b"},
        {"delivery_no": 2, "cost_center": " "},
        {"note_no": 1},
    ]
    expected = [
        (1, "9, 10", "7", "C, b", "31/12/2024, 02/01/2025", 4),
        (2, "", "", "", "", 0),
    ]
    assert (
        collect_rows(delivery_document_lists(spark, extracts(delivery_lines=lines)))
        == expected
    )


def test_bundle_falls_back_to_previous_version_when_latest_expires(spark, extracts):
    def make_component(component, rate, valid_from, valid_to=None, **overrides):
        defaults = {"kind": "BUNDLE", "item_code": "A", "is_active": True}
        return {
            **defaults,
            "component": component,
            "rate": rate,
            "valid_from": valid_from,
            "valid_to": valid_to,
            **overrides,
        }

    terms = [
        make_component("old", 2, "2025-02-01"),
        make_component("old", None, "2025-02-01"),
        make_component("new", 0.5, "2025-03-01", "2025-03-31"),
    ]
    terms += [
        make_component(None, 1, "2025-04-01"),
        make_component("off", 1, "2025-04-01", is_active=False),
    ]
    terms += [make_component("deep", 1, "2020-01-01", item_code="old")]
    order_dates = (
        "2025-01-31 23:59",
        "2025-02-01",
        "2025-03-01",
        "2025-03-31 23:59",
        "2025-04-01",
        None,
    )
    source_dir = extracts(
        dated_terms=terms,
        document_lines=[online(1, day, quantity=3) for day in order_dates],
    )
    assert collect_rows(bundle_component_demand(spark, source_dir)) == [
        ("A", None, 3, 0),
        ("A", "2025-01-01", 3, 0),
        ("new", "2025-03-01", 0, 3),
        ("old", "2025-02-01", 0, 9),
        ("old", "2025-04-01", 0, 9),
    ]
