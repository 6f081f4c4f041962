"""Logistics report tests with hand-calculated expected results. The run date is 2025-06-18."""

from millbook.loads.nightly import second_day_loads
from millbook.reports.logistics.freight import carrier_scorecard, delivery_cost
from millbook.reports.logistics.fulfilment import approx_invoice_lag
from millbook.reports.logistics.online_orders import order_status, order_status_full
from millbook.reports.logistics.punctuality import shipment_punctuality
from millbook.reports.logistics.transfers import inbound_delivery_trace, transfer_lanes
from tests.support import collect_rows, run_sql

ITEMS = [{"item_code": "A"}, {"item_code": "B"}]
USERS = [{"kind": "USER", "code": "u"}]


def june_date(day):
    return day and f"2025-06-{day:02d}"


def make_transfer(transfer_no, warehouse, quantity, day, trans_type="N", **overrides):
    defaults = {
        "trans_type": trans_type,
        "sub_type": "A" if quantity > 0 else "B",
        "account": "156100",
        "item_code": "A",
    }
    fields = {
        "transfer_no": transfer_no,
        "warehouse": warehouse,
        "quantity": quantity,
        "posted_on": june_date(day),
    }
    return defaults | fields | overrides


def test_transfer_lanes_with_multiple_destinations_origins_and_incomplete_transfers(
    spark, extracts
):
    entries = [
        make_transfer(1, "W01", -10, 1),
        make_transfer(1, "W02", 4, 2),
        make_transfer(1, "W03", 6, 9),
    ]
    entries += [make_transfer(1, "TRAN", 10, 1), make_transfer(1, "TRAN", -10, 9)]
    entries += [
        make_transfer(2, "W04", -6, 1),
        make_transfer(2, "W05", -2, 3),
        *[make_transfer(2, "W06", 4, 18, entry_id=99)] * 2,
    ]
    entries += [
        make_transfer(3, "W07", -5, 17),
        make_transfer(3, "W08", 5, 20, "B"),
        make_transfer(3, "W08", 5, 19),
    ]
    entries += [
        make_transfer(4, "W09", -5, 19),
        make_transfer(4, "W10", 5, 20, "B"),
        make_transfer(5, "W11", 3, 5),
    ]
    assert [
        row[1:]
        for row in collect_rows(transfer_lanes(spark, extracts(ledger_entries=entries)))
    ] == [
        (None, "W11", 1, 0, 0, 0, 3, None, None),
        ("W01", "W02", 1, 0, 0, 4, 4, 1, 1),
        ("W01", "W03", 1, 0, 0, 6, 6, 8, 8),
        ("W04", "W06", 1, 0, 1, 6, 3, 17, 17),
        ("W05", "W06", 1, 0, 1, 2, 1, 15, 15),
        ("W07", "W08", 1, 1, 0, 5, 0, None, None),
    ]


def test_transfer_lanes_reconcile_exactly_with_warehouse_receipts(spark, messy):
    expected_receipts = run_sql(
        """SELECT warehouse, sum(quantity) FROM (SELECT DISTINCT * FROM ledger_entries)
           WHERE transfer_no IS NOT NULL AND trans_type = 'N' AND sub_type = 'A' AND trim(account) LIKE '156%'
             AND warehouse <> 'TRAN' AND posted_on <= '2025-06-18' GROUP BY 1""",
        messy,
    )
    receipts_df = (
        transfer_lanes(spark, messy)
        .dropna(subset=["destination"])
        .groupBy("destination")
        .sum("received")
    )
    assert dict(receipts_df.collect()) == dict(
        zip(*expected_receipts.to_pydict().values())
    )


def test_delivery_trace_lists_all_stock_issues_without_join_fanout(spark, extracts):
    line = {
        "direction": "IN",
        "order_type": "IBT",
        "carrier_id": 1,
        "delivery_no": 7,
        "note_no": 5,
        "order_no": 6,
    }
    common_fields = {"voucher_no": 5, "invoice_no": 6, "amount": -10}
    entries = [
        make_transfer(10, "W", 2, 9, **common_fields),
        make_transfer(9, "W", 1, 10, **common_fields),
    ]
    entries += [
        make_transfer(10, origin, -1, day, **common_fields)
        for origin, day in (("b", 2), ("C", None), ("TRAN", 3))
    ]
    entries += [
        make_transfer(10, "other order", -1, 4, invoice_no=8),
        make_transfer(10, "gone", -1, 4, **common_fields, item_code="?"),
    ]
    note = {
        "kind": "NOTE",
        "order_type": "V",
        "note_no": 5,
        "order_no": 6,
        "quantity": -4,
        "created_at": "2025-05-30",
    }
    source_dir = extracts(
        delivery_lines=[
            line,
            line,
            {**line, "carrier_id": 404},
            {**line, "delivery_no": None},
        ],
        ledger_entries=entries,
        document_lines=[note],
        item_master=ITEMS,
        parties=[{"party_id": 1}],
    )
    expected_lists = (
        "C, b",
        "30/05/2025, 02/06/2025",
        "09/06/2025, 10/06/2025",
        "9, 10",
    )
    expected = [
        (june_date(18), 7, None, *expected_lists, 8, 0),
        (june_date(18), 7, "W", *expected_lists, 6, 40),
    ]
    assert collect_rows(inbound_delivery_trace(spark, source_dir)) == expected


def test_shared_delivery_counts_in_full_per_cost_centre_using_latest_delivery_date(
    spark, extracts
):
    def make_line(delivery_no, cost_center, day, volume, **overrides):
        defaults = {
            "delivery_type": "TRUCK",
            "carrier_id": 1,
            "allocated_cost": 60,
            "delivery_no": delivery_no,
        }
        return {
            **defaults,
            "cost_center": cost_center,
            "delivered_on": day,
            "volume_m3": volume,
            **overrides,
        }

    lines = [
        make_line(1, " X", "2025-05-31", 4, tonnage=2),
        make_line(1, "Y", june_date(1), 8),
        make_line(2, "Y", june_date(2), 3),
    ]
    lines += [
        make_line(3, "Y", june_date(3), 4, vehicle_m3=10),
        make_line(4, "Z", june_date(3), None, vehicle_m3=0),
    ]
    source_dir = extracts(
        delivery_lines=lines,
        dated_terms=[
            {"kind": "TRUCK", "tonnage": 2, "valid_from": june_date(1), "rate": 10}
        ],
        parties=[{"party_id": 1, "party_name": "Carrier"}],
    )
    assert collect_rows(carrier_scorecard(spark, source_dir)) == [
        (june_date(1), 1, "X", None, "Carrier", 1, 1, 1, 4, 60, 15, 120),
        (june_date(1), 1, "Y", None, "Carrier", 3, 2, 1, 15, 180, 12, 80),
        (june_date(1), 1, "Z", None, "Carrier", 1, 0, 0, 0, 60, None, None),
    ]


def test_delivery_cost_with_thousands_of_nested_tariff_bands(spark, extracts):
    tariff = {
        "kind": "TARIFF",
        "party_id": 1,
        "province": "P",
        "created_at": june_date(1),
    }
    line = {"carrier_id": 1, "party_id": 1, "province": "P", "charge_type": "ODD"}
    volumes = [0.5, 1, 700.5, 3000, 3001, 5999, 6000]
    source_dir = extracts(
        dated_terms=[
            {**tariff, "volume_from": n, "volume_to": 6000 - n, "rate": n}
            for n in range(1, 3001)
        ],
        delivery_lines=[
            {**line, "delivery_no": n, "cost_center": n, "volume_m3": m3}
            for n, m3 in enumerate(volumes)
        ],
    )
    expected_costs = [None, 1, 700.5 * 700, 3000 * 3000, 3001 * 2999, 5999, None]
    assert collect_rows(delivery_cost(spark, source_dir), "volume_m3", "cost") == list(
        zip(volumes, expected_costs)
    )


def test_order_is_in_full_once_a_delivery_note_completes_its_last_item(spark, extracts):
    def make_line(kind, order_no, item_code, quantity, **overrides):
        defaults = {"order_type": "V", "unit_price": 10}
        return {
            **defaults,
            "kind": kind,
            "order_no": order_no,
            "item_code": item_code,
            "quantity": quantity,
            **overrides,
        }

    def make_note(order_no, note_no, day, item_code, quantity, **overrides):
        return make_line(
            "NOTE",
            order_no,
            item_code,
            quantity,
            note_no=note_no,
            created_at=june_date(day),
            **overrides,
        )

    lines = [
        make_line("ORDER", 1, "A", 3, due_on=june_date(9), cost_center=" C"),
        make_line("ORDER", 1, "A", 2, due_on=june_date(5)),
    ]
    lines += [
        make_line("ORDER", 1, "B", 1),
        *[make_note(1, 30, 4, "A", 4, doc_line_id=99)] * 2,
        make_note(1, 30, None, "A", 9),
    ]
    lines += [
        make_note(1, 10, 6, "B", 1),
        make_note(1, 20, 6, "A", 1),
        make_note(1, 40, 7, "B", 1),
        make_note(1, 50, 8, "A", -1),
    ]
    lines += [
        make_line("ORDER", 2, None, 1),
        make_note(2, 1, 1, "A", 1),
        make_note(3, 1, 1, "A", 1),
    ]
    lines += [make_line("ORDER", 4, "B", 1), make_note(4, 1, 1, "A", 1)]
    source_dir = extracts(
        document_lines=lines,
        master_codes=[{"kind": "COST_CENTER", "code": "C", "channel": "GT"}],
    )
    columns = (
        "order_no",
        "note_no",
        "channel",
        "days_late",
        "ordered_value",
        "shipped_value",
        "in_full",
    )
    assert collect_rows(shipment_punctuality(spark, source_dir), *columns) == [
        (1, 10, "GT", 1, 60, 10, False),
        (1, 20, "GT", 1, 60, 10, True),
        (1, 30, "GT", -1, 60, 40, False),
        (1, 40, "GT", 2, 60, 10, True),
        (2, 1, None, None, 10, 10, True),
        (3, 1, None, None, None, 10, None),
        (4, 1, None, None, 10, 10, False),
    ]


def test_incremental_load_filters_rows_but_not_totals_and_preserves_initial_load(
    spark, extracts
):
    truck = {
        "delivery_type": "TRUCK",
        "delivery_no": 1,
        "party_id": 1,
        "carrier_id": 1,
        "province": "P",
    }
    trips = [
        (17, 17, 5, "near"),
        (17, 18, 9, "far"),
        (18, 18, 1, "today"),
        (18, 19, 99, "unseen"),
    ]
    tariff = {
        "kind": "TARIFF",
        "party_id": 1,
        "province": "P",
        "created_at": june_date(1),
    }
    source_dir = extracts(
        delivery_lines=[
            {
                **truck,
                "charge_type": "ODD",
                "volume_m3": 1,
                "delivered_on": june_date(day),
                "loaded_at": june_date(load_day),
            }
            | {"distance_km": km, "address": address}
            for day, load_day, km, address in trips
        ],
        dated_terms=[
            {**tariff, "volume_from": m3, "volume_to": m3, "rate": 10 * m3}
            for m3 in (1, 2, 3, 4)
        ],
        ledger_entries=[
            make_transfer(1, "W", 8, 1, posted_on="2025-05-31"),
            make_transfer(1, "W", -2, 3, loaded_at=june_date(18)),
        ],
        item_master=[{"item_code": "A", "item_group": 1, "loaded_at": june_date(20)}],
        master_codes=[
            {"kind": "INDUSTRY", "code": "IND1", "group_min": 1, "group_max": 1}
        ],
    )
    assert collect_rows(
        second_day_loads(spark, source_dir),
        "report",
        "data_date",
        "cost",
        "far_address",
        "stock",
    ) == [
        ("delivery_cost", june_date(17), 10, None, None),
        ("delivery_cost", june_date(18), 30, None, None),
        ("inbound_outbound", june_date(17), None, None, 8),
        ("inbound_outbound", june_date(18), None, None, 6),
        ("truck_load", june_date(17), None, "near", None),
        ("truck_load", june_date(18), None, "far", None),
    ]


def step(order_no, kind, action, day, **overrides):
    return {
        "order_no": order_no,
        "kind": kind,
        "action_key": action,
        "acted_at": june_date(day),
        "user_name": "u",
        **overrides,
    }


def online(order_no, item_code, quantity, **overrides):
    defaults = {"kind": "ONLINE", "created_at": june_date(10)}
    return {
        **defaults,
        "order_no": order_no,
        "item_code": item_code,
        "quantity": quantity,
        **overrides,
    }


def test_order_status_uses_most_advanced_event_on_run_date_and_first_bundle_component(
    spark, extracts
):
    steps = [
        step(1, "HANDOVER", "OUT", 17),
        step(1, "PICK", "first", 18),
        step(1, "PICK", "tied", 18),
    ]
    steps += [
        step(2, "PICK", "later", 19),
        step(2, "PACK", "End", 18, tracking_no="packer's"),
    ]
    steps += [
        step(2, "PACK", "New", 1, item_code="part 1", quantity=7),
        step(3, "PICK", "x", 18, user_name="nobody"),
    ]
    bundle = {"kind": "BUNDLE", "item_code": "B", "is_active": True}
    components = [
        ("part 0", 1, None),
        ("part 2", 5, 10),
        ("part 1", 5, 10),
        ("expired", 6, 9),
        (None, 10, None),
    ]
    source_dir = extracts(
        process_steps=steps,
        document_lines=[
            online(1, "A", 2, tracking_no="own"),
            online(1, "A", 9),
            online(2, "B", 1),
            online(3, "A", 1),
        ],
        dated_terms=[
            {
                **bundle,
                "component": code,
                "valid_from": june_date(start),
                "valid_to": june_date(end),
            }
            for code, start, end in components
        ],
        item_master=ITEMS,
        master_codes=USERS,
    )
    columns = ("order_no", "status", "item_code", "quantity", "tracking_no")
    expected = [(1, "tied", "A", 2, "own"), (2, "PackingDone", "part 1", 7, "packer's")]
    assert collect_rows(order_status(spark, source_dir), *columns) == expected


def test_ready_requires_exact_status_match_for_order_marketplace(spark, extracts):
    steps = [
        step(1, "HANDOVER", "OUT", None),
        step(1, "PACK", "End", 3),
        step(1, "PACK", "New", 4),
    ]
    steps += [
        step(1, "MARKET", "packed", 5),
        step(1, "MARKET", "PACKED", 6),
        step(1, "MARKET", "PROCESSED", 7),
    ]
    steps += [
        step(2, "PICK", "dated", 2),
        step(2, "PICK", "undated", None),
        step(3, "MARKET", "packed", 5),
    ]
    lines = [
        online(order_no, item_code, 1, marketplace="MK2")
        for order_no in (1, 2, 3)
        for item_code in ("A", "A", "unknown")
    ]
    source_dir = extracts(
        process_steps=steps, document_lines=lines, item_master=ITEMS, master_codes=USERS
    )
    assert [
        row[:1] + row[4:] for row in collect_rows(order_status_full(spark, source_dir))
    ] == [
        (1, "OUT", None, "2025-06-03 00:00:00", None, "2025-06-05 00:00:00"),
        (2, "dated", "2025-06-02 00:00:00", None, None, None),
    ]


def test_overall_invoice_lag_has_zero_count_without_shipments(spark, extracts):
    assert collect_rows(approx_invoice_lag(spark, extracts())) == [
        (None, 0, None, None, None)
    ]
