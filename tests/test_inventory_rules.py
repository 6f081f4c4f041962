"""Inventory and purchasing report tests with hand-computed results. The run date is 2025-06-18."""

from millbook import Run, Sources
from millbook.reports.common import with_band_industry
from millbook.reports.inventory.balances import (
    inbound_outbound,
    item_position,
    stock_by_day,
    warehouse_usage,
)
from millbook.reports.inventory.items import item_stock_dates
from millbook.reports.inventory.stock_value import stock_valuation
from millbook.reports.inventory.warehouses import warehouse_utilisation
from millbook.reports.planning.purchasing import purchase_plan
from millbook.reports.planning.supply import item_purchase_terms
from tests.support import collect_rows

WAREHOUSES = [
    {
        "kind": "WAREHOUSE",
        "code": "W",
        "division": 101,
        "is_managed": True,
        "region": "MB",
        "grade": "A",
    },
    {"kind": "WAREHOUSE", "code": "TRAN", "division": 102},
    {"kind": "WAREHOUSE", "code": "unmanaged", "division": 101},
]


def make_movement(item, quantity, day="2025-06-17", warehouse="W", **overrides):
    defaults = {"trans_type": "N", "account": " 156100 "}
    return {
        **defaults,
        "item_code": item,
        "quantity": quantity,
        "posted_on": day,
        "warehouse": warehouse,
        **overrides,
    }


def make_stock_item(item, **overrides):
    return {
        "item_code": item,
        "item_status": "A",
        "item_type": "S",
        "stock_account": "156100",
        **overrides,
    }


def test_opening_stock_excludes_run_date_and_goods_in_transit(spark, extracts):
    groups = {
        "A": (350, "C02"),
        "part": (900, "C01"),
        "other part": (900, "C02"),
        "material": (351, "C01"),
    }
    entries = [
        make_movement("A", 5, "2025-01-01"),
        make_movement("A", -5),
        make_movement("A", None, "2025-06-18"),
    ]
    entries += [
        make_movement("A", 9, "2025-06-19"),
        make_movement("A", 9, None),
        make_movement("A", 9, warehouse="unmanaged"),
    ]
    entries += [
        make_movement("A", 9, warehouse="TRAN"),
        make_movement("A", 2, "2025-06-18", "TRAN"),
    ]
    source_dir = extracts(
        item_master=[
            {"item_code": code, "item_group": group, "class1": c}
            for code, (group, c) in groups.items()
        ],
        ledger_entries=entries
        + [
            make_movement(item, 1)
            for item in ("part", "part", "other part", "material")
        ],
        master_codes=WAREHOUSES,
    )
    columns = (
        "warehouse",
        "item_code",
        "period",
        "stock_date",
        "quantity",
        "state",
        "category",
    )
    assert collect_rows(stock_by_day(spark, source_dir), *columns) == [
        ("TRAN", "A", "DAY", "2025-06-18", 2, "ON", "Product"),
        ("W", "A", "DAY", "2025-06-18", 0, "ON", "Product"),
        ("W", "A", "OPENING", "2025-01-01", 0, "ON", "Product"),
        ("W", "part", "OPENING", "2025-06-17", 2, "ON", "Part"),
    ]


def test_volume_is_rounded_once_per_item_before_aggregation(spark, extracts):
    items = [
        ("half", "0.145", 100),
        ("half", " 5e-3 ", 100),
        ("just under", "0.14499999999999999", 100),
        ("negative", "0.145", -100),
        (None, "0,5", 100),
    ]
    source_dir = extracts(
        item_master=[
            {"item_code": n, "class1": name, "unit_volume": volume}
            for n, (name, volume, _) in enumerate(items)
        ],
        ledger_entries=[make_movement(n, item[2] / 2) for n, item in enumerate(items)]
        * 2,
        master_codes=[
            *WAREHOUSES,
            {"kind": "CLASS1", "code": "half", "name": "Halves"},
        ],
    )
    assert collect_rows(
        warehouse_usage(spark, source_dir), "class1", "view_name", "volume_m3"
    ) == [
        (None, "SumByDay", 0),
        ("half", "SumByClass", 16),
        ("just under", "SumByDay", 14),
        ("negative", "SumByDay", -15),
    ]


def test_movements_split_by_order_and_stock_accumulates_across_warehouses_and_months(
    spark, extracts, tmp_path
):
    entries = [
        make_movement("A", 40, "2025-04-30", sub_type="A", order_no=1),
        make_movement("A", 0, "2025-05-10", sub_type="A"),
    ]
    entries += [
        make_movement("A", 10, sub_type="A"),
        make_movement("A", 2, sub_type="H", order_no=2),
        make_movement("A", 3, sub_type="H"),
    ]
    entries += [
        make_movement("A", -15, sub_type="B", order_no=3),
        make_movement("A", -5, sub_type="B"),
        make_movement("A", 5, warehouse=None),
    ]
    source_dir = extracts(
        item_master=[{"item_code": "A", "item_group": 200, "unit_volume": "0.5"}],
        ledger_entries=entries,
        master_codes=[
            {"kind": "INDUSTRY", "code": "IND1", "group_min": 100, "group_max": 200}
        ],
    )
    assert [
        row[1:]
        for row in collect_rows(
            inbound_outbound(spark, source_dir, target_dir=str(tmp_path))
        )
    ] == [
        ("2025-04-01", "IND1", "W", 40, 0, 40, 20, 0, 0, 0, 0, 0),
        ("2025-06-01", "IND1", None, 0, 0, 40, 0, 0, 0, 0, 0, 0),
        ("2025-06-01", "IND1", "W", 10, 20, 40, 1, 5, 7.5, 2.5, 50, 50),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/inbound_outbound"), "m3_in_out_pct"
    ) == [(0,), (0,), (60,)]


def test_industry_lookup_is_unchanged_when_master_codes_size_is_unknown(spark, messy):
    sized_sources = Sources(spark, messy)
    unsized_sources = sized_sources.rebound(
        master_codes=sized_sources.read("master_codes")
    )
    results = [
        collect_rows(with_band_industry(sized_sources.items(), Run(sources)))
        for sources in (sized_sources, unsized_sources)
    ]
    assert results[0] == results[1]


def test_transfer_does_not_reset_item_idle_days(spark, extracts):
    def make_entry(item, quantity, day, **overrides):
        return make_movement(
            item,
            quantity,
            f"2025-06-{day:02d}",
            sub_type="A" if quantity > 0 else "B",
            **overrides,
        )

    entries = [
        make_entry("A", 10, 1),
        make_entry("A", -1, 3),
        make_entry("A", -1, 8),
        make_entry("A", -1, 15, transfer_no=1),
    ]
    entries += [
        make_entry("A", -1, 19),
        make_entry("new", 1, 18),
        make_entry("sold out", 1, 1),
        make_entry("sold out", -1, 2),
    ]
    source_dir = extracts(
        ledger_entries=entries,
        item_master=[make_stock_item(item) for item in ("A", "new", "sold out")],
    )
    assert collect_rows(item_stock_dates(spark, source_dir)) == [
        ("A", "2025-06-01", "2025-06-03", "2025-06-08", 7, 10),
        ("new", "2025-06-18", None, None, 1, 0),
        ("sold out", "2025-06-01", "2025-06-02", "2025-06-02", 0, None),
    ]


def test_month_without_movements_carries_volume_forward_and_uses_month_end_capacity(
    spark, extracts
):
    capacities = [
        ("2025-05-31", 50, True),
        ("2025-05-31", 40, True),
        ("2025-06-01", 1, False),
        ("2025-06-19", 1, True),
    ]
    base_term = {"kind": "SPACE", "warehouse": "W"}
    source_dir = extracts(
        item_master=[make_stock_item("A", unit_volume="2")],
        ledger_entries=[
            make_movement("A", 5, "2025-04-30"),
            make_movement("A", 5, "2025-06-18"),
            make_movement("A", 99, "2025-06-19"),
        ],
        master_codes=[{"kind": "WAREHOUSE", "code": "W", "capacity_m3": 100}],
        dated_terms=[
            {**base_term, "valid_from": day, "rate": m3, "is_active": active}
            for day, m3, active in capacities
        ],
    )
    assert collect_rows(warehouse_utilisation(spark, source_dir)) == [
        ("W", "2025-04-30", 10, 100, 10),
        ("W", "2025-05-31", 10, 40, 25),
        ("W", "2025-06-18", 20, 40, 50),
    ]


def test_stock_valuation_uses_effective_cost_and_falls_back_to_standard_cost(
    spark, extracts, tmp_path
):
    costs = [("A", "2025-06-18", 2), ("A", "2025-06-18", 3), ("A", "2025-06-19", 9)]
    costs += [("B", "2025-01-01", 9), ("B", "2025-02-01", None)]
    entries = [make_movement("A", 2, amount=5)] * 2 + [
        make_movement("A", 9, "2025-06-19"),
        make_movement("A", 9, account="156200"),
    ]
    entries += [
        make_movement("B", -1, warehouse="lost"),
        make_movement("B", 1),
        make_movement("B", -1),
        make_movement("C", None, amount=8),
    ]
    source_dir = extracts(
        item_master=[
            make_stock_item("A", unit_volume="0.5"),
            make_stock_item("B", standard_cost=7, unit_volume="n/a"),
            make_stock_item("C"),
        ],
        ledger_entries=entries,
        dated_terms=[
            {"kind": "COST", "item_code": item, "valid_from": day, "rate": rate}
            for item, day, rate in costs
        ],
        master_codes=WAREHOUSES,
    )
    columns = (
        "item_code",
        "region",
        "quantity",
        "book_value",
        "unit_cost",
        "stock_value",
        "volume_m3",
    )
    assert collect_rows(stock_valuation(spark, source_dir), *columns) == [
        ("A", "MB", 4, 10, 3, 12, 2),
        ("B", None, -1, 0, 7, -7, None),
        ("C", "MB", 0, 8, None, None, None),
    ]
    item_position(spark, source_dir, target_dir=str(tmp_path))
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/item_position"), "item_code", "region"
    ) == [("A", "MB"), ("B", None)]


def test_purchase_plan_respects_minimum_order_and_lot_size_and_carries_surplus_forward(
    spark, extracts
):
    product = {"item_type": "S", "item_group": 350, "is_off": False}
    demands = [
        ("06-15", 14),
        ("06-01", 99),
        ("07-15", 8.5),
        ("08-15", 26),
        ("11-15", 0.0001),
    ]
    purchase = {
        "kind": "ORDER",
        "order_type": "B",
        "item_code": "A",
        "quantity": 6,
        "due_on": "2025-08-31",
    }
    source_dir = extracts(
        item_master=[
            {**product, "item_code": "A", "make_days": 3},
            {**product, "item_code": "B"},
        ],
        item_ordering=[{"item_code": "A", "min_order": 11, "order_size": 2.5}],
        stock_ages=[
            {
                "item_code": item,
                "warehouse": "W",
                "snapshot_on": "2025-05-31",
                "quantity": units,
            }
            for item, units in ((" A ", 10), ("B", -3))
        ],
        monthly_figures=[
            {
                "kind": "FORECAST",
                "item_code": "A",
                "month_date": f"2025-{day}",
                "quantity": units,
            }
            for day, units in demands
        ],
        document_lines=[
            purchase,
            {**purchase, "approved_at": "2025-01-01", "delivered": 6},
        ],
        master_codes=WAREHOUSES,
    )
    assert collect_rows(purchase_plan(spark, source_dir)) == [
        ("A", "2025-06-01", 10, 14, 0, 12.5, 8.5, "2025-05-29"),
        ("A", "2025-07-01", 8.5, 8.5, 0, 0, 0, None),
        ("A", "2025-08-01", 0, 26, 6, 20, 0, "2025-07-29"),
        ("A", "2025-09-01", 0, 0, 0, 0, 0, None),
        ("A", "2025-10-01", 0, 0, 0, 0, 0, None),
        ("A", "2025-11-01", 0, 0.0001, 0, 12.5, 12.4999, "2025-10-29"),
        ("B", "2025-06-01", -3, 0, 0, 3, 0, "2025-06-01"),
        *(("B", f"2025-{month:02d}-01", 0, 0, 0, 0, 0, None) for month in range(7, 12)),
    ]


def test_purchase_terms_use_latest_order_and_effective_safety_factor(spark, extracts):
    order = {
        "kind": "ORDER",
        "order_type": "B",
        "item_code": "A",
        "created_at": "2025-01-01",
    }
    source_dir = extracts(
        item_master=[make_stock_item("A"), make_stock_item("B")],
        parties=[{"party_id": 1}],
        document_lines=[
            {**order, "order_no": order_no, "party_id": party}
            for order_no, party in ((1, 1), (2, 1), (3, 404))
        ],
        purchase_headers=[
            {"order_no": order_no, "buyer": f"u{order_no}", "currency": "USD"}
            for order_no in (1, 2, 3)
        ],
        master_codes=[{"kind": "USER", "code": "u2", "name": "Second"}],
        item_ordering=[{"item_code": "A", "min_order": 10}],
        dated_terms=[
            {"kind": "SAFETY", "item_code": "A", "valid_from": f"2025-06-{day}"}
            for day in (17, 18, 19)
        ],
        term_levels=[{"term_id": n, "service_level": 90 + n} for n in (1, 2, 3)],
    )
    expected = [("A", 1, 2, "u2", "Second", "USD", 10, None, 92), ("B", *[None] * 8)]
    assert collect_rows(item_purchase_terms(spark, source_dir)) == expected
