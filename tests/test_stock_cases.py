"""Stock and planning report tests with hand-computed results, covering boundaries, ties, duplicates and nulls."""

from millbook.reports.inventory.aging import stock_age_from_ledger
from millbook.reports.inventory.balances import stock_running_balance
from millbook.reports.inventory.stockouts import stockout_spells
from millbook.reports.planning.demand import forecast_accuracy
from millbook.reports.planning.policy import stock_alerts
from millbook.reports.planning.promising import order_promising
from tests.support import collect_rows

WAREHOUSE = {
    "kind": "WAREHOUSE",
    "code": "W",
    "division": 101,
    "grade": "A",
    "region": "MB",
}


def make_movement(posted_on, quantity, **overrides):
    defaults = {"trans_type": "N", "account": "156", "item_code": "A", "warehouse": "W"}
    return {**defaults, "posted_on": posted_on, "quantity": quantity, **overrides}


def make_monthly_figure(kind, item_code, month_date, quantity):
    return {
        "kind": kind,
        "item_code": item_code,
        "month_date": month_date,
        "quantity": quantity,
    }


def held(item_code, quantity):
    return {
        "item_code": item_code,
        "warehouse": "W",
        "snapshot_on": "2025-06-18",
        "quantity": quantity,
    }


def test_opposite_forecast_errors_add_to_absolute_error_and_cancel_in_bias(
    spark, extracts
):
    figures = [
        make_monthly_figure("FORECAST", "A", "2024-06-15", 30),
        *[make_monthly_figure("SALE", "A", "2024-06-15", 10)] * 2,
        make_monthly_figure("SALE", "A", "2025-05-15", 10),
        make_monthly_figure("SALE", "A", "2025-01-15", 10),
        make_monthly_figure("FORECAST", "A", "2025-01-15", 10),
        make_monthly_figure("FORECAST", "B", "2025-01-15", 4),
        make_monthly_figure("SALE", "B", "2025-02-15", None),
        *(
            make_monthly_figure("SALE", "A", day, 99)
            for day in ("2024-05-15", "2025-06-15", "2025-01-01", None)
        ),
        make_monthly_figure("SALE", "unknown", "2025-01-15", 99),
    ]
    items = [
        {"item_code": "A", "industry": "I", "class1": "C"},
        {"item_code": "B", "industry": "I"},
    ]
    assert collect_rows(
        forecast_accuracy(spark, extracts(monthly_figures=figures, item_master=items))
    ) == [
        ("ALL", None, None, 5, 44, 40, 24, 60, 10),
        ("CLASS", "I", None, 2, 4, 0, 4, None, None),
        ("CLASS", "I", "C", 3, 40, 40, 20, 50, 0),
        ("INDUSTRY", "I", None, 5, 44, 40, 24, 60, 10),
    ]


def test_stock_exactly_at_threshold_raises_no_alert(spark, extracts):
    # 135 units over 90 days rounds to 2 per day, so the minimum is 2 x 5 and the maximum is 2 x (3 + 10).
    stock_by_item = {"low": 9.4, "at minimum": 9.5, "at maximum": 26.4, "high": 26.5}
    item_defaults = {
        "item_type": "S",
        "item_group": 350,
        "make_days": 3,
        "road_days": 5,
    }
    source_dir = extracts(
        item_master=[
            {**item_defaults, "item_code": code} for code in (*stock_by_item, "idle")
        ]
        + [{"item_code": "untyped", "item_group": 100}],
        monthly_figures=[
            *(
                make_monthly_figure("FORECAST", code, "2025-08-15", 135)
                for code in stock_by_item
            ),
            make_monthly_figure("SALE", "low", "2024-12-15", 720),
        ],
        stock_ages=[
            held(code, units)
            for code, units in (stock_by_item | {"untyped": 5}).items()
        ],
        master_codes=[WAREHOUSE],
    )
    expected = [
        ("high", "HIGH", 2, 0, 27, 10, 26, 1, 0, 0),
        ("low", "LOW", 2, 4, 9, 10, 26, 1, 3, 7),
    ]
    assert collect_rows(stock_alerts(spark, source_dir)) == expected


def test_stock_aging_uses_fifo_and_month_end_bucket_boundaries(spark, extracts):
    receipt_dates = (
        "2025-06-18",
        "2025-05-01",
        "2025-04-30",
        "2024-11-01",
        "2024-10-31",
        "2024-08-01",
        "2024-07-31",
        "2024-06-01",
    )
    entries = [
        make_movement(day, 2**i) for i, day in enumerate([*receipt_dates, "2024-05-31"])
    ]
    entries += [
        make_movement("2025-01-01", -250),
        make_movement("2025-06-18", 1, entry_id=1),
        make_movement("2025-06-19", 9),
    ]
    entries += [
        make_movement(None, 9),
        make_movement("2025-01-01", None),
        make_movement("2025-01-01", 9, warehouse="TRAN"),
    ]
    entries += [
        make_movement("2025-01-01", units, warehouse="emptied") for units in (5, -5)
    ]
    entries += [
        make_movement(day, units, item_code="B")
        for day, units in (("2020-01-01", 5), ("2025-06-01", 5), ("2019-01-01", -7))
    ]
    expected = [("A", "W", 261, 3, 12, 48, 64, 128, 6), ("B", "W", 3, 3, 0, 0, 0, 0, 0)]
    assert (
        collect_rows(stock_age_from_ledger(spark, extracts(ledger_entries=entries)))
        == expected
    )


def test_running_balance_orders_by_date_then_entry_id(spark, extracts):
    entries = [
        make_movement("2025-01-02", 10, entry_id=1),
        make_movement("2025-01-01", 5, entry_id=4, warehouse=None),
        *[make_movement("2025-01-01", -3, entry_id=3)] * 2,
        make_movement("2025-01-02", None, entry_id=2, warehouse=None),
        make_movement(None, 99, entry_id=5),
        make_movement("2025-01-01", 99, entry_id=6, item_code=None),
        make_movement("2025-01-03", 1, entry_id=7, item_code="a"),
    ]
    balances_df = stock_running_balance(spark, extracts(ledger_entries=entries))
    expected = [
        (1, 10, 12, 7),
        (2, 0, 12, 5),
        (3, -3, -3, -3),
        (4, 5, 2, 5),
        (7, 1, 1, 1),
    ]
    assert (
        collect_rows(
            balances_df, "entry_id", "quantity", "item_balance", "warehouse_balance"
        )
        == expected
    )


def test_stockout_lasts_until_daily_closing_balance_is_positive(spark, extracts):
    changes = [(1, 5), (3, -5), (5, -2), (6, 9), (6, -8), (8, 4), (18, -3), (19, 7)]
    entries = [make_movement(f"2025-06-{day:02d}", units) for day, units in changes]
    entries += [
        make_movement("2025-06-01", 5, entry_id=1),
        make_movement("2025-06-17", None, warehouse="V"),
    ]
    entries += [
        make_movement("2025-06-01", -1, warehouse=code) for code in ("TRAN", None)
    ]
    orders = [
        (1, "02 23:59", 100),
        (2, "03 00:00", 1),
        (2, "03 00:00", 2),
        (3, "07 23:59", None),
        (4, "08 00:00", 100),
    ]
    orders += [(5, "18 23:59", 4), (6, "19 00:00", 100)]
    defaults = {"kind": "ORDER", "order_type": "V", "item_code": "A", "warehouse": "W"}
    lines = [
        {**defaults, "order_no": n, "created_at": f"2025-06-{time}", "quantity": units}
        for n, time, units in orders
    ]
    lines += [{**lines[1], "doc_line_id": 2}, {**lines[1], "order_type": "B"}]
    assert collect_rows(
        stockout_spells(spark, extracts(ledger_entries=entries, document_lines=lines))
    ) == [
        ("A", "V", "2025-06-17", "2025-06-18", 2, 0, True, 0, 0),
        ("A", "W", "2025-06-03", "2025-06-07", 5, -2, False, 2, 3),
        ("A", "W", "2025-06-18", "2025-06-18", 1, 0, True, 1, 4),
    ]


def test_order_promising_allocates_stock_then_purchases_by_due_date(spark, extracts):
    def make_line(doc_line_id, order_type, due_on, quantity, **overrides):
        defaults = {
            "kind": "ORDER",
            "order_no": 1,
            "item_code": "A",
            "approved_at": "2025-01-01",
            "is_closed": False,
        }
        return dict(
            defaults,
            doc_line_id=doc_line_id,
            order_type=order_type,
            due_on=due_on,
            quantity=quantity,
            **overrides,
        )

    purchases = [
        make_line(10, "B", "2025-06-01", 2),
        *[make_line(11, "B", "2025-07-01", 9, delivered=4)] * 2,
    ]
    purchases += [
        make_line(12, "B", "2025-08-01", 2),
        make_line(13, "B", None, 99),
        make_line(14, "B", "2025-06-20", 99, is_closed=None),
    ]
    sales = [
        make_line(1, "V", None, 4),
        make_line(3, "V", "2025-06-20", 2),
        make_line(2, "V", "2025-06-20", 3),
    ]
    sales += [make_line(4, "V", "2025-06-10", 3)]
    sales += [
        make_line(5, "V", "2025-07-10", 3),
        make_line(6, "V", "2025-01-01", 1, approved_at=None),
    ]
    sales += [
        make_line(7, "V", "2025-01-01", 1, delivered=1),
        make_line(8, "V", "2025-06-18", 1, item_code="B"),
    ]
    source_dir = extracts(
        document_lines=purchases + sales,
        stock_ages=[held("A ", 4), held("B", -3)],
        item_master=[{"item_code": "A"}, {"item_code": "B"}],
        master_codes=[WAREHOUSE],
    )
    columns = (
        "doc_line_id",
        "from_stock",
        "from_purchases",
        "shortfall",
        "promised_on",
        "days_late",
    )
    assert collect_rows(order_promising(spark, source_dir), *columns) == [
        (1, 0, 2, 2, None, None),
        (2, 1, 2, 0, "2025-06-18", -2),
        (3, 0, 2, 0, "2025-07-01", 11),
        (4, 3, 0, 0, "2025-06-18", 8),
        (5, 0, 3, 0, "2025-07-01", -9),
        (8, 0, 0, 1, None, None),
    ]
