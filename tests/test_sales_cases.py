"""Hand-computed test cases for sales, order and finance reports: boundaries, ties, duplicates and nulls."""

import datetime as dt

from millbook.reports.finance.ledger_checks import late_postings
from millbook.reports.finance.margins import cost_center_margin
from millbook.reports.finance.valuation import issues_at_historic_cost
from millbook.reports.logistics.fulfilment import order_to_invoice
from millbook.reports.sales.prices import price_agreements
from millbook.reports.sales.stores import cover_target_roles
from tests.support import assert_same_table, collect_rows, run_sql, read_sql

SOLD_ITEM = {"item_code": "A", "item_status": "A", "is_discount": False}


def price(term_id, valid_from, valid_to, **overrides):
    defaults = {
        "kind": "PRICE",
        "item_code": "A",
        "min_quantity": 0,
        "price_list": "BASE",
        "rate": 5,
    }
    return {
        **defaults,
        "term_id": term_id,
        "valid_from": valid_from,
        "valid_to": valid_to,
        **overrides,
    }


def test_price_validity_is_inclusive_and_requires_both_bounds(
    spark, extracts, tmp_path
):
    terms = [
        price(1, "2025-06-18", "2025-06-30"),
        price(2, "2025-06-01", "2025-06-18"),
        price(3, "2025-06-18", "2025-06-18"),
        price(4, "2025-06-19", "2025-06-30"),
        price(5, "2025-06-01", "2025-06-17"),
        price(6, None, "2025-06-30"),
        price(7, "2025-06-01", None),
        price(8, "2025-06-19", "2025-06-17"),
    ]
    source_dir = extracts(dated_terms=terms, item_master=[SOLD_ITEM])
    for day, expected_ids in (
        (17, [2, 5]),
        (18, [1, 2, 3]),
        (19, [1, 4]),
        (18, [1, 2, 3]),
    ):
        snapshot = price_agreements(
            spark, source_dir, run_date=dt.date(2025, 6, day), target_dir=str(tmp_path)
        )
        assert collect_rows(snapshot, "term_id") == [
            (term_id,) for term_id in expected_ids
        ]


def test_prices_require_quantity_tier_and_active_non_discount_item_but_not_lookup_names(
    spark, extracts
):
    validity = ("2025-01-01", "2025-12-31")
    items = [
        {**SOLD_ITEM, "item_group": 100, "class1": "C1"},
        {**SOLD_ITEM, "item_code": "nameless", "item_group": 7, "class1": "100"},
        {**SOLD_ITEM, "item_code": "blocked", "item_status": "B"},
        {**SOLD_ITEM, "item_code": "discount", "is_discount": True},
        {**SOLD_ITEM, "item_code": "unflagged", "is_discount": None},
    ]
    terms = [
        price(1, *validity, is_active=False),
        price(2, *validity, party_id=9, rate=None),
        price(3, *validity, min_quantity=None),
    ]
    item_codes = ("nameless", "blocked", "discount", "unflagged", "A ", "unknown", None)
    terms += [
        price(term_id, *validity, item_code=code)
        for term_id, code in enumerate(item_codes, 4)
    ]
    lookups = [
        {"kind": "GROUP", "code": "100", "name": "Pans "},
        {"kind": "CLASS1", "code": "C1", "name": " Steel"},
    ]
    result = price_agreements(
        spark, extracts(dated_terms=terms, item_master=items, master_codes=lookups)
    )
    assert collect_rows(result) == [
        ("2025-06-18", 1, "BASE", "A", 100, "Pans ", " Steel", *validity, 5),
        ("2025-06-18", 2, "BASE", "A", 100, "Pans ", " Steel", *validity, None),
        ("2025-06-18", 4, "BASE", "nameless", 7, None, None, *validity, 5),
    ]


def test_cover_target_counts_once_per_role_including_unassigned_and_shared_assignees(
    spark, extracts
):
    cover = {"kind": "COVER", "month_date": "2025-06-15", "supervisor": "an"}
    duplicate = {
        **cover,
        "figure_id": 50,
        "area_lead": "an",
        "director": "bo",
        "party_id": 1,
        "item_code": "A",
        "quantity": 3,
    }
    figures = [
        duplicate,
        duplicate,
        {
            **cover,
            "month_date": "2025-06-01",
            "area_lead": "an ",
            "party_id": 2,
            "item_code": "A",
            "quantity": 4,
        },
        {**cover, "month_date": "2025-06-30", "director": "bo", "item_code": "B"},
        {"kind": "COVER"},
        {**cover, "kind": "LISTING", "quantity": 99},
    ]
    assert collect_rows(
        cover_target_roles(spark, extracts(monthly_figures=figures))
    ) == [
        *(
            (None, role, None, 0, 0, 0)
            for role in ("area_lead", "director", "region_lead", "supervisor")
        ),
        ("2025-06-01", "area_lead", None, 0, 0, 1),
        ("2025-06-01", "area_lead", "an", 6, 1, 1),
        ("2025-06-01", "area_lead", "an ", 4, 1, 1),
        ("2025-06-01", "director", None, 4, 1, 1),
        ("2025-06-01", "director", "bo", 6, 1, 2),
        ("2025-06-01", "region_lead", None, 10, 2, 2),
        ("2025-06-01", "supervisor", "an", 10, 2, 2),
    ]


def test_reconciliation_ignores_duplicate_rows_but_flags_double_invoicing(
    spark, extracts
):
    # Order number -> quantities of its order lines, delivery note lines, ledger issues and invoice lines.
    orders = {
        1: ([5], [5], [5], [5]),
        2: ([5], [5], [5], [5, 5]),
        3: ([3, 3], [3, 3], [6], [6]),
        4: ([5], [6], [4], [1]),
        5: ([5], [6], [6], [6]),
        6: ([5], [2, None], [2], [2]),
        7: ([], [], [1], []),
        8: ([None], [], [], []),
    }
    lines, entries = [], []
    for order_no, (ordered, shipped, issued, invoiced) in orders.items():
        keys = {"order_no": order_no, "item_code": "A"}
        for kind, quantities in (
            ("ORDER", ordered),
            ("NOTE", shipped),
            ("INVOICE", invoiced),
        ):
            lines += [
                {**keys, "kind": kind, "order_type": "V", "note_no": 1, "quantity": qty}
                for qty in quantities
            ]
        entries += [
            {
                **keys,
                "trans_type": "N",
                "sub_type": "B",
                "account": " 156",
                "quantity": -qty,
            }
            for qty in issued
        ]
    lines += [{**line, "doc_line_id": n} for n, line in enumerate(lines[:2], 1)]
    lines += [{**lines[0], "order_type": "B"}, {**lines[0], "item_code": None}]
    entries += [
        {**entries[0], "entry_id": 1},
        {**entries[0], "trans_type": "V"},
        {**entries[0], "order_no": None},
    ]
    assert collect_rows(
        order_to_invoice(spark, extracts(document_lines=lines, ledger_entries=entries))
    ) == [
        (2, "A", 5, 5, 5, 10, "INVOICE_GAP"),
        (4, "A", 5, 6, 4, 1, "LEDGER_GAP"),
        (5, "A", 5, 6, 6, 6, "OVER_SHIPPED"),
        (6, "A", 5, 2, 2, 2, "BACKLOG"),
        (7, "A", 0, 0, 1, 0, "LEDGER_GAP"),
    ]


def test_posting_is_late_when_loaded_after_posting_date(spark, extracts):
    def make_entry(entry_id, loaded_at, amount, posted_on="2025-06-10", division=101):
        return dict(
            entry_id=entry_id,
            loaded_at=loaded_at,
            amount=amount,
            posted_on=posted_on,
            division=division,
        )

    entries = [
        make_entry(1, "2025-06-10 23:59:59.999999", 100),
        *[make_entry(2, "2025-06-11", -7)] * 2,
    ]
    entries += [make_entry(3, "2025-06-14 01:00", None)]
    entries += [
        make_entry(4, "2025-06-20", 1, posted_on=None),
        make_entry(5, "2025-06-09", 1, division=102),
    ]
    expected = [(101, "2025-06-10", 3, 2, 7, 4, 2.5, "2025-06-14 01:00:00")]
    assert (
        collect_rows(late_postings(spark, extracts(ledger_entries=entries))) == expected
    )


def test_issue_uses_cost_as_of_posting_date_and_falls_back_to_standard_cost(
    spark, extracts
):
    issue = {
        "trans_type": "N",
        "sub_type": "B",
        "account": "156",
        "item_code": "A",
        "quantity": -1,
        "amount": -2,
    }
    entries = [
        {**issue, "posted_on": day}
        for day in ("2025-01-31", "2025-02-01", "2025-02-01", "2025-03-01", None)
    ]
    entries += [
        {**entries[1], "transfer_no": 1},
        {**entries[1], "item_code": "B", "amount": None},
    ]
    costs = [
        ("2025-02-01", 10),
        ("2025-02-01", 20),
        ("2025-02-02", 30),
        ("2025-03-01", None),
        (None, 40),
    ]
    source_dir = extracts(
        ledger_entries=entries,
        dated_terms=[
            {"kind": "COST", "item_code": "A", "valid_from": day, "rate": rate}
            for day, rate in costs
        ],
        item_master=[{"item_code": "A", "standard_cost": 3}, {"item_code": "B"}],
    )
    assert collect_rows(issues_at_historic_cost(spark, source_dir)) == [
        ("A", "2025-01-01", 1, 3, 2, 1),
        ("A", "2025-02-01", 2, 40, 4, 0),
        ("A", "2025-03-01", 1, 3, 2, 1),
        ("B", "2025-02-01", 1, 0, 0, 1),
    ]


def test_margin_deducts_four_cost_types_and_running_total_resets_each_year(
    spark, extracts
):
    def entry(posted_on, account, amount, **fields):
        return dict(
            trans_type="N",
            cost_center="C ",
            posted_on=posted_on,
            account=account,
            amount=amount,
            **fields,
        )

    day = "2025-01-31"
    entries = [
        entry(posted_on, " 511", -1000)
        for posted_on in ("2024-12-31", day, "2025-03-01", None)
    ]
    entries += [
        entry(day, "156", -400, sub_type="B", order_no=1),
        entry(day, "156", 100, sub_type="H", order_no=1),
    ]
    entries += [
        entry(day, "6427", 9, cost_unit="Q1", budget_version="1"),
        entry(day, "6427", -2, cost_unit="Q1"),
    ]
    excluded = [
        entry("2025-02-01", "511", -1, budget_version="1"),
        entry("2025-02-01", "156", -1, sub_type="B"),
    ]
    excluded.append(entry("2025-02-01", "6427", 1, cost_unit="Q1 "))
    source_dir = extracts(
        ledger_entries=entries + excluded,
        delivery_lines=[
            {
                "delivered_on": day,
                "cost_center": " C",
                "charge_type": "NET",
                "allocated_cost": 50,
            },
            {"delivered_on": day, "charge_type": "HOS", "allocated_cost": 50},
        ],
        monthly_figures=[
            {
                "kind": "STORAGE",
                "month_date": day,
                "cost_center": "C",
                "amount": 80,
                "rate": 0.25,
            }
        ],
        master_codes=[
            {"kind": "COST_UNIT", "code": "Q1"},
            {"kind": "COST_CENTER", "code": "C", "region": "MB", "channel": "GT"},
        ],
    )
    assert collect_rows(cost_center_margin(spark, source_dir)) == [
        (None, "C", "MB", "GT", 1000, 0, 0, 0, 0, 1000, None),
        ("2024-12-01", "C", "MB", "GT", 1000, 0, 0, 0, 0, 1000, 1000),
        ("2025-01-01", None, None, None, 0, 0, 0, 0, 0, 0, 0),
        ("2025-01-01", "C", "MB", "GT", 1000, 300, 50, 20, 7, 623, 623),
        ("2025-03-01", "C", "MB", "GT", 1000, 0, 0, 0, 0, 1000, 1623),
    ]


def test_margin_cost_totals_match_individual_cost_reports(spark, messy):
    agg_exprs = (
        "sum(freight) AS freight",
        "sum(storage) AS storage",
        "double(sum(quality)) AS quality",
    )
    expected = f"""SELECT (SELECT sum(cost) FROM ({read_sql("delivery_cost")})) AS freight,
        (SELECT sum(item_cost)::DOUBLE FROM ({read_sql("storage_costs")})) AS storage,
        (SELECT sum(debit + credit)::DOUBLE FROM ({read_sql("quality_costs")})) AS quality"""
    assert_same_table(
        cost_center_margin(spark, messy).selectExpr(*agg_exprs).toArrow(),
        run_sql(expected, messy),
    )
