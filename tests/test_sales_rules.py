"""Hand-computed test cases for sales reports. The run date is 2025-06-18."""

from millbook.reports.sales.prices import price_policy
from millbook.reports.sales.results import item_sales, revenue_classes
from millbook.reports.sales.stores import listing_deliveries, store_coverage_by_size
from tests.support import collect_rows


def make_monthly_figure(kind, item_code, month_date="2025-05-15", party=1, **overrides):
    defaults = {"cost_center": "C", "is_active": True}
    return {
        **defaults,
        "kind": kind,
        "item_code": item_code,
        "month_date": month_date,
        "party_id": party,
        **overrides,
    }


def items(*codes, **overrides):
    return [{"item_code": code, "industry": "IND1", **overrides} for code in codes]


def test_listing_is_fulfilled_only_by_positive_quantity_shipped_by_run_date(
    spark, extracts
):
    cases = {
        "early": (10, "2025-06-10 23:59", 1),
        "empty note": (10, "2025-06-01", 0),
        "late": (10, "2025-06-11", 1),
        "returned": (17, "2025-06-01", -1),
        "tomorrow": (18, "2025-06-19", 1),
    }
    note = {"kind": "NOTE", "order_type": "V", "party_id": 2}
    source_dir = extracts(
        item_master=items(*cases),
        parties=[{"party_id": store, "chain": "CH01"} for store in (1, 2)],
        monthly_figures=[
            make_monthly_figure("LISTING", item, f"2025-06-{case[0]}")
            for item, case in cases.items()
        ],
        document_lines=[
            {**note, "item_code": i, "created_at": ts, "quantity": n}
            for i, (_, ts, n) in cases.items()
        ],
    )
    assert collect_rows(
        listing_deliveries(spark, source_dir), "item_code", "days_late", "status"
    ) == [
        ("early", 0, "ON_TIME"),
        ("empty note", 8, "OVERDUE"),
        ("late", 1, "LATE"),
        ("returned", 1, "OVERDUE"),
        ("tomorrow", 0, "PENDING"),
    ]


def test_coverage_percentage_excludes_displays_in_unlisted_stores(spark, extracts):
    stores = {1: ("LARGE", "u"), 2: ("LARGE", "u"), 3: ("LARGE", "u"), 4: (None, None)}
    displays = [
        make_monthly_figure("SELLOUT", "A", party=n, display_stock=qty)
        for n, qty in ((1, 1), (2, 0), (3, 1), (4, 1))
    ]
    source_dir = extracts(
        item_master=items("A"),
        parties=[
            {"party_id": n, "chain": "CH01", "store_size": s, "promoter": u}
            for n, (s, u) in stores.items()
        ],
        monthly_figures=displays
        + [make_monthly_figure("LISTING", "A", party=n) for n in (1, 1, 2, 4)],
    )
    columns = ("store_size", "listed", "planned", "covered", "cover_pct")
    assert collect_rows(store_coverage_by_size(spark, source_dir), *columns) == [
        (None, 1, 0, 0, None),
        ("LARGE", 2, 2, 2, 50),
    ]


def test_revenue_class_depends_on_cumulative_revenue_of_higher_ranked_items(
    spark, extracts
):
    revenues = {"a": 70, "b": 10, "c": 10, "d": 5, "e": 5, "refunded": -5}
    out_of_window_sales = [
        make_monthly_figure("SALE", "e", day, amount=500)
        for day in ("2024-05-31", "2025-06-01")
    ]
    sales = [
        make_monthly_figure("SALE", item, "2024-06-01", amount=amount)
        for item, amount in revenues.items()
    ]
    source_dir = extracts(
        item_master=items(*revenues), monthly_figures=sales + out_of_window_sales
    )
    actual = collect_rows(
        revenue_classes(spark, source_dir),
        "item_code",
        "cumulative_pct",
        "revenue_class",
    )
    assert actual == [
        ("a", 70, "A"),
        ("b", 80, "A"),
        ("c", 90, "B"),
        ("d", 95, "B"),
        ("e", 100, "C"),
    ]


def test_reference_prices_for_chain_with_sales_and_listing_only_chain(spark, extracts):
    def price(price_list, rate, day=None, **fields):
        return {
            "kind": "PRICE",
            "item_code": " A",
            "price_list": price_list,
            "rate": rate,
            "valid_from": day,
            **fields,
        }

    terms = [
        price("BASE", 1, "2030-01-01"),
        price("BASE", 2, "2030-01-01"),
        price("BASE", 3),
    ]
    terms += [
        price("BASE", 4, "2031-01-01", party_id=1),
        price("RETAIL", 5),
        price("RETAIL", None, "2025-01-01"),
    ]
    terms += [
        price("PROMO", 7, party_id=1),
        price("PROMO", 6),
        price("NET", 8, price_group="G2"),
    ]
    terms += [price("NET", 9, price_group="G1")]
    sales = [
        ("2023-12-31", 1, 100),
        ("2024-12-31", 1, 2),
        ("2024-12-31", 1, 2),
        ("2025-01-01", 2, 3),
    ]
    stores = [(1, "CH01", "G1"), (2, "CH01", "G2"), (3, "CH02", "G1")]
    listing = make_monthly_figure("LISTING", "A", party=3)
    source_dir = extracts(
        item_master=items("A"),
        master_codes=[{"kind": "COST_CENTER", "code": "C"}],
        parties=[
            {"party_id": n, "chain": chain, "price_group": group}
            for n, chain, group in stores
        ],
        monthly_figures=[
            listing,
            *(
                make_monthly_figure("SALE", "A", day, party, quantity=qty)
                for day, party, qty in sales
            ),
        ],
        dated_terms=terms,
    )
    assert collect_rows(price_policy(spark, source_dir)) == [
        ("A", "CH01", "C", 4, 3, None, "G2", 2, 0, 7, 8),
        ("A", "CH02", "C", 0, 0, "2025-05-15", "", 2, 0, 7, 0),
    ]


def test_item_sales_fall_back_to_transfers_only_without_qualifying_sales(
    spark, extracts
):
    cost_center = {"kind": "COST_CENTER", "is_active": True, "purpose": "SALES"}
    transfer = {
        "trans_type": "B",
        "sub_type": "A",
        "warehouse": "W10",
        "budget_version": "MRP",
        "transfer_no": 1,
    }
    source_dir = extracts(
        item_master=[
            *items("zero", "idle"),
            *items("phoned", class1="unknown", standard_cost=2.5),
        ],
        master_codes=[
            {**cost_center, "code": "C"},
            {**cost_center, "code": "T", "channel": "TL"},
            {"kind": "CLASS1", "code": "", "class_group": "Unclassed"},
        ],
        monthly_figures=[
            make_monthly_figure("SALE", "zero"),
            make_monthly_figure("SALE", "phoned", cost_center="T", quantity=9),
        ],
        ledger_entries=[
            {**transfer, "item_code": item, "quantity": 2}
            for item in ("zero", "phoned", "phoned")
        ],
    )
    assert [row[1:] for row in collect_rows(item_sales(spark, source_dir))] == [
        ("phoned", "TRANSFER", "IND1", "IND1", 4, 10),
        ("zero", "SALES", "IND1", "Unclassed", 0, 0),
    ]
