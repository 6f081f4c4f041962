"""Synthetic source extracts with far more data quality issues than real ones.

Every column is sampled from a few boundary values of the business rules, and is often null. Ties, sums that net to
zero, rounding midpoints, whitespace-padded codes, overlapping versions and cyclic task hierarchies are therefore common.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

from tests.support import get_column_types, write_extracts

ITEMS = [f"I{n:02d}" for n in range(40)]
USERS = [f"u{n}" for n in range(8)]
WAREHOUSES = [*(f"W{n:02d}" for n in range(1, 15)), "TRAN"]
COST_CENTERS = ["CC01", "CC02", "CC03", "CC04", "CC05", "CC17", "CC21"]
MACHINES = [f"M{n}" for n in range(12)]
TASKS = [f"ab-{n:03d}" if n % 5 else f"Ab-{n:03d}" for n in range(300)]
GROUPS = [99, 100, 100, 150, 150, 200, 200, 300, 350, 350, 351, 399, 400, 499, 500, 900]
DAYS = [
    *(
        "2023-12-31",
        "2024-01-01",
        "2024-05-31",
        "2024-06-17",
        "2024-06-18",
        "2024-07-01",
        "2024-10-31",
        "2024-12-30",
    ),
    *(
        "2025-01-01",
        "2025-02-28",
        "2025-03-19",
        "2025-03-20",
        "2025-04-18",
        "2025-04-19",
        "2025-04-30",
        "2025-05-01",
    ),
    *(
        "2025-05-18",
        "2025-05-19",
        "2025-06-01",
        "2025-06-02",
        "2025-06-16",
        "2025-06-17",
        "2025-06-18",
        "2025-06-18",
    ),
    *(
        "2025-06-19",
        "2025-06-30",
        "2025-07-01",
        "2025-09-30",
        "2025-10-01",
        "2025-11-30",
        "2025-12-01",
        "2026-01-01",
    ),
]
TIMES = [
    f"{day} {time}"
    for day in DAYS
    for time in ("00:00:00", "10:50:00", "23:59:59.999999")
]
MONTHS = [f"{2024 + month // 12}-{month % 12 + 1:02d}-15" for month in range(4, 24)]
QUANTITIES = [0, 1, -1, 0.5, -0.5, 2.25, 10, -10, 45, 100, 0.0001, 450]
AMOUNTS = [0, 50, -50, 100, -100, 0.3333, 1250.5]

# Default candidate values per column; the table specs below can override them.
_VALUES_BY_COLUMN = {
    "item_code": [*ITEMS, *ITEMS[:4] * 4, " I01", "I02 ", "i03", "GONE"],
    "component": ITEMS[:5],
    "warehouse": [*WAREHOUSES, "TRAN", "TRAN", "W10", "X01", " W01", "W99"],
    "cost_center": [*COST_CENTERS, " CC01", "cc02", "", "CC99"],
    "party_id": list(range(1, 15)),
    "carrier_id": [1, 2, 3, 14],
    "order_no": list(range(1, 26)),
    "note_no": [9, 10, 11],
    "request_id": list(range(1, 150)),
    "line_id": list(range(1, 160)),
    "user_name": [*USERS, " u1 ", "U2", "nobody"],
    "machine": [*MACHINES[:10], "M99"],
    "task_id": [*TASKS[:150], "AB-001"],
    "division": [101, 101, 101, 101, 102, 302],
    "region": ["MB", "MT", "MN", "NM"],
    "industry": [
        "IND1",
        "IND2",
        "IND3",
        "IND4",
        "IND5",
        "IND6",
        "IND7",
        "SAMPLE",
        "ALL",
    ],
    "province": ["P01", " P02 ", "P04"],
    "chain": ["CH01", "CH02", "CH02", ""],
    "price_group": ["G1", "G2", ""],
    "class1": ["C01", "C01", "C02", "C03", "", "C99"],
    "class7": ["NK", "SX", "TN", "VIET", " SX", ""],
    "fault_group": ["TECH", "TECH", "USER"],
    "tonnage": [1.25, 2.5, 5],
    "area_m2": [0, 10, -10],
    "rate": [0, 0.5, 1, 1.65, 10, 100, 0.0001],
    "quantity": QUANTITIES,
    "amount": AMOUNTS,
}
_VALUES_BY_TYPE = {
    "string": ["a", "b", " a ", "", 'say "hi"', "Đỏ"],
    "boolean": [True, True, True, False],
    "int": [0, 1, 5, 20],
    "decimal(18,4)": [0, 0.5, 1, 2, -1, 8],
    "date": DAYS,
    "timestamp_ntz": TIMES,
}

# Per table: row count, non-nullable columns other than the ID, and value overrides.
_TABLE_SPECS = {
    "ledger_entries": (
        6000,
        ["division", "loaded_at"],
        {
            "account": [
                "156100",
                "156100",
                " 156100 ",
                "156200",
                "131000",
                "131000 ",
                "642700",
                "511000",
            ],
            "trans_type": ["N", "N", "N", "N", "B", "B", "V", "C", "P", "X"],
            "sub_type": ["A", "A", "B", "B", "H", "K", "X"],
            "cost_unit": ["013", " 013", "019", "Q1", "q2", "050"],
            "budget_version": [None, None, "MRP"],
            "reminder_count": [0, 10, 11],
            "voucher_no": [9, 10, 12],
            "order_no": [*range(1, 26), *[None] * 15],
            "invoice_no": list(range(1, 26)),
            "transfer_no": [*range(1, 120), *[None] * 100],
        },
    ),
    "document_lines": (
        5000,
        ["kind", "order_no", "loaded_at"],
        {
            "kind": ["ORDER"] * 8 + ["NOTE"] * 6 + ["INVOICE", "ONLINE", "ONLINE"],
            "order_type": ["V", "V", "V", "B", "B", "M", "K", "C"],
            "order_no": [*range(1, 26), *range(1, 120)],
            "delivered": [0, 0, 1, 10],
            "unit_price": [0, 10, 100, 30_000, 50_000, 300_000, 3_000_000, 5_000_000],
            "is_closed": [True, False, False],
            "marketplace": ["MK1", "MK2", "MK3", "MK4"],
        },
    ),
    "delivery_lines": (
        700,
        ["loaded_at"],
        {
            "trip_no": [1, 2],
            "delivery_no": list(range(1, 120)),
            "party_id": [1, 2],
            "direction": ["IN", "IN", "OUT"],
            "delivery_type": ["TRUCK", "TRUCK_SERVICE", "COURIER"],
            "charge_type": ["ODD", "ODD", "NET", "HOS", "FLAT"],
            "order_type": ["SO", "PO", "IBT", "RMA"],
            "volume_m3": [0, 0.0004, 0.25, 0.4999, 0.5, 1.5, 2, -1],
        },
    ),
    "monthly_figures": (
        6000,
        ["kind", "loaded_at"],
        {
            "kind": ["SALE", "FORECAST"] * 5
            + ["SELLOUT"] * 3
            + [
                "LISTING",
                "COVER",
                "ITEM_TARGET",
                "AMOUNT_TARGET",
                "STORAGE",
                "SCORE",
                "SPACE_QUOTA",
            ],
            "month_date": MONTHS * 4 + DAYS + ["2025-06-18"] * 4,
            "site": ["S1", "S2", "S3", "s1"],
        },
    ),
    "stock_ages": (
        900,
        ["snapshot_on", "loaded_at"],
        {
            "snapshot_on": ["2025-06-18", "2025-06-18", "2025-06-19", "2025-06-20"],
            "loaded_at": ["2025-06-19 02:00", "2025-06-20 00:00"],
        },
    ),
    "request_lines": (
        1400,
        ["request_id", "kind", "loaded_at"],
        {
            "kind": [
                "REPAIR",
                "TEST",
                "DEVELOPMENT",
                "INSPECTION",
                "CENTRE",
                "ONSITE",
                "EXCHANGE",
            ],
            "sub_type": [
                "Warranty",
                "Warranty",
                "Services",
                "IMPORT",
                "TestPeriodicItem",
                "TestPeriodicPart",
            ],
            "status": [
                "OK",
                "OK",
                "OK",
                "COMPLETE",
                "COMPLETE",
                "complete",
                "CANCEL",
                "REJECTED",
            ],
            "outcome": ["OK", "NG", "Advisory", "ChangeNew", "RatingClassify"],
            "request_id": list(range(1, 170)),
        },
    ),
    "process_steps": (
        3000,
        ["kind", "loaded_at"],
        {
            "kind": ["WORKFLOW", "WARRANTY", "DEADLINE"] * 3
            + ["PICK", "PACK", "PACK", "HANDOVER", "MARKET", "CUSTODY"],
            "order_no": [*range(1, 26), *range(1, 140)],
            "step_level": [1, 3, 3, 4],
            "outcome": ["Repair", "Advisory", "RatingClassify"],
            "acted_at": TIMES[60:72],
        },
    ),
    "work_tasks": (
        len(TASKS),
        [],
        {
            "task_type": ["Project", "Project", "Normal"],
            "status": ["New", "Doing", "Done"] * 4 + ["Rejected", "Fail"],
            "is_active": [True] * 12 + [False],
            "performer": [*USERS, "nobody"],
            "manager": [*USERS, "nobody"],
            "beneficiaries": [
                "CC17",
                "CC01,CC17",
                "CC01,,CC02",
                " CC17,CC01,CC01",
                ",",
                " ",
                "",
                ",CC03",
            ],
            "work_hours": [10, 10, 0.01, 0.25, 1.005, 7, 7, 0, -1.005],
        },
    ),
    "item_master": (
        len(ITEMS),
        ["loaded_at"],
        {
            "item_name": [
                "Kettle",
                ' Fan 16" ',
                "Pan",
                "Pot",
                "Carton box",
                "carton box",
            ],
            "item_type": ["S"] * 8 + ["B", "L", "P", "R"],
            "item_status": ["A"] * 8 + [" A", "B", "D", "E", "F"],
            "item_group": GROUPS,
            "unit_volume": [
                "0.145",
                "0.5",
                " 0.25 ",
                "5e-3",
                ".5",
                "-0.05",
                "0",
                "n/a",
                "0,5",
                "1d",
                "NaN",
                "1e999",
            ],
            "is_off": [False, False, True],
            "is_discount": [False, False, True],
            "stock_account": ["156100", "156100", "156200"],
        },
    ),
    "parties": (
        13,
        ["kind"],
        {
            "kind": ["CUSTOMER", "SUPPLIER", "CARRIER"],
            "store_size": ["LARGE", "MEDIUM", "SMALL", "small"],
        },
    ),
    "dated_terms": (
        1800,
        ["kind", "created_at"],
        {
            "kind": ["PRICE"] * 30
            + ["COST", "SAFETY", "BUNDLE", "TARIFF"] * 6
            + ["TRUCK", "SPACE", "QUOTA"],
            "party_id": [None, None, 1, 2, 3],
            "price_list": ["BASE", "BASE", "BASE", "RETAIL", "PROMO", "NET"],
            "valid_from": DAYS[:26:2],
            "created_at": TIMES[:3],
        },
    ),
}
# Per table: row IDs and value overrides.
_SIDE_TABLE_SPECS = {
    "warranty_records": (
        range(900),
        {"kind": ["RETURN"] * 12 + ["DEALER"], "division": [101, 223]},
    ),
    "term_levels": (range(1, 1500), {}),
    "purchase_headers": (range(1, 80), {"buyer": [*USERS, "nobody"]}),
    "item_ordering": (ITEMS[:30], {}),
}
_ACTIONS = {
    "WORKFLOW": ["APPROVAL"] * 12
    + ["NEW"] * 4
    + ["WAIT", "WAIT", "REJECT", "REJECT", "STOP", "WAITSTOP", "FORWARD"],
    "WARRANTY": ["OK", "OK", "OPEN"],
    "DEADLINE": ["APPROVAL", "REJECT"],
    "MARKET": ["PROCESSED", "packed", "PACKED", "AWAITING_COLLECTION"],
}
_CODES = {
    "CLASS1": ["C01", "C02", "C03", ""],
    **{f"CLASS{n}": ["a", "", "NK", "SX"] for n in range(3, 10)},
    "GROUP": [str(group) for group in sorted(set(GROUPS)) if group != 200],
    "INDUSTRY": _VALUES_BY_COLUMN["industry"][:-1],
    "COST_CENTER": COST_CENTERS,
    "WAREHOUSE": WAREHOUSES,
    "USER": USERS,
    "COST_UNIT": ["013", " 013", "Q1", "q2", "050"],
    "MACHINE": MACHINES,
    "PORT": ["a", "b"],
    "GATE": [f"G{n}" for n in range(10)],
}
_CODE_VALUES = {
    "channel": ["GT", "GT", "MT", "TL"],
    "grade": ["A", "A", "B", "D", "T", "K"],
    "old_code": ["X01", "W01", "W02"],
    "group_min": [100, 100, 150, 300, 351],
    "group_max": [149, 150, 350, 499, 2_000_000_000],
}
_PURPOSES = {
    "COST_CENTER": ["SALES", "SALES", "SALES", "OFFICE"],
    "WAREHOUSE": ["MAIN", "REWORK", "ONLINE", "RETURNS"],
}
_IDS = {"work_tasks": TASKS, "item_master": ITEMS}
_TABLES_WITH_DUPLICATES = (
    "ledger_entries",
    "document_lines",
    "delivery_lines",
    "monthly_figures",
    "stock_ages",
    "process_steps",
)
_NULL_FRACTION = 0.08


def write_messy_extracts(folder: Path, seed: int) -> str:
    rng = random.Random(seed)

    def sample_value(values: Sequence, nullable: bool = True) -> object:
        return (
            None if nullable and rng.random() < _NULL_FRACTION else rng.choice(values)
        )

    def generate_row(
        source: str, overrides: Mapping[str, Sequence], required: Sequence[str] = ()
    ) -> dict:
        return {
            name: sample_value(
                overrides.get(name)
                or _VALUES_BY_COLUMN.get(name)
                or _VALUES_BY_TYPE.get(dtype, [0]),
                name not in required,
            )
            for name, dtype in get_column_types(source).items()
        }

    tables = {}
    for source, (row_count, required, overrides) in _TABLE_SPECS.items():
        tables[source] = [
            generate_row(source, overrides, required) for _ in range(row_count)
        ]
        if source != "stock_ages":
            id_column = next(iter(get_column_types(source)))
            for row, row_id in zip(
                tables[source], _IDS.get(source, range(1, row_count + 1))
            ):
                row[id_column] = row_id
    for step in tables["process_steps"]:
        step["action_key"] = sample_value(
            _ACTIONS.get(step["kind"], ["End", "OUT", "New"])
        )
    for index, task in enumerate(tables["work_tasks"]):
        # The parent is usually the previous task, creating deep hierarchies; other choices create cycles and orphans.
        previous_ids = [TASKS[index - 1], TASKS[index - 1].upper()] * 5
        forward_id = TASKS[(index + rng.randrange(4)) % len(TASKS)]
        task["parent_id"] = sample_value(
            [*previous_ids, forward_id, rng.choice([*TASKS, "", "x"])]
        )
    tables["work_tasks"][7]["parent_id"] = ""
    tables["master_codes"] = [
        generate_row("master_codes", _CODE_VALUES | {"purpose": _PURPOSES.get(kind)})
        | {"kind": kind, "code": code}
        for kind, codes in _CODES.items()
        for code in codes
    ]
    sales_cost_center = next(
        code for code in tables["master_codes"] if code["code"] == COST_CENTERS[0]
    )
    sales_cost_center.update(is_active=True, purpose="SALES", channel="GT")
    for source in _TABLES_WITH_DUPLICATES:
        tables[source] += rng.choices(tables[source], k=len(tables[source]) // 10)
    for rows in tables.values():
        rng.shuffle(rows)
    for source, (ids, overrides) in _SIDE_TABLE_SPECS.items():
        id_column = next(iter(get_column_types(source)))
        tables[source] = [
            generate_row(source, overrides, ["kind", "loaded_at"]) | {id_column: row_id}
            for row_id in ids
        ]
    tables["warranty_records"] += tables["warranty_records"][:100]
    return write_extracts(folder, tables)
