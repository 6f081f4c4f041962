"""Company-specific codes used in the reports' business rules."""

from __future__ import annotations

from dataclasses import dataclass

# Maps the region names used in report columns to warehouse and cost centre region codes.
REGIONS = {"north": "MB", "centre": "MT", "south": "MN"}

# Origin codes (an item's class7) for goods made or purchased domestically, and for imported goods.
DOMESTIC_ORIGINS = ("SX", "TN", "VIET")
IMPORTED_ORIGIN = "NK"

# Region code for factory staff.
FACTORY_REGION = "NM"


@dataclass(frozen=True)
class Rules:
    """Accounts, warehouses and other codes that differ between installations.

    Fields named ``*_accounts`` are prefixes of ledger account numbers.
    """

    main_division: int = 101
    second_division: int = 102
    #: Staff of this division are scored elsewhere.
    unscored_division: int = 302

    stock_accounts: str = "156"
    receivable_accounts: str = "131"
    revenue_accounts: str = "511"
    quality_accounts: str = "6427"
    #: Stock account for finished goods receipts.
    goods_account: str = "156100"
    #: Cost units that count as quality work although their code doesn't start with Q.
    quality_cost_units: tuple[str, ...] = ("013", "019", "038")

    #: Holds goods in transit between two warehouses.
    transit_warehouse: str = "TRAN"
    #: Warehouse whose planned transfers are the fallback for items with no sales yet.
    launch_warehouse: str = "W10"

    #: A class of spare parts that is planned, stocked and serviced like a product.
    featured_class: str = "C01"
    #: Items of this industry carry no warranty.
    unwarranted_industry: str = "IND7"

    #: The retail chain with its own invoicing deadline and its own warranty columns.
    key_chain: str = "CH01"
    #: Division that receives the key chain's returns.
    key_chain_division: int = 223
    #: Provinces close to an office, where invoices are due sooner.
    near_provinces: tuple[str, ...] = ("P01", "P02", "P03")

    #: Cost centre for intercompany sales.
    internal_cost_center: str = "CC21"
    #: (party_id, cost centre, inclusive end date as YYYY-MM-DD): charges that recipient's freight to the cost centre.
    freight_reassignments: tuple[tuple[int, str, str], ...] = ()
    #: Cost centre of the maintenance department.
    maintenance_cost_center: str = "CC17"
