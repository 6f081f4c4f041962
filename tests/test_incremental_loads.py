"""Test that each report's second-day incremental load reads the expected slice and is idempotent."""

import datetime as dt

import pytest

from millbook import Sources, catalog
from millbook.functions.dates import on_or_before
from tests.support import (
    SQL_FILES,
    assert_same_table,
    list_parquet_files,
    run_sql,
    read_sql,
    started_together,
)

FIRST_DAY = dt.date(2025, 6, 17)
SECOND_DAY = dt.date(2025, 6, 18)
DAY = "::DATE = '2025-06-18'"
JUNE = " BETWEEN '2025-06-01' AND '2025-06-30'"
YEAR_AGO = "::DATE = '2024-06-18'"


def only(condition):
    return f"FROM stored WHERE {condition}"


LEDGER_DAY = {"ledger_entries": only(f"posted_on{DAY}")}
FIGURES_MONTH = {"monthly_figures": only(f"month_date{JUNE}")}
TRUCKS_DAY = {
    "delivery_lines": f"SELECT * REPLACE (if(delivered_on{DAY}, delivery_type, NULL) AS delivery_type) FROM stored"
}
NOTES_DAY = {"document_lines": only(f"kind <> 'NOTE' OR created_at{DAY}")}
# Null out the date on other days' notes instead of filtering them, because all-time totals still include them.
BOTH_YEARS = LEDGER_DAY | {
    "document_lines": f"""SELECT * REPLACE (
        if(kind <> 'NOTE' OR created_at{DAY} OR created_at{YEAR_AGO}, created_at, NULL) AS created_at) FROM stored""",
    "request_lines": only(f"created_at{DAY} OR created_at{YEAR_AGO}"),
}

# The expected second-day batch is the report's reference SQL run against these source views...
SLICED_INPUTS = {
    "branch_transfers": LEDGER_DAY | {"delivery_lines": only(f"delivered_on{DAY}")},
    "debt_summary": LEDGER_DAY,
    "fulfilment_by_industry": NOTES_DAY,
    "fulfilment_sla": NOTES_DAY,
    "inspection_summary": {"request_lines": only(f"created_at{DAY}")},
    "inventory_capacity": LEDGER_DAY
    | {"monthly_figures": only("year(month_date) = 2025")},
    "item_sales": LEDGER_DAY | {"monthly_figures": only(f"month_date{DAY}")},
    "quality_costs": LEDGER_DAY,
    "revenue_per_m3": FIGURES_MONTH,
    "sales_targets": FIGURES_MONTH,
    "staff_performance": FIGURES_MONTH,
    "storage_costs": FIGURES_MONTH,
    "store_coverage": {"monthly_figures": only(f"kind <> 'COVER' OR month_date{JUNE}")},
    "truck_load": TRUCKS_DAY,
    "freight_audit": TRUCKS_DAY,
    "maintenance_hours": {
        "work_tasks": f"""SELECT * REPLACE (if(end_on{DAY}, line_id, NULL) AS line_id,
                                            if(end_on{DAY}, performer, NULL) AS performer) FROM stored"""
    },
    "warranty_rate": BOTH_YEARS,
    "warranty_rate_sheet": BOTH_YEARS,
}

# ...then filtered by these predicates. ``first_day`` is the target table after the initial load.
MODIFIED, CREATED, LINE_MODIFIED, VALID = (
    f"{column} >= (SELECT max({column}) FROM first_day)"
    for column in ("modified_at", "created_at", "line_modified_at", "valid_from")
)
SLICED_OUTPUTS = {
    "delivery_cost": f"delivered_on{DAY}",
    "inbound_outbound": f"month_start{JUNE}",
    "gate_config": "gate NOT IN (SELECT gate FROM first_day)",
    "order_handling": "greatest(ordered_at, picked_at, packed_at, handed_at) >= '2025-06-18'",
    "item_catalog": MODIFIED,
    "machine_register": MODIFIED,
    "test_requests": f"request_id IN (SELECT request_id FROM request_lines WHERE kind = 'TEST' AND {MODIFIED})",
    "machine_downtime": CREATED,
    "maintenance_requests": CREATED,
    "warehouse_config": VALID,
    "task_history": f"task_id IN (SELECT task_id FROM work_tasks WHERE {CREATED})",
    "plan_steps": f"task_id IN (SELECT task_id FROM work_tasks WHERE {MODIFIED})",
    "development_tracking": f"line_id IN (SELECT line_id FROM request_lines WHERE {MODIFIED} OR {LINE_MODIFIED})",
    "development_requests": """line_id IN (SELECT line_id FROM request_lines
        WHERE greatest(modified_at, line_modified_at) >= (SELECT max(modified_at) FROM first_day))""",
}

REPORTS = {
    name: report
    for name, report in catalog.reports().items()
    if name in SQL_FILES and not report.always_rebuilt
}


@pytest.fixture(scope="module")
def two_days(request, spark, messy, tmp_path_factory):
    target_root = tmp_path_factory.mktemp("targets")
    sources = Sources(spark, messy)
    watermark_columns = {
        "item_master": ["modified_at"],
        "dated_terms": ["valid_from"],
        "work_tasks": ["created_at", "modified_at"],
        "request_lines": ["created_at", "modified_at", "line_modified_at"],
    }
    initial_codes_filter = (
        "kind NOT IN ('GATE', 'MACHINE') OR modified_at < '2025-03-01'"
    )
    initial_inputs = {
        "master_codes": sources.read("master_codes").filter(initial_codes_filter)
    }
    for source, columns in watermark_columns.items():
        initial_inputs[source] = sources.read(source)
        for column in columns:
            initial_inputs[source] = initial_inputs[source].filter(
                on_or_before(column, FIRST_DAY)
            )

    def run_loads(name):
        report = REPORTS[name]
        target_dir = str(target_root)
        report.publish(
            spark,
            sources.rebound(**initial_inputs),
            run_date=FIRST_DAY,
            target_dir=target_dir,
        )
        initial_partition = target_root / name / f"data_date={FIRST_DAY}"
        initial_files = list_parquet_files(initial_partition)
        batches = [
            report.publish(
                spark, sources, run_date=SECOND_DAY, target_dir=target_dir
            ).toArrow()
            for _ in range(2)
        ]
        return initial_partition, initial_files, batches

    with started_together(request, run_loads) as futures:
        yield futures


@pytest.mark.parametrize("name", REPORTS)
def test_incremental_load_returns_expected_slice_and_is_idempotent(
    two_days, messy, name
):
    initial_partition, initial_files, batches = two_days[(name,)].result()
    expected = run_sql(
        f"""WITH first_day AS (FROM '{initial_partition}/*.parquet')
            FROM ({read_sql(name)}) WHERE {SLICED_OUTPUTS.get(name, "true")}""",
        messy,
        SLICED_INPUTS.get(name),
    )
    assert expected.num_rows > 0
    for batch in batches:
        assert_same_table(batch, expected)
    assert list_parquet_files(initial_partition) == initial_files
