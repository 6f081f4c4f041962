"""Tests for the physical plan properties that let jobs scale to large and skewed input."""

import re
from dataclasses import replace

import pytest

from millbook import Run, Sources, catalog
from millbook.loads.feeds import DEBT_MOVEMENTS
from millbook.reports.finance.receivables import DEBT_SUMMARY
from millbook.reports.finance.ledger_checks import validate_ledger
from millbook.reports.logistics.fulfilment import FULFILMENT_SLA
from millbook.reports.planning.sheet import build_stock_control_sheet, build_sheet_cells
from millbook.sources import PartitionedTable
from tests.support import (
    orders_with_history,
    get_physical_plan,
    settings,
    collect_shuffle_row_counts,
    started_together,
    write_extracts,
)

REPORTS = catalog.reports()
PLAIN_QUERIES = {
    name: query
    for name, query in catalog.queries().items()
    if name not in REPORTS and query.__module__.startswith("millbook.reports")
}

# Queries that materialize keys or a timeline and broadcast them if the row count is below a threshold.
KEY_COUNTING_QUERIES = {
    *(
        "carrier_scorecard",
        "machine_downtime",
        "source_checks",
        "truck_load",
        "order_status",
        "order_price_check",
    ),
    *("bundle_component_demand", "issues_at_historic_cost", "warehouse_utilisation"),
    *("freight_audit", "stockout_spells"),
}


class TestEveryPlan:
    @pytest.fixture(scope="class")
    @staticmethod
    def plans(request, spark, sample):
        def build_plan(name):
            df = (
                REPORTS[name].build(Run.of(spark, sample))
                if name in REPORTS
                else PLAIN_QUERIES[name](spark, sample)
            )
            return get_physical_plan(df)

        no_auto_broadcast_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with settings(spark, no_auto_broadcast_conf), started_together(
            request, build_plan
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", [*REPORTS, *PLAIN_QUERIES])
    def test_uses_only_equi_joins_and_size_checked_broadcasts(self, plans, name):
        plan = plans[(name,)].result()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan
        )
        for broadcast_subplan in plan.split("BroadcastExchange")[1:]:
            scan = re.search(r"Scan .*", broadcast_subplan)[0]
            assert "master_codes" in scan or (
                name in KEY_COUNTING_QUERIES and "ExistingRDD" in scan
            )
        for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
            assert "Aggregate(keys=[], functions=[partial_" in exchange_child


@pytest.mark.parametrize(
    ("report", "pushed", "unread"),
    [
        (
            DEBT_SUMMARY,
            "GreaterThanOrEqual(posted_on,2025-06-18), LessThan(posted_on,2025-06-19)",
            "description",
        ),
        (
            FULFILMENT_SLA,
            "GreaterThanOrEqual(created_at,2025-06-18T00:00)",
            "tracking_no",
        ),
    ],
)
def test_date_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, sample, report, pushed, unread
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            report.build(replace(Run.of(spark, sample), incremental=True))
        )
    assert pushed in plan
    assert unread not in plan


def test_date_partitioned_source_is_pruned_to_run_date(spark, extracts, tmp_path):
    source_dir = extracts(
        ledger_entries=[{"posted_on": "2025-06-17"}, {"posted_on": "2025-06-18"}]
    )
    Sources(spark, source_dir).ledger().write.partitionBy("posted_on").parquet(
        f"{tmp_path}/ledger_entries.parquet"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            DEBT_MOVEMENTS.build(
                replace(Run.of(spark, str(tmp_path)), incremental=True)
            )
        )
    assert re.search(r"PartitionFilters: [^]]*posted_on#\d+ >= 2025-06-18", plan)


def test_stock_control_sheet_and_price_check_scan_each_table_at_most_twice(
    spark, sample
):
    run = Run.of(spark, sample)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        sheet_plan = get_physical_plan(build_sheet_cells(run)) + get_physical_plan(
            build_stock_control_sheet(run)
        )
        price_check_plan = get_physical_plan(
            PLAIN_QUERIES["order_price_check"](spark, sample)
        )
    for table in (
        "document_lines",
        "monthly_figures",
        "ledger_entries",
        "stock_ages",
        "dated_terms",
    ):
        assert (
            0 < sheet_plan.count(f"{table}.parquet") <= 2
            and price_check_plan.count(f"{table}.parquet") <= 2
        )


def test_only_duplicate_ledger_rows_are_shuffled_with_all_columns(spark, extracts):
    entries = [{"entry_id": n % 2000, "description": "long text"} for n in range(2003)]
    shuffles = collect_shuffle_row_counts(
        validate_ledger(Run.of(spark, extracts(ledger_entries=entries)))
    )
    assert {count for columns, count in shuffles if "description" in columns} == {3}


class TestLaterRuns:
    @pytest.fixture(scope="class")
    @staticmethod
    def shuffled(request, spark, tmp_path_factory):
        source_dirs = [
            write_extracts(tmp_path_factory.mktemp("history"), orders_with_history(n))
            for n in (30, 300)
        ]
        target = PartitionedTable(spark, str(tmp_path_factory.mktemp("target")), "day")
        target.rebuild(
            spark.sql(
                "SELECT 1 AS day, TIMESTAMP_NTZ '2025-06-17' AS created_at, created_at AS modified_at"
            )
        )

        def count_shuffled_rows(name):
            runs = (
                replace(Run.of(spark, source_dir), incremental=True, target=target)
                for source_dir in source_dirs
            )
            return [
                sum(
                    count
                    for _, count in collect_shuffle_row_counts(REPORTS[name].build(run))
                )
                for run in runs
            ]

        no_auto_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with settings(spark, no_auto_broadcast_conf), started_together(
            request, count_shuffled_rows
        ) as futures:
            yield futures

    @pytest.mark.parametrize(
        "name",
        [
            *(
                "order_status",
                "fulfilment_sla",
                "fulfilment_by_industry",
                "delivery_cost",
                "truck_load",
            ),
            *(
                "branch_transfers",
                "inbound_delivery_trace",
                "shipment_punctuality",
                "request_versions",
            ),
            *(
                "maintenance_requests",
                "development_requests",
                "test_requests",
                "order_handling",
                "freight_audit",
            ),
        ],
    )
    def test_shuffled_rows_do_not_grow_with_unrelated_history(self, shuffled, name):
        short_history_count, long_history_count = shuffled[(name,)].result()
        assert 0 < short_history_count == long_history_count < 30
