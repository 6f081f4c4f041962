"""Test that freight reports shuffle only the rows that need pricing and handle edge cases correctly."""

import pytest

from millbook import Run
from millbook.reports.logistics import freight
from tests.support import (
    assert_same_table,
    run_sql,
    settings,
    collect_shuffle_row_counts,
    read_sql,
    work_done,
)

TARIFF = {
    "kind": "TARIFF",
    "party_id": 9,
    "province": "P",
    "volume_from": 0,
    "volume_to": 900,
    "rate": 100,
}
BASE_LINE = {
    "trip_no": 1,
    "delivery_no": 1,
    "party_id": 1,
    "delivered_on": "2025-06-01",
    "delivery_type": "TRUCK",
    "charge_type": "ODD",
    "order_type": "SO",
    "cost_center": "C ",
    "carrier_id": 9,
    "province": "P",
    "region": "MB",
    "is_urban": False,
    "vehicle_m3": 16,
    "volume_m3": 0.25,
    "goods_value": 7,
    "allocated_cost": 30,
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def few_part_loads(spark, extracts):
    """Return a run with five part loads and 300 other deliveries."""
    charge_types = ["ODD"] * 5 + ["NET", "HOS", None] * 100
    lines = [
        {**BASE_LINE, "delivery_no": n, "volume_m3": n, "charge_type": charge}
        for n, charge in enumerate(charge_types)
    ]
    return Run.of(spark, extracts(delivery_lines=lines, dated_terms=[TARIFF]))


def test_audit_shuffles_only_part_loads_by_consignment(few_part_loads):
    shuffles = collect_shuffle_row_counts(freight.build_freight_audit(few_part_loads))
    assert {count for columns, count in shuffles if "consignment" in columns} == {5}


def test_audit_does_not_shuffle_unpriced_consignments(spark, extracts):
    lines = [
        {**BASE_LINE, "delivery_no": n, "province": province}
        for n, province in enumerate(["P", "P", "Q", None])
    ]
    run = Run.of(spark, extracts(delivery_lines=lines, dated_terms=[TARIFF]))
    shuffles = collect_shuffle_row_counts(freight.build_freight_audit(run))
    assert [
        count
        for columns, count in shuffles
        if "consignment" in columns and "absolute_m3" in columns
    ] == [2]


def test_tariff_lookup_shuffles_only_part_loads_and_their_drops(few_part_loads):
    shuffles = collect_shuffle_row_counts(freight.build_delivery_cost(few_part_loads))
    assert {count for columns, count in shuffles if "drop_m3" in columns} == {5}


def test_tariff_lookup_does_not_reaggregate_lines(spark, extracts):
    lines = [
        {**BASE_LINE, "delivery_no": n % 2, "charge_type": ("ODD", "NET")[n % 2]}
        for n in range(1000)
    ]
    run = Run.of(spark, extracts(delivery_lines=lines, dated_terms=[TARIFF]))
    with work_done(spark) as metrics:
        freight.build_delivery_cost(run).collect()
    # One scan each for part loads, other consignments and delivery drops.
    assert metrics.rows_read // len(lines) == 3


def make_edge_case_lines():
    """Build lines for each charge type, setting each column to null in turn and duplicating every third line."""
    overrides = [
        {},
        {"volume_m3": -0.25},
        {"trip_no": 2},
        {"delivery_no": 2},
        *({name: None} for name in BASE_LINE),
    ]
    lines = [
        {**BASE_LINE, "charge_type": charge, **override}
        for charge in ("ODD", "NET", "HOS", "")
        for override in overrides
    ]
    lines = [{**line, "delivery_line_id": n} for n, line in enumerate(lines)]
    return lines + lines[::3]


@pytest.mark.parametrize("name", ["freight_audit", "delivery_cost"])
@pytest.mark.parametrize(
    "lines",
    [make_edge_case_lines(), [BASE_LINE], [{**BASE_LINE, "charge_type": None}], []],
    ids=["nulls and copies", "only part loads", "no part loads", "no lines"],
)
def test_edge_cases_match_reference_sql(spark, extracts, name, lines):
    source_dir = extracts(delivery_lines=lines, dated_terms=[TARIFF])
    assert_same_table(
        getattr(freight, name)(spark, source_dir).toArrow(),
        run_sql(read_sql(name), source_dir),
    )
