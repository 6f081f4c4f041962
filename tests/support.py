"""Helpers for building source extracts and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

import millbook
from millbook.sources.schemas import SCHEMAS

SQL_FILES = {
    file.stem: file for file in sorted(Path(millbook.__file__).parent.rglob("*.sql"))
}

# Maps each schema type to its Arrow type and a converter for test values given as strings or plain numbers.
_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: dt.date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: dt.datetime.fromisoformat(str(value)),
    ),
    "decimal(18,4)": (pa.decimal128(18, 4), lambda value: Decimal(str(value))),
}

_ROW_ID_COLUMNS = {
    "entry_id",
    "doc_line_id",
    "delivery_line_id",
    "figure_id",
    "step_id",
    "term_id",
    "record_id",
}


def get_column_types(source: str) -> dict[str, str]:
    return dict(re.findall(r"(\w+) (decimal\(18,4\)|\w+)", SCHEMAS[source]))


def to_arrow_table(source: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the source's schema, using defaults for omitted row IDs and load timestamps."""
    columns = get_column_types(source)
    assert all(
        row.keys() <= columns.keys() for row in rows
    ), f"unknown column in {source}"
    records = [
        {"loaded_at": "2024-01-01", **dict.fromkeys(_ROW_ID_COLUMNS, n), **row}
        for n, row in enumerate(rows, 1)
    ]
    arrays = {}
    for name, dtype in columns.items():
        arrow_type, convert = _TYPES[dtype]
        arrays[name] = pa.array(
            [None if row.get(name) is None else convert(row[name]) for row in records],
            arrow_type,
        )
    return pa.table(arrays)


def write_extracts(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    assert tables.keys() <= SCHEMAS.keys()
    for source in SCHEMAS:
        pq.write_table(
            to_arrow_table(source, tables.get(source, [])), folder / f"{source}.parquet"
        )
    return str(folder)


def orders_with_history(count):
    """Generate orders and requests, each with a row of every kind. Only ID 0 has changes on the run date."""
    tables = {
        name: []
        for name in (
            "document_lines",
            "delivery_lines",
            "process_steps",
            "request_lines",
            "work_tasks",
        )
    }
    for n in range(count):
        day = "2025-01-01" if n else "2025-06-18"
        keys = {"order_no": n, "note_no": n, "party_id": 1}
        line = {
            **keys,
            "order_type": "V",
            "item_code": "A",
            "warehouse": "W",
            "quantity": 1,
            "created_at": day,
        }
        tables["document_lines"] += [
            {**line, "kind": kind} for kind in ("ORDER", "NOTE", "INVOICE", "ONLINE")
        ]
        delivery = {
            "direction": "IN",
            "order_type": "SO",
            "delivery_type": "TRUCK",
            "carrier_id": 1,
        }
        tables["delivery_lines"].append(
            {**keys, **delivery, "delivery_no": n, "delivered_on": day}
        )
        step = {
            "order_no": n,
            "request_id": n,
            "user_name": "u",
            "step_level": 3,
            "acted_at": day,
            "loaded_at": day,
        }
        tables["process_steps"] += [
            {**step, "item_code": "A", "kind": kind}
            for kind in ("PICK", "PACK", "WORKFLOW")
        ]
        request = {
            "request_id": n,
            "is_active": True,
            "user_name": "u",
            "cost_center": "C",
            "item_code": "A",
        }
        for offset, kind in enumerate(("REPAIR", "TEST", "DEVELOPMENT", "CENTRE")):
            dates = {"created_at": day, "modified_at": day}
            tables["request_lines"].append(
                {**request, **dates, "kind": kind, "line_id": 4 * n + offset}
            )
        tables["work_tasks"].append({"task_id": n, "line_id": 4 * n})
    codes = [{"kind": "USER", "code": "u"}, {"kind": "COST_CENTER", "code": "C"}]
    codes.append({"kind": "WAREHOUSE", "code": "W", "division": 101, "grade": "A"})
    item = {"item_code": "A", "is_off": False, "industry": "IND1"}
    return {
        **tables,
        "master_codes": codes,
        "item_master": [item],
        "parties": [{"party_id": 1}],
    }


def read_sql(name: str) -> str:
    return SQL_FILES[name].read_text(encoding="utf-8")


def run_sql(sql: str, folder: str, views: Mapping[str, str] | None = None) -> pa.Table:
    """Run SQL in DuckDB over a folder of extracts. ``views`` may redefine a source as a query on ``stored``."""
    with duckdb.connect() as connection:
        for source in SCHEMAS:
            view = (views or {}).get(source, "FROM stored")
            connection.sql(
                f"CREATE VIEW {source} AS WITH stored AS (FROM '{folder}/{source}.parquet') {view}"
            )
        return connection.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_key), [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_row_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        cells = zip(actual.column_names, actual_row, expected_row)
        differences = {name: pair for name, *pair in cells if not _values_match(*pair)}
        assert (
            not differences
        ), f"{differences} in {actual_row[:4]}; {len(actual_rows)} rows against {len(expected_rows)}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def started_together(
    request, work: Callable[..., object]
) -> Iterator[dict[tuple, Future]]:
    """Run ``work(**parameters)`` concurrently for all selected tests of a module or class.

    Yields futures keyed by parameter values, ordered by parameter name. Spark jobs on small tables spend most of their
    time in query planning, so running a few concurrently is much faster than running them sequentially.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.node in item.listchain()
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            tuple(case[name] for name in sorted(case)): pool.submit(work, **case)
            for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_nodes(df: DataFrame) -> list:
    """Execute ``df`` and return the nodes of its final physical plan."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def collect_shuffle_row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Execute ``df`` and return the output columns and row count of each shuffle in its final plan."""
    shuffles = (
        node for node in collect_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    return [
        (
            node.output().toString(),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in shuffles
    ]


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Count the input and shuffle-write rows of this thread's jobs within the block. Metrics are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        attempt = store.lastStageAttempt(stage)
        metrics.rows_read += attempt.inputRecords()
        metrics.rows_shuffled += attempt.shuffleWriteRecords()


def list_parquet_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns of a small DataFrame as tuples sorted nulls first, with decimals as floats and dates as strings."""

    def normalize(value: object) -> object:
        return (
            float(value)
            if isinstance(value, Decimal)
            else str(value) if isinstance(value, dt.date) else value
        )

    rows = (
        tuple(map(normalize, row))
        for row in df.select(*(columns or df.columns)).collect()
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
