"""Live table definitions. Results are independent of arrival order and micro-batch boundaries.

The ``stream_*`` functions build a table by replaying the stored history. To process files as they arrive, use the
table's ``start`` method.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from millbook.functions.aggregates import any_row, total
from millbook.functions.dates import elapsed
from millbook.functions.numbers import or_zero
from millbook.functions.text import decode
from millbook.operators.reshape import union_by_name
from millbook.plans import Run
from millbook.reports.common import ISSUE, RECEIPT, read_stock_movements
from millbook.reports.logistics.online_orders import STAGES, stage_reached
from millbook.reports.workflow import approval_summary
from millbook.sources import Sources
from millbook.streaming.live_table import AdditiveLiveTable, LiveTable
from millbook.streaming.replay import replay

_MOVEMENT_COLUMNS = (
    "trans_type",
    "account",
    "posted_on",
    "item_code",
    "warehouse",
    "quantity",
)


def first_arrivals(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate ``stream`` by ``id_column``, regardless of how late the duplicates arrive.

    Streaming ``dropDuplicates`` runs only after the shuffle, so every copy of a row would be sent to the same task.
    Map-side deduplication of each Arrow batch leaves only about one in 10,000 copies to shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_column)
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def _build_stock_balance(run: Run) -> DataFrame:
    return (
        read_stock_movements(run)
        .filter(col("item_code").isNotNull() & col("warehouse").isNotNull())
        .transform(first_arrivals, "entry_id")
        .groupBy("item_code", "warehouse")
        .agg(
            total("quantity").alias("stock"),
            total("amount").alias("stock_value"),
            count("*").alias("movements"),
            F.max("posted_on").alias("last_posted_on"),
        )
    )


STOCK_BALANCE = LiveTable(
    "stock_balance",
    _build_stock_balance,
    streamed={"ledger_entries": (*_MOVEMENT_COLUMNS, "entry_id", "amount")},
    key=("item_code", "warehouse"),
)


def stream_stock_balance(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    **options,
) -> DataFrame:
    """Compute stock quantity and value per item and warehouse, ignoring duplicate entries however late they arrive."""
    return replay(STOCK_BALANCE, spark, source, target_dir, **options)


def _build_daily_postings(run: Run) -> DataFrame:
    sub_type = col("sub_type")
    return (
        read_stock_movements(run)
        .filter(col("posted_on").isNotNull() & sub_type.isin(RECEIPT, ISSUE))
        .groupBy("posted_on", "warehouse", "item_code", "sub_type")
        .agg(count("*").alias("entries"), F.sum("quantity").alias("quantity"))
        .join(run.sources.items().select("item_code", "industry"), "item_code", "left")
        .groupBy("posted_on", "warehouse", "industry")
        .agg(
            F.sum("entries").alias("entries"),
            total("quantity", sub_type == RECEIPT).alias("qty_in"),
            (-total("quantity", sub_type == ISSUE)).alias("qty_out"),
        )
    )


DAILY_POSTINGS = AdditiveLiveTable(
    "daily_postings",
    _build_daily_postings,
    streamed={"ledger_entries": (*_MOVEMENT_COLUMNS, "sub_type")},
    key=("posted_on", "warehouse", "industry"),
)


def stream_daily_postings(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    **options,
) -> DataFrame:
    """Aggregate daily receipts and issues per warehouse and industry. Late entries count toward their posting date."""
    return replay(DAILY_POSTINGS, spark, source, target_dir, **options)


def _build_order_progress(run: Run) -> DataFrame:
    # Aggregating the union keeps a few state values per order. A stream-stream join would keep every row of both.
    orders = run.sources.documents("ONLINE").select("order_no", "kind", "created_at")
    events = run.sources.steps(*STAGES).select(
        "order_no", "kind", "acted_at", stage_reached().alias("reached")
    )
    stage_names = dict(enumerate(("ORDERED", *STAGES)))
    return (
        union_by_name([orders, events.dropna(subset=["order_no", "reached"])])
        .groupBy("order_no")
        .agg(
            any_row(col("kind") == "ONLINE").alias("is_ordered"),
            decode(or_zero(F.max("reached")), stage_names).alias("stage"),
            F.min("created_at").alias("ordered_at"),
            F.min(when(col("kind") == "HANDOVER", col("acted_at"))).alias("handed_at"),
        )
        .filter("is_ordered")
        .drop("is_ordered")
        .withColumn("minutes_to_handover", elapsed("MINUTE", "ordered_at", "handed_at"))
    )


ORDER_PROGRESS = LiveTable(
    "order_progress",
    _build_order_progress,
    streamed={
        "document_lines": ("kind", "order_no", "created_at"),
        "process_steps": ("kind", "order_no", "action_key", "acted_at"),
    },
    key=("order_no",),
)


def stream_order_progress(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    **options,
) -> DataFrame:
    """Compute each online order's furthest stage and minutes to handover. Steps may arrive before their order."""
    return replay(ORDER_PROGRESS, spark, source, target_dir, **options)


def _build_workflow_status(run: Run) -> DataFrame:
    return (
        run.sources.steps("WORKFLOW")
        .filter(col("request_id").isNotNull())
        .transform(first_arrivals, "step_id")
        .groupBy("request_id")
        .agg(*approval_summary(), F.max("acted_at").alias("last_acted_at"))
    )


WORKFLOW_STATUS = LiveTable(
    "workflow_status",
    _build_workflow_status,
    streamed={
        "process_steps": (
            "step_id",
            "kind",
            "request_id",
            "action_key",
            "step_level",
            "acted_at",
        )
    },
    key=("request_id",),
)


def stream_workflow_status(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    **options,
) -> DataFrame:
    """Compute approval status and step counts per request, deduplicating steps by ``step_id``."""
    return replay(WORKFLOW_STATUS, spark, source, target_dir, **options)
