"""Task hierarchy helpers shared by the maintenance and project reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper

from millbook.plans import Run
from millbook.rules import FACTORY_REGION


def read_task_hierarchy(run: Run) -> DataFrame:
    """Return all tasks with uppercased ``node`` and ``parent`` ids, since parent ids have inconsistent casing."""
    return run.sources.tasks().withColumns(
        {"node": upper("task_id"), "parent": upper("parent_id")}
    )


def is_live() -> Column:
    """Return a predicate for tasks that are active and neither rejected nor failed."""
    return col("is_active") & ~col("status").isin("Rejected", "Fail")


def is_project() -> Column:
    return col("task_type") == "Project"


def read_factory_performers(run: Run) -> DataFrame:
    return run.sources.lookup(
        "USER", "performer", where=col("region") == FACTORY_REGION
    )
