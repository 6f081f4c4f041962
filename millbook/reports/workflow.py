"""Aggregation of approval steps into one status per request, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from millbook.functions.aggregates import any_row

# A rejection at this level is final.
_FINAL_LEVEL = 4


def is_started() -> Column:
    return col("action_key") != "NEW"


def is_decided() -> Column:
    return col("action_key").isin("APPROVAL", "REJECT")


def approval_summary() -> list[Column]:
    """Return aggregates over a request's steps: ``request_status`` and the ``started`` and ``decided`` step counts.

    The first matching status takes precedence. A request whose steps are all NEW is treated as approved.
    """
    action = col("action_key")
    level = col("step_level")
    status = (
        when(any_row(action == "WAITSTOP"), "WAITSTOP")
        .when(any_row(action == "STOP"), "STOP")
        .when(any_row((action == "REJECT") & (level == _FINAL_LEVEL)), "DISAGREE")
        .when(any_row((action == "REJECT") & (level != _FINAL_LEVEL)), "REJECT")
        .when(~any_row(is_started() & (action != "APPROVAL")), "APPROVAL")
        .when(any_row(action == "WAIT"), "WAIT")
        .otherwise("WAITSEND")
    )
    return [
        status.alias("request_status"),
        count_if(is_started()).alias("started"),
        count_if(is_decided()).alias("decided"),
    ]
