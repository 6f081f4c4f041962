"""Detect faults in conversations and repair each to an optional system turn followed by complete exchanges."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    rtrim,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    when,
)

from millbook.functions.text import or_empty
from millbook.llm.repair_search import BLANK, DUPLICATE, SOUND, TRUNCATED, RepairSearch

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"
_FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_ILLEGAL_PAIR = "(?!su|ua|au).(?=.)"

_PLAN_SCHEMA = "cost long, audit string, steps array<struct<source: int, role: string>>"
_ARROW_STEP = pa.struct({"source": pa.int32(), "role": pa.string()})
_ARROW_PLAN = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_ARROW_STEP)}
)


def repair_conversations(df: DataFrame) -> DataFrame:
    """Validate and repair conversations, given one row per turn with ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` with:

    - ``gaps``: the count of turn numbers missing between the first and last turn.
    - ``blank``, ``duplicate``, ``truncated``: the counts of turns that have no words, repeat an earlier turn's role and
      text, or do not end in ``.``, ``!`` or ``?``. Each turn counts only towards the first fault that applies.
    - ``illegal``: the count of role transitions other than system-user, user-assistant and assistant-user. Roles are
      identified by their first letter.
    - ``cost``, ``audit``: the minimum edit cost and its edit script. Keep costs 0, Rerole 2, Insert (an empty turn) 2
      and Delete 3, plus 1 for each truncated turn retained. Blank and duplicate turns are always deleted. Ties are
      broken by the ASCII order of ``audit``.
    - ``turns``: the repaired ``role`` and ``text``, with the source ``turn`` number, or null for an inserted turn.

    Turns are sorted by number (nulls first), then by role and text; a repeated row counts as a duplicate. A null role
    or text is treated as empty, and rows with a null id form one conversation. Other columns are ignored, and empty
    input gives empty output. Texts of any length are compared in full. They are shuffled once and never leave the JVM.
    """
    turns = df.select(
        "conv_id",
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    conversations = (
        turns.repartition("conv_id")
        .withColumn("copy", duplicate_rank)
        .withColumn("shape", concat(_role_initial(), _classify_fault()))
        .groupBy("conv_id")
        .agg(
            sort_array(
                collect_list(struct("turn", "role", "text", "copy", "shape"))
            ).alias("turns")
        )
        .withColumn("shape", array_join("turns.shape", ""))
    )

    def apply_repair_step(step: Column) -> Column:
        source = get("turns", step["source"])
        role = coalesce(step["role"], source["role"])
        return struct(
            source["turn"].alias("turn"),
            role.alias("role"),
            or_empty(source["text"]).alias("text"),
        )

    return conversations.withColumn(
        "plan", arrow_udf(_plan_repairs, _PLAN_SCHEMA)("shape")
    ).select(
        "conv_id",
        _count_gaps(array_distinct(array_compact("turns.turn"))).alias("gaps"),
        *(
            regexp_count("shape", lit(fault)).cast("long").alias(name)
            for name, fault in _FAULTS.items()
        ),
        regexp_count(regexp_replace("shape", "(.).", "$1"), lit(_ILLEGAL_PAIR))
        .cast("long")
        .alias("illegal"),
        "plan.cost",
        "plan.audit",
        transform("plan.steps", apply_repair_step).alias("turns"),
    )


def _role_initial() -> Column:
    initial = substring("role", 1, 1)
    return when(initial.isin("s", "u", "a"), initial).otherwise("?")


def _classify_fault() -> Column:
    last_char = substring(rtrim("text", lit(_WHITE_SPACE)), -1, 1)
    return (
        when(last_char == "", BLANK)
        .when(col("copy") > 1, DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_ENDS), TRUNCATED)
        .otherwise(SOUND)
    )


def _count_gaps(turn_numbers: Column) -> Column:
    """Count the missing turn numbers, returning null on bigint overflow."""
    span = try_subtract(array_max(turn_numbers).cast("long"), array_min(turn_numbers))
    return when(size(turn_numbers) > 0, span - (size(turn_numbers) - 1)).otherwise(0)


def _plan_repairs(shapes: pa.Array) -> pa.Array:
    """Compute a repair plan for each shape, a string holding each turn's role initial followed by its fault code.

    Shapes have low cardinality, so the search runs once per distinct shape.
    """
    encoded, plans = pc.dictionary_encode(shapes), []
    for shape in encoded.dictionary.to_pylist():
        search = RepairSearch(shape[::2], shape[1::2])
        cost, audit = search.solve()
        plans.append((cost, audit, list(search.replay(audit))))
    return pa.array(plans, _ARROW_PLAN).take(encoded.indices)
