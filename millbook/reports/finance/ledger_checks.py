"""Data quality checks for ledger entries that reports would drop, double-count or miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    size,
    struct,
    trim,
    when,
)

from millbook.functions.aggregates import total
from millbook.functions.dates import as_date
from millbook.operators.joins import flag_member, flag_possible_member
from millbook.operators.reshape import deduplicate_by_id, repeat_rows
from millbook.plans import Run
from millbook.sources import PartitionedTable, Sources
from millbook.sources.storage import broadcast_if_small, new_scratch_path

# Maps each rule to the column that must be non-null for the rule to apply to a row.
_RULE_SCOPES = {
    "repeated_entry": "entry_id",
    "missing_date": "entry_id",
    "padded_account": "account",
    "unknown_item": "item_code",
    "unknown_party": "party_id",
    "unknown_warehouse": "warehouse",
    "unknown_cost_center": "cost_center",
}


def _number_duplicates(ledger: DataFrame) -> DataFrame:
    """Number each row's duplicates from 1 in a ``copy`` column. Only IDs and candidate duplicates are shuffled."""
    duplicate_ids = ledger.groupBy("entry_id").count().filter("count > 1")
    flagged = flag_possible_member(ledger, duplicate_ids, "entry_id", "may_repeat")
    # Count duplicates instead of ranking them, so even an entry ingested a billion times is shuffled as one row.
    candidate_counts = flagged.filter("may_repeat").groupBy(*ledger.columns).count()
    unique_rows = flagged.filter("NOT may_repeat").select(
        *ledger.columns, lit(1).alias("copy")
    )
    return unique_rows.unionByName(repeat_rows(candidate_counts, "count").drop("count"))


def validate_ledger(run: Run) -> DataFrame:
    """Return every ledger row with a ``broken_rules`` array of the validation rules it fails."""
    ledger = run.sources.ledger()
    entries = _number_duplicates(ledger)
    violations = {
        "repeated_entry": col("copy") > 1,
        "missing_date": col("posted_on").isNull(),
        "padded_account": trim("account") != col("account"),
    }
    for rule, master in {
        "unknown_item": run.sources.items(),
        "unknown_party": run.sources.parties(),
    }.items():
        # Unlike the full master table, the set of unmatched keys is usually small enough to broadcast.
        column = _RULE_SCOPES[rule]
        unmatched_keys = (
            ledger.select(column).dropna().distinct().join(master, column, "left_anti")
        )
        entries = flag_member(entries, broadcast_if_small(unmatched_keys), column, rule)
        violations[rule] = col(rule)
    for rule, kind in {
        "unknown_warehouse": "WAREHOUSE",
        "unknown_cost_center": "COST_CENTER",
    }.items():
        column = _RULE_SCOPES[rule]
        entries = flag_member(
            entries, run.sources.lookup(kind, column), column, f"known_{column}"
        )
        violations[rule] = col(column).isNotNull() & ~col(f"known_{column}")
    broken_rules = array_compact(
        array(*(when(condition, rule) for rule, condition in violations.items()))
    )
    return entries.select(*ledger.columns, broken_rules.alias("broken_rules"))


def source_checks(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    **options,
) -> DataFrame:
    """Validate the ledger against master data, write clean and quarantine partitions, and count failures per rule.

    Together, ``screened_ledger/verdict=clean`` and ``screened_ledger/verdict=quarantine`` contain every input row
    exactly once. The counts are computed from the written table.
    """
    table = PartitionedTable(
        spark,
        f"{target_dir or new_scratch_path(spark, 'checks')}/screened_ledger",
        "verdict",
    )
    verdict = when(size("broken_rules") == 0, "clean").otherwise("quarantine")
    validated = validate_ledger(Run.of(spark, source, **options)).withColumn(
        "verdict", verdict
    )
    table.rebuild(validated)
    for missing_partition in {"clean", "quarantine"}.difference(table.partitions()):
        table.replace_partition(validated.limit(0), missing_partition)

    rule_counts = (
        struct(
            lit(rule).alias("rule_name"),
            count(column).alias("checked"),
            count_if(array_contains("broken_rules", rule)).alias("failed"),
        )
        for rule, column in _RULE_SCOPES.items()
    )
    return (
        table.read().agg(array(*rule_counts).alias("tallies")).select(inline("tallies"))
    )


def late_postings(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Return the dates whose daily load missed late-arriving postings, and the earliest time a rerun is complete."""
    ledger = (
        Run.of(spark, source, **options)
        .sources.ledger()
        .filter(col("posted_on").isNotNull())
    )
    delay_days = datediff(as_date("loaded_at"), "posted_on")
    is_late = delay_days > 0
    return (
        deduplicate_by_id(
            ledger, "entry_id", "division", "posted_on", "amount", "loaded_at"
        )
        .groupBy("division", "posted_on")
        .agg(
            count("*").alias("entries"),
            count_if(is_late).alias("late_entries"),
            total(F.abs("amount"), is_late).alias("late_amount"),
            F.max(delay_days).alias("max_delay_days"),
            avg(when(is_late, delay_days)).alias("mean_delay_days"),
            F.max("loaded_at").alias("complete_at"),
        )
        .filter(col("late_entries") > 0)
    )
