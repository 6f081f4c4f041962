"""Consolidated account balances across companies with parallel ledgers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, trim

from millbook.functions.aggregates import total
from millbook.functions.dates import month_start
from millbook.operators.reshape import union_by_name
from millbook.rules import Rules
from millbook.sources import Sources


def consolidated_balances(
    sources: Sources, groups: Sequence[str], rules: Rules = Rules()
) -> DataFrame:
    """Sum monthly movements per account across the ledgers of the source ``groups``, by company and debit/credit."""
    amount = col("amount")
    is_second_division = col("division") == rules.second_division
    return (
        union_by_name(sources.in_group(group).ledger() for group in groups)
        .groupBy(trim("account").alias("account"), month_start("posted_on"))
        .agg(
            count("*").alias("entries"),
            total(amount, is_second_division).alias(f"amount_{rules.second_division}"),
            total(amount, ~is_second_division).alias("amount_other"),
            total(amount, amount > 0).alias("debit"),
            total(amount, amount < 0).alias("credit"),
        )
    )
