"""Accounts receivable balances and aging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from millbook.functions.aggregates import total
from millbook.functions.numbers import positive_part
from millbook.operators.reshape import allocate_in_order, deduplicate_by_id
from millbook.plans import Report, Run
from millbook.reports.common import read_postings
from millbook.sources import Sources

# Entries with more reminders than this are no longer counted as debt.
_MAX_REMINDERS = 10

# Inclusive age range of each band in days, newest band first.
_AGE_BANDS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_over_90": (91, None),
}


def build_debt_summary(run: Run) -> DataFrame:
    debtor_keys = ["division", "party_id", "cost_center"]
    return (
        run.sources.ledger()
        .filter(
            col("budget_version").isNull()
            & ~col("sub_type").eqNullSafe("X")
            & (col("reminder_count") <= _MAX_REMINDERS)
            & col("voucher_no").isNotNull()
            & col("cost_center").isNotNull()
            & col("party_id").isNotNull()
            & run.day_slice("posted_on")
        )
        .groupBy(*debtor_keys)
        .agg(total("amount").alias("debt"), F.max("posted_on").alias("last_posted_on"))
        .filter((col("debt") != 0) | (col("division") != run.rules.second_division))
        .join(
            run.sources.parties().select("party_id", "party_name"), "party_id", "left"
        )
        .select(*debtor_keys, "party_name", "debt", "last_posted_on")
    )


DEBT_SUMMARY = Report(
    "debt_summary", build_debt_summary, key=("division", "party_id", "cost_center")
)


def debt_summary(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load the balance per company, debtor and cost centre, excluding budget and closing entries.

    The initial load contains balances; incremental loads contain that day's net change. Debtors with a zero balance
    are excluded only for the second company.
    """
    return DEBT_SUMMARY.publish(spark, source, **options)


def receivables_aging(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return each debtor's outstanding balance by age band as of the run date, after deduplicating entries.

    Payments settle the oldest charges first (FIFO), so the outstanding balance is allocated to the newest charges.
    """
    run = Run.of(spark, source, **options)
    entries = read_postings(run, run.rules.receivable_accounts).filter(
        col("budget_version").isNull()
        & col("party_id").isNotNull()
        & (col("posted_on") <= run.date)
    )
    age = datediff(lit(run.date), "posted_on")
    balance = col("balance")
    charges_by_band = (
        total(
            positive_part("amount"),
            age >= min_age if max_age is None else age.between(min_age, max_age),
        ).alias(name)
        for name, (min_age, max_age) in _AGE_BANDS.items()
    )
    return (
        deduplicate_by_id(
            entries, "entry_id", "division", "party_id", "posted_on", "amount"
        )
        .groupBy("division", "party_id")
        .agg(total("amount").alias("balance"), *charges_by_band)
        .filter(balance != 0)
        .select(
            "division",
            "party_id",
            "balance",
            *allocate_in_order(balance, list(_AGE_BANDS)),
            positive_part(-balance).alias("overpaid"),
        )
    )
