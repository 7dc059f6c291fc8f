"""Ledger reports: account activity, orphan transactions and monthly spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import exact_sum, strip_ws


def unique_transactions(ledger: DataFrame) -> DataFrame:
    """Each transaction_id once (rows sharing an id are identical copies).

    Keyed on the id so that unused columns are pruned before the shuffle.
    """
    return ledger.dropDuplicates(["transaction_id"])


def account_activity(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per account with its ledger activity; accounts without transactions get 0 / null.

    The ledger is aggregated per account before the join, so the join sees one
    row per account on each side and a hot account costs nothing extra.
    """
    per_account = unique_transactions(ledger).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        exact_sum("amount").alias("txn_amount"),
        F.max("date").alias("last_date"),
    )
    return accounts.join(per_account, "account_id", "left").select(
        "account_id",
        "account_type",
        "balance",
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        "txn_amount",
        "last_date",
    )


def orphan_transactions(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Transactions whose account_id matches no account exactly (left anti join)."""
    return unique_transactions(ledger).join(accounts.select("account_id"), "account_id", "left_anti").select(
        "transaction_id", "account_id", "date", "description", "amount"
    )


def monthly_spend(ledger: DataFrame) -> DataFrame:
    """Spend per calendar month and cleaned category (outer space removed, lower-cased)."""
    return (
        unique_transactions(ledger)
        .select(
            F.trunc("date", "month").alias("month"),
            F.lower(strip_ws("description")).alias("category"),
            "amount",
        )
        .groupBy("month", "category")
        .agg(F.count(F.lit(1)).alias("txn_count"), exact_sum("amount").alias("amount"))
    )
