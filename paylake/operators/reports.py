"""Reporting queries over the gold and silver tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators.gold import gold_account_balances, gold_daily_volume

VOLUME_COLUMNS = ("type", "txn_count", "txn_amount", "fraud_count")


def rank_volume(volume: DataFrame) -> DataFrame:
    """Gold volume by txn_amount descending, ties by type; null amounts last."""
    return volume.select(*VOLUME_COLUMNS).orderBy(
        F.col("txn_amount").desc_nulls_last(), F.col("type").asc_nulls_last()
    )


def rank_fraud(summary: DataFrame) -> DataFrame:
    """Fraud summary by alert_amount descending, ties by type; null amounts last."""
    return summary.select("type", "alert_count", "alert_amount").orderBy(
        F.col("alert_amount").desc_nulls_last(), F.col("type").asc_nulls_last()
    )


def silver_volume_ranked(silver: DataFrame) -> DataFrame:
    """The volume report recomputed straight from silver, as a cross-check of gold."""
    return rank_volume(gold_daily_volume(silver))


def volume_report(volume: DataFrame) -> DataFrame:
    """The four volume columns as served to readers, unordered."""
    return volume.select(*VOLUME_COLUMNS)


def row_counts(models: dict[str, DataFrame], name_col: str = "model") -> DataFrame:
    """(model, rows) for each named table, as one UNION ALL of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(name_col), "rows") for n, df in models.items()]
    return reduce(DataFrame.unionByName, parts)


def gold_row_counts(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """(model, rows) of the three gold models before any is stored, with one pass over silver.

    The fraud summary has a row for each type of the volume model with a flagged payment.
    """
    volume = gold_daily_volume(silver).agg(
        F.count(F.lit(1)).alias("gold_daily_volume"), F.count_if(F.col("fraud_count") > 0).alias("gold_fraud_summary")
    )
    payment_models = volume.unpivot([], ["gold_daily_volume", "gold_fraud_summary"], "model", "rows")
    return payment_models.unionByName(row_counts({"gold_account_balances": gold_account_balances(accounts)}))


def table_preview(silver: DataFrame, limit: int = 50, alerts_only: bool = False) -> DataFrame:
    """First ``limit`` silver payments in payment_id order; filter first when alerts_only.

    Sort plus limit plans as a distributed top-k (TakeOrderedAndProject).
    """
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= 200:
        raise ValueError(f"limit must be an integer from 1 to 200, got {limit!r}")
    rows = silver.where(F.col("fraud_flag") == "Yes") if alerts_only else silver
    return rows.orderBy(F.col("payment_id").asc()).limit(limit)


def lake_types(bank_transactions: DataFrame) -> DataFrame:
    """Ledger rows with the posting date as YYYY-MM-DD text; repeated rows kept."""
    return bank_transactions.select(
        "transaction_id",
        "account_id",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "description",
        "amount",
    )


def kpis(
    payments: DataFrame | None,
    accounts: DataFrame | None,
    bank_transactions: DataFrame | None,
    silver: DataFrame | None,
) -> DataFrame:
    """One row of headline counts; a missing table (None) counts as zero.

    Each count is a one-row global aggregate (partial counts per task, one
    final row); the four single-row results are cross-joined, which is free.
    """
    present = [df for df in (payments, accounts, bank_transactions, silver) if df is not None]
    spark = present[0].sparkSession if present else SparkSession.active()

    def count_of(df: DataFrame | None, name: str, agg: Callable[[], Column]) -> DataFrame:
        if df is None:
            return spark.range(1).select(F.lit(0).cast("bigint").alias(name))
        return df.agg(agg().alias(name))

    flagged = F.count_if(F.col("fraud_flag") == "Yes").alias("fraud_alerts")
    if payments is not None and silver is not None:
        # Silver holds each payment once, so one pass over it gives both counts.
        both = silver.agg(F.count("payment_id").alias("payments"), flagged)
        rest = [
            count_of(accounts, "accounts", lambda: F.count(F.lit(1))),
            count_of(bank_transactions, "bank_transactions", lambda: F.count_distinct("transaction_id")),
        ]
        return reduce(DataFrame.crossJoin, rest, both).select("payments", "accounts", "bank_transactions", "fraud_alerts")
    parts = [
        count_of(payments, "payments", lambda: F.count_distinct("payment_id")),
        count_of(accounts, "accounts", lambda: F.count(F.lit(1))),
        count_of(bank_transactions, "bank_transactions", lambda: F.count_distinct("transaction_id")),
        count_of(silver, "fraud_alerts", lambda: flagged),
    ]
    return reduce(DataFrame.crossJoin, parts)


def preview_raw(raw: DataFrame, limit: int = 50, alerts_only: bool = False) -> DataFrame:
    """``table_preview`` computed from raw payments without de-duplicating the whole table.

    Copies of a payment are identical, so the flag can be computed per raw
    row and filtered before de-duplication.  Only the ids are shuffled to
    find the ``limit`` smallest distinct ones; those (at most 200 rows) are
    broadcast and only their rows are de-duplicated.
    """
    from paylake.functions import fraud_flag_col
    from paylake.operators.silver import silver_payments

    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= 200:
        raise ValueError(f"limit must be an integer from 1 to 200, got {limit!r}")
    rows = raw.where(fraud_flag_col() == "Yes") if alerts_only else raw
    ids = rows.select("payment_id").distinct().orderBy("payment_id").limit(limit)
    picked = rows.join(F.broadcast(ids), "payment_id", "left_semi")
    return silver_payments(picked).orderBy(F.col("payment_id").asc()).limit(limit)
