"""Gold reporting models: small grouped tables over silver payments and accounts.

Every model is a single-key aggregate, which Spark runs as a partial
(map-side) hash aggregate followed by a final one, so the shuffle carries one
row per key and map task regardless of skew.  Money is summed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions import exact_sum

def _flagged():
    return F.col("fraud_flag") == "Yes"


def gold_daily_volume(silver: DataFrame, **more: Column) -> DataFrame:
    """Per type: txn_count, txn_amount, fraud_count, and ``more`` aggregates by name.  Not split by day despite the name."""
    return silver.groupBy("type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        exact_sum("amount").alias("txn_amount"),
        F.count_if(_flagged()).alias("fraud_count"),
        *[value.alias(name) for name, value in more.items()],
    )


def gold_fraud_summary(silver: DataFrame) -> DataFrame:
    """Per type, flagged payments only: alert_count, alert_amount."""
    return (
        silver.where(_flagged())
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("alert_count"), exact_sum("amount").alias("alert_amount"))
    )


def gold_account_balances(accounts: DataFrame) -> DataFrame:
    """Per account_type exactly as stored: account_count, total_balance (credit added, not netted)."""
    return accounts.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("account_count"), exact_sum("balance").alias("total_balance")
    )


def gold_models(silver: DataFrame, accounts: DataFrame) -> dict[str, DataFrame]:
    """The three gold models by table name."""
    return {
        "gold_daily_volume": gold_daily_volume(silver),
        "gold_fraud_summary": gold_fraud_summary(silver),
        "gold_account_balances": gold_account_balances(accounts),
    }


def amount_by_type(silver: DataFrame) -> DataFrame:
    """Total amount per type, for the dashboard chart."""
    return silver.groupBy("type").agg(exact_sum("amount").alias("amount"))


def daily_volume_by_day(silver: DataFrame) -> DataFrame:
    """Volume truly split by simulated day: day = (step - 1) div 24 + 1."""
    day = (F.floor((F.col("step") - 1) / 24) + 1).cast("bigint")
    return (
        silver.withColumn("day", day)
        .groupBy("day", "type")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            exact_sum("amount").alias("txn_amount"),
            F.count_if(_flagged()).alias("fraud_count"),
        )
    )


def hourly_fraud_rate(silver: DataFrame) -> DataFrame:
    """Share of flagged payments per hour of the day, hour = (step - 1) mod 24."""
    hour = F.pmod(F.col("step") - 1, F.lit(24)).cast("bigint")
    return (
        silver.withColumn("hour_of_day", hour)
        .groupBy("hour_of_day")
        .agg(F.count(F.lit(1)).alias("payments"), F.count_if(_flagged()).alias("flagged"))
        .withColumn("flagged_rate", F.col("flagged") / F.col("payments"))
    )


def rule_vs_label(silver: DataFrame) -> DataFrame:
    """How many payments the emptied-balance rule and the label catch, alone and together."""
    from paylake.functions import label_hit_col, rule_hit_col

    return silver.groupBy(rule_hit_col().alias("rule_hit"), label_hit_col().alias("label_hit")).agg(
        F.count(F.lit(1)).alias("payments")
    )
