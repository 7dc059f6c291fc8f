"""Per-customer reports over silver payments.

One customer can hold a large share of all payments.  Every report here is a
grouped aggregate, which Spark computes partially inside each map task before
the shuffle, so the hot customer reaches the reducer as one row per task, not
as its raw payments.  Top-k cuts use a distributed take-ordered, never a sort
of the whole table on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import exact_sum


def customer_profile(silver: DataFrame) -> DataFrame:
    """Per customer: payments, total_amount, flagged, first_step, last_step."""
    return silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        exact_sum("amount").alias("total_amount"),
        F.count_if(F.col("fraud_flag") == "Yes").alias("flagged"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank column.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own top k and one task merges them, so only k rows per task move.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_fraud_customers(alerts: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the largest flagged amount; all-null amounts rank last."""
    per = alerts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("alert_count"), exact_sum("amount").alias("alert_amount")
    )
    order = [F.col("alert_amount").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    return _ranked(per, order, k).select("rank", "customer_id", "alert_count", "alert_amount")


def heavy_hitters(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the most payments, exactly, with their share of all payments."""
    per = silver.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"))
    # The total comes from the per-customer counts, so silver is aggregated once.
    total = per.agg(F.sum("payments").alias("total"))
    order = [F.col("payments").desc(), F.col("customer_id").asc_nulls_last()]
    top = _ranked(per, order, k)
    return top.crossJoin(total).select(
        "rank", "customer_id", "payments", (F.col("payments") / F.col("total")).alias("share")
    )


def customer_velocity(silver: DataFrame, multiple: float = 3.0, min_payments: int = 5) -> DataFrame:
    """Per customer and simulated day: payments and amount, with bursts flagged.

    A day is a burst when it has at least ``min_payments`` payments and more
    than ``multiple`` times the customer's median daily count (exact median
    over the customer's active days).  Days are aggregated first, so each
    customer's history is at most one row per day whatever their volume.
    """
    day = (F.floor((F.col("step") - 1) / 24) + 1).cast("bigint")
    daily = (
        silver.withColumn("day", day)
        .groupBy("customer_id", "day")
        .agg(F.count(F.lit(1)).alias("payments"), exact_sum("amount").alias("amount"))
    )
    median = daily.groupBy("customer_id").agg(F.percentile("payments", 0.5).alias("median_daily"))
    burst = (F.col("payments") >= min_payments) & (F.col("payments") > F.lit(multiple) * F.col("median_daily"))
    return daily.join(median, "customer_id").select(
        "customer_id", "day", "payments", "amount", "median_daily", burst.alias("burst")
    )
