"""What surrounds a fraud alert: the customer's payments in the hours up to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.config import MONEY_PRECISION, MONEY_SCALE


def alert_context(silver: DataFrame, alerts: DataFrame, hours: int = 24) -> DataFrame:
    """Every alert with its customer's payments in the ``hours`` up to and including its own hour.

    Payments are summed up by customer and hour first, so the largest customer is a few hundred
    rows when the hours are added up, and its payments and alerts are spread over tasks by hour.
    ``silver`` has each payment once and null for NaN amounts.
    """
    money = F.col("amount").cast(f"decimal({MONEY_PRECISION},{MONEY_SCALE})")
    hourly = silver.groupBy("customer_id", "step").agg(
        F.count("*").alias("payments"), F.sum(money).alias("total"), F.count_if(F.col("fraud_flag") == "Yes").alias("flagged")
    )
    recent = Window.partitionBy("customer_id").orderBy("step").rangeBetween(1 - hours, Window.currentRow)
    context = hourly.select(
        "customer_id",
        "step",
        F.sum("payments").over(recent).alias("recent_payments"),
        F.sum("total").over(recent).cast("double").alias("recent_amount"),
        F.sum("flagged").over(recent).alias("recent_alerts"),
        "flagged",
    )
    own = alerts.select("payment_id", "customer_id", "step", "type", "amount")
    return own.join(context.where("flagged > 0").drop("flagged"), ["customer_id", "step"]).select(
        *own.columns, "recent_payments", "recent_amount", "recent_alerts"
    )
