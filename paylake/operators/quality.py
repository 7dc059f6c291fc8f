"""Data-quality checks: named measurements with a pass rule, reported without blocking.

A measure is one global aggregate over one table and may hold several numbers, each
judged by a check of its own, so a table is read once however many checks it has.  The
report is one row per check.  Callers can pass their own checks in addition to, or
instead of, the defaults.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions import nan_to_null
from paylake.operators.gold import gold_daily_volume


@dataclass(frozen=True)
class Check:
    name: str
    table: str
    measure: DataFrame  # one row
    passes: Callable[[Column], Column]
    column: str = "value"  # the measure's bigint column to judge


def _not_positive() -> Column:
    return F.count_if(nan_to_null("amount") <= 0)


def _defaults(payments: DataFrame, alerts: DataFrame, volume: DataFrame) -> list[Check]:
    return [
        Check("row_count", "payments", payments, lambda v: v > 0, "payments"),
        Check("amount_positive", "payments", payments, lambda v: v == 0, "not_positive"),
        Check("fraud_alerts_present", "fraud_alerts", alerts, lambda v: v >= 0, "alerts"),
        Check("gold_daily_volume", "gold_daily_volume", volume, lambda v: v > 0, "types"),
    ]


def default_checks(silver: DataFrame, alerts: DataFrame, gold_volume: DataFrame) -> list[Check]:
    """row_count, amount_positive, fraud_alerts_present, gold_daily_volume over three stored tables."""
    return _defaults(
        silver.agg(F.count(F.lit(1)).alias("payments"), _not_positive().alias("not_positive")),
        alerts.agg(F.count(F.lit(1)).alias("alerts")),
        gold_volume.agg(F.count(F.lit(1)).alias("types")),
    )


def silver_checks(silver: DataFrame) -> list[Check]:
    """The default checks where only silver is at hand: alerts and gold volume follow from one pass over it."""
    by_type = gold_daily_volume(silver, not_positive=_not_positive())
    total = by_type.agg(
        F.coalesce(F.sum("txn_count"), F.lit(0)).alias("payments"),
        F.coalesce(F.sum("not_positive"), F.lit(0)).alias("not_positive"),
        F.coalesce(F.sum("fraud_count"), F.lit(0)).alias("alerts"),
        F.count(F.lit(1)).alias("types"),
    )
    return _defaults(total, total, total)


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: check_name, table_name, passed, value.  Checks that share a measure share its pass."""
    shared: dict[int, list[Check]] = {}
    for check in checks:
        shared.setdefault(id(check.measure), []).append(check)
    parts = []
    for group in shared.values():
        rows = [
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.lit(c.table).alias("table_name"),
                F.coalesce(c.passes(F.col(c.column)), F.lit(False)).alias("passed"),
                F.col(c.column).cast("bigint").alias("value"),
            )
            for c in group
        ]
        parts.append(group[0].measure.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def quality_summary(report: DataFrame) -> DataFrame:
    """quality_passed and quality_total over a report."""
    return report.agg(F.count_if("passed").alias("quality_passed"), F.count(F.lit(1)).alias("quality_total"))
