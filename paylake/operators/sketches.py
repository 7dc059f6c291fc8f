"""Approximate aggregates with stated error bounds.

All are mergeable sketches that Spark combines partially per task:
HyperLogLog++ for distinct counts and the Greenwald-Khanna quantile summary
behind ``percentile_approx``.  Memory per group is bounded by the accuracy
parameter, not by the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import nan_to_null


def approx_distinct(df: DataFrame, key: str, value: str, rsd: float = 0.01, name: str = "customers_estimate") -> DataFrame:
    """Estimated distinct ``value`` per ``key`` (relative standard deviation ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Per ``key``: exact count ``n`` of non-null, non-NaN values and approximate quantiles.

    Each returned value is a member of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    v = nan_to_null(value)
    q = F.percentile_approx(v, list(quantiles), accuracy)
    return (
        df.where(v.isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
