"""Money arithmetic that does not depend on partitioning.

Amounts are doubles holding two decimals.  Summing doubles gives results that
change with the order of addition, hence with partitioning; summing them as
``decimal(28, 2)`` is exact to the cent and associative, so partial and final
aggregates agree however the rows are split.  An amount that does not fit (1e26 or
more, or infinite) raises an error instead of leaving the sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.config import MONEY_PRECISION, MONEY_SCALE


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that comparisons and sums skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def exact_sum(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Sum of non-null, non-NaN amounts, exact to ``scale`` decimals; null if none."""
    c = F.col(c) if isinstance(c, str) else c
    as_decimal = nan_to_null(c).cast(f"decimal({MONEY_PRECISION},{scale})")
    return F.sum(as_decimal).cast("double")
