"""The suspicious-payment rule.

A payment is flagged when it carries the fraud label, or when it is a large
transfer or cash-out that empties the sender's balance.  Both the types and
the threshold are parameters; the threshold is strict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions.money import nan_to_null

# Payment types the emptied-balance rule applies to (exact, case-sensitive).
FRAUD_TYPES = ("TRANSFER", "CASH_OUT")
# Amount that a flagged transfer must exceed.
FRAUD_THRESHOLD = 8000.0


def rule_hit_col(types: Sequence[str] = FRAUD_TYPES, threshold: float = FRAUD_THRESHOLD) -> Column:
    """True when the emptied-balance rule fires; a null or NaN operand gives false."""
    hit = (
        F.col("type").isin(list(types))
        & (nan_to_null("new_balance") == 0)
        & (nan_to_null("amount") > F.lit(threshold))
    )
    return F.coalesce(hit, F.lit(False))


def label_hit_col() -> Column:
    """True when the payment carries the fraud label; null gives false."""
    return F.coalesce(F.col("is_fraud") == 1, F.lit(False))


def fraud_flag_col(types: Sequence[str] = FRAUD_TYPES, threshold: float = FRAUD_THRESHOLD) -> Column:
    """'Yes' when labelled or when the rule fires, else 'No'; never null."""
    return F.when(label_hit_col() | rule_hit_col(types, threshold), F.lit("Yes")).otherwise(F.lit("No"))
