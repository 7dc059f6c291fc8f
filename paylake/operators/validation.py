"""Row-level validation reports.  They list problems and never drop rows from silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions import nan_to_null, strip_ws

# Payment types a payment may carry (exact text).
PAYMENT_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
# Account types the reports group on (exact text).
ACCOUNT_TYPES = ("checking", "savings", "credit")


def _problems(checks: list[tuple[Column, str]]) -> Column:
    """Array of the problem names whose condition holds (null conditions count as false)."""
    tagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks])
    return F.filter(tagged, lambda x: x.isNotNull())


def payment_problems(payments: DataFrame) -> DataFrame:
    """One row per payment and problem found; a clean payment has no rows.

    Input: one row per payment_id (raw amounts; NaN is treated as missing).
    """
    amount = nan_to_null("amount")
    checks = [
        (F.col("type").isNull() | ~F.col("type").isin(list(PAYMENT_TYPES)), "type_unknown"),
        (amount.isNull(), "amount_missing"),
        (amount <= 0, "amount_not_positive"),
        (F.col("is_fraud").isNull(), "label_missing"),
        (F.col("old_balance").isNull() | F.col("new_balance").isNull(), "balance_missing"),
    ]
    return payments.select("payment_id", F.explode(_problems(checks)).alias("problem"))


def account_problems(accounts: DataFrame) -> DataFrame:
    """One row per account and problem: nonstandard or missing type, missing balance, padded name."""
    t = F.col("account_type")
    std = t.isin(list(ACCOUNT_TYPES))
    fixable = F.lower(strip_ws(t)).isin(list(ACCOUNT_TYPES))
    checks = [
        (~std & fixable, "type_nonstandard"),
        (t.isNull() | (~std & ~fixable), "type_missing"),
        (F.col("balance").isNull(), "balance_missing"),
        (F.col("member_name") != strip_ws("member_name"), "name_padded"),
    ]
    return accounts.select("account_id", F.explode(_problems(checks)).alias("problem"))


def balance_mismatches(payments: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Payments whose new balance disagrees with max(old - amount, 0) rounded to cents.

    Input: one row per payment_id.  A null or NaN amount or old balance is
    reported as 'missing_input' with no expected value.
    """
    amount = nan_to_null("amount")
    old = nan_to_null("old_balance")
    expected = F.round(F.greatest(old - amount, F.lit(0.0)), 2)
    missing = amount.isNull() | old.isNull()
    mismatch = F.abs(nan_to_null("new_balance") - expected) > tolerance
    return (
        payments.select(
            "payment_id",
            F.when(missing, F.lit("missing_input")).when(mismatch, F.lit("mismatch")).alias("reason"),
            "new_balance",
            F.when(missing, F.lit(None).cast("double")).otherwise(expected).alias("expected_new_balance"),
        )
        .where(F.col("reason").isNotNull())
    )


def payment_duplicates(raw: DataFrame) -> DataFrame:
    """Load ids that occur in two or more raw rows, with copies and whether all copies agree.

    Two grouped passes: first on every column (grouping treats null = null and
    NaN = NaN), then on payment_id.  Both are partial aggregates, so an id
    with many copies is combined map-side before any shuffle.
    """
    cols = raw.columns
    variants = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("payment_id")
        .agg(F.sum("n").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical"))
        .where(F.col("copies") > 1)
    )
