"""Bronze to silver: one row per payment, with the fraud flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import FRAUD_THRESHOLD, FRAUD_TYPES, fraud_flag_col, nan_to_null
from paylake.schemas import PAYMENTS


def clean_payments(raw: DataFrame) -> DataFrame:
    """Each payment_id once; NaN amounts become null.

    Rows that share a payment_id are identical copies, so keeping any one per
    id is exact.  De-duplicating on the key alone (rather than ``distinct``
    over every column) lets the optimizer prune the columns a consumer does
    not use, down to the Parquet scan, so a report that needs five columns
    reads and shuffles five.  Ids are near-unique, so there is no hot key.
    """
    cols = [f.name for f in PAYMENTS.fields]
    return raw.select(*cols).dropDuplicates(["payment_id"]).withColumn("amount", nan_to_null("amount"))


def flag_fraud(
    payments: DataFrame,
    types: Sequence[str] = FRAUD_TYPES,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Add ``fraud_flag`` ('Yes'/'No') to already de-duplicated payments."""
    return payments.withColumn("fraud_flag", fraud_flag_col(types, threshold))


def silver_payments(
    raw: DataFrame,
    types: Sequence[str] = FRAUD_TYPES,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Raw payments to silver: de-duplicated, NaN-free amounts, flagged."""
    return flag_fraud(clean_payments(raw), types, threshold)


def raw_fraud_alerts(
    raw: DataFrame,
    types: Sequence[str] = FRAUD_TYPES,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """The flagged silver payments straight from raw ones.

    Copies of a payment are identical, so the flag is tested first and only
    flagged rows are shuffled to drop their copies.
    """
    cols = [f.name for f in PAYMENTS.fields]
    payments = raw.select(*cols).withColumn("amount", nan_to_null("amount"))
    return fraud_alerts(flag_fraud(payments, types, threshold)).dropDuplicates(["payment_id"])


def fraud_alerts(silver: DataFrame) -> DataFrame:
    """The flagged silver payments, all columns."""
    return silver.where(F.col("fraud_flag") == "Yes")
