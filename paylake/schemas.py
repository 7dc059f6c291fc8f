"""One StructType per table, used by readers, writers and catalog DDL."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paylake.config import MONEY_PRECISION, MONEY_SCALE


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PAYMENTS = _s(
    ("payment_id", LongType()),
    ("step", LongType()),
    ("type", StringType()),
    ("amount", DoubleType()),
    ("customer_id", StringType()),
    ("old_balance", DoubleType()),
    ("new_balance", DoubleType()),
    ("is_fraud", LongType()),
)

SILVER_PAYMENTS = StructType(PAYMENTS.fields + [StructField("fraud_flag", StringType(), True)])

ACCOUNTS = _s(
    ("account_id", StringType()),
    ("member_name", StringType()),
    ("account_type", StringType()),
    ("balance", DoubleType()),
    ("bank", StringType()),
    ("city", StringType()),
    ("state", StringType()),
)

BANK_TRANSACTIONS = _s(
    ("transaction_id", StringType()),
    ("account_id", StringType()),
    ("date", DateType()),
    ("description", StringType()),
    ("amount", DoubleType()),
)

# Ledger rows as published to the lake: the date is YYYY-MM-DD text.
LAKE_BANK_TRANSACTIONS = _s(
    ("transaction_id", StringType()),
    ("account_id", StringType()),
    ("date", StringType()),
    ("description", StringType()),
    ("amount", DoubleType()),
)

PAYMENT_CSV_LINES = _s(("file_name", StringType()), ("line_no", LongType()), ("line", StringType()))

PAYMENT_LOG = _s(
    ("seq_no", LongType()),
    ("shard_id", StringType()),
    ("partition_key", StringType()),
    ("arrival_ts", TimestampType()),
    ("payload", StringType()),
)

# The six fields of a payment event, as sent and as landed.
EVENT = _s(
    ("event_id", StringType()),
    ("event_ts", StringType()),
    ("type", StringType()),
    ("amount", DoubleType()),
    ("customer_id", StringType()),
    ("fraud_flag", StringType()),
)

LANDED_EVENTS = StructType(
    [StructField("object_key", StringType(), True)]
    + EVENT.fields
    + [StructField("landed_ts", TimestampType(), True)]
)

# Event volume as stored by its refresh: exact amounts, and the runs that made it.
EVENT_VOLUME = _s(
    ("type", StringType()),
    ("event_count", LongType()),
    ("event_amount", DecimalType(MONEY_PRECISION, MONEY_SCALE)),
    ("new_events", LongType()),
    ("new_amount", DecimalType(MONEY_PRECISION, MONEY_SCALE)),
)
EVENT_VOLUME_RUNS = _s(("run", IntegerType()), ("upto", LongType()))

POLICY_DOCS = _s(("file", StringType()), ("text", StringType()))
POLICY_QUESTIONS = _s(("question_id", LongType()), ("question", StringType()))

GOLD_DAILY_VOLUME = _s(
    ("type", StringType()),
    ("txn_count", LongType()),
    ("txn_amount", DoubleType()),
    ("fraud_count", LongType()),
)
GOLD_FRAUD_SUMMARY = _s(("type", StringType()), ("alert_count", LongType()), ("alert_amount", DoubleType()))
GOLD_ACCOUNT_BALANCES = _s(
    ("account_type", StringType()), ("account_count", LongType()), ("total_balance", DoubleType())
)

QUALITY_REPORT = _s(
    ("check_name", StringType()),
    ("table_name", StringType()),
    ("passed", BooleanType()),
    ("value", LongType()),
)

GOLD_SCHEMAS = {
    "gold_daily_volume": GOLD_DAILY_VOLUME,
    "gold_fraud_summary": GOLD_FRAUD_SUMMARY,
    "gold_account_balances": GOLD_ACCOUNT_BALANCES,
}
