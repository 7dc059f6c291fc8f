"""Batch jobs over payments, accounts and the ledger: silver, gold and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paylake import schemas
from paylake.config import run_dir
from paylake.jobs import _common as c
from paylake.operators import gold, quality, reports
from paylake.operators.silver import silver_payments
from paylake.plans.batch_run import BatchConfig, run_batch
from paylake.plans.medallion import run_medallion
from paylake.schemas import GOLD_DAILY_VOLUME
from paylake.sources.lake import read_lake, write_lake
from paylake.sources.tables import read_table_or_none
from paylake.sources.warehouse import derby


def fraud_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver payments: each payment once with its Yes/No fraud flag, written and read back."""
    return c.write_read(c.silver(spark, tables_dir), spark, "fraud_flag", "silver_payments")


def fraud_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert table: flagged silver payments, written and read back."""
    return c.write_read(c.alerts(spark, tables_dir), spark, "fraud_alerts", "fraud_alerts")


def gold_daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold volume per payment type (count, exact amount, flagged count), written and read back."""
    return c.write_read(gold.gold_daily_volume(c.silver(spark, tables_dir)), spark, "gold", "gold_daily_volume")


def gold_fraud_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold fraud summary per type over flagged payments, written and read back."""
    return c.write_read(gold.gold_fraud_summary(c.alerts(spark, tables_dir)), spark, "gold", "gold_fraud_summary")


def gold_account_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold balances per account type as stored (count, exact total), written and read back."""
    return c.write_read(gold.gold_account_balances(c.accounts(spark, tables_dir)), spark, "gold", "gold_account_balances")


def amount_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total amount per payment type, as charted on the dashboard."""
    return gold.amount_by_type(c.silver(spark, tables_dir))


def daily_volume_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume per simulated day and type (steps 1-24 are day 1)."""
    return gold.daily_volume_by_day(c.silver(spark, tables_dir))


def hourly_fraud_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of flagged payments per hour of the day."""
    return gold.hourly_fraud_rate(c.silver(spark, tables_dir))


def gold_volume_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default reporting query: gold volume, largest total first."""
    return reports.rank_volume(gold.gold_daily_volume(c.silver(spark, tables_dir)))


def gold_fraud_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud summary by alert amount, largest first."""
    return reports.rank_fraud(gold.gold_fraud_summary(c.alerts(spark, tables_dir)))


def silver_volume_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume recomputed from a written silver table, never from gold."""
    silver = c.write_read(c.silver(spark, tables_dir), spark, "silver_volume_ranked", "silver_payments")
    return reports.silver_volume_ranked(silver)


def gold_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each of the three gold models."""
    return reports.gold_row_counts(c.silver(spark, tables_dir), c.accounts(spark, tables_dir))


def gold_volume_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume columns read from the stored gold table; a missing table gives no rows."""
    root = run_dir(spark, "gold_volume_report")
    write_lake(gold.gold_daily_volume(c.silver(spark, tables_dir)), root, "gold", "gold_daily_volume")
    return reports.volume_report(read_lake(spark, root, "gold", "gold_daily_volume", GOLD_DAILY_VOLUME))


def kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline counts; a missing source table counts as zero."""
    payments = read_table_or_none(spark, tables_dir, "payments", schemas.PAYMENTS)
    accounts = read_table_or_none(spark, tables_dir, "accounts", schemas.ACCOUNTS)
    ledger = read_table_or_none(spark, tables_dir, "bank_transactions", schemas.BANK_TRANSACTIONS)
    silver = None
    if payments is not None:
        silver = silver_payments(payments)
    return reports.kpis(payments, accounts, ledger, silver)


def table_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 silver payments by payment_id, for browsing."""
    return reports.preview_raw(c.raw_payments(spark, tables_dir), limit=50, alerts_only=False)


def lake_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with the posting date as YYYY-MM-DD text, as published."""
    return reports.lake_types(c.bank_transactions(spark, tables_dir))


# SQL stating what the batch reports return (DuckDB dialect), over tables
# registered under their source names.  Tests compare each job with its
# statement.

SILVER_PAYMENTS_SQL = """
WITH silver AS (
  SELECT payment_id, step, type, amount, customer_id, old_balance, new_balance, is_fraud,
         CASE WHEN coalesce(is_fraud = 1, false)
                OR coalesce(type IN ('TRANSFER', 'CASH_OUT') AND new_balance = 0 AND amount > 8000, false)
              THEN 'Yes' ELSE 'No' END AS fraud_flag
  FROM (SELECT DISTINCT payment_id, step, type,
               CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
               customer_id, old_balance, new_balance, is_fraud
        FROM payments) deduped
)
"""

FRAUD_FLAG_SQL = SILVER_PAYMENTS_SQL + "SELECT * FROM silver"

FRAUD_ALERTS_SQL = SILVER_PAYMENTS_SQL + "SELECT * FROM silver WHERE fraud_flag = 'Yes'"

GOLD_DAILY_VOLUME_SQL = SILVER_PAYMENTS_SQL + """
SELECT type, count(*) AS txn_count,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS txn_amount,
       count(CASE WHEN fraud_flag = 'Yes' THEN 1 END) AS fraud_count
FROM silver GROUP BY type
"""

GOLD_FRAUD_SUMMARY_SQL = SILVER_PAYMENTS_SQL + """
SELECT type, count(*) AS alert_count,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS alert_amount
FROM silver WHERE fraud_flag = 'Yes' GROUP BY type
"""

GOLD_ACCOUNT_BALANCES_SQL = """
SELECT account_type, count(*) AS account_count,
       CAST(sum(CAST(balance AS DECIMAL(18, 2))) AS DOUBLE) AS total_balance
FROM accounts GROUP BY account_type
"""

AMOUNT_BY_TYPE_SQL = SILVER_PAYMENTS_SQL + """
SELECT type, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount
FROM silver GROUP BY type
"""

DAILY_VOLUME_BY_DAY_SQL = SILVER_PAYMENTS_SQL + """
SELECT CAST(floor((step - 1) / 24) + 1 AS BIGINT) AS day, type, count(*) AS txn_count,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS txn_amount,
       count(CASE WHEN fraud_flag = 'Yes' THEN 1 END) AS fraud_count
FROM silver GROUP BY 1, 2
"""

HOURLY_FRAUD_RATE_SQL = SILVER_PAYMENTS_SQL + """
SELECT hour_of_day, payments, flagged, flagged / payments AS flagged_rate
FROM (SELECT CAST(((step - 1) % 24 + 24) % 24 AS BIGINT) AS hour_of_day, count(*) AS payments,
             count(CASE WHEN fraud_flag = 'Yes' THEN 1 END) AS flagged
      FROM silver GROUP BY 1) h
"""

GOLD_VOLUME_RANKED_SQL = "SELECT * FROM (" + GOLD_DAILY_VOLUME_SQL + ") g ORDER BY txn_amount DESC NULLS LAST, type ASC NULLS LAST"

GOLD_FRAUD_RANKED_SQL = "SELECT * FROM (" + GOLD_FRAUD_SUMMARY_SQL + ") g ORDER BY alert_amount DESC NULLS LAST, type ASC NULLS LAST"

GOLD_ROW_COUNTS_SQL = (
    "SELECT 'gold_daily_volume' AS model, count(*) AS rows FROM (" + GOLD_DAILY_VOLUME_SQL + ") a "
    "UNION ALL SELECT 'gold_fraud_summary', count(*) FROM (" + GOLD_FRAUD_SUMMARY_SQL + ") b "
    "UNION ALL SELECT 'gold_account_balances', count(*) FROM (" + GOLD_ACCOUNT_BALANCES_SQL + ") c"
)

KPIS_SQL = SILVER_PAYMENTS_SQL + """
SELECT (SELECT count(DISTINCT payment_id) FROM payments) AS payments,
       (SELECT count(*) FROM accounts) AS accounts,
       (SELECT count(DISTINCT transaction_id) FROM bank_transactions) AS bank_transactions,
       (SELECT count(*) FROM silver WHERE fraud_flag = 'Yes') AS fraud_alerts
"""

TABLE_PREVIEW_SQL = SILVER_PAYMENTS_SQL + "SELECT * FROM silver ORDER BY payment_id LIMIT 50"

LAKE_TYPES_SQL = """
SELECT transaction_id, account_id, strftime(date, '%Y-%m-%d') AS date, description, amount
FROM bank_transactions
"""


def _quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(quality.silver_checks(c.silver(spark, tables_dir)))


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four default quality checks over silver, alerts and gold volume, one row each."""
    return _quality(spark, tables_dir)


def quality_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many quality checks passed out of how many ran."""
    return quality.quality_summary(_quality(spark, tables_dir))


QUALITY_REPORT_SQL = SILVER_PAYMENTS_SQL + """
, g AS (""" + GOLD_DAILY_VOLUME_SQL.replace(SILVER_PAYMENTS_SQL, "") + """)
SELECT 'row_count' AS check_name, 'payments' AS table_name, count(*) > 0 AS passed, count(*) AS value FROM silver
UNION ALL
SELECT 'amount_positive', 'payments', count(*) FILTER (WHERE amount <= 0) = 0, count(*) FILTER (WHERE amount <= 0)
FROM silver
UNION ALL
SELECT 'fraud_alerts_present', 'fraud_alerts', true, count(*) FROM silver WHERE fraud_flag = 'Yes'
UNION ALL
SELECT 'gold_daily_volume', 'gold_daily_volume', count(*) > 0, count(*) FROM g
"""

QUALITY_SUMMARY_SQL = (
    "SELECT count(*) FILTER (WHERE passed) AS quality_passed, count(*) AS quality_total FROM ("
    + QUALITY_REPORT_SQL
    + ") r"
)


def medallion_managed_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the managed-table medallion job twice; the rerun replaces, so counts are unchanged."""
    db = c.job_database(spark, "medallion")
    run_medallion(spark, db, c.raw_payments(spark, tables_dir), c.accounts(spark, tables_dir)).collect()
    return run_medallion(spark, db, c.raw_payments(spark, tables_dir), c.accounts(spark, tables_dir))


def lakehouse_batch_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily batch with a publication root and an embedded warehouse configured."""
    root = run_dir(spark, "lakehouse_batch_run")
    cfg = BatchConfig(
        lake_root=f"{root}/lake",
        index_dir=f"{root}/index",
        as_of=dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc),
        publish_root=f"{root}/publish",
        catalog_database=c.job_database(spark, "lakehouse_batch_run"),
        warehouse=derby(f"{root}/warehouse"),
    )
    return run_batch(
        spark,
        cfg,
        c.raw_payments(spark, tables_dir),
        c.accounts(spark, tables_dir),
        c.bank_transactions(spark, tables_dir),
        c.policy_docs(spark, tables_dir),
    )


MEDALLION_MANAGED_TABLES_SQL = GOLD_ROW_COUNTS_SQL

LAKEHOUSE_BATCH_RUN_SQL = SILVER_PAYMENTS_SQL + """
SELECT (SELECT count(DISTINCT payment_id) FROM payments) AS payments,
       (SELECT count(DISTINCT account_id) FROM accounts) AS accounts,
       (SELECT count(DISTINCT transaction_id) FROM bank_transactions) AS bank_transactions,
       (SELECT count(*) FROM silver WHERE fraud_flag = 'Yes') AS fraud_alerts,
       CAST(3 AS BIGINT) AS gold_tables,
       q.quality_passed, q.quality_total,
       (SELECT count(*) FROM policy_docs WHERE suffix(file, '.md')) AS documents_indexed,
       'ok' AS publish_status, 'ok' AS warehouse_status
FROM (""" + QUALITY_SUMMARY_SQL + """) q
"""
