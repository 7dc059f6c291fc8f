"""Analytics and validation jobs over payments, accounts and the ledger."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from paylake.config import run_dir, shared_root
from paylake.jobs import _common as c
from paylake.jobs.batch import SILVER_PAYMENTS_SQL
from paylake.operators import customers, fraud_model, ledger, sketches, validation
from paylake.operators.alerts import alert_context
from paylake.operators.gold import rule_vs_label
from paylake.operators.silver import clean_payments
from paylake.plans.dashboard import label_key, publish_ledger


def customer_payment_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer over the whole history: payments, exact total, flagged payments, first and last step."""
    return customers.customer_profile(c.silver(spark, tables_dir))


def top_fraud_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 customers with the largest flagged amount, ranked, for the review queue."""
    return customers.top_fraud_customers(c.alerts(spark, tables_dir), k=20)


def heavy_hitter_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 customers with the most payments, exactly, with their share of all payments."""
    return customers.heavy_hitters(c.silver(spark, tables_dir), k=20)


def account_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with its ledger activity (count, exact amount, latest date), including idle accounts."""
    return ledger.account_activity(c.accounts(spark, tables_dir), c.bank_transactions(spark, tables_dir))


def orphan_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger transactions whose account id matches no account."""
    return ledger.orphan_transactions(c.accounts(spark, tables_dir), c.bank_transactions(spark, tables_dir))


def monthly_spend_by_description_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger spend per calendar month and cleaned description category."""
    return ledger.monthly_spend(c.bank_transactions(spark, tables_dir))


def balance_mismatch_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose new balance disagrees with max(old balance - amount, 0), or that lack the inputs."""
    return validation.balance_mismatches(clean_payments(c.raw_payments(spark, tables_dir)))


def payment_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ids occurring in more than one raw row, with the copy count and whether the copies agree."""
    return validation.payment_duplicates(c.raw_payments(spark, tables_dir))


def payment_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per payment and problem found (unknown type, missing or non-positive amount, missing label or balance)."""
    return validation.payment_problems(clean_payments(c.raw_payments(spark, tables_dir)))


def account_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account and problem (nonstandard or missing type, missing balance, padded name)."""
    return validation.account_problems(c.accounts(spark, tables_dir))


def approx_distinct_customers_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per payment type (HyperLogLog++, about 1% error)."""
    return sketches.approx_distinct(c.raw_payments(spark, tables_dir), "type", "customer_id", rsd=0.01)


def amount_quantiles_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of amount per type."""
    return sketches.approx_quantiles(
        c.silver(spark, tables_dir), "type", "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def account_balance_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and approximate balance quartiles per account type as stored."""
    return sketches.approx_quantiles(
        c.accounts(spark, tables_dir), "account_type", "balance", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    )


def fraud_rule_vs_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payments the emptied-balance rule and the fraud label catch, alone and together."""
    return rule_vs_label(c.silver(spark, tables_dir))


# SQL stating each result over the source tables (DuckDB dialect), used by the tests.

CUSTOMER_PAYMENT_PROFILE_SQL = SILVER_PAYMENTS_SQL + """
SELECT customer_id, count(*) AS payments,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       count(CASE WHEN fraud_flag = 'Yes' THEN 1 END) AS flagged,
       min(step) AS first_step, max(step) AS last_step
FROM silver GROUP BY customer_id
"""

TOP_FRAUD_CUSTOMERS_SQL = SILVER_PAYMENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY alert_amount DESC NULLS LAST, customer_id) AS INT) AS rank,
       customer_id, alert_count, alert_amount
FROM (SELECT customer_id, count(*) AS alert_count,
             CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS alert_amount
      FROM silver WHERE fraud_flag = 'Yes' GROUP BY customer_id) a
ORDER BY rank LIMIT 20
"""

HEAVY_HITTER_CUSTOMERS_SQL = SILVER_PAYMENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY payments DESC, customer_id) AS INT) AS rank,
       customer_id, payments, payments / (SELECT count(*) FROM silver) AS share
FROM (SELECT customer_id, count(*) AS payments FROM silver GROUP BY customer_id) p
ORDER BY rank LIMIT 20
"""

ACCOUNT_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM bank_transactions),
     per AS (SELECT account_id, count(*) AS txn_count,
                    CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS txn_amount,
                    max(date) AS last_date
             FROM l GROUP BY account_id)
SELECT a.account_id, a.account_type, a.balance, coalesce(per.txn_count, 0) AS txn_count,
       per.txn_amount, per.last_date
FROM accounts a LEFT JOIN per ON a.account_id = per.account_id
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT DISTINCT transaction_id, account_id, date, description, amount
FROM bank_transactions t
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
"""

MONTHLY_SPEND_BY_DESCRIPTION_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       lower(regexp_replace(description, '^\\s+|\\s+$', '', 'g')) AS category,
       count(*) AS txn_count, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount
FROM (SELECT DISTINCT * FROM bank_transactions) l GROUP BY 1, 2
"""

BALANCE_MISMATCH_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT payment_id,
                  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
                  CASE WHEN isnan(old_balance) THEN NULL ELSE old_balance END AS old_balance,
                  CASE WHEN isnan(new_balance) THEN NULL ELSE new_balance END AS nb,
                  new_balance
           FROM payments),
     e AS (SELECT *, round(greatest(old_balance - amount, 0.0), 2) AS expected FROM p)
SELECT payment_id,
       CASE WHEN amount IS NULL OR old_balance IS NULL THEN 'missing_input' ELSE 'mismatch' END AS reason,
       new_balance,
       CASE WHEN amount IS NULL OR old_balance IS NULL THEN NULL ELSE expected END AS expected_new_balance
FROM e
WHERE amount IS NULL OR old_balance IS NULL OR abs(nb - expected) > 0.005
"""

PAYMENT_DUPLICATES_SQL = """
SELECT payment_id, sum(n) AS copies, count(*) = 1 AS identical
FROM (SELECT payment_id, step, type, amount, customer_id, old_balance, new_balance, is_fraud, count(*) AS n
      FROM payments GROUP BY ALL) v
GROUP BY payment_id HAVING sum(n) > 1
"""

PAYMENT_VALIDATION_SQL = """
WITH p AS (SELECT DISTINCT payment_id, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
                  is_fraud, old_balance, new_balance FROM payments)
SELECT payment_id, 'type_unknown' AS problem FROM p
  WHERE type IS NULL OR type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
UNION ALL SELECT payment_id, 'amount_missing' FROM p WHERE amount IS NULL
UNION ALL SELECT payment_id, 'amount_not_positive' FROM p WHERE amount <= 0
UNION ALL SELECT payment_id, 'label_missing' FROM p WHERE is_fraud IS NULL
UNION ALL SELECT payment_id, 'balance_missing' FROM p WHERE old_balance IS NULL OR new_balance IS NULL
"""

ACCOUNT_VALIDATION_SQL = """
WITH a AS (SELECT account_id, account_type, balance, member_name,
                  account_type IN ('checking', 'savings', 'credit') AS std,
                  lower(regexp_replace(account_type, '^\\s+|\\s+$', '', 'g')) IN ('checking', 'savings', 'credit') AS fixable
           FROM accounts)
SELECT account_id, 'type_nonstandard' AS problem FROM a WHERE NOT std AND fixable
UNION ALL SELECT account_id, 'type_missing' FROM a WHERE account_type IS NULL OR (NOT std AND NOT fixable)
UNION ALL SELECT account_id, 'balance_missing' FROM a WHERE balance IS NULL
UNION ALL SELECT account_id, 'name_padded' FROM a
  WHERE member_name <> regexp_replace(member_name, '^\\s+|\\s+$', '', 'g')
"""

FRAUD_RULE_VS_LABEL_SQL = SILVER_PAYMENTS_SQL + """
SELECT coalesce(type IN ('TRANSFER', 'CASH_OUT') AND new_balance = 0 AND amount > 8000, false) AS rule_hit,
       coalesce(is_fraud = 1, false) AS label_hit, count(*) AS payments
FROM silver GROUP BY 1, 2
"""


def _model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the fraud model trained on ``tables_dir`` is stored (one per source)."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/paylake/models/fraud/{digest}"


def fraud_model_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the fraud model, store it as the current model, and report held-out quality."""
    return fraud_model.train(c.silver(spark, tables_dir), _model_dir(spark, tables_dir))


def fraud_model_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every distinct payment with the stored model; train and store one first if none exists."""
    path = _model_dir(spark, tables_dir)
    silver = c.silver(spark, tables_dir)
    if not fraud_model.model_exists(spark, path):
        fraud_model.train(silver, path).collect()
    return fraud_model.score(path, silver)


def alert_review_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud alerts ranked by the stored model's score (trained first if none is stored)."""
    path = _model_dir(spark, tables_dir)
    if not fraud_model.model_exists(spark, path):
        fraud_model.train(c.silver(spark, tables_dir), path).collect()
    alerts = c.alerts(spark, tables_dir)
    return fraud_model.review_queue(alerts, fraud_model.score(path, alerts))


def customer_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payment velocity per customer with burst days flagged."""
    return customers.customer_velocity(c.silver(spark, tables_dir))


CUSTOMER_VELOCITY_SQL = SILVER_PAYMENTS_SQL + """
, daily AS (
  SELECT customer_id, CAST(floor((step - 1) / 24) + 1 AS BIGINT) AS day, count(*) AS payments,
         CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount
  FROM silver GROUP BY 1, 2
),
med AS (SELECT customer_id, quantile_cont(payments, 0.5) AS median_daily FROM daily GROUP BY customer_id)
SELECT d.customer_id, d.day, d.payments, d.amount, m.median_daily,
       d.payments >= 5 AND d.payments > 3.0 * m.median_daily AS burst
FROM daily d JOIN med m ON d.customer_id = m.customer_id
"""


def alert_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fraud alert with what its customer paid in the 24 hours up to it."""
    return alert_context(c.silver(spark, tables_dir), c.alerts(spark, tables_dir))


ALERT_CONTEXT_SQL = SILVER_PAYMENTS_SQL + """
SELECT a.payment_id, a.customer_id, a.step, a.type, a.amount, count(*) AS recent_payments,
       CAST(sum(CAST(p.amount AS DECIMAL(28, 2))) AS DOUBLE) AS recent_amount,
       count(*) FILTER (WHERE p.fraud_flag = 'Yes') AS recent_alerts
FROM silver a JOIN silver p ON p.customer_id = a.customer_id AND p.step BETWEEN a.step - 23 AND a.step
WHERE a.fraud_flag = 'Yes' GROUP BY ALL
"""


def dashboard_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger transactions with their account's context, under labels in place of account numbers."""
    root = run_dir(spark, "dashboard")
    return publish_ledger(c.bank_transactions(spark, tables_dir), c.accounts(spark, tables_dir), root, label_key(spark))


# Without the label, which depends on a secret.
DASHBOARD_LEDGER_SQL = """
SELECT transaction_id, account_type, bank, balance, date, replace(description, t.account_id, '****') AS description, amount
FROM (SELECT DISTINCT * FROM bank_transactions) t LEFT JOIN accounts USING (account_id)
"""
