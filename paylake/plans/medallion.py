"""The managed-table medallion job: bronze, silver and three gold models in one database.

Bronze tables hold the raw rows; silver is de-duplicated and flagged; each
gold model is rebuilt in full from its SELECT over the stored silver and
bronze tables.  Every write replaces the table, so a rerun gives the same
tables and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.operators.reports import row_counts
from paylake.operators.silver import silver_payments
from paylake.sources.managed import overwrite_table, refresh_model

GOLD_QUERIES = {
    "gold_daily_volume": """
        SELECT type, count(*) AS txn_count,
               CAST(sum(CAST(amount AS DECIMAL(28, 2))) AS DOUBLE) AS txn_amount,
               count_if(fraud_flag = 'Yes') AS fraud_count
        FROM {db}.silver_payments GROUP BY type""",
    "gold_fraud_summary": """
        SELECT type, count(*) AS alert_count,
               CAST(sum(CAST(amount AS DECIMAL(28, 2))) AS DOUBLE) AS alert_amount
        FROM {db}.silver_payments WHERE fraud_flag = 'Yes' GROUP BY type""",
    "gold_account_balances": """
        SELECT account_type, count(*) AS account_count,
               CAST(sum(CAST(nanvl(balance, NULL) AS DECIMAL(28, 2))) AS DOUBLE) AS total_balance
        FROM {db}.bronze_accounts GROUP BY account_type""",
}


def run_medallion(spark: SparkSession, database: str, payments: DataFrame, accounts: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Write the bronze, silver and gold managed tables; return (model, rows) per gold table."""
    db = f"`{database}`"
    overwrite_table(payments, f"{db}.bronze_payments", fmt)
    overwrite_table(accounts, f"{db}.bronze_accounts", fmt)
    overwrite_table(silver_payments(spark.table(f"{db}.bronze_payments")), f"{db}.silver_payments", fmt)
    for name, sql in GOLD_QUERIES.items():
        refresh_model(spark, f"{db}.{name}", sql.format(db=db), fmt)
    return row_counts({name: spark.table(f"{db}.{name}") for name in GOLD_QUERIES})
