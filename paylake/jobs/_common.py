"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake import schemas
from paylake.config import ensure_utc, run_dir
from paylake.operators.silver import raw_fraud_alerts, silver_payments
from paylake.sources.tables import read_table


def raw_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "payments", schemas.PAYMENTS)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_payments(raw_payments(spark, tables_dir))


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagged silver payments."""
    return raw_fraud_alerts(raw_payments(spark, tables_dir))


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts", schemas.ACCOUNTS)


def bank_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_transactions", schemas.BANK_TRANSACTIONS)


def payment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "payment_log", schemas.PAYMENT_LOG)


def landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "landed_events", schemas.LANDED_EVENTS)


def policy_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policy_docs", schemas.POLICY_DOCS)


def policy_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policy_questions", schemas.POLICY_QUESTIONS)


def write_read(df: DataFrame, spark: SparkSession, job: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder for this job run and read it back."""
    path = f"{run_dir(spark, job)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def job_database(spark: SparkSession, job: str) -> str:
    """A catalog database of this run's own, located in the run's shared folder."""
    from paylake.sources.managed import ensure_database

    root = run_dir(spark, job)
    name = f"paylake_{job}_{root.rsplit('/', 1)[-1]}"
    return ensure_database(spark, name, f"{root}/db")
