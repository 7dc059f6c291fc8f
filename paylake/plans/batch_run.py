"""The daily batch: bronze, silver, gold, change feed, quality, search index, publication, warehouse.

Required steps raise on failure.  Publication (files, then the catalog of
the batch's own lake when a database is named) and the warehouse load are
optional: each reports 'ok', 'skipped' (no destination configured) or
'failed' (with the error kept in the run's notes) and never stops the run.
Tables are read back from what was written, so the summary counts the
stored lake.  Every write replaces its target, so a rerun with the same
input gives the same tables and summary.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake import schemas
from paylake.operators import quality
from paylake.operators.gold import gold_models
from paylake.operators.silver import fraud_alerts, silver_payments
from paylake.plans import search_index
from paylake.plans.lake_catalog import register_lake
from paylake.plans.publish import publish
from paylake.sources import changefeed, warehouse
from paylake.sources.lake import lake_path, write_lake


@dataclass
class BatchConfig:
    lake_root: str
    index_dir: str
    as_of: dt.datetime
    publish_root: str | None = None
    catalog_database: str | None = None
    landing_root: str | None = None
    warehouse: warehouse.Warehouse | None = None
    notes: dict[str, str] = field(default_factory=dict)


def _optional(step, cfg: BatchConfig, name: str, configured: bool) -> str:
    if not configured:
        return "skipped"
    try:
        step()
        return "ok"
    except Exception as e:
        cfg.notes[name] = f"{type(e).__name__}: {e}"
        return "failed"


def run_batch(
    spark: SparkSession,
    cfg: BatchConfig,
    payments: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    policy_files: DataFrame,
) -> DataFrame:
    """Run every step and return the one-row summary."""
    root = cfg.lake_root
    for name, df in (("payments", payments), ("accounts", accounts), ("bank_transactions", ledger)):
        write_lake(df, root, "bronze", name)
    def bronze(n: str) -> DataFrame:
        return spark.read.parquet(lake_path(root, "bronze", n))

    write_lake(silver_payments(bronze("payments")), root, "silver", "silver_payments")
    silver = spark.read.parquet(lake_path(root, "silver", "silver_payments"))
    write_lake(fraud_alerts(silver), root, "silver", "fraud_alerts")
    models = gold_models(silver, bronze("accounts"))
    for name, df in models.items():
        write_lake(df, root, "gold", name)
    gold = {n: spark.read.parquet(lake_path(root, "gold", n)) for n in models}
    changefeed.write_cdc(changefeed.cdc_envelope(silver, cfg.as_of), lake_path(root, "cdc", "silver_payments"))
    alerts = spark.read.parquet(lake_path(root, "silver", "fraud_alerts"))
    report = quality.quality_report(quality.default_checks(silver, alerts, gold["gold_daily_volume"]))
    search_index.write_index(search_index.build_index(policy_files), cfg.index_dir)

    def publish_step() -> None:
        publish(spark, cfg.publish_root, bronze("payments"), bronze("accounts"), ledger, silver, gold)
        if cfg.catalog_database:
            register_lake(
                spark, cfg.catalog_database, root, cfg.landing_root, ledger_schema=schemas.BANK_TRANSACTIONS
            ).collect()

    publish_status = _optional(publish_step, cfg, "publish", bool(cfg.publish_root))
    warehouse_status = _optional(
        lambda: warehouse.load_gold(spark, cfg.warehouse, gold).collect(),
        cfg,
        "warehouse",
        cfg.warehouse is not None and cfg.warehouse.configured,
    )

    counts = [
        bronze("payments").agg(F.count_distinct("payment_id").alias("payments")),
        bronze("accounts").agg(F.count_distinct("account_id").alias("accounts")),
        bronze("bank_transactions").agg(F.count_distinct("transaction_id").alias("bank_transactions")),
        silver.agg(F.count_if(F.col("fraud_flag") == "Yes").alias("fraud_alerts")),
        quality.quality_summary(report),
        spark.read.parquet(f"{cfg.index_dir}/documents").agg(F.count(F.lit(1)).alias("documents_indexed")),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.crossJoin(c)
    return out.select(
        "payments",
        "accounts",
        "bank_transactions",
        "fraud_alerts",
        F.lit(len(gold)).cast("bigint").alias("gold_tables"),
        "quality_passed",
        "quality_total",
        "documents_indexed",
        F.lit(publish_status).alias("publish_status"),
        F.lit(warehouse_status).alias("warehouse_status"),
    )
