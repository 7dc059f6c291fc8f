"""Loading a folder of payment export files into the lake, with every file's lines accounted for.

Each good line is one payment, even if another line is equal.  All tables are replaced, so
loading the same folder again gives the same lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions import exact_sum, nan_to_null
from paylake.operators import csv_lines
from paylake.operators.gold import gold_daily_volume
from paylake.operators.silver import flag_fraud, fraud_alerts
from paylake.sources.lake import lake_path, write_lake


def _stored(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_lake(df, root, layer, name))


def load_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the export files under ``folder`` into the lake at ``root``; returns their reconciliation.

    Writes bronze ``export_lines`` (as read), ``export_payments`` and ``refused_lines`` (with file,
    line number and reason), silver ``export_payments`` and ``export_alerts``, and gold
    ``export_volume``.
    """
    lines = csv_lines.number_lines(_stored(csv_lines.split_files(spark, folder), root, "bronze", "export_lines"))
    loaded = _stored(csv_lines.loaded_payments(lines), root, "bronze", "export_payments")
    refused = _stored(csv_lines.quarantined_lines(lines), root, "bronze", "refused_lines")
    payments = _stored(flag_fraud(loaded.withColumn("amount", nan_to_null("amount"))), root, "silver", "export_payments")
    write_lake(fraud_alerts(payments), root, "silver", "export_alerts")
    write_lake(gold_daily_volume(payments), root, "gold", "export_volume")
    return reconcile(lines, payments, refused)


def load_volume(spark: SparkSession, root: str) -> DataFrame:
    """The stored volume by type of the last load."""
    return spark.read.parquet(lake_path(root, "gold", "export_volume"))


def reconcile(lines: DataFrame, payments: DataFrame, refused: DataFrame) -> DataFrame:
    """Per file: data lines, loaded and refused lines, alerts and the exact loaded amount.

    The three are counted from the file's lines and from the two stored tables on their own,
    so that a lost or doubled line shows as data_lines != loaded + quarantined.
    """
    data = (F.col("line_no") != 1) & (F.regexp_replace("line", r"\r$", "") != "")
    read = lines.groupBy("file_name").agg(F.count_if(data).alias("data_lines"))
    good = payments.groupBy("file_name").agg(
        F.count("*").alias("loaded"), F.count_if(F.col("fraud_flag") == "Yes").alias("alerts"), exact_sum("amount").alias("loaded_amount")
    )
    bad = refused.groupBy("file_name").agg(F.count("*").alias("quarantined"))
    files = read.join(good, "file_name", "left").join(bad, "file_name", "left").fillna(0, ["loaded", "alerts", "quarantined"])
    return files.select("file_name", "data_lines", "loaded", "quarantined", "alerts", "loaded_amount")
