"""Streaming sources and state settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.config import ensure_utc
from paylake.schemas import PAYMENT_LOG

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint).

    De-duplication state holds every event id seen; RocksDB keeps it off the
    JVM heap, so it can grow past executor memory.  Set before a query's first
    run; a checkpoint keeps the provider it started with.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # Checkpoint only the state that changed in a batch, not whole snapshots.
    key = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, "true")


def log_stream(
    spark: SparkSession, log_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The payment-event log as a stream: Parquet files arriving in ``log_dir``.

    A broker-backed log yields the same columns from its own reader; every
    query below only needs this schema.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(PAYMENT_LOG).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_dir)
