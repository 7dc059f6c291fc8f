"""A change-log sink for updating aggregates: each micro-batch's updated rows, kept per batch.

A streaming aggregate in update mode emits, per micro-batch, the new totals
of the keys that changed.  ``foreachBatch`` writes them to ``batch_id=<n>``
with overwrite, so a retried batch replaces its own output (idempotent).
The current table is, per key, the row of the latest batch; each batch
writes only the keys it changed, never the whole table.

For long-running streams, ``compact`` writes the current table as a snapshot
under ``_snapshots/upto=<n>`` (folders starting with '_' are invisible to
readers of the change log); ``current`` then reads the latest snapshot plus
the batches after it, so reads stop growing with the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylake.sources.tables import read_parquet_or_none


def batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[int, DataFrame] | None:
    snaps = read_parquet_or_none(spark, f"{path}/_snapshots")
    if snaps is None:
        return None
    # One value per compaction; these are the only values read to the driver.
    ids = [r.upto for r in snaps.select("upto").distinct().collect()]
    if not ids:
        return None
    upto = max(ids)
    return upto, snaps.where(F.col("upto") == upto).drop("upto")


def current(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Per key, the values written by the latest batch; empty (with ``schema``) before any batch."""
    values = [c for c in schema.fieldNames() if c not in keys]
    log = read_parquet_or_none(spark, path)
    snap = _latest_snapshot(spark, path)
    if log is None and snap is None:
        return spark.createDataFrame([], schema)
    parts = []
    if snap is not None:
        upto, rows = snap
        parts.append(rows.select(*schema.fieldNames(), F.lit(upto).cast("int").alias("batch_id")))
        if log is not None:
            log = log.where(F.col("batch_id") > upto)
    if log is not None:
        parts.append(log.select(*schema.fieldNames(), F.col("batch_id").cast("int")))
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return merged.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> int | None:
    """Write the current table as a snapshot up to the latest batch; returns that batch id."""
    log = read_parquet_or_none(spark, path)
    if log is None:
        return None
    ids = [r.batch_id for r in log.select("batch_id").distinct().collect()]
    if not ids:
        return None
    upto = max(ids)
    current(spark, path, keys, schema).write.mode("overwrite").parquet(f"{path}/_snapshots/upto={upto}")
    return upto
