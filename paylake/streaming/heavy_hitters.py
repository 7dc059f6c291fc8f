"""Streaming heavy hitters in bounded memory: a mergeable Misra-Gries summary.

The summary keeps at most ``k`` (customer, counter) pairs plus the number of
events seen.  Each micro-batch counts its own events per customer exactly (a
distributed grouped count), adds those counts to the previous summary, and,
if more than ``k`` customers remain, subtracts the (k+1)-th largest counter
from all and keeps the positive ones.  Every counter then underestimates its
customer's true count by at most N / (k + 1) over all N events, however the
stream is split into batches.  The top-(k+1) cut is a distributed
take-ordered; nothing but the k-row summary is carried between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.sources.tables import read_parquet_or_none
from paylake.streaming.jobs import unique_valid_events
from paylake.streaming.sources import use_rocksdb_state

DEFAULT_COUNTERS = 2000


def merge_summary(previous: DataFrame | None, batch_counts: DataFrame, k: int) -> DataFrame:
    """Misra-Gries merge of (customer_id, n) summaries, keeping at most k counters."""
    merged = batch_counts if previous is None else previous.unionByName(batch_counts)
    merged = merged.groupBy("customer_id").agg(F.sum("n").alias("n"))
    top = merged.orderBy(F.col("n").desc(), F.col("customer_id").asc_nulls_last()).limit(k + 1)
    stats = top.agg(F.count(F.lit(1)).alias("c"), F.min("n").alias("least"))
    cut = F.when(F.col("c") > k, F.col("least")).otherwise(F.lit(0))
    return top.crossJoin(stats).select("customer_id", (F.col("n") - cut).alias("n")).where(F.col("n") > 0)


def _latest_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    df = read_parquet_or_none(spark, path)
    if df is None:
        return None
    df = df.where(F.col("batch_id") < batch_id)
    # Batch ids are few (one per micro-batch); they are the only values read here.
    ids = [r.batch_id for r in df.select("batch_id").distinct().collect()]
    if not ids:
        return None
    return df.where(F.col("batch_id") == max(ids)).drop("batch_id")


def _writer(out: str, k: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        prev = _latest_before(spark, f"{out}/summary", batch_id)
        prev_total = _latest_before(spark, f"{out}/total", batch_id)
        summary = merge_summary(prev.select("customer_id", "n") if prev is not None else None, counts, k)
        total = batch.agg(F.count(F.lit(1)).alias("n"))
        if prev_total is not None:
            total = total.unionByName(prev_total).agg(F.sum("n").alias("n"))
        summary.write.mode("overwrite").parquet(f"{out}/summary/batch_id={batch_id}")
        total.write.mode("overwrite").parquet(f"{out}/total/batch_id={batch_id}")

    return write


def start(log: DataFrame, out: str, checkpoint: str, k: int = DEFAULT_COUNTERS) -> StreamingQuery:
    use_rocksdb_state(log.sparkSession)
    ev = unique_valid_events(log).select("customer_id")
    return (
        ev.writeStream.foreachBatch(_writer(out, k))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def report(spark: SparkSession, out: str, min_share: float = 0.0075) -> DataFrame:
    """Customers whose estimate is at least ``min_share`` of all events, from the latest summary.

    With k = 2000 the estimate is within N / 2001 (< 0.05% of N) below the
    true count, so every customer with 1% of events is reported and none with
    less than 0.5%.
    """
    summary = _latest_before(spark, f"{out}/summary", 1 << 62)
    total = _latest_before(spark, f"{out}/total", 1 << 62)
    if summary is None or total is None:
        return spark.createDataFrame([], "customer_id string, events_estimate double")
    return (
        summary.crossJoin(total.select(F.col("n").alias("total")))
        .where(F.col("n") >= F.lit(min_share) * F.col("total"))
        .select("customer_id", F.col("n").cast("double").alias("events_estimate"))
    )
