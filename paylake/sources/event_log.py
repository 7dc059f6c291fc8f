"""A file-backed keyed event log: (key, value) records, appended in Parquet.

The record shape is the one a message broker's Spark connector reads and
writes (``key`` and ``value`` columns), so swapping the file log for a broker
changes only the reader and writer options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators.events import _EVENT_DDL, EVENT_FIELDS
from paylake.sources.tables import read_parquet_or_none


def encode_events(events: DataFrame, key: str = "customer_id") -> DataFrame:
    """Events as log records: key = ``key`` column, value = JSON of the six fields, nulls kept."""
    value = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(F.col(key).alias("key"), value.alias("value"))


def append_to_log(records: DataFrame, log_dir: str) -> None:
    """Append records to the log folder; earlier records are never rewritten."""
    records.write.mode("append").parquet(log_dir)


def read_log_decoded(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the log and decode each value back into the six event fields."""
    log = spark.read.schema("key string, value string").parquet(log_dir)
    parsed = F.from_json("value", _EVENT_DDL)
    return log.select("key", *[parsed[f].alias(f) for f in EVENT_FIELDS])


def publish_to_log(events: DataFrame, log_dir: str, shards: int = 4, key: str = "customer_id") -> DataFrame:
    """Append events to the log as full log records and return what was appended.

    Records get partition_key = ``key``, a shard from a hash of the key, the
    arrival time of this append, and sequence numbers above every number
    already in the log (unique and increasing with arrival, not contiguous).
    """
    spark = events.sparkSession
    log = read_parquet_or_none(spark, log_dir)
    start = None if log is None else log.agg(F.max("seq_no")).first()[0]
    base = 0 if start is None else start + 1
    shard = F.concat(F.lit("shard-"), F.lpad(F.pmod(F.xxhash64(F.col("key")), F.lit(shards)).cast("string"), 4, "0"))
    records = encode_events(events, key).select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("seq_no"),
        shard.alias("shard_id"),
        F.col("key").alias("partition_key"),
        F.current_timestamp().alias("arrival_ts"),
        F.col("value").alias("payload"),
    )
    records.write.mode("append").parquet(log_dir)
    return spark.read.parquet(log_dir).where(F.col("seq_no") >= base)
