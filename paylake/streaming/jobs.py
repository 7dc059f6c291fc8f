"""Streaming queries over the payment-event log.

All share one front end: decode each record, split off invalid ones, and
drop redeliveries with a keyed de-duplication on event_id whose state is
checkpointed.  By default no watermark is used: redeliveries come days later and
late events are landed, never dropped, so the state keeps every id seen (in
RocksDB, off-heap).  Where redeliveries are known to end, ingestion takes a
horizon and forgets older ids.  Each query then writes to its own sink with its own
checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.functions import exact_sum, parse_event_ts
from paylake.operators.events import EVENT_FIELDS, decode_log, event_hour_parts
from paylake.schemas import EVENT
from paylake.sources.landing import HOUR_SPREAD, PARTITION_COLUMNS, spread_by_hour
from paylake.sources.tables import read_parquet_or_none
from paylake.streaming import changelog
from paylake.streaming.sources import use_rocksdb_state


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def unique_valid_events(log: DataFrame, horizon: str | None = None) -> DataFrame:
    """Valid decoded records, each event_id once across all micro-batches and restarts.

    With a ``horizon`` such as ``"7 days"``, an id is forgotten once the log's arrival times are
    that far past it, so the state stops growing.  A redelivery after that counts as a new
    event.  Event times play no part: late events are kept.  The log must be in order of arrival
    to within the horizon, as records that lag behind it by more are dropped.
    """
    valid = decode_log(log).where(F.col("valid"))
    if horizon is None:
        return valid.dropDuplicates(["event_id"])
    return valid.withWatermark("arrival_ts", horizon).dropDuplicatesWithinWatermark(["event_id"])


@dataclass(frozen=True)
class IngestPaths:
    landing: str
    audit: str
    checkpoints: str
    report: str | None = None


def start_ingest(
    log: DataFrame, paths: IngestPaths, hour_spread: int = HOUR_SPREAD, horizon: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land each valid event once as JSON under event-hour folders; audit every record.

    Two checkpointed queries on the same log: the landing query (decode,
    de-duplicate, partitioned JSON file sink) and the audit query (seq_no,
    event_id, validity and, for invalid records, reason and payload).  File
    sinks commit each batch through their metadata log, so a restart never
    lands a file twice.

    Rows are spread over ``hour_spread`` writer tasks per hour folder.  A
    replay of many hours then writes few files per folder; a live stream,
    whose micro-batches fall mostly into the current hour, should raise it
    towards the number of writer tasks a batch needs.

    ``horizon`` bounds how long event ids are remembered (``unique_valid_events``).  A
    checkpoint keeps the choice between a horizon and none.
    """
    spark = log.sparkSession
    use_rocksdb_state(spark)
    ev = unique_valid_events(log, horizon)
    landed = spread_by_hour(ev.select(*EVENT_FIELDS, *event_hour_parts(parse_event_ts("event_ts"))), hour_spread)
    q1 = (
        landed.writeStream.format("json")
        .option("ignoreNullFields", "false")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", f"{paths.checkpoints}/landing")
        .trigger(availableNow=True)
        .start(paths.landing)
    )
    audit = decode_log(log).select(
        "seq_no",
        "event_id",
        "valid",
        "reason",
        F.when(~F.col("valid"), F.col("payload")).alias("payload"),
    )
    q2 = (
        audit.writeStream.format("parquet")
        .option("checkpointLocation", f"{paths.checkpoints}/audit")
        .trigger(availableNow=True)
        .start(paths.audit)
    )
    return q1, q2


def run_ingest(log: DataFrame, paths: IngestPaths, hour_spread: int = HOUR_SPREAD, horizon: str | None = None) -> None:
    """Ingest what is new in the log; with ``paths.report``, store the counts of the whole log there."""
    for q in start_ingest(log, paths, hour_spread, horizon):
        _run(q)
    if paths.report:
        ingest_report(log.sparkSession, paths).write.mode("overwrite").json(paths.report)


def landed_events(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The landing table as committed by the sink."""
    from pyspark.sql.types import IntegerType, StructField, StructType

    schema = StructType(EVENT.fields + [StructField(c, IntegerType(), True) for c in PARTITION_COLUMNS])
    return spark.read.schema(schema).json(paths.landing)


def ingest_report(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """records, invalid, duplicates, landed, from the committed audit and landing sinks."""
    audit = spark.read.parquet(paths.audit).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("valid")).alias("invalid")
    )
    landed = landed_events(spark, paths).agg(F.count(F.lit(1)).alias("landed"))
    return audit.crossJoin(landed).select(
        "records",
        "invalid",
        (F.col("records") - F.col("invalid") - F.col("landed")).alias("duplicates"),
        "landed",
    )


def quarantined(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.parquet(paths.audit).where(~F.col("valid")).select("seq_no", "reason", "payload")


HOURLY_SCHEMA = "window_start timestamp, type string, events bigint, amount double"
CUSTOMER_SCHEMA = "customer_id string, events bigint, amount double, flagged bigint, last_event_ts timestamp"


def start_hourly_volume(log: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Per event-time hour and type: de-duplicated events and exact amount; late events included."""
    use_rocksdb_state(log.sparkSession)
    ev = unique_valid_events(log).withColumn("window_start", F.date_trunc("hour", parse_event_ts("event_ts")))
    agg = ev.groupBy("window_start", "type").agg(
        F.count(F.lit(1)).alias("events"), exact_sum("amount").alias("amount")
    )
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(changelog.batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_volume(spark: SparkSession, out: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    return changelog.current(spark, out, ["window_start", "type"], _parse_datatype_string(HOURLY_SCHEMA))


def start_customer_totals(log: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Stateful per-customer totals; the hot customer is pre-aggregated within each batch."""
    use_rocksdb_state(log.sparkSession)
    ev = unique_valid_events(log)
    agg = ev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        exact_sum("amount").alias("amount"),
        F.count_if(F.col("fraud_flag") == "Yes").alias("flagged"),
        F.max(parse_event_ts("event_ts")).alias("last_event_ts"),
    )
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(changelog.batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def customer_totals(spark: SparkSession, out: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    return changelog.current(spark, out, ["customer_id"], _parse_datatype_string(CUSTOMER_SCHEMA))


ALERT_COLUMNS = ["event_id", "event_ts", "type", "amount", "customer_id", "first_seq_no"]


def _alert_writer(out: str):
    """Insert-only merge of each batch's flagged events into the alert sink.

    Within a batch, each event keeps its smallest seq_no; an event already in
    the sink is written again only when a smaller one arrives, and readers
    take the smallest.  The batch writes to its own folder with overwrite, so
    a retry is idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = F.min_by(F.struct(*EVENT_FIELDS[1:]), F.col("seq_no"))
        new = (
            batch.groupBy("event_id")
            .agg(first.alias("e"), F.min("seq_no").alias("first_seq_no"))
            .where(F.col("e.fraud_flag") == "Yes")
            .select("event_id", *[F.col(f"e.{c}").alias(c) for c in ("event_ts", "type", "amount", "customer_id")], "first_seq_no")
        )
        earlier = read_parquet_or_none(spark, out)
        if earlier is not None:
            seen = earlier.where(F.col("batch_id") < batch_id).select("event_id", F.col("first_seq_no").alias("seen_seq_no"))
            known = (new["event_id"] == seen["event_id"]) & (seen["seen_seq_no"] <= new["first_seq_no"])
            new = new.join(seen, known, "left_anti")
        new.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def start_fraud_alerts(log: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Forward each flagged event once to the alert sink as it arrives."""
    valid = decode_log(log).where(F.col("valid")).select("seq_no", *EVENT_FIELDS)
    return (
        valid.writeStream.foreachBatch(_alert_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def fraud_alerts(spark: SparkSession, out: str) -> DataFrame:
    df = read_parquet_or_none(spark, out)
    if df is None:
        return spark.createDataFrame(
            [], "event_id string, event_ts string, type string, amount double, customer_id string, first_seq_no bigint"
        )
    first = F.min_by(F.struct(*ALERT_COLUMNS), "first_seq_no").alias("first")
    return df.groupBy("event_id").agg(first).select("first.*")
