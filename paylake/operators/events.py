"""Payment-event log operators: decode, validate, quarantine, de-duplicate.

A log record is valid when its payload parses as a JSON object whose
``event_id`` is a non-empty string.  Invalid records are split off *before*
de-duplication, so records without an id never collapse into one.  Every
per-event reduction is a grouped aggregate on event_id (partial per task,
then final), so redeliveries collapse map-side and no task sees a whole key's
raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions import exact_sum, parse_event_ts
from paylake.schemas import EVENT

EVENT_FIELDS = [f.name for f in EVENT.fields]
_EVENT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT.fields)


def _kinds(payload: Column) -> tuple[Column, Column]:
    """Whether the payload is exactly one JSON object, and whether its event_id is a non-empty string.

    Parsed as the only element of an array, text after the object or a second
    object shows up as an error or as a second element.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get(parsed, path, "variant")), F.lit(""))

    one_object = kind("$[0]").startswith("OBJECT") & (kind("$[1]") == "")
    event_id = F.try_variant_get(parsed, "$[0].event_id", "string")
    named = (kind("$[0].event_id") == "STRING") & (F.length(event_id) > 0)
    return one_object, one_object & F.coalesce(named, F.lit(False))


def decode_log(log: DataFrame) -> DataFrame:
    """Every log record with its payload decoded into the six event fields and ``valid``.

    Fields are null when absent, null in the JSON, or when the payload is not
    a JSON object; extra fields are ignored.
    """
    obj, valid = _kinds(F.col("payload"))
    parsed = F.from_json("payload", _EVENT_DDL)
    fields = [F.when(obj, parsed[f]).alias(f) for f in EVENT_FIELDS]
    out = log.select("seq_no", "shard_id", "partition_key", "arrival_ts", "payload", *fields)
    reason = F.when(~obj, F.lit("invalid_json")).when(~valid, F.lit("missing_event_id"))
    return out.withColumn("valid", valid).withColumn("reason", reason)


def replay(log: DataFrame, limit: int | None = None) -> DataFrame:
    """Decoded log records from the oldest; an optional ``limit`` keeps the first n by seq_no."""
    out = decode_log(log).select(
        "seq_no", "shard_id", "partition_key", "arrival_ts", *EVENT_FIELDS, "valid"
    )
    if limit is not None:
        out = out.orderBy("seq_no").limit(limit)
    return out


def quarantine(decoded: DataFrame) -> DataFrame:
    """Records that cannot be landed, with the reason and the payload unchanged."""
    return decoded.where(~F.col("valid")).select("seq_no", "reason", "payload")


def valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("valid"))


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """One row per valid event_id: the smallest seq_no and the number of valid deliveries."""
    return (
        valid_records(decoded)
        .groupBy("event_id")
        .agg(F.min("seq_no").alias("seq_no"), F.count(F.lit(1)).alias("deliveries"))
    )


def distinct_events(decoded: DataFrame) -> DataFrame:
    """One row per valid event_id with the six fields of its first delivery and that seq_no."""
    first = F.min_by(F.struct(*EVENT_FIELDS[1:]), F.col("seq_no"))
    return (
        valid_records(decoded)
        .groupBy("event_id")
        .agg(first.alias("e"), F.min("seq_no").alias("first_seq_no"), F.min("arrival_ts").alias("first_arrival"))
        .select("event_id", *[F.col(f"e.{f}").alias(f) for f in EVENT_FIELDS[1:]], "first_seq_no", "first_arrival")
    )


def ingest_counts(decoded: DataFrame) -> DataFrame:
    """records, invalid, duplicates, landed; records = invalid + duplicates + landed."""
    per_event = first_deliveries(decoded).agg(
        F.count(F.lit(1)).alias("landed"), F.coalesce(F.sum("deliveries"), F.lit(0)).alias("valid_records")
    )
    totals = decoded.agg(F.count(F.lit(1)).alias("records"), F.count_if(~F.col("valid")).alias("invalid"))
    return totals.crossJoin(per_event).select(
        "records",
        "invalid",
        (F.col("valid_records") - F.col("landed")).cast("bigint").alias("duplicates"),
        "landed",
    )


def lateness(decoded: DataFrame) -> DataFrame:
    """Per valid event with a parseable time: first arrival and delay in seconds (microsecond precision)."""
    ev = distinct_events(decoded).withColumn("ts", parse_event_ts("event_ts")).where(F.col("ts").isNotNull())
    delay = (F.unix_micros("first_arrival") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return ev.select("event_id", "first_arrival", delay.alias("lateness_seconds"))


def landed_dedupe(landed: DataFrame) -> DataFrame:
    """One row per landed event: fields of its earliest object, first landed time, object count."""
    first = F.min_by(F.struct(*EVENT_FIELDS[1:]), F.struct("landed_ts", "object_key"))
    return (
        landed.groupBy("event_id")
        .agg(first.alias("e"), F.min("landed_ts").alias("first_landed_ts"), F.count(F.lit(1)).alias("objects"))
        .select("event_id", *[F.col(f"e.{f}").alias(f) for f in EVENT_FIELDS[1:]], "first_landed_ts", "objects")
    )


def event_hour_parts(ts: Column) -> list[Column]:
    """year, month, day, hour (UTC) of a timestamp."""
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
    ]


def volume_by_type(events: DataFrame) -> DataFrame:
    """Per type: event_count and exact event_amount, most frequent type first."""
    return (
        events.groupBy("type")
        .agg(F.count(F.lit(1)).alias("event_count"), exact_sum("amount").alias("event_amount"))
        .orderBy(F.col("event_count").desc(), F.col("type").asc_nulls_last())
    )


def insert_new_events(current: DataFrame, incoming: DataFrame, source: str) -> DataFrame:
    """The incoming events whose event_id is not yet in ``current`` (insert-only merge).

    A left anti join on event_id; appending its result to the table is the
    whole merge, so running it again with the same input inserts nothing.
    """
    return (
        incoming.select(*EVENT_FIELDS)
        .join(current.select("event_id"), "event_id", "left_anti")
        .withColumn("source", F.lit(source))
    )
