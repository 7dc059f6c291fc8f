"""Streaming jobs over the payment-event log and the bronze landing table.

Each job streams the whole log to completion, then runs the same query again
on the same checkpoint to show that a restart adds nothing, and returns the
sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.config import run_dir
from paylake.jobs import _common as c
from paylake.jobs.events import DECODED_LOG_SQL
from paylake.sources.managed import overwrite_table
from paylake.sources.tables import table_path
from paylake.streaming import heavy_hitters, jobs, table_stream
from paylake.streaming.sources import log_stream

RESTARTS = 2


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The braces make this a pattern, which Spark's file stream needs to read a table that is one file; a folder works too.
    return log_stream(spark, table_path(tables_dir, "{payment_log}"), glob="*")


def _paths(spark: SparkSession, job: str) -> jobs.IngestPaths:
    root = run_dir(spark, job)
    return jobs.IngestPaths(*(f"{root}/{part}" for part in ("landing", "audit", "checkpoints", "report")))


def event_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log into the hour-folder landing zone, then restart; returns the landed events.

    The counts of records, invalid ones, duplicates and landed events are stored beside them.
    """
    paths = _paths(spark, "event_stream_ingest")
    for _ in range(RESTARTS):
        jobs.run_ingest(_log(spark, tables_dir), paths)
    return jobs.landed_events(spark, paths)


def stream_hourly_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per event-hour and type totals over distinct events, late ones included."""
    root = run_dir(spark, "stream_hourly_volume")
    for _ in range(RESTARTS):
        jobs.start_hourly_volume(_log(spark, tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return jobs.hourly_volume(spark, f"{root}/out")


def stream_customer_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-customer totals over distinct events."""
    root = run_dir(spark, "stream_customer_totals")
    for _ in range(RESTARTS):
        jobs.start_customer_totals(_log(spark, tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return jobs.customer_totals(spark, f"{root}/out")


def stream_fraud_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming forward of each flagged event once to an alert sink."""
    root = run_dir(spark, "stream_fraud_alerts")
    for _ in range(RESTARTS):
        jobs.start_fraud_alerts(_log(spark, tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return jobs.fraud_alerts(spark, f"{root}/out")


def approx_top_customers_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming heavy-hitter customers from a bounded Misra-Gries summary."""
    root = run_dir(spark, "approx_top_customers_stream")
    for _ in range(RESTARTS):
        heavy_hitters.start(_log(spark, tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return heavy_hitters.report(spark, f"{root}/out")


def bronze_to_silver_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed events as a bronze table, stream it into silver, and rerun (adds nothing)."""
    db = c.job_database(spark, "bronze_to_silver_stream")
    overwrite_table(c.landed_events(spark, tables_dir), f"{db}.bronze_landed_events")
    checkpoint = f"{run_dir(spark, 'bronze_to_silver_stream')}/checkpoint"
    for _ in range(RESTARTS):
        out = table_stream.append_new_rows(spark, f"{db}.bronze_landed_events", f"{db}.silver_landed_events", checkpoint)
    return out


# SQL stating the final sink contents (DuckDB dialect), used by the tests.

_UNIQUE_EVENTS = DECODED_LOG_SQL + """
, ev AS (
  SELECT event_id, arg_min_null(event_ts, seq_no) AS event_ts, arg_min_null(type, seq_no) AS type,
         arg_min_null(amount, seq_no) AS amount, arg_min_null(customer_id, seq_no) AS customer_id,
         arg_min_null(fraud_flag, seq_no) AS fraud_flag, min(seq_no) AS first_seq_no
  FROM decoded_v WHERE valid GROUP BY event_id
),
evt AS (SELECT *, (TRY_CAST(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM ev)
"""

EVENT_STREAM_INGEST_SQL = _UNIQUE_EVENTS + """
SELECT event_id, event_ts, type, amount, customer_id, fraud_flag,
       CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       CAST(day(ts) AS INT) AS day, CAST(hour(ts) AS INT) AS hour
FROM evt
"""

STREAM_HOURLY_VOLUME_SQL = _UNIQUE_EVENTS + """
SELECT date_trunc('hour', ts) AS window_start, type, count(*) AS events,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount
FROM evt GROUP BY 1, 2
"""

STREAM_CUSTOMER_TOTALS_SQL = _UNIQUE_EVENTS + """
SELECT customer_id, count(*) AS events, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount,
       count(*) FILTER (WHERE fraud_flag = 'Yes') AS flagged, max(ts) AS last_event_ts
FROM evt GROUP BY customer_id
"""

STREAM_FRAUD_ALERTS_SQL = _UNIQUE_EVENTS + """
SELECT event_id, event_ts, type, amount, customer_id, first_seq_no FROM ev WHERE fraud_flag = 'Yes'
"""

BRONZE_TO_SILVER_STREAM_SQL = "SELECT * FROM landed_events"
