"""Event routing: through the keyed log when there is one, else straight to the landing zone.

With a log configured, events are appended to it and the checkpointed
ingest stream lands them (decode, quarantine, de-duplicate, hour folders).
With only a landing zone, events land directly under their event hour.  With
neither, nothing is written.  The report counts events offered, records put
to the log, and events landed from the log or directly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.sources.event_log import publish_to_log
from paylake.sources.landing import land_events, read_landed
from paylake.streaming.jobs import IngestPaths, landed_events, run_ingest
from paylake.streaming.sources import log_stream

REPORT_SCHEMA = "events bigint, log_puts bigint, landed_from_log bigint, landed_direct bigint, route string"


@dataclass(frozen=True)
class Route:
    log_dir: str | None = None
    ingest: IngestPaths | None = None
    landing_dir: str | None = None


def route_events(spark: SparkSession, events: DataFrame, route: Route) -> DataFrame:
    """Send ``events`` (the six event fields) along the configured route; one report row."""
    offered = events.agg(F.count(F.lit(1)).alias("events"))
    if route.log_dir and route.ingest:
        puts = publish_to_log(events, route.log_dir).agg(F.count(F.lit(1)).alias("log_puts"))
        run_ingest(log_stream(spark, route.log_dir), route.ingest)
        landed = landed_events(spark, route.ingest).agg(F.count(F.lit(1)).alias("landed_from_log"))
        return offered.crossJoin(puts).crossJoin(landed).select(
            "events", "log_puts", "landed_from_log", F.lit(0).cast("bigint").alias("landed_direct"), F.lit("log").alias("route")
        )
    if route.landing_dir:
        land_events(events, route.landing_dir)
        landed = read_landed(spark, route.landing_dir).agg(F.count(F.lit(1)).alias("landed_direct"))
        return offered.crossJoin(landed).select(
            "events", F.lit(0).cast("bigint").alias("log_puts"), F.lit(0).cast("bigint").alias("landed_from_log"),
            "landed_direct", F.lit("direct").alias("route"),
        )
    return offered.select(
        "events", *[F.lit(0).cast("bigint").alias(c) for c in ("log_puts", "landed_from_log", "landed_direct")],
        F.lit("skipped").alias("route"),
    )
