"""Insert-only change feed of silver payments, written as JSON Lines.

Every row is a create ('c') stamped with one capture time for the batch; no
updates or deletes are derived.  Null fields are written as JSON nulls
(Spark omits them by default).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CDC_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def cdc_envelope(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silver rows plus cdc_op = 'c' and cdc_ts = as_of (UTC) on every row."""
    if as_of.tzinfo is None:
        raise ValueError("as_of must be timezone-aware (UTC)")
    ts = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return silver.withColumns(
        {"cdc_op": F.lit("c"), "cdc_ts": F.to_timestamp(F.lit(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")}
    )


def write_cdc(feed: DataFrame, path: str, cap: int | None = None, order_key: str = "payment_id") -> str:
    """Write the feed as JSON Lines; with ``cap``, only the first n rows by ``order_key``."""
    out = feed.orderBy(order_key).limit(cap) if cap is not None else feed
    out.write.mode("overwrite").option("ignoreNullFields", "false").option("timestampFormat", CDC_TS_FORMAT).json(path)
    return path


def export_summary(feed: DataFrame, written: DataFrame) -> DataFrame:
    """One row: records (the full feed's count) and written (records in the output)."""
    return feed.agg(F.count(F.lit(1)).alias("records")).crossJoin(written.agg(F.count(F.lit(1)).alias("written")))
