"""Event time parsing.

Event times arrive as ISO-8601 text ending in 'Z' or '+00:00', with or without
fractional seconds.  Spark's string-to-timestamp cast reads both suffixes and
any fraction length; ``try_cast`` turns text that is not a time into null
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_event_ts(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp; null when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("timestamp")
