"""Session-level settings shared by every job.

Jobs that write intermediate or published tables need a folder that every
executor can reach.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only when it is unset (a bare local session) is a folder under the session's
warehouse directory used instead and registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Money columns hold two decimals; sums go through decimal(MONEY_PRECISION, MONEY_SCALE).
MONEY_PRECISION = 28
MONEY_SCALE = 2


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_paylake_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/paylake/{job}/{uuid.uuid4().hex[:12]}"


def ensure_utc(spark: SparkSession) -> None:
    """Times in this lake are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` inside the block, and afterwards what it was."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)
