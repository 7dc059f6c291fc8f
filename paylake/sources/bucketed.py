"""Managed tables bucketed on their key, for insert-only merges that do not reshuffle the table.

A table bucketed (and sorted) by ``key`` into ``buckets`` files per write is
already hash-partitioned on the key when read.  An anti join of new rows
against it then shuffles only the new rows into the table's buckets; the
table side is read in place.  Appends add files to the same buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.config import shared_root


def create_bucketed(df: DataFrame, name: str, key: str, buckets: int, fmt: str = "parquet") -> DataFrame:
    """Create (or replace) ``name`` from ``df``, bucketed and sorted by ``key``."""
    df.write.format(fmt).mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def insert_new(spark: SparkSession, name: str, incoming: DataFrame, key: str, buckets: int, fmt: str = "parquet") -> int:
    """Append the incoming rows whose ``key`` is not yet in ``name``; returns how many were added.

    Running it again with the same input adds nothing.
    """
    shared_root(spark)
    current = spark.table(name).select(key)
    # Checkpointed so the rows to add are fixed before the table they were
    # computed from is appended to.
    new = incoming.join(current, key, "left_anti").select(*spark.table(name).columns).checkpoint()
    added = new.count()
    if added:
        new.write.format(fmt).mode("append").bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    spark.catalog.refreshTable(name)
    return added
