"""Connected components of a link table, by repeated joins.

Each round lets every node point at the smallest node it is linked to, first
among its larger neighbours, then among its smaller ones.  The link table never
grows, long chains fold in a logarithmic number of rounds, and nothing but row
counts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.config import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again, which cuts its lineage."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _least(edges: DataFrame) -> DataFrame:
    """For every node u of (u, v): the least of u and its neighbours."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v")
    least = _least(down)
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (u, v): root is its component's least node, roots included.

    Null ends and links of a node to itself are ignored.
    """
    edges = edges.select("u", "v").where("u != v").distinct()
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    pairs = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return pairs.union(pairs.select(F.col("root").alias("node"), "root").distinct())
