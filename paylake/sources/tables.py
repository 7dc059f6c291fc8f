"""Source tables: one Parquet file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read source table ``name`` under ``root``; with a schema, columns are selected and cast to it."""
    df = spark.read.parquet(table_path(root, name))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_table_or_none(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame | None:
    """Like ``read_table``, but a table that does not exist gives None instead of an error."""
    try:
        df = read_table(spark, root, name, schema)
        df.schema  # resolve now so that a missing path surfaces here
        return df
    except AnalysisException as e:
        if _is_missing_path(e):
            return None
        raise


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder ``path``, or None before anything was written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if _is_missing_path(e):
            return None
        raise


def _is_missing_path(e: AnalysisException) -> bool:
    cond = getattr(e, "getCondition", None)
    code = cond() if callable(cond) else None
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(e)
