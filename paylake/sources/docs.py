"""Policy documents from a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_policy_folder(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """(file, text): one row per file in ``path`` with its whole content.

    Every file is read (the Markdown filter is applied by ``ingest_docs``, so
    that 'x.MD' and 'x.txt' are skipped the same way for files and tables).
    """
    return (
        spark.read.option("pathGlobFilter", glob)
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("text"))
    )
