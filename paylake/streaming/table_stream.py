"""Table-to-table streaming: append new rows of an append-only bronze table to silver."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def _sink_writer(location: str, checkpoint: str):
    """Write each micro-batch to a folder of its own within the sink table.

    The folder is named for the query and the batch, so a batch that is replayed after a
    restart replaces what it had written, wherever it had stopped.  A query on a new checkpoint
    has a new name and copies everything again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # The stream's engine writes its identifier here before the first batch.
        query = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first().value)["id"]
        batch.write.mode("overwrite").parquet(f"{location}/{query}-{batch_id}")

    return write


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type


def append_new_rows(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Stream ``source``'s new rows into ``sink`` unchanged, then stop; returns the sink table.

    The checkpoint records which source files were read, so a rerun with
    nothing new adds nothing and rows appended later are copied once by the
    next run.  The source must only ever be appended to.
    """
    if not spark.catalog.tableExists(sink):
        # Its rows lie in one folder for each batch.
        spark.table(source).limit(0).write.option("recursiveFileLookup", "true").saveAsTable(sink)
    q = (
        spark.readStream.table(source)
        .writeStream.foreachBatch(_sink_writer(_location(spark, sink), checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    spark.catalog.refreshTable(sink)
    return spark.table(sink)
