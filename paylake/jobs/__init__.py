"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the source tables as ``<name>.parquet``.
Jobs that produce a table write it under the session's shared folder
(``spark.checkpoint.dir``) and return it read back, which also cuts lineage.
"""
