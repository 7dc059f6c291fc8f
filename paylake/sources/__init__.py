"""Readers and writers: source tables, the Parquet lake, CSV, JSON landing zone, catalog, JDBC."""
