"""Access to the stored tables the jobs read, by name, under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"
