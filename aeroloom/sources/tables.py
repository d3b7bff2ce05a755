"""Scans of the landed tables.

Each table is one Parquet dataset named ``<name>.parquet`` below a tables
folder. Scans are lazy, so Catalyst pushes filters and column pruning into
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroloom.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Full lazy scan of one landed table."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy handles on the landed tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
