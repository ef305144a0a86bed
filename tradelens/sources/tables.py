"""Readers for the raw feed tables.

Each feed is one Parquet dataset named after the table under a data folder. Readers are
lazy: callers select columns and filter, and Catalyst pushes both into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
