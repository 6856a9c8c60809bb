"""Stored tables: one Parquet file or folder per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
