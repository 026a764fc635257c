"""Readers for the raw input tables, one Parquet file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(source_path(base_dir, name))


def raw_trips(spark: SparkSession, base_dir: str, service: str) -> DataFrame:
    """Rows of a service's monthly trip files as read: ``filename`` then the file columns."""
    return read_source(spark, base_dir, f"{service.lower()}_trips")
