"""Parquet table writes: create if absent, replace, append, overwrite touched partitions.

A table is a Parquet folder given by path.  Writes are whole Spark jobs, so a
failed job leaves no partial commit visible beyond what the output committer
guarantees; re-running an insert-only merge after a failure adds nothing twice
because it anti-joins on the row identity first.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.session import work_dir

_locks: dict[str, threading.RLock] = {}
_locks_guard = threading.Lock()


@contextmanager
def single_writer(path: str) -> Iterator[None]:
    """Serialise writers of one table within this application (one writer per table at a time)."""
    key = path.rstrip("/")
    with _locks_guard:
        lock = _locks.setdefault(key, threading.RLock())
    with lock:
        yield


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none.

    With ``schema`` the files are read with that schema (partition columns
    included), so an existing but empty table reads as an empty DataFrame.
    """
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def create_table_if_absent(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create an empty table with ``schema`` unless one exists; existing rows are kept."""
    existing = read_table(spark, path, schema)
    if existing is not None:
        return existing
    with single_writer(path):
        empty = spark.createDataFrame([], schema)
        writer = empty.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Drop and recreate the table: its schema is written first, then all rows are appended."""
    spark = df.sparkSession
    with single_writer(path):
        schema_only = spark.createDataFrame([], df.schema)
        writer = schema_only.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("partitionOverwriteMode", "static").parquet(path)
        append_rows(df, path, partition_by)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table's contents with ``df``.

    Where a table exists, the new rows are computed in full before it is touched, so a failing job leaves it as it was.
    """
    with single_writer(path):
        spark = df.sparkSession
        if read_table(spark, path) is not None:
            draft = work_dir(spark, "draft")
            df.write.parquet(draft)
            df = spark.read.schema(df.schema).parquet(draft)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    with single_writer(path):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach column descriptions as field metadata; Parquet keeps them in the file schema."""
    out = df
    for name, text in comments.items():
        if name in out.columns:
            out = out.withMetadata(name, {"comment": text})
    return out
