"""Data-quality and profiling operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: With these settings Spark answers counts over whole Parquet files from their footers.
FOOTER_COUNTS = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type name, non-null count and the row count.

    All counts come from a single aggregation pass over the table.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(_quoted(f.name))).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(entries).alias("e"), F.col("__rows").alias("rows")).select(
        "e.column_name", "e.position", "e.data_type", "e.non_null", "rows"
    )


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def parquet_profile(spark: SparkSession, path: str) -> DataFrame:
    """The :func:`table_profile` of the Parquet table at ``path``, from file footers alone where they hold null counts.

    Where a file lacks them, the table is scanned.
    """
    with _settings(spark, FOOTER_COUNTS):
        profile = table_profile(spark.read.parquet(path))
        try:
            return spark.createDataFrame(profile.collect(), profile.schema)  # one row for each column of the table
        except Py4JJavaError as failed:
            if "aggregatePushdown" not in str(failed):
                raise
    return table_profile(spark.read.parquet(path))


def table_ddl(schema: StructType) -> str:
    """Column list of a table as Spark SQL DDL text."""
    return ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString().upper()}" for f in schema.fields)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Retype every column from its values: all integers -> bigint, all numbers -> double, else text.  A column without values is text.

    One aggregation pass decides the type of every column; nulls do not vote.
    """
    checks = []
    for i, c in enumerate(df.columns):
        text = F.col(_quoted(c)).cast("string")
        checks.append(F.min(F.when(text.isNotNull(), text.try_cast("bigint").isNotNull())).alias(f"i{i}"))
        checks.append(F.min(F.when(text.isNotNull(), text.try_cast("double").isNotNull())).alias(f"d{i}"))
    verdict = df.agg(*checks).first()
    cols = []
    for i, c in enumerate(df.columns):
        text = F.col(_quoted(c)).cast("string")
        if verdict[f"i{i}"]:
            cols.append(text.cast("bigint").alias(c))
        elif verdict[f"d{i}"]:
            cols.append(text.cast("double").alias(c))
        else:
            cols.append(text.alias(c))
    return df.select(*cols)
