"""Insert-only merges, first-file selection and high-water marks.

The insert-only merge compares incoming rows only with the target: rows whose
key the target lacks are appended, and identical twins inside one batch all
land.  It is idempotent: loading the same batch again adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators.id_filter import IDS_PER_BLOCK, add_ids, blocks_for, possible_ids, read_filter
from tripmart.session import work_dir
from tripmart.sinks.tables import append_rows, read_table, single_writer

# Up to so many keys, some 200 MB, are sent to every executor.
KEYS_FOR_EVERY_TASK = 2_000_000
ROWS_FOR_ONE_TASK = 200_000
FILES_OF_IDS = 8


def anti_join_new_rows(source: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose ``key`` is absent from ``target_keys``."""
    return source.join(target_keys.select(key), key, "left_anti")


def shared_ids(target: DataFrame, key: str, possible: DataFrame) -> DataFrame | None:
    """The ``possible`` ids that the target holds.

    They are stored first, so that their size is known and the target's rows need no shuffle to meet them.
    None where no id is possible.
    """
    spark = target.sparkSession
    path, found = work_dir(spark, "possible_ids"), Observation()
    possible.observe(found, F.count(F.lit(1)).alias("ids")).write.parquet(path)
    if found.get["ids"] == 0:
        return None
    return target.select(key).join(spark.read.schema(possible.schema).parquet(path), key, "left_semi").distinct()


def insert_only_merge(
    source: DataFrame,
    target_path: str,
    key: str,
    partition_by: Sequence[str] = (),
    target_filter: Column | None = None,
    filter_ids: bool = False,
    ids_per_block: int = IDS_PER_BLOCK,
) -> int:
    """Append the rows of ``source`` whose ``key`` is not yet in the target table; returns how many.

    They are counted while they are written.

    ``target_filter`` may restrict which target rows are compared (partition
    pruning); it must keep every row that could share a key with the batch.
    With ``filter_ids``, an empty table with one partition column gets a Bloom filter of its ids.  From then on
    every merge keeps it up and compares only rows that the table may hold.  Equal keys must then lie in one partition,
    or one of them in the null partition.
    """
    spark = source.sparkSession
    partition = partition_by[0] if len(partition_by) == 1 else None
    with single_writer(target_path):
        target = read_table(spark, target_path, source.schema)
        filtered = partition and read_filter(spark, target_path, source.schema[partition].dataType.simpleString())
        blocks = filtered[1] if filtered else None
        if partition and filter_ids and not filtered and (target is None or target.isEmpty()):
            blocks, target = blocks_for(source, partition, ids_per_block), None
        keys = target if target is None or target_filter is None else target.where(target_filter)
        if keys is not None and filtered:
            keys = shared_ids(keys, key, possible_ids(source, key, partition, *filtered, target_filter))
        new = source if keys is None else anti_join_new_rows(source, keys, key)
        if blocks is not None:
            # Before the rows: a run that stops in between leaves ids too many, never too few.
            add_ids(source, key, partition, target_path, blocks)
        if partition_by:
            new = new.hint("rebalance", *partition_by)  # few files for each partition
        written = Observation()
        append_rows(new.observe(written, F.count(F.lit(1)).alias("rows")), target_path, partition_by)
    return written.get["rows"]


class SteadyMerge:
    """Insert-only merges of many small batches into one table, which nothing else may change meanwhile.

    The rows that the table held before are listed once.  The ids added since then lie in one file for each batch, so a
    merge opens few files, however many partitions the batches touch.  ``prune`` gives the filter of the earlier rows
    that may share a key with a batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str, partition: str, prune: Callable[[DataFrame], Column | None]
    ) -> None:
        held = spark.read.schema(schema).parquet(path)
        self.held = None if held.isEmpty() else held
        self.path, self.key, self.partition, self.prune = path, key, partition, prune
        self.added, self.key_schema = work_dir(spark, "added_ids"), StructType([schema[key]])

    def merge(self, batch: DataFrame, rows: int) -> None:
        """Append the rows of ``batch``, about ``rows`` many, whose key the table lacks."""
        asked = batch.select(self.key)
        asked = F.broadcast(asked) if rows <= KEYS_FOR_EVERY_TASK else asked
        known = read_table(batch.sparkSession, self.added, self.key_schema)
        if self.held is not None:
            where = self.prune(batch)
            held = (self.held if where is None else self.held.where(where)).select(self.key)
            known = held if known is None else known.unionByName(held)
        new = batch if known is None else anti_join_new_rows(batch, known.join(asked, self.key, "left_semi"), self.key)
        # One task writes a small batch, so that each partition gets one file and no row is shuffled.
        small = rows <= ROWS_FOR_ONE_TASK
        append_rows(new.coalesce(1) if small else new.hint("rebalance", self.partition), self.path, [self.partition])
        append_rows(batch.select(self.key).coalesce(1 if small else FILES_OF_IDS), self.added)


def first_file_rows(rows: DataFrame, key: str, file_col: str = "filename") -> DataFrame:
    """Every row of each ``key`` that comes from the earliest file (by name) holding it.

    Equal to loading the files one by one in name order with
    :func:`insert_only_merge`.  The keys that several files hold are stored
    first.  Where they are few, every task gets them, and no row is shuffled.
    """
    spark = rows.sparkSession
    path, found = work_dir(spark, "resent_keys"), Observation()
    files = rows.groupBy(F.col(key).alias("__key")).agg(F.min(file_col).alias("__first_file"), F.max(file_col).alias("__last_file"))
    resent = files.where(F.col("__last_file") > F.col("__first_file")).drop("__last_file")
    resent.observe(found, F.count(F.lit(1)).alias("keys")).write.parquet(path)
    resent = spark.read.schema(resent.schema).parquet(path)
    if found.get["keys"] <= KEYS_FOR_EVERY_TASK:
        resent = F.broadcast(resent)
    later = (F.col(key) == F.col("__key")) & (F.col(file_col) > F.col("__first_file"))
    return rows.where(F.col(key).isNotNull() & F.col(file_col).isNotNull()).join(resent, later, "left_anti")


def flag_first_file_rows(rows: DataFrame, key: str, file_col: str = "filename", out: str = "inserted") -> DataFrame:
    """All rows, with ``out`` true when the row would be inserted by a load in file-name order."""
    first = rows.groupBy(key).agg(F.min(file_col).alias("__first_file"))
    return (
        rows.join(first, key, "inner")
        .withColumn(out, F.col(file_col) == F.col("__first_file"))
        .drop("__first_file")
    )


def high_water_mark(df: DataFrame, column: str = "pickup_datetime") -> dt.datetime | None:
    """The largest non-null value of ``column``, pinned as a driver-side scalar (None when empty)."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def wall_clock(value: dt.datetime) -> Column:
    """A literal without time zone, so that comparing with it does not depend on the session's zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def high_water_filter(df: DataFrame, mark, column: str = "pickup_datetime") -> DataFrame:
    """Rows strictly later than ``mark``; a null ``mark`` (empty target) keeps everything."""
    if mark is None:
        return df
    return df.where(F.col(column) > wall_clock(mark))


def table_mark(spark: SparkSession, path: str, column: str = "pickup_datetime"):
    """High-water mark of the table at ``path``; None when absent or empty."""
    target = read_table(spark, path)
    return None if target is None else high_water_mark(target, column)
