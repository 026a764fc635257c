"""Every version of each trip, as later monthly files revise it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import calendar_date, file_month
from tripmart.operators.dedup import ascending_nulls_last, first_row_per_key
from tripmart.operators.lookups import lookup_with_default
from tripmart.operators.star import DEDUP_ORDER, TRIP_KEY, with_trip_id
from tripmart.plans.incremental import TripInputs
from tripmart.schemas import INT_TRIPS_COLUMNS
from tripmart.session import work_dir
from tripmart.sinks.tables import overwrite_partitions, read_table, single_writer

HISTORY_COLUMNS = [*INT_TRIPS_COLUMNS, "version", "valid_from", "valid_to"]


def monthly_states(inputs: TripInputs, months: Sequence[str] | None = None) -> DataFrame:
    """int_trips of each month's files alone, with the month as ``valid_from``.

    All rows of a trip meet in one task, so that its months can be compared without another shuffle.  The surrogate key
    follows from the other columns and is added after it.
    """
    month = file_month("filename")
    staged = inputs.staged if months is None else inputs.staged.where(month.isin(list(months)))
    paid = staged.withColumns({"valid_from": month, "payment_type": F.coalesce(F.col("payment_type"), F.lit(0))})
    rows = paid.drop("payment_type_description", "filename").repartition(*TRIP_KEY)
    trips = with_trip_id(first_row_per_key(rows, ["valid_from", *TRIP_KEY], ascending_nulls_last(DEDUP_ORDER)))
    labelled = lookup_with_default(
        trips,
        inputs.payment_types,
        code_col="payment_type",
        lookup_code="payment_type",
        lookup_value="description",
        out_col="payment_type_description",
    )
    return labelled.select(*INT_TRIPS_COLUMNS, "valid_from")


def as_versions(states: DataFrame) -> DataFrame:
    """Successive equal states of a trip joined into one version, numbered in month order.

    A trip has one state a month at most, so no trip makes a large group.
    """
    in_order = Window.partitionBy(*TRIP_KEY).orderBy("valid_from")
    state = F.struct(*[c for c in INT_TRIPS_COLUMNS if c != "trip_id"])
    changed = states.withColumn("same", state.eqNullSafe(F.lag(state).over(in_order))).where("NOT same").drop("same")
    return changed.withColumns(
        {"version": F.row_number().over(in_order), "valid_to": F.lead("valid_from").over(in_order)}
    ).select(*HISTORY_COLUMNS)


def extend_history(inputs: TripInputs, target: str, months: Sequence[str] | None = None) -> None:
    """Add the files of ``months`` (all, if not given) to the history at ``target``.

    New versions start, and the ones they replace get their end.  Months come in order: one before the latest stored
    month raises an error, and the latest one may be loaded again, which replaces what it had brought.

    The table is partitioned by ``pickup_date``.  The versions of a trip share their pickup, so a run reads and
    rewrites only the days that its files touch.  The new days are computed and stored in full before they replace the
    old ones, so a failing job leaves the table as it was.  Only if a run is killed while finished files move into
    place, build the table anew from the monthly files.
    """
    spark = inputs.yellow.sparkSession
    with single_writer(target):
        states = monthly_states(inputs, months).withColumn("pickup_date", calendar_date("pickup_datetime"))
        table = read_table(spark, target)
        if table is not None:
            arrived = work_dir(spark, "monthly_states")
            states.write.parquet(arrived)
            states = spark.read.schema(states.schema).parquet(arrived)
            first = states.agg(F.min("valid_from")).first()[0]
            latest = table.agg(F.max("valid_from")).first()[0]
            if first is None:
                return
            if latest is not None and first < latest:
                raise ValueError(f"the history already holds {latest}; {first} comes too late")
            # At most one row for each calendar day of the table.
            replaced = table.where(F.col("valid_from") >= first).select("pickup_date")
            days = [r.pickup_date for r in states.select("pickup_date").union(replaced).distinct().collect()]
            touched = F.col("pickup_date").isin([d for d in days if d is not None])
            touched = touched | F.col("pickup_date").isNull() if None in days else touched
            kept = table.where(touched & (F.col("valid_from") < first)).select(*states.columns)
            states = kept.unionByName(states)
        versions = as_versions(states).withColumn("pickup_date", calendar_date("pickup_datetime"))
        if table is not None:
            draft = work_dir(spark, "trip_versions")
            versions.write.parquet(draft)
            versions = spark.read.schema(versions.schema).parquet(draft)
        # The surrogate key does not compress, so it is computed after the rows have moved to their day.
        moved = with_trip_id(versions.drop("trip_id").hint("rebalance", "pickup_date")).select(*versions.columns)
        overwrite_partitions(moved, target, ["pickup_date"])


def trip_history(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Every version of each trip with the months in which it held.

    A new table takes all months but the last at once and then the last one as a monthly run does.  An existing table
    takes the months from its latest on.
    """
    path = target or work_dir(spark, "trip_history")
    inputs = TripInputs.read(spark, sf_dir)
    months = list(inputs.month_files())
    table = read_table(spark, path)
    if table is None:
        extend_history(inputs, path, months[:-1])
        extend_history(inputs, path, months[-1:])
    else:
        latest = table.agg(F.max("valid_from")).first()[0] or ""
        extend_history(inputs, path, [m for m in months if m >= latest])
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)
