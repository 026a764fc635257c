"""Staging: raw trip rows of either service into the 20 shared, typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.casts import exact_decimal, strict_int
from tripmart.functions.decoders import payment_type_description
from tripmart.schemas import AMOUNTS, STAGED_COLUMNS, STAGED_DECIMAL, Layout


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not null (the only cleaning filter of staging)."""
    return df.where(F.col(column).isNotNull())


def stage_trips(raw: DataFrame, layout: Layout, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cast and rename a raw table of ``layout`` into the staged columns.

    Rows without a vendor are dropped; repeats are kept.  Text IDs become
    integers (surrounding spaces allowed, other text fails the job); distance
    and amounts become exact ``decimal(18,4)``.  Yellow trips have no trip
    type or e-hail fee, so they get 1 and 0.
    """
    src = filter_not_null(raw, "VendorID")
    is_green = "trip_type" in layout.names
    dec = STAGED_DECIMAL
    cols = {
        "vendorid": strict_int("VendorID", "VendorID"),
        "ratecodeid": strict_int("RatecodeID", "RatecodeID"),
        "pickup_locationid": strict_int("PULocationID", "PULocationID"),
        "dropoff_locationid": strict_int("DOLocationID", "DOLocationID"),
        "pickup_datetime": F.col(layout.pickup),
        "dropoff_datetime": F.col(layout.dropoff),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": F.col("passenger_count").cast("int"),
        "trip_distance": exact_decimal("trip_distance", dec),
        "trip_type": F.col("trip_type").cast("int") if is_green else F.lit(1),
    }
    for a in AMOUNTS:
        if a == "ehail_fee" and not is_green:
            cols[a] = F.lit(0).cast(dec)
        else:
            cols[a] = exact_decimal(a, dec)
    cols["payment_type"] = F.col("payment_type").cast("int")
    cols["payment_type_description"] = payment_type_description(F.col("payment_type"))
    return src.select(*[cols[name].alias(name) for name in STAGED_COLUMNS], *carry)


def tag_source(df: DataFrame, service_type: str, column: str = "service_type") -> DataFrame:
    """Append a literal service label such as 'Green' or 'Yellow'."""
    return df.withColumn(column, F.lit(service_type))


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Bag union of staged green and yellow trips, each tagged with its service."""
    return tag_source(green, "Green").unionByName(tag_source(yellow, "Yellow"))
