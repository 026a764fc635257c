"""Joins against lookup tables; the planner broadcasts them where their current size allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup_with_default(
    df: DataFrame,
    lookup: DataFrame,
    code_col: str,
    lookup_code: str,
    lookup_value: str,
    out_col: str,
    code_default: int = 0,
    value_default: str = "Unknown",
) -> DataFrame:
    """Left-join a code lookup: a null code becomes ``code_default``; a missing label ``value_default``.

    The lookup must be unique on its code column (the payment lookup is), so
    the join never multiplies rows.
    """
    small = lookup.select(F.col(lookup_code).alias("__code"), F.col(lookup_value).alias("__value"))
    coded = df.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(code_default)))
    joined = coded.join(small, coded[code_col] == small["__code"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("__value"), F.lit(value_default))).drop("__code", "__value")


def role_playing_join(
    df: DataFrame,
    dimension: DataFrame,
    dim_key: str,
    roles: dict[str, str],
    attributes: list[str],
) -> DataFrame:
    """Left-join one dimension once per role (for example pickup and dropoff zones).

    ``roles`` maps a role prefix to the fact column holding that role's key;
    each attribute arrives as ``{role}_{attribute}``.  Unmatched keys keep the
    row with null attributes; a key listed twice in the dimension doubles it.
    """
    small = dimension.select(dim_key, *attributes)
    out = df
    for role, fact_key in roles.items():
        side = small.select(
            F.col(dim_key).alias(f"__{role}_key"), *[F.col(a).alias(f"{role}_{a}") for a in attributes]
        )
        out = out.join(side, out[fact_key] == side[f"__{role}_key"], "left").drop(f"__{role}_key")
    return out
