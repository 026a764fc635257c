"""The three row identities of a trip record.

* :func:`row_fingerprint_hex` - the monthly database load's ``unique_row_id``:
  lower-case hex MD5 of seven fields concatenated without separator.
* :func:`row_digest_binary` - the cloud load's ``unique_row_id``: the 16 MD5
  bytes of five fields (no fare, no distance), timestamps suffixed ``+00``.
* :func:`surrogate_trip_id` - the star schema's ``trip_id``: MD5 of four fields
  joined by ``-`` with nulls replaced by a sentinel.

Because the first two concatenate without a separator, locations ``1``,``23``
and ``12``,``3`` give the same identity; pass ``separator`` to avoid that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.casts import as_column
from tripmart.functions.text import plain_number_sql, quoted, timestamp_text, timestamp_text_sql
from tripmart.schemas import Layout

# Text that stands for a null field inside a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _md5_sql(parts: Sequence[str], separator: str) -> str:
    # concat_ws skips nulls, so every part is coalesced to '' first.
    sep = separator.replace("'", "\\'")
    return f"md5(concat_ws('{sep}', " + ", ".join(f"coalesce({p}, '')" for p in parts) + "))"


def hex_fingerprint_parts(layout: Layout) -> list[str]:
    """The seven hashed fields as SQL text: vendor, pickup, dropoff, both locations, fare, distance."""
    return [
        quoted("VendorID"),
        timestamp_text_sql(layout.pickup),
        timestamp_text_sql(layout.dropoff),
        quoted("PULocationID"),
        quoted("DOLocationID"),
        plain_number_sql("fare_amount"),
        plain_number_sql("trip_distance"),
    ]


def binary_digest_parts(layout: Layout) -> list[str]:
    """The five hashed fields of the cloud load as SQL text; timestamps carry '+00'."""
    return [
        quoted("VendorID"),
        timestamp_text_sql(layout.pickup, "+00"),
        timestamp_text_sql(layout.dropoff, "+00"),
        quoted("PULocationID"),
        quoted("DOLocationID"),
    ]


def row_fingerprint_hex(layout: Layout, separator: str = "") -> Column:
    """Lower-case hex MD5 over the seven fields; null fields count as empty text."""
    return F.expr(_md5_sql(hex_fingerprint_parts(layout), separator))


def row_digest_binary(layout: Layout, separator: str = "") -> Column:
    """16-byte MD5 over the five fields; null fields count as empty text."""
    return F.expr(f"unhex({_md5_sql(binary_digest_parts(layout), separator)})")


def surrogate_trip_id(
    vendorid: Column | str, pickup: Column | str, pickup_locationid: Column | str, service_type: Column | str
) -> Column:
    """``trip_id``: hex MD5 of the four key fields as text joined by '-', nulls as the sentinel."""
    parts = [
        as_column(vendorid).cast("string"),
        timestamp_text(pickup),
        as_column(pickup_locationid).cast("string"),
        as_column(service_type).cast("string"),
    ]
    return F.md5(F.concat_ws("-", *[F.coalesce(p, F.lit(SURROGATE_NULL)) for p in parts]))
