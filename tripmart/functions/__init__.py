"""Column-level functions: each returns a ``pyspark.sql.Column`` built from built-in expressions."""

from tripmart.functions.casts import exact_decimal, strict_cast, strict_int
from tripmart.functions.dates import calendar_date, duration_minutes, file_month, month_text
from tripmart.functions.decoders import (
    PAYMENT_TYPE_LABELS,
    VENDOR_DESCRIPTIONS,
    VENDOR_NAMES,
    decode,
    payment_type_description,
    vendor_description,
    vendor_name,
)
from tripmart.functions.fingerprints import (
    SURROGATE_NULL,
    row_digest_binary,
    row_fingerprint_hex,
    surrogate_trip_id,
)
from tripmart.functions.text import plain_number_text, timestamp_text

__all__ = [
    "PAYMENT_TYPE_LABELS",
    "SURROGATE_NULL",
    "VENDOR_DESCRIPTIONS",
    "VENDOR_NAMES",
    "calendar_date",
    "decode",
    "duration_minutes",
    "exact_decimal",
    "file_month",
    "month_text",
    "payment_type_description",
    "plain_number_text",
    "row_digest_binary",
    "row_fingerprint_hex",
    "strict_cast",
    "strict_int",
    "surrogate_trip_id",
    "timestamp_text",
    "vendor_description",
    "vendor_name",
]
