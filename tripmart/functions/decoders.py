"""Code-to-label decoders, built as CASE expressions that stay inside codegen."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.casts import as_column

# Payment type codes and the labels the staging models give them.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Vendor codes and the descriptions of the vendor macro.
VENDOR_DESCRIPTIONS = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

# Vendor codes and the company names of the vendor dimension.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "VeriFone Inc.",
}


def decode(c: Column | str, labels: Mapping[int, str], default: str | None = None) -> Column:
    """Map integer codes to labels; any other value, null included, gives ``default``."""
    c = as_column(c)
    expr = None
    for code, label in labels.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(code), F.lit(label))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def payment_type_description(c: Column | str) -> Column:
    """Staging's payment label: six known codes, anything else (null too) 'EMPTY'."""
    return decode(c, PAYMENT_TYPE_LABELS, "EMPTY")


def vendor_description(c: Column | str) -> Column:
    """The vendor macro's description: codes 1, 2 and 4, otherwise null."""
    return decode(c, VENDOR_DESCRIPTIONS)


def vendor_name(c: Column | str) -> Column:
    """The vendor dimension's company name: codes 1 and 2, otherwise null."""
    return decode(c, VENDOR_NAMES)
