"""Strict casts: bad input fails the job instead of turning into null.

The staging models cast text IDs to integers; text that is not an integer
must stop the build (a silent null would drop the row from later joins).
These helpers do not depend on the session's ANSI setting: they try the cast
and raise an error for any non-null input that does not convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _strict_sql(value_sql: str, to: str, what: str) -> Column:
    # One SQL expression per column keeps plan building to a single call into the JVM.
    label = f"cannot cast {what} to {to}: ".replace("'", "")
    return F.expr(
        f"CASE WHEN {value_sql} IS NULL THEN NULL ELSE coalesce(try_cast({value_sql} AS {to}), "
        f"CAST(raise_error(concat('{label}', CAST({value_sql} AS STRING))) AS {to})) END"
    )


def strict_cast(c: Column | str, to: str, what: str = "value") -> Column:
    """Cast ``c`` to ``to``; a non-null value that does not convert raises an error."""
    if isinstance(c, str):
        return _strict_sql(_quoted(c), to, what)
    c = as_column(c)
    converted = c.try_cast(to)
    failure = F.raise_error(F.concat(F.lit(f"cannot cast {what} to {to}: "), c.cast("string")))
    return F.when(c.isNull(), F.lit(None).cast(to)).otherwise(F.coalesce(converted, failure.cast(to)))


def strict_int(c: Column | str, what: str = "value") -> Column:
    """Integer from text with optional surrounding spaces; other text raises an error."""
    if isinstance(c, str):
        return _strict_sql(f"trim({_quoted(c)})", "int", what)
    return strict_cast(F.trim(as_column(c)), "int", what)


def exact_decimal(c: Column | str, to: str) -> Column:
    """Decimal of a double through its shortest text, raising on overflow."""
    return strict_cast(c, to)
