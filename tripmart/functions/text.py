"""Rendering column values as text the way the row fingerprints need them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.casts import as_column

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _plain_number(value: str) -> str:
    """SQL text that renders the double ``value`` in plain decimal form, from its digits and exponent.

    Few numbers have an exponent.  Their long expression stands in a lambda, apart from the code for all other rows,
    which the JVM compiles only while it is short.
    """
    part = lambda k: f"regexp_extract(shown, '^(-?)([0-9]+)[.]([0-9]+?)0*E(-?[0-9]+)$', {k})"
    fraction = f"regexp_replace({part(3)}, '^0$', '')"
    digits, power = f"concat({part(2)}, {fraction})", f"try_cast({part(4)} AS INT)"
    from_exponent = (
        f"CASE WHEN {power} < 0 THEN concat({part(1)}, '0.', repeat('0', -{power} - 1), {digits}) "
        f"WHEN length({fraction}) <= {power} THEN concat({part(1)}, {digits}, repeat('0', {power} - length({fraction}))) "
        f"ELSE concat({part(1)}, left({digits}, {power} + 1), '.', substring({digits}, {power} + 2)) END"
    )
    text = f"CAST({value} AS STRING)"
    return (
        f"CASE WHEN {value} IS NULL THEN NULL "
        f"WHEN NOT contains({text}, 'E') THEN regexp_replace({text}, '[.]0$', '') "
        f"ELSE transform(array({text}), shown -> {from_exponent})[0] END"
    )


def plain_number_text(name: str) -> Column:
    """Shortest plain decimal text of a double column: 7.0 -> '7', 0.5 -> '0.5', 1e20 -> '100000000000000000000'.

    Every digit of the shortest form that Spark prints is kept, at any magnitude.  Negative zero keeps its
    sign ('-0').  Null stays null.
    """
    return F.expr(plain_number_sql(name))


def timestamp_text(c: Column | str, suffix: str = "") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock timestamp, with an optional suffix such as '+00'.

    The text comes from the value's own string form cut to whole seconds, so
    it does not pass through the session time zone (formatting would, and
    would shift wall-clock times that fall in a daylight-saving gap).
    """
    text = F.substring(as_column(c).cast("timestamp_ntz").cast("string"), 1, 19)
    return F.concat(text, F.lit(suffix)) if suffix else text


def quoted(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def plain_number_sql(name: str) -> str:
    """SQL text of :func:`plain_number_text`."""
    return _plain_number(quoted(name))


def timestamp_text_sql(name: str, suffix: str = "") -> str:
    """SQL text of :func:`timestamp_text` for a named timestamp column."""
    text = f"substring(CAST(CAST({quoted(name)} AS TIMESTAMP_NTZ) AS STRING), 1, 19)"
    return f"concat({text}, '{suffix}')" if suffix else text
