"""JSON body helpers built on Spark's variant type.

A body is validated with ``try_parse_json`` (null when it is not valid JSON).
Fields read with ``variant_get`` return SQL NULL for an absent key and a
variant null for an explicit JSON null, so the two stay distinct.

Where a field's text matters (a number "as written", such as ``147.0``),
records are read with ``from_json`` into ``map<string,string>``: a key that is
absent is missing from the map, a JSON null is a present key with a null
value, and a number keeps its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.casts import as_column


def parse_body(body: Column | str) -> Column:
    """The body as a variant; null when it is null or not exactly one JSON value.

    The parser stops after the first value, so the body also has to parse as the only element of an array and as a
    field's value: nothing can follow it in both.
    """
    text = as_column(body)
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    alone &= F.try_parse_json(F.concat(F.lit('{"b":'), text, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_parse_json(text))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let this session read JSON objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json_object(v: Column) -> Column:
    """True when the parsed body is a JSON object (not an array, scalar or null)."""
    return F.coalesce(v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, key: str) -> Column:
    """The variant at ``key``: SQL NULL when absent, a variant null when JSON null."""
    return F.variant_get(v, _path(key), "variant")


def records(v: Column, key: str) -> Column:
    """The array at ``key`` as an array of variants (null when absent or not an array)."""
    return F.try_variant_get(v, _path(key), "array<variant>")


def record_maps(body: Column | str, key: str) -> Column:
    """The elements of the array at top-level ``key``, each as ``map<string,string>`` (field texts).

    An element that is no object has no fields: its map is null.  The parser writes a fraction without needless
    zeros at its end (2.00 as 2.0); :func:`tripmart.sources.files.read_json_texts` keeps it.
    """
    elements = F.from_json(as_column(body), f"struct<`{key}`: array<string>>")[key]
    return F.transform(elements, lambda e: F.from_json(e, "map<string,string>"))


def top_level_map(body: Column | str) -> Column:
    """The body's top-level fields as ``map<string,string>`` (field texts)."""
    return F.from_json(as_column(body), "map<string,string>")


def map_text(m: Column, key: str, default: str | None) -> Column:
    """A field's text from a parsed map: ``default`` when absent, null when JSON null."""
    return F.when(F.map_contains_key(m, F.lit(key)), m[key]).otherwise(F.lit(default).cast("string"))
