"""Jobs over fetched JSON responses: validation, record projection, brand prices, crew, pull counts.

Responses are rows of a log table (response_id, feed, url, fetched_at,
status_code, body, error).  Each body is parsed once into a variant; records
are unnested with ``posexplode`` and projected with built-in expressions, so
the work stays in the JVM and scales with the number of responses.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.json import (
    allow_repeated_keys,
    is_json_object,
    map_text,
    parse_body,
    record_maps,
    records,
    top_level_map,
)
from tripmart.session import work_dir
from tripmart.sinks.tables import overwrite_table
from tripmart.sources.files import read_json_texts
from tripmart.sources.tables import read_source

NOT_AVAILABLE = "Not available"
ABSENT = "N/A"
DEFAULT_GREETING = "Hello! :)"


def responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_source(spark, sf_dir, "api_responses")


def usable(resp: DataFrame, feed: str | None = None) -> DataFrame:
    """Responses with status 200 whose body is a JSON object, with the parsed body as ``v``."""
    out = resp if feed is None else resp.where(F.col("feed") == feed)
    out = out.withColumn("v", parse_body("body"))
    return out.where((F.col("status_code") == 200) & is_json_object(F.col("v")))


def classify_responses(resp: DataFrame) -> DataFrame:
    """Each response's usability and, when unusable, why: status, no_body or invalid_json."""
    v = parse_body("body")
    reason = (
        F.when(F.col("status_code") != 200, "status")
        .when(F.col("body").isNull(), "no_body")
        .when(~is_json_object(v), "invalid_json")
    )
    return resp.select("response_id", "feed", reason.isNull().alias("ok"), reason.alias("reason"))


def validate_payloads(spark: SparkSession, sf_dir: str, quarantine: str | None = None) -> DataFrame:
    """Classify every response; unusable ones are copied to a quarantine table."""
    resp = responses(spark, sf_dir)
    verdicts = classify_responses(resp)
    bad = verdicts.where(~F.col("ok")).select("response_id", "reason")
    overwrite_table(resp.join(bad, "response_id", "inner"), quarantine or work_dir(spark, "quarantine_responses"))
    return verdicts


def product_records(resp: DataFrame) -> DataFrame:
    """(response_id, position, record) for every element of usable product pages' ``products``."""
    pages = usable(resp, "products")
    return pages.select("response_id", F.posexplode(record_maps("body", "products")).alias("position", "record"))


def exact_product_records(resp: DataFrame) -> DataFrame:
    """``product_records`` with every number as written; pages and records are parsed once, through files."""
    pages = read_json_texts(usable(resp, "products").select("response_id", "body"), "body", "struct<products: array<string>>")
    found = pages.select("response_id", F.posexplode("body.products").alias("position", "record"))
    fields = F.when(is_json_object(parse_body("record")), F.col("record"))  # what is no object has no fields
    return read_json_texts(found.withColumn("record", fields), "record", "map<string,string>")


def project_records(recs: DataFrame, fields: Sequence[str], default: str = ABSENT) -> DataFrame:
    """One text column per field; absent keys get ``default``, JSON nulls stay null."""
    return recs.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        *[map_text(F.col("record"), f, default).alias(f) for f in fields],
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, keeping null fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def project_products_json(
    spark: SparkSession, sf_dir: str, fields: Sequence[str] = ("brand", "price"), target: str | None = None
) -> DataFrame:
    """Flatten product pages into one record per product with a run-time field list."""
    projected = project_records(exact_product_records(responses(spark, sf_dir)), list(fields))
    write_json_lines(projected, target or work_dir(spark, "products_json"))
    return projected


def exact_mean_2dp(total_units: str, n: str, unit_scale: int) -> Column:
    """``total_units / 10**unit_scale / n`` rounded half away from zero to 2 places, exactly.

    ``total_units`` and ``n`` name integral columns.  Integral division on the
    unscaled sum avoids the double rounding of a decimal division followed by
    a rounding.
    """
    step = 10 ** (unit_scale - 2)
    cents = F.expr(f"(abs({total_units}) * 2 + {n} * {step}) div ({n} * {2 * step})") * F.signum(total_units)
    return F.when(F.col(n) > 0, (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)"))


PRICE_UNIT_SCALE = 9


def brand_price_groups(projected: DataFrame) -> DataFrame:
    """Per brand text (N/A and null separate): exact unscaled price sum and count of numeric prices."""
    price = F.col("price").try_cast(f"decimal(38,{PRICE_UNIT_SCALE})")
    lost = price.isNull() & F.col("price").try_cast("double").isNotNull() & ~F.col("price").rlike("(?i)nan|inf")
    price = F.when(lost, F.raise_error(F.concat(F.lit("price is too large: "), "price"))).otherwise(price)
    units = F.replace(price.cast("string"), F.lit(".")).cast("decimal(38,0)")
    return projected.groupBy("brand").agg(F.sum(units).alias("units"), F.count(price).alias("n"))


def rank_brands(groups: DataFrame) -> DataFrame:
    report = groups.select("brand", exact_mean_2dp("units", "n", PRICE_UNIT_SCALE).alias("avg_price"))
    return report.orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_last())


def brand_price_report(
    spark: SparkSession, sf_dir: str, records_target: str | None = None, report_target: str | None = None
) -> DataFrame:
    """Average product price per brand, highest first; the projected records and the report are stored."""
    projected = project_records(exact_product_records(responses(spark, sf_dir)), ["brand", "price"])
    write_json_lines(projected, records_target or work_dir(spark, "brand_price_records"))
    path = report_target or work_dir(spark, "brand_price_report")
    overwrite_table(rank_brands(brand_price_groups(projected)), path)
    back = spark.read.parquet(path)
    return back.orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_last())


def repo_pull_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pull count of each repository statistics body as text, or 'Not available' when absent."""
    stats = usable(responses(spark, sf_dir), "repo_stats")
    return stats.select("response_id", "fetched_at", map_text(top_level_map("body"), "pull_count", NOT_AVAILABLE).alias("pull_count"))


def crew_roster_sentences(
    spark: SparkSession, sf_dir: str, greeting: str = DEFAULT_GREETING, fallback_body: str | None = None
) -> DataFrame:
    """One row per person aboard, with the roster's own count and a greeting sentence.

    With ``fallback_body``, crew responses whose fetch failed use that roster
    instead of contributing nothing.
    """
    resp = responses(spark, sf_dir).where(F.col("feed") == "crew")
    if fallback_body is not None:
        failed = (F.col("status_code") != 200) | ~is_json_object(parse_body("body"))
        resp = resp.withColumn("body", F.when(failed, F.lit(fallback_body)).otherwise(F.col("body")))
        resp = resp.withColumn("status_code", F.when(failed, F.lit(200)).otherwise(F.col("status_code")))
    rosters = usable(resp)
    people = rosters.select(
        "response_id",
        F.try_variant_get(F.col("v"), "$.number", "bigint").alias("number"),
        F.posexplode(records(F.col("v"), "people")).alias("position", "person"),
    )
    name = F.variant_get(F.col("person"), "$.name", "string")
    craft = F.variant_get(F.col("person"), "$.craft", "string")
    return people.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        name.alias("name"),
        craft.alias("craft"),
        "number",
        F.concat(name, F.lit(" is currently in space flying on the "), craft, F.lit("! "), F.lit(greeting)).alias(
            "sentence"
        ),
    )


# Numbers as JSON writes them, also inside text.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def catalogue(records: DataFrame) -> DataFrame:
    """One row per product from (fetched_at, response_id, position, record): its latest record and price range."""

    def text(key: str) -> Column:
        return F.try_variant_get("record", f"$.{key}", "string")

    def number(key: str, to: str) -> Column:
        return F.when(text(key).rlike(NUMBER), F.trim(text(key)).try_cast(to))

    exact_id = number("id", "decimal(38,9)")
    parsed = records.where(is_json_object(F.col("record"))).select(
        F.when(exact_id == F.floor(exact_id), exact_id.try_cast("bigint")).alias("product_id"),
        F.struct("fetched_at", "response_id", "position").alias("at"),
        F.struct(text("title").alias("title"), text("category").alias("category"), text("brand").alias("brand"),
                 number("price", "double").alias("price")).alias("latest"),
    )
    per_product = parsed.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.max_by("latest", "at").alias("latest"),
        F.min("at.fetched_at").alias("first_seen"),
        F.max("at.fetched_at").alias("last_seen"),
        F.min("latest.price").alias("lowest_price"),
        F.max("latest.price").alias("highest_price"),
    )
    return per_product.select("product_id", "latest.*", "first_seen", "last_seen", "lowest_price", "highest_price")


def product_catalog(
    spark: SparkSession, sf_dir: str, pages_target: str | None = None, target: str | None = None
) -> DataFrame:
    """The current product catalogue from all usable product pages, stored over the previous one.

    The pages are written as JSON lines and read back as variants, so each value has the type of its own content.
    """
    pages = usable(responses(spark, sf_dir), "products")
    lines = pages.select("response_id", F.col("fetched_at").cast("string").alias("fetched_at"), F.col("v").alias("page"))
    pages_path = pages_target or work_dir(spark, "product_pages")
    lines.select(F.to_json(F.struct("*"))).write.mode("overwrite").text(pages_path)
    page = spark.read.option("singleVariantColumn", "line").json(pages_path)
    records_read = page.select(
        F.variant_get("line", "$.fetched_at", "string").cast("timestamp_ntz").alias("fetched_at"),
        F.variant_get("line", "$.response_id", "bigint").alias("response_id"),
        F.posexplode(records(F.variant_get("line", "$.page", "variant"), "products")).alias("position", "record"),
    )
    path = target or work_dir(spark, "product_catalog")
    overwrite_table(catalogue(records_read), path)
    return spark.read.parquet(path)
