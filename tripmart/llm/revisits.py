"""Resolution of "not modified" captures in a web archive.

When a crawler asks for a page it has seen and the server answers 304, the archive
keeps only the answer's headers.  Such a revisit stands for the latest full response
captured earlier under the same canonical URL, if their validators agree: the entity
tag, or else the time of last modification.  The page as of the revisit is then the
stored body with the stored headers, updated by those the 304 answer may change.

The latest earlier response is found by a running maximum over time.  A URL with very
many captures does not have to fit in one task: captures are dealt out by URL and
time, the maximum runs within each part, and a row for each part carries it on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.common import saved

#: A 304 answer may not change these: they describe the body, or only the connection that carried the answer.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Host in lower case and path with query: no scheme, user, ``www.``, usual port, fragment, last slash or campaign tags."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    plain = F.regexp_replace(plain, r"^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_extract(plain, r"^([^/?]*)", 1)
    rest = F.substr(plain, F.length(host) + 1)
    host = F.regexp_replace(F.regexp_replace(F.lower(host), r"^.*@", ""), r"^www\d*\.|:(80|443)$", "")
    rest = F.regexp_replace(rest, r"(?<=[?&])utm_[a-z]+=[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"/?[?&]*$", ""))


def _headers(name: str) -> Column:
    """A header map with names in lower case; of names that differ in case only, the last counts."""
    return F.expr(
        f"""map_from_entries(filter(
              transform(coalesce(map_entries({name}), array()), e -> struct(lower(e.key) AS key, e.value AS value)),
              (e, i) -> NOT exists(slice(map_entries({name}), i + 2, size({name})), later -> lower(later.key) = e.key)))"""
    )


def _latest_responses(captures: DataFrame) -> DataFrame:
    """``record_id`` of each revisit and ``response_id``, the latest full response strictly before it (null: none)."""
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    narrow = captures.select(
        canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"), "record_id",
        full.alias("full"), (F.col("kind") == "revisit").alias("asks"),
    ).where("page is not null and at is not null and record_id is not null and (full or asks)")
    # Rows of one page and time stay in one part, so "earlier" never depends on where parts end.
    parted = saved(narrow.repartitionByRange("page", "at").withColumn("part", F.spark_partition_id()), "captures")
    response = F.when(F.col("full"), F.struct("at", "record_id"))

    ends = parted.groupBy("part").agg(F.min("page").alias("first"), F.max("page").alias("page"))
    last = parted.join(F.broadcast(ends.select("part", "page")), ["part", "page"]).groupBy("part", "page").agg(F.max(response).alias("last"))
    carried = last.union(ends.where("first != page").select("part", F.col("first").alias("page"), F.lit(None)))
    before = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("part", "page", F.max("last").over(before).alias("carried"))

    earlier = Window.partitionBy("part", "page").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = parted.withColumn("latest", F.max(response).over(earlier)).where("asks")
    found = within.join(F.broadcast(carried), ["part", "page"], "left")
    return found.select("record_id", F.coalesce("latest", "carried")["record_id"].alias("response_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Each revisit of ``captures`` with the page it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or ``revisit``), ``status``,
    ``headers`` (a map) and ``body``.  Returns ``record_id``, ``url``, ``captured_at``, ``outcome``, ``response_id``,
    ``headers`` and ``body``.  ``outcome`` is ``resolved``, ``changed`` (the validators differ) or ``missing`` (no earlier
    full response, or no URL or time to look by); headers and body are null unless resolved.  If the two share no
    validator, the latest response is taken.  Of responses captured at one time, the largest ``record_id`` counts.

    ``record_id`` has to be unique.  Revisits with a null one are left out.
    """
    revisits = captures.where("kind = 'revisit' and record_id is not null").select("record_id", "url", "captured_at", _headers("headers").alias("new"))
    responses = captures.where("kind = 'response' and status = 200").select(
        F.col("record_id").alias("response_id"), _headers("headers").alias("old"), "body"
    )
    found = revisits.join(_latest_responses(captures), "record_id", "left").join(responses, "response_id", "left")
    tag = lambda headers: F.regexp_replace(F.col(headers)["etag"], "^W/", "")
    by_tag, by_time = tag("new") == tag("old"), F.col("new")["last-modified"] == F.col("old")["last-modified"]
    agrees = F.coalesce(by_tag, by_time, F.lit(True))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    allowed = F.map_filter("new", lambda name, _: ~name.isin(FIXED_HEADERS))
    kept = F.map_filter("old", lambda name, _: ~F.map_contains_key(allowed, name))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", "response_id",
        F.when(resolved, F.map_concat(kept, allowed)).alias("headers"), F.when(resolved, F.col("body")).alias("body"),
    )
