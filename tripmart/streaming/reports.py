"""The brand price report maintained continuously from a stream of fetched responses.

Responses arrive as files of response-log rows.  Each micro-batch drops
responses already seen (by ``response_id``), unnests product records and
updates a streaming aggregation of exact price sums and counts per brand;
after every batch the full report is published, replacing the previous one.
The aggregation state and the processed files live in the checkpoint, so a
restart resumes where it stopped and re-sent rows are not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.payloads import brand_price_groups, product_records, project_records, rank_brands
from tripmart.sinks.tables import overwrite_table

RESPONSES_SCHEMA = (
    "response_id bigint, feed string, url string, fetched_at timestamp_ntz, status_code int, body string, error string"
)


def stream_brand_report(
    spark: SparkSession, landing: str, report: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Process every response file in ``landing`` not yet in ``checkpoint``; returns the published report."""
    responses = (
        spark.readStream.schema(RESPONSES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    )
    fresh = responses.dropDuplicates(["response_id"])
    groups = brand_price_groups(project_records(product_records(fresh), ["brand", "price"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(rank_brands(batch), report)

    query = (
        groups.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(report)
