"""tripmart: batch and incremental ELT for taxi trip records on Spark.

The library loads monthly trip files idempotently (row fingerprints, file
lineage, insert-only merges), stages and deduplicates them into a star schema
that can be maintained incrementally, checks data quality, flattens fetched
JSON payloads, scores trips with a tip model and retrieves reference notes for
question answering.  Everything is expressed with DataFrame, Spark SQL,
Structured Streaming and MLlib primitives.

Layout:
    functions/  Column-level helpers (fingerprints, decoders, durations, JSON fields)
    sources/    Readers: tables, landed CSV lines, fetched payloads
    operators/  DataFrame -> DataFrame building blocks (staging, dedup, merges, ...)
    sinks/      Table writes (replace, append, partitioned, month tables)
    plans/      Jobs composed from the above, one function per job
    streaming/  Structured Streaming versions of the loads and reports
"""

__version__ = "0.1.0"
