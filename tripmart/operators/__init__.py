"""DataFrame -> DataFrame building blocks: staging, lookups, deduplication, merges, reports."""
