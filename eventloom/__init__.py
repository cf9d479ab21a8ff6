"""eventloom: operational event streams unified on Spark.

Raw lane records (database changes, alerts, tickets, commits, deploys, chat,
API calls) are decoded into one typed event table, rolled up into per-minute
count and ingest-latency facts, and served through views, dashboard panels,
cross-source joins, enrichment scores and data-quality checks.  Every operator
is a plain ``DataFrame -> DataFrame`` function, so the same code runs in batch
jobs and inside Structured Streaming micro-batches.
"""

__all__ = ["session", "schema", "tables"]
