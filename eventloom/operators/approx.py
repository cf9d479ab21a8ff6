"""Approximate aggregates for very large volumes.

Both use mergeable sketches with partial aggregation: HyperLogLog++ for
distinct counts and Spark's quantile summaries for percentiles, so memory per
group is fixed however many events a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .facts import bucket


def approx_distinct_entities(parsed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct entities per ingest day and namespace."""
    return parsed.groupBy(F.to_date("ts_ingest").alias("d"), "ns") \
                 .agg(F.approx_count_distinct("event_id", rsd).alias("entities"))


def approx_latency_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of uncapped non-negative lags per ingest hour and lane.

    The lag for ``q`` has about ``floor(q * n)`` smaller ones before it in the
    sorted group: exactly so many in small groups, within ``n / accuracy`` in
    large ones.
    """
    lag = F.unix_millis("ts_ingest") - F.unix_millis("ts_event")
    # Spark takes the value in place ceil(q * n); a touch more moves whole products up to the next place
    qs = F.percentile_approx(lag, [q + 1e-9 for q in (0.5, 0.95, 0.99)], accuracy)
    return (parsed.filter(lag >= 0)
            .groupBy(bucket(F.col("ts_ingest"), "hour").alias("t_hour"), F.col("source").alias("lane"))
            .agg(qs.alias("__q"))
            .select("t_hour", "lane", F.col("__q")[0].alias("p50_ms"), F.col("__q")[1].alias("p95_ms"),
                    F.col("__q")[2].alias("p99_ms")))
