"""Dashboard queries over the facts and the parsed table.

Time arguments may be Python datetimes / ISO text or Spark Columns (for
example a scalar subquery such as the data's latest ingest time).  ``None``
for a range end leaves that side open, so a panel over a whole table is the
default.  Every ordered result breaks ties on its remaining columns, so the
order is deterministic.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .facts import bucket


def ts(value) -> Column | None:
    """A timestamp Column from a datetime, ISO text, Column or None."""
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def _date_partition(df: DataFrame, date_col: str | None) -> str | None:
    """The date partition column to prune on: ``date_col``, or ``d`` when a
    stored table carries it (``d`` is always the date of the bucket column)."""
    if date_col:
        return date_col
    return "d" if "d" in df.columns else None


def time_filter(df: DataFrame, column: str, start=None, end=None, date_col: str | None = None) -> DataFrame:
    """Inclusive range on ``column``; a missing end is open.

    On a stored table partitioned by the date of ``column`` the same range is
    also stated on the partition column, so partitions outside it are pruned
    before any file is read (a timestamp filter alone cannot prune them).
    """
    cond = F.lit(True)
    start, end = ts(start), ts(end)
    part = _date_partition(df, date_col)
    if start is not None:
        cond = cond & (F.col(column) >= start)
        if part:
            cond = cond & (F.col(part) >= F.to_date(start))
    if end is not None:
        cond = cond & (F.col(column) <= end)
        if part:
            cond = cond & (F.col(part) <= F.to_date(end))
    return df.filter(cond)


def since(df: DataFrame, column: str, as_of, hours: float, date_col: str | None = None) -> DataFrame:
    """Look-back with no upper bound: ``column >= as_of - hours`` (pruning date partitions too)."""
    lo = ts(as_of) - F.expr(f"INTERVAL {int(hours * 3600)} SECONDS")
    cond = F.col(column) >= lo
    part = _date_partition(df, date_col)
    if part:
        cond = cond & (F.col(part) >= F.to_date(lo))
    return df.filter(cond)


def events_by(counts: DataFrame, dim: str, start=None, end=None) -> DataFrame:
    """Events per minute and one dimension (lane, event_type or ns)."""
    return (time_filter(counts, "t_min", start, end)
            .groupBy(F.col("t_min").alias("time"), dim)
            .agg(F.sum("c").cast("long").alias("c"))
            .orderBy("time", dim))


def events_last_hour(counts: DataFrame, as_of) -> DataFrame:
    """Total events with ``t_min >= as_of - 1 hour``; 0 when there are none."""
    return since(counts, "t_min", as_of, 1).agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("events_last_hour"))


def avg_lag_minute(parsed: DataFrame, start=None, end=None) -> DataFrame:
    """Mean ingest lag (ms, uncapped, negatives included) per ingest minute."""
    lag = F.unix_millis("ts_ingest") - F.unix_millis("ts_event")
    minute = parsed.select(bucket(F.col("ts_ingest"), "minute").alias("time"), lag.alias("lag"))
    return (time_filter(minute, "time", start, end)
            .groupBy("time").agg(F.avg("lag").alias("avg_ms")).orderBy("time"))


def op_mix_by_ns(parsed: DataFrame, start=None, end=None) -> DataFrame:
    """Counts per namespace and op, largest first."""
    return (time_filter(parsed, "ts_ingest", start, end)
            .groupBy("ns", "op").agg(F.count(F.lit(1)).alias("c"))
            .orderBy(F.desc("c"), "ns", "op"))


def latency_p95_trend(latency: DataFrame, start=None, end=None) -> DataFrame:
    """p95 over time per ns and lane (lanes are not combined)."""
    return (time_filter(latency, "t_min", start, end)
            .select(F.col("t_min").alias("time"), "ns", "lane", F.col("p95_ms").alias("value"))
            .orderBy("time", "ns", "lane"))


def distinct_lanes(counts: DataFrame) -> DataFrame:
    return counts.select("lane").distinct().orderBy("lane")


def recent_events(parsed: DataFrame, as_of, limit: int = 200, width: int = 200) -> DataFrame:
    """Newest ``limit`` events of the last hour, message cut to ``width`` characters."""
    return (since(parsed, "ts_ingest", as_of, 1)
            .orderBy(F.desc("ts_ingest"), F.desc("ts_event"), "topic", "kafka_partition", "kafka_offset")
            .limit(limit)
            .select(F.col("ts_ingest").alias("time"), "ns", "event_type", "op", "severity", "status",
                    F.substring("message", 1, width).alias("message_200"),
                    "kafka_offset", "topic", "kafka_partition"))


def recent_alerts(parsed: DataFrame, start=None, end=None, limit: int = 500) -> DataFrame:
    """Newest ``limit`` warn or error events in a range, whatever their type."""
    return (time_filter(parsed, "ts_ingest", start, end)
            .filter(F.col("severity").isin("warn", "error"))
            .orderBy(F.desc("ts_ingest"), "topic", "kafka_partition", "kafka_offset")
            .limit(limit)
            .select("ts_ingest", "source", "ns", "severity", "status", "message",
                    "topic", "kafka_partition", "kafka_offset"))


def top_noisy_namespaces(counts: DataFrame, as_of, k: int = 10) -> DataFrame:
    """The ``k`` busiest namespaces of the last 24 hours."""
    return (since(counts, "t_min", as_of, 24)
            .groupBy("ns").agg(F.sum("c").cast("long").alias("events_24h"))
            .orderBy(F.desc("events_24h"), "ns")
            .limit(k))


def latency_series(latency: DataFrame, start=None, end=None) -> DataFrame:
    """p50 and p95 in long form, one scan, sorted by time then series."""
    ranged = time_filter(latency, "t_min", start, end).select(
        F.col("t_min").alias("time"), F.col("p50_ms").alias("p50"), F.col("p95_ms").alias("p95"))
    return (ranged.unpivot("time", ["p50", "p95"], "series", "value")
            .orderBy("time", "series", "value"))


def stacked(panels: dict[str, DataFrame]) -> DataFrame:
    """All rows of several panels in one table: ``panel, time, series, value``.

    A panel has at most one timestamp and one number; its text columns, joined
    by `` / ``, name the series.
    """
    rows = []
    for name, df in panels.items():
        kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
        time = next((F.col(c) for c, kind in kinds.items() if kind == "timestamp"), F.lit(None).cast("timestamp"))
        value = next(c for c, kind in kinds.items() if kind not in ("timestamp", "string"))
        rows.append(df.select(F.lit(name).alias("panel"), time.alias("time"), F.concat_ws(" / ", *[c for c, kind in kinds.items() if kind == "string"]).alias("series"),
                              F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, rows)
