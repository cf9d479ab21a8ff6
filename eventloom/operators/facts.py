"""Fact tables: per-bucket counts, latency percentiles and derived measures.

Facts bucket on ingest time (``ts_ingest``), so a late event counts in the
minute it arrived; durations use event time.  Counts are plain group-by
aggregates that Spark runs as partial (map-side) plus final aggregation, so a
hot key never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.quantiles import exact_percentiles, histogram_percentiles, rank_select
from ..functions.timeparse import lag_ms
from ..session import reliable_checkpoint

DEFAULT_CAP_MS = 30_000
GRAIN_UNITS = {"minute": "minute", "hour": "hour", "day": "day"}


def bucket(ts: Column, grain: str) -> Column:
    if grain not in GRAIN_UNITS:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAIN_UNITS)}")
    return F.date_trunc(GRAIN_UNITS[grain], ts)


def fact_events_minute(parsed: DataFrame) -> DataFrame:
    """Event count per ingest minute, namespace, event type, op and lane."""
    return parsed.groupBy(
        bucket(F.col("ts_ingest"), "minute").alias("t_min"),
        "ns", "event_type", "op", F.col("source").alias("lane"),
    ).agg(F.count(F.lit(1)).alias("c"))


def latency_histogram(parsed: DataFrame, grain: str = "minute",
                      cap_ms: int | None = DEFAULT_CAP_MS, time_col: str = "t_min") -> DataFrame:
    """Additive lag histogram ``(t, ns, lane, lag_ms, c)``.

    Negative lags (future-dated events) are left out; lags above ``cap_ms``
    count as ``cap_ms``.  Rows with equal keys add up, so histograms of
    several batches or minutes merge by summing.
    """
    lag = lag_ms(F.col("ts_ingest"), F.col("ts_event"))
    capped = F.least(lag, F.lit(cap_ms).cast("long")) if cap_ms is not None else lag
    return (parsed.filter(lag >= 0)
            .groupBy(bucket(F.col("ts_ingest"), grain).alias(time_col), "ns",
                     F.col("source").alias("lane"), capped.alias("lag_ms"))
            .agg(F.count(F.lit(1)).alias("c")))


def latency_from_histogram(hist: DataFrame, time_col: str = "t_min", capped: bool = True) -> DataFrame:
    """p50 / p95 per ``(t_min, ns, lane)`` from a (possibly unmerged) histogram.

    Capped histograms have at most ``cap + 1`` rows per group and are ranked
    with one window per group; uncapped ones use an exact radix selection
    that never orders a whole group in one task.
    """
    rank = histogram_percentiles if capped else exact_percentiles
    out = rank(hist, [time_col, "ns", "lane"], {"p50_ms": 0.5, "p95_ms": 0.95})
    return out.select(time_col, "ns", "lane", "p50_ms", "p95_ms")


def fact_latency_minute(parsed: DataFrame, cap_ms: int | None = DEFAULT_CAP_MS) -> DataFrame:
    """Median and 95th-percentile ingest lag per ingest minute, ns and lane."""
    return latency_from_histogram(latency_histogram(parsed, "minute", cap_ms), capped=cap_ms is not None)


def fact_latency_rollup(hist: DataFrame, grain: str = "hour") -> DataFrame:
    """p50/p95/p99 at hour or day grain from minute histograms.

    The minute histograms are re-bucketed and summed, then ranked: never an
    average of minute percentiles.
    """
    coarse = hist.select(bucket(F.col("t_min"), grain).alias("t"), "ns", "lane", "lag_ms", "c")
    out = histogram_percentiles(coarse, ["t", "ns", "lane"],
                                {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, n_col="n")
    return out.select("t", "ns", "lane", "n", "p50_ms", "p95_ms", "p99_ms")


def fact_order_failures_minute(parsed: DataFrame) -> DataFrame:
    """Failed and payment-failed events per ingest minute, ns and lane."""
    return (parsed.filter(F.col("status").isin("failed", "payment_failed"))
            .groupBy(bucket(F.col("ts_ingest"), "minute").alias("t_min"), "ns",
                     F.col("source").alias("lane"))
            .agg(F.count(F.lit(1)).alias("c")))


def norm_status(col: str = "status") -> Column:
    return F.lower(F.trim(F.col(col)))


def fact_jira_start_hour(parsed: DataFrame) -> DataFrame:
    """Ticket transitions into in-progress per ingest hour, ns and lane."""
    return (parsed.filter((F.col("event_type") == "ticket_transition") & (norm_status() == "in progress"))
            .groupBy(bucket(F.col("ts_ingest"), "hour").alias("t_hour"), "ns",
                     F.col("source").alias("lane"))
            .agg(F.count(F.lit(1)).alias("c")))


def fact_events_rollup(counts: DataFrame, grain: str = "hour") -> DataFrame:
    """Minute counts re-summed to hour or day grain."""
    return (counts.groupBy(bucket(F.col("t_min"), grain).alias("t"), "ns", "event_type", "op", "lane")
            .agg(F.sum("c").cast("long").alias("c")))


def fact_errors_minute(parsed: DataFrame) -> DataFrame:
    """Events, error-or-warn events and their share per ingest minute and ns."""
    out = (parsed.groupBy(bucket(F.col("ts_ingest"), "minute").alias("t_min"), "ns")
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("severity").isin("error", "warn")).alias("errors")))
    return out.withColumn("error_share", F.col("errors") / F.col("events"))


def fact_orders_per_minute(parsed: DataFrame) -> DataFrame:
    """Creates, updates and deletes of orders per ingest minute and ns."""
    return (parsed.filter(F.col("event_type") == "order")
            .groupBy(bucket(F.col("ts_ingest"), "minute").alias("t_min"), "ns")
            .agg(F.count_if(F.col("op") == "c").alias("creates"),
                 F.count_if(F.col("op") == "u").alias("updates"),
                 F.count_if(F.col("op") == "d").alias("deletes")))


def fact_ticket_resolution_time(parsed: DataFrame) -> DataFrame:
    """Median minutes from a ticket's first open to its first later done.

    Two aggregations, no window: the first finds each ticket's first open,
    the second (after a join on the ticket) its first done at or after it.
    Both aggregate partially on the map side, so one very busy ticket does not
    pile its raw events into one task.
    """
    tickets = parsed.filter(F.col("event_type") == "ticket_transition").select(
        "ns", "event_id", "ts_event", norm_status().alias("st"))
    opened = (tickets.filter(F.col("st") == "open").groupBy("ns", "event_id")
              .agg(F.min("ts_event").alias("opened")))
    done = (tickets.filter(F.col("st") == "done").join(opened, ["ns", "event_id"])
            .filter(F.col("ts_event") >= F.col("opened"))
            .groupBy("ns", "event_id", "opened").agg(F.min("ts_event").alias("done")))
    # The median (mean of the two middle values for an even count) is read by
    # exact rank selection over a histogram of durations, so a namespace with
    # very many tickets is never held in one task.
    hist = reliable_checkpoint(
        done.groupBy("ns", (F.unix_micros("done") - F.unix_micros("opened")).alias("us"))
            .agg(F.count(F.lit(1)).alias("c")))
    totals = hist.groupBy("ns").agg(F.sum("c").alias("tickets"))
    targets = (totals.select("ns", F.lit("lo").alias("name"), F.expr("div(tickets - 1, 2)").alias("rank"))
               .unionByName(totals.select("ns", F.lit("hi").alias("name"), F.expr("div(tickets, 2)").alias("rank"))))
    middle = rank_select(hist, ["ns"], targets, "us", "c").groupBy("ns").agg(
        (F.sum("us") / F.lit(2.0) / F.lit(60_000_000.0)).alias("median_minutes"))
    return totals.join(middle, "ns").select("ns", F.col("tickets").cast("long"), "median_minutes")


ENTITY_COLUMNS = ["ns", "event_id", "ts_event", "ts_ingest", "event_type", "op", "status", "message"]


def entity_latest_rows(parsed: DataFrame, keep_deletes: bool = True) -> DataFrame:
    """Newest row per ``(ns, event_id)`` by event time.

    Ties break on ingest time, then on the record key.  ``max_by`` is an
    ordinary aggregate with a map-side partial step, so even an entity that
    holds a large share of all events is reduced before the shuffle, and the
    result is a commutative merge: the newest of the newest of two batches is
    the newest overall.
    """
    order = F.struct("ts_event", "ts_ingest", "topic", "kafka_partition", "kafka_offset")
    row = F.struct(*[c for c in ENTITY_COLUMNS if c not in ("ns", "event_id")],
                   "topic", "kafka_partition", "kafka_offset")
    latest = (parsed.groupBy("ns", "event_id")
              .agg(F.max_by(row, order).alias("r"))
              .select("ns", "event_id", "r.*"))
    return latest if keep_deletes else latest.filter(F.col("op") != "d")


def entity_last_value(parsed: DataFrame) -> DataFrame:
    """Current state of each entity; entities whose newest event is a delete are left out."""
    return entity_latest_rows(parsed, keep_deletes=False).select(*ENTITY_COLUMNS)


def surprisal_scores(parsed: DataFrame, as_of: Column, window_hours: int = 24) -> DataFrame:
    """Rarity ``-log2(count / total)`` per (ns, event_type, op, status).

    Counted over ingest times in ``(as_of - window, as_of]``.  The total is a
    scalar subquery, so no row is pulled to the driver.
    """
    lo = as_of - F.expr(f"INTERVAL {window_hours} HOURS")
    recent = parsed.filter((F.col("ts_ingest") > lo) & (F.col("ts_ingest") <= as_of))
    total = recent.select(F.count(F.lit(1))).scalar()
    keys = ["ns", "event_type", "op", "status"]
    return (recent.groupBy(*keys).agg(F.count(F.lit(1)).alias("__c"))
            .select(*keys, as_of.cast("timestamp").alias("asof_ts"),
                    (-F.log2(F.col("__c") / total)).alias("surprisal")))


def daily_surprisal_scores(parsed: DataFrame) -> DataFrame:
    """The scores that ``surprisal_scores`` gives at every midnight (UTC) with events in the 24 hours before, in one pass."""
    day = F.expr("INTERVAL 1 DAY")
    midnight = F.date_trunc("day", F.col("ts_ingest") - F.expr("INTERVAL 1 MICROSECOND")) + day
    keys = ["ns", "event_type", "op", "status"]
    counted = parsed.groupBy(midnight.alias("asof_ts"), *keys).agg(F.count(F.lit(1)).alias("__c"))
    totals = counted.groupBy("asof_ts").agg(F.sum("__c").alias("__n"))
    return counted.join(totals, "asof_ts").select(*keys, "asof_ts", (-F.log2(F.col("__c") / F.col("__n"))).alias("surprisal"))


def event_entropy(counts: DataFrame, grain: str = "hour") -> DataFrame:
    """Shannon entropy (bits) of the (event_type, op) mix per bucket and ns."""
    mix = (counts.groupBy(bucket(F.col("t_min"), grain).alias("t"), "ns", "event_type", "op")
           .agg(F.sum("c").alias("__c")))
    total = F.sum("__c").over(Window.partitionBy("t", "ns"))
    with_p = mix.select("t", "ns", "__c", (F.col("__c") / total).alias("__p"))
    return (with_p.groupBy("t", "ns")
            .agg(F.sum("__c").cast("long").alias("events"),
                 (-F.sum(F.col("__p") * F.log2(F.col("__p"))) + F.lit(0.0)).alias("entropy_bits")))


def tag_lane(df: DataFrame, lane: str) -> DataFrame:
    """A per-lane fact with its lane id added to the key."""
    return df.withColumn("lane", F.lit(lane))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name (per-lane parsed tables or tagged facts)."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def merged_counts(per_lane: dict[str, DataFrame]) -> DataFrame:
    """Global minute counts from per-lane count tables: tag, union, and sum equal keys."""
    tagged = union_all([tag_lane(df, lane) for lane, df in per_lane.items()])
    return tagged.groupBy("t_min", "ns", "event_type", "op", "lane").agg(F.sum("c").cast("long").alias("c"))
