"""Time-series features: aligned series, lags and leads, correlations, anomalies.

Offsets are in time, not in rows: a lag of 5 minutes reads the bucket five
minutes earlier, which is 0 when that bucket had no events.  Offsets are
equi-joins on a shifted bucket of aggregated series, so no window sorts all
buckets of a busy key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .asof import previous_value
from .dims import with_canonical_dims
from .facts import bucket, norm_status
from .views import alert_rows

SERIES = ("errors", "alerts", "incidents", "deploys", "tickets")


def grain_bucket(ts: Column, grain_minutes: int) -> Column:
    """Start of the ``grain_minutes`` bucket (aligned to the epoch) holding ``ts``."""
    secs = grain_minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(secs)) * F.lit(secs))


def series_flags(parsed: DataFrame) -> DataFrame:
    """Per event: one 0/1 column per aligned series."""
    by_type = F.lower(F.col("event_type")).isin("alert", "incident")
    vendor = (F.col("source").isin("splunk", "dynatrace") | F.col("source").startswith("splunk_")
              | F.col("source").startswith("dynatrace_")) & F.col("severity").isin("warn", "error", "critical")
    return parsed.select(
        "*",
        (F.col("severity") == "error").cast("int").alias("errors"),
        (by_type | vendor).cast("int").alias("alerts"),
        (F.col("event_type") == "incident").cast("int").alias("incidents"),
        (F.col("event_type") == "deploy").cast("int").alias("deploys"),
        (F.col("event_type") == "ticket_transition").cast("int").alias("tickets"),
    )


def series_counts(parsed: DataFrame, grain_minutes: int, keys: list[str] = ()) -> DataFrame:
    flags = series_flags(parsed)
    return (flags.groupBy(*keys, grain_bucket(F.col("ts_event"), grain_minutes).alias("t"))
            .agg(F.count(F.lit(1)).alias("events"),
                 *[F.sum(s).cast("long").alias(s) for s in SERIES]))


def time_spine(lo: Column, hi: Column, bounds: DataFrame, grain_minutes: int) -> DataFrame:
    """Every ``grain_minutes`` bucket start from ``lo`` to ``hi`` (both aligned buckets).

    Built in two levels so that no single task generates a long spine: the
    days of the range come from one small row, are spread over the cluster,
    and each day then generates its own buckets.
    """
    secs = grain_minutes * 60
    lo_s, hi_s = F.unix_seconds(lo), F.unix_seconds(hi)
    days = bounds.select(lo_s.alias("__lo"), hi_s.alias("__hi"),
                         F.explode(F.sequence(F.floor(lo_s / 86400), F.floor(hi_s / 86400))).alias("__day"))
    days = days.repartition(max(1, days.sparkSession.sparkContext.defaultParallelism))
    first = F.greatest(F.ceil(F.col("__day") * 86400 / F.lit(secs)) * secs, F.col("__lo"))
    last = F.least(F.floor((F.col("__day") * 86400 + 86399) / F.lit(secs)) * secs, F.col("__hi"))
    buckets = days.select(F.explode(F.when(first <= last, F.sequence(first, last, F.lit(secs).cast("long"))))
                          .alias("__s"))
    return buckets.select(F.timestamp_seconds("__s").alias("t"))


def align_series(parsed: DataFrame, grain_minutes: int = 5, start=None, end=None) -> DataFrame:
    """One row per bucket from ``start`` to ``end``, every series a zero-filled column.

    Open ends default to the first and last event buckets.  The spine's
    length is the time span over the grain, independent of data volume, and
    it is generated day by day in parallel (see :func:`time_spine`), then
    left-joined to the per-bucket counts.
    """
    counts = series_counts(parsed, grain_minutes)
    bounds = counts.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    lo = grain_bucket(start, grain_minutes) if start is not None else F.col("lo")
    hi = grain_bucket(end, grain_minutes) if end is not None else F.col("hi")
    spine = time_spine(lo, hi, bounds, grain_minutes)
    return (spine.join(counts, "t", "left")
            .select("t", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in SERIES]))


def lag_lead_features(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per (service, minute) with events: errors 5 min before, deploys 15 min
    before and ticket events 30 min after."""
    per_min = series_counts(with_canonical_dims(parsed, aliases), 1, ["service"])
    base = per_min.select("service", "t")

    def shifted(col: str, minutes: int, name: str) -> DataFrame:
        # The count of minute u is the feature of minute u - minutes.
        return per_min.select("service", (F.col("t") - F.make_dt_interval(mins=F.lit(minutes))).alias("t"),
                              F.col(col).alias(name))

    out = (base.join(shifted("errors", -5, "errors_m5"), ["service", "t"], "left")
               .join(shifted("deploys", -15, "deploys_m15"), ["service", "t"], "left")
               .join(shifted("tickets", 30, "tickets_p30"), ["service", "t"], "left"))
    return out.select("service", "t", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                         for c in ("errors_m5", "deploys_m15", "tickets_p30")])


def lag_correlation(aligned: DataFrame, a: str, b: str, lags=range(-12, 13), grain_minutes: int = 5) -> DataFrame:
    """Pearson correlation of ``a(t)`` and ``b(t + lag)`` for each lag.

    Lags without pairs have ``n = 0``.  NULL when either side is constant over the pairs (instead of an error).
    Each lag is one group of an algebraic aggregate, so partial aggregation
    keeps the shuffle tiny.
    """
    lag_values = F.array(*[F.lit(int(x)) for x in lags])
    x = aligned.select(F.col("t"), F.col(a).cast("double").alias("__a"), F.explode(lag_values).alias("lag"))
    x = x.withColumn("__tb", F.col("t") + F.make_dt_interval(mins=F.col("lag") * grain_minutes))
    y = aligned.select(F.col("t").alias("__tb"), F.col(b).cast("double").alias("__b"))
    pairs = x.join(y, "__tb")
    denom = F.stddev_pop("__a") * F.stddev_pop("__b")
    found = (pairs.groupBy("lag")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.try_divide(F.covar_pop("__a", "__b"), F.when(denom > 0, denom)).alias("pearson"))
            )
    every = aligned.sparkSession.createDataFrame([(int(x),) for x in lags], "lag int")
    return every.join(found, "lag", "left").select("lag", F.coalesce("n", F.lit(0)).alias("n"), "pearson")


def fact_ticket_changes(parsed: DataFrame) -> DataFrame:
    """Ticket events that move into in-progress from a different (or no) status."""
    tickets = parsed.filter(F.col("event_type") == "ticket_transition") \
                    .select("ns", "event_id", "ts_event", "ts_ingest", "topic", "kafka_partition",
                            "kafka_offset", norm_status().alias("st"))
    order = ["ts_event", "ts_ingest", "topic", "kafka_partition", "kafka_offset"]
    with_prev = previous_value(tickets, ["event_id"], order, "st", "prev_st", "ts_event")
    moves = with_prev.filter((F.col("st") == "in progress")
                             & (F.col("prev_st").isNull() | (F.col("prev_st") != F.col("st"))))
    return moves.groupBy(bucket(F.col("ts_event"), "hour").alias("t_hour"), "ns") \
                .agg(F.count(F.lit(1)).alias("moves"))


def volume_anomalies(counts: DataFrame, trailing: int = 24, z: float = 3.0) -> DataFrame:
    """Hourly volume z-score against the ``trailing`` earlier hours of the same ns.

    Missing hours between a namespace's first and last bucket count as 0.
    The window is partitioned by namespace over hourly buckets, so its size
    is bounded by the time span, not by the number of events.
    """
    hourly = counts.groupBy("ns", bucket(F.col("t_min"), "hour").alias("t")) \
                   .agg(F.sum("c").cast("long").alias("volume"))
    span = hourly.groupBy("ns").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    spine = span.select("ns", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("t"))
    filled = spine.join(hourly, ["ns", "t"], "left").withColumn("volume", F.coalesce("volume", F.lit(0)))
    w = Window.partitionBy("ns").orderBy("t").rowsBetween(-trailing, -1)
    stats = filled.select("ns", "t", "volume",
                          F.avg("volume").over(w).alias("__mean"),
                          F.stddev_samp("volume").over(w).alias("__sd"),
                          F.count("volume").over(w).alias("__k"))
    zscore = F.when((F.col("__k") >= 2) & (F.col("__sd") > 0),
                    (F.col("volume") - F.col("__mean")) / F.col("__sd"))
    return stats.select("ns", "t", "volume", zscore.alias("zscore"),
                        (F.abs(zscore) >= F.lit(z)).alias("anomaly"))
