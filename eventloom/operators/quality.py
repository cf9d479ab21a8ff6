"""Data-quality checks.

Every check returns rows of ``(check, subject, observed, threshold, passed)``
so that results of different checks union into one report table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import QA_COLUMNS


def _row(check: str, subject, observed: Column, threshold, passed: Column) -> list[Column]:
    subj = subject if isinstance(subject, Column) else F.lit(subject)
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return [F.lit(check).alias("check"), subj.cast("string").alias("subject"),
            observed.cast("double").alias("observed"), thr.cast("double").alias("threshold"),
            passed.alias("passed")]


def qa_non_empty(fact: DataFrame, as_of: Column, subject: str = "fact_events_minute",
                 time_col: str = "t_min") -> DataFrame:
    """The fact has rows for the day of ``as_of``."""
    obs = F.count_if(F.to_date(time_col) == F.to_date(as_of))
    agg = fact.agg(obs.alias("o"))
    return agg.select(*_row("non_empty", subject, F.col("o"), 0, F.col("o") > 0))


def qa_dim_hygiene(fact: DataFrame, dims: list[str] = ("ns", "event_type", "op", "lane")) -> DataFrame:
    """Required dimensions are never empty or NULL."""
    agg = fact.agg(*[F.count_if(F.col(d).isNull() | (F.col(d) == "")).alias(d) for d in dims])
    long = agg.unpivot([], list(dims), "subject", "o")
    return long.select(*_row("dim_hygiene", F.col("subject"), F.col("o"), 0, F.col("o") == 0))


def qa_cardinality(fact: DataFrame, column: str = "ns", limit: int = 10_000) -> DataFrame:
    """Exact distinct count of a dimension stays under its limit."""
    agg = fact.agg(F.count_distinct(column).alias("o"))
    return agg.select(*_row("cardinality", column, F.col("o"), limit, F.col("o") < limit))


def qa_latency_cap(latency: DataFrame, limit_ms: int = 30_000) -> DataFrame:
    """Per lane, the largest p95 stays below ``limit_ms`` (use uncapped latency)."""
    agg = latency.groupBy("lane").agg(F.max("p95_ms").alias("o"))
    return agg.select(*_row("latency_cap", F.col("lane"), F.col("o"), limit_ms, F.col("o") < limit_ms))


def qa_drift(counts: DataFrame, as_of: Column, tolerance: float = 0.5, days: int = 7) -> DataFrame:
    """Per lane, events of the last ``days`` against the ``days`` before."""
    span = F.make_dt_interval(days=F.lit(days))
    t = F.col("t_min")
    cur = F.sum(F.when((t >= as_of - span) & (t < as_of), F.col("c")).otherwise(0))
    prev = F.sum(F.when((t >= as_of - span - span) & (t < as_of - span), F.col("c")).otherwise(0))
    agg = counts.groupBy("lane").agg(cur.alias("cur"), prev.alias("prev"))
    observed = F.when(F.col("prev") != 0, F.col("cur") / F.col("prev") - 1)
    passed = F.coalesce(F.abs(observed) <= F.lit(tolerance), F.lit(False))
    return agg.select(*_row("drift", F.col("lane"), observed, tolerance, passed))


def qa_late_events(parsed: DataFrame, max_lag_ms: int = 30_000) -> DataFrame:
    """Per lane: rows later than ``max_lag_ms`` and rows dated in the future."""
    lag = F.unix_millis("ts_ingest") - F.unix_millis("ts_event")
    agg = parsed.groupBy(F.col("source").alias("lane")).agg(
        F.count_if(lag > max_lag_ms).alias("late"), F.count_if(lag < 0).alias("future"))
    long = agg.unpivot(["lane"], ["late", "future"], "check", "o")
    return long.select(F.col("check"), F.col("lane").alias("subject"),
                       F.col("o").cast("double").alias("observed"), F.lit(0.0).alias("threshold"),
                       (F.col("o") == 0).alias("passed"))


def qa_ingest_reconcile(parsed: DataFrame, counts: DataFrame, as_of: Column, minutes: int = 10) -> DataFrame:
    """Per lane, parsed rows against fact totals over the last whole minutes.

    One aggregation over the union of both inputs (no join): each side adds
    to its own column, and lanes seen on either side get a row.
    """
    hi = F.date_trunc("minute", as_of)
    lo = hi - F.make_dt_interval(mins=F.lit(minutes))
    p = parsed.filter((F.col("ts_ingest") >= lo) & (F.col("ts_ingest") < hi)) \
              .select(F.col("source").alias("lane"), F.lit(1).cast("long").alias("obs"),
                      F.lit(0).cast("long").alias("thr"))
    c = counts.filter((F.col("t_min") >= lo) & (F.col("t_min") < hi)) \
              .select("lane", F.lit(0).cast("long").alias("obs"), F.col("c").cast("long").alias("thr"))
    lanes = parsed.select(F.col("source").alias("lane"), F.lit(0).cast("long").alias("obs"),
                          F.lit(0).cast("long").alias("thr")).distinct()
    agg = p.unionByName(c).unionByName(lanes).groupBy("lane").agg(F.sum("obs").alias("o"), F.sum("thr").alias("t"))
    return agg.select(*_row("reconcile", F.col("lane"), F.col("o"), F.col("t"), F.col("o") == F.col("t")))


def qa_snapshot_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between two tables of equal columns.

    ``side`` is ``missing`` (more often in ``expected``) or ``extra``; the row
    is JSON text with keys sorted, and ``n`` is the surplus count.  Both
    sides are counted per distinct row first, so the join sees one row per
    distinct value on each side.
    """
    cols = sorted(actual.columns)
    if sorted(expected.columns) != cols:
        raise ValueError("actual and expected must have the same columns")
    as_json = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    a = actual.groupBy(as_json.alias("row_json")).agg(F.count(F.lit(1)).alias("na"))
    e = expected.groupBy(as_json.alias("row_json")).agg(F.count(F.lit(1)).alias("ne"))
    both = a.join(e, "row_json", "full_outer").select(
        "row_json", F.coalesce("na", F.lit(0)).alias("na"), F.coalesce("ne", F.lit(0)).alias("ne"))
    diff = both.filter(F.col("na") != F.col("ne"))
    return diff.select(F.when(F.col("ne") > F.col("na"), F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
                       "row_json", F.abs(F.col("na") - F.col("ne")).cast("long").alias("n"))


def lane_error_budget(lags: DataFrame, limit_ms: int = 30_000, target: float = 0.95) -> DataFrame:
    """Per lane and hour, how fast late arrivals use up the share of them that ``target`` allows.

    ``lags`` has counts ``c`` per ``t_min``, ``lane`` and ``lag_ms``.  An event
    is slow from ``limit_ms`` on.  ``burn_rate`` looks at the last 24 hours (1:
    just what is allowed), ``budget_left`` at the last 720; both are NULL if
    these had no events.  Hours without events have a row as well.
    """
    hours = lags.groupBy("lane", F.date_trunc("hour", "t_min").alias("t_hour")).agg(
        F.sum("c").alias("events"), F.sum(F.when(F.col("lag_ms") >= limit_ms, F.col("c")).otherwise(0)).alias("slow"))
    spine = hours.groupBy("lane").agg(F.min("t_hour").alias("a"), F.max("t_hour").alias("b")).select(
        "lane", F.explode(F.sequence("a", "b", F.expr("interval 1 hour"))).alias("t_hour"))
    every = spine.join(hours, ["lane", "t_hour"], "left").fillna(0, ["events", "slow"])

    def used(n: int) -> Column:
        last = Window.partitionBy("lane").orderBy("t_hour").rowsBetween(1 - n, Window.currentRow)
        events = F.sum("events").over(last)
        return F.when(events > 0, F.sum("slow").over(last) / events / (1 - target))

    return every.select("lane", "t_hour", "events", "slow", used(24).alias("burn_rate"), (1 - used(720)).alias("budget_left"))


def report(*checks: DataFrame) -> DataFrame:
    out = checks[0].select(*QA_COLUMNS)
    for c in checks[1:]:
        out = out.unionByName(c.select(*QA_COLUMNS))
    return out
