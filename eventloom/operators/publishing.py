"""Daily facts that readers see only once the events of the day pass their checks."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from ..session import reliable_checkpoint
from . import facts

#: Events that lack one of these can't be placed in a panel and are held back.
REQUIRED = ("ns", "event_type", "op")


def is_held() -> Column:
    return F.array_contains(F.array(*REQUIRED), "")


def daily_gates(parsed: DataFrame, registry: DataFrame, max_ns: int = 10_000, limit_ms: int = 30_000) -> DataFrame:
    """Per enabled lane and arrival date: ``events``, those ``held`` back, the ``failed`` gates and whether the day can be ``published``.

    ``non_empty`` wants events, ``cardinality`` fewer than ``max_ns``
    namespaces, and ``latency_cap`` a 95th-percentile lag below ``limit_ms``.
    For the last one no lag is sorted: the percentile is below the limit if
    more than 95 % of the lags are.
    """
    lag, held = facts.lag_ms(F.col("ts_ingest"), F.col("ts_event")), F.col("__held")
    by_ns = (parsed.withColumn("__held", is_held()).groupBy(F.col("source").alias("lane"), F.to_date("ts_ingest").alias("d"), "ns")
             .agg(F.count_if(~held).alias("events"), F.count_if(held).alias("held"), F.count_if(~held & (lag >= 0)).alias("lags"),
                  F.count_if(~held & (lag >= 0) & (lag < limit_ms)).alias("fast")))
    sums = [F.sum(c).alias(c) for c in ("events", "held", "lags", "fast")]
    by_day = reliable_checkpoint(by_ns.groupBy("lane", "d").agg(*sums, F.count_if(F.col("events") > 0).alias("namespaces")))
    first, last = by_day.agg(F.min("d"), F.max("d")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 day")))
    every = registry.filter("enabled").select("lane").distinct().select("lane", days.alias("d"))
    gates = {"cardinality": F.col("namespaces") >= max_ns,
             "latency_cap": (F.col("lags") > 0) & (F.col("fast") <= F.expr("lags * 95 div 100")),
             "non_empty": F.col("events") == 0}
    failed = F.array_compact(F.array(*[F.when(fails, F.lit(gate)) for gate, fails in gates.items()]))
    return (every.join(by_day, ["lane", "d"], "left").fillna(0, ["events", "held", "lags", "fast", "namespaces"])
            .select("lane", "d", "events", "held", failed.alias("failed")).withColumn("published", F.size("failed") == 0))


def publish(store, parsed: DataFrame, registry: DataFrame, max_ns: int = 10_000, limit_ms: int = 30_000) -> DataFrame:
    """Put minute counts and lags of the days that pass into ``store``, in place of what it had of them, and return the gates.

    Days that fail keep what was published before.  Readers of the store see
    the change at once.  Held events of all days are in the table ``held``.
    """
    report = reliable_checkpoint(daily_gates(parsed, registry, max_ns, limit_ms))
    # one row for each lane and date, as many as the store has folders
    checked = {(r["lane"], str(r["d"])): r["published"] for r in report.select("lane", "d", "published").collect()}
    if not checked:
        return report

    def replaced(table: str) -> list[str]:
        out = []
        for f in store.folders(table):
            lane, d = (unquote(part.split("=", 1)[1]) for part in f["folder"].split("/")[-2:])
            if checked.get((lane, d)) or (table == "held" and (lane, d) in checked):
                out.append(f["folder"])
        return out

    placed = parsed.withColumn("lane", F.col("source")).withColumn("d", F.to_date("ts_ingest"))
    good = placed.join(bounded_broadcast(report.filter("published").select("lane", "d")), ["lane", "d"], "left_semi").filter(~is_held())
    store.commit(store.new_attempt("published"), {
        "counts": facts.fact_events_minute(good).withColumn("d", F.to_date("t_min")),
        "lags": facts.latency_histogram(good).withColumn("d", F.to_date("t_min")),
        "held": placed.filter(is_held()),
    }, [folder for table in ("counts", "lags", "held") for folder in replaced(table)])
    return report
