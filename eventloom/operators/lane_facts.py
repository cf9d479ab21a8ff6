"""Facts that lanes ask for in the registry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from . import facts

#: Name in the registry -> how the fact is built from events, and its time column.
KNOWN = {
    "fact_events_minute": (facts.fact_events_minute, "t_min"),
    "fact_latency_minute": (facts.fact_latency_minute, "t_min"),
    "fact_order_failures_minute": (facts.fact_order_failures_minute, "t_min"),
    "fact_jira_start_hour": (facts.fact_jira_start_hour, "t_hour"),
}


def build_lane_facts(parsed: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Write each known fact under ``out``, by lane, from the events of those topics whose entry names it.

    One row per lane and fact asked for: ``fact_rows`` and the first and last
    time bucket.  A fact without events has no rows; of an unknown one nothing
    is known.
    """
    asked = (registry.filter("enabled").select("topic", "lane", F.explode("facts").alias("fact")).filter("fact is not null").distinct())
    held = []
    for name, (build, time) in KNOWN.items():
        topics = asked.filter(F.col("fact") == name).select("topic")
        fact, path = build(parsed.join(bounded_broadcast(topics), "topic", "left_semi")), f"{out}/{name}"
        fact.repartition("lane", F.to_date(time)).write.partitionBy("lane").parquet(path)
        stored = parsed.sparkSession.read.schema(fact.schema).parquet(path)
        held.append(stored.groupBy("lane").agg(F.count(F.lit(1)).alias("n"), F.min(time).alias("first_t"), F.max(time).alias("last_t"))
                    .withColumn("fact", F.lit(name)))
    rows = reduce(DataFrame.unionByName, held)
    known = F.col("fact").isin(list(KNOWN))
    return (asked.select("lane", "fact").distinct().join(rows, ["lane", "fact"], "left")
            .select("lane", "fact", F.when(known, F.coalesce("n", F.lit(0))).alias("fact_rows"), "first_t", "last_t"))
