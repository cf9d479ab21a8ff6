"""Declarative fact specs and the generic fact builder.

A spec names the fact's bucket, time column, group keys, measures (Spark SQL
aggregate expressions), include/exclude filters (Spark SQL predicates),
optional joins to dimension tables, a severity mapping, retention and whether
a full backfill is allowed.  ``build_fact`` turns a spec into one
``filter -> join -> groupBy().agg()`` plan, so Catalyst optimises a
spec-built fact exactly like a hand-written one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from .facts import bucket


@dataclass(frozen=True)
class FactSpec:
    name: str
    keys: tuple[str, ...]
    measures: dict[str, str]
    bucket: str = "minute"
    time_column: str = "ts_ingest"
    bucket_column: str = "t_min"
    include: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()
    severity_map: dict[str, str] = field(default_factory=dict)
    ttl_days: int | None = None
    backfill_allowed: bool = True
    ns_cardinality_max: int | None = None


# The minute-count fact, stated as a spec.
EVENTS_MINUTE = FactSpec(
    name="fact_events_minute",
    keys=("ns", "event_type", "op", "source AS lane"),
    measures={"c": "count(1)"},
    ttl_days=365,
    ns_cardinality_max=10_000,
)

# How long the dates of each stored table are kept.
RETENTION = {"records": "90 days", "counts": "365 days", "lags": "180 days", "ticket_starts": "2 years"}


def build_fact(parsed: DataFrame, spec: FactSpec, joins: list[tuple[DataFrame, list[str], str]] = ()) -> DataFrame:
    """Build a fact from its spec.

    ``joins`` are ``(dimension, keys, how)``; dimensions are broadcast after a
    size check.  A non-empty ``severity_map`` rewrites ``severity`` before
    filtering and grouping; unmapped values pass through.
    """
    df = parsed
    if spec.severity_map:
        mapping = F.create_map(*[F.lit(x) for kv in spec.severity_map.items() for x in kv])
        df = df.withColumn("severity", F.coalesce(F.try_element_at(mapping, F.col("severity")), F.col("severity")))
    for cond in spec.include:
        df = df.filter(F.expr(cond))
    for cond in spec.exclude:
        df = df.filter(~F.expr(cond))
    for dim, keys, how in joins:
        df = df.join(bounded_broadcast(dim), list(keys), how)
    group = [bucket(F.col(spec.time_column), spec.bucket).alias(spec.bucket_column)]
    group += [F.expr(k) for k in spec.keys]
    return df.groupBy(*group).agg(*[F.expr(expr).alias(name) for name, expr in spec.measures.items()])
