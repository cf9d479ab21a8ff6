"""Backfills and snapshots of facts stored as plain Parquet folders, partitioned by date.

Backfills replace whole date partitions with Spark's overwrite.  Merging and
expiring the tables of an event store is in :mod:`eventloom.store`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import has_files
from .specs import FactSpec


def compact_additive(deltas: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Sum rows that share a key (idempotent: compacting twice changes nothing)."""
    return deltas.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def write_fact_by_day(fact: DataFrame, path: str, time_col: str = "t_min") -> None:
    """Replace the day partitions present in ``fact``."""
    (fact.withColumn("d", F.to_date(time_col)).repartitionByRange("d", time_col)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("d").parquet(path))


def backfill_window(spark: SparkSession, rebuilt: DataFrame, path: str, start_day: dt.date,
                    end_day: dt.date, time_col: str = "t_min") -> None:
    """Replace the stored days ``start_day..end_day`` of a fact with ``rebuilt``.

    Days with rebuilt rows are replaced through dynamic partition overwrite;
    days of the range that end empty are overwritten with an empty partition,
    so stale rows never survive.  Days outside the range are untouched, and
    re-running gives the same table.
    """
    in_range = rebuilt.filter(F.to_date(time_col).between(F.lit(start_day), F.lit(end_day)))
    in_range = in_range.persist()
    try:
        write_fact_by_day(in_range, path, time_col)
        present = {r[0] for r in in_range.select(F.to_date(time_col)).distinct().collect()}
        day = start_day
        empty = in_range.limit(0)
        while day <= end_day:
            part = f"{path.rstrip('/')}/d={day.isoformat()}"
            if day not in present and has_files(spark, part):
                empty.write.mode("overwrite").parquet(part)
            day += dt.timedelta(days=1)
    finally:
        in_range.unpersist()


def backfill_full(spark: SparkSession, rebuilt: DataFrame, path: str, spec: FactSpec,
                  time_col: str = "t_min") -> None:
    """Empty a fact and write it again from all parsed events, if its spec allows it."""
    if not spec.backfill_allowed:
        raise PermissionError(f"the spec of {spec.name} does not allow a full backfill")
    (rebuilt.withColumn("d", F.to_date(time_col)).repartitionByRange("d", time_col)
        .write.mode("overwrite").partitionBy("d").parquet(path))


def save_snapshot(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)

