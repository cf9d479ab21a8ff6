"""Shared inputs of the jobs: decoded events and the minute facts, read from an event store.

A deployment names its store, ``Tables(spark, folder, store="/warehouse/events")``,
and passes that instead of the folder; it decides when arrivals are loaded.
Without one, the session keeps a store of its own in the cluster's shared
folder.  It is brought up to date whenever the raw table has changed, so each
record is decoded once however many jobs read it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode, facts
from ..operators.panels import ts
from ..schema import COUNT_COLUMNS, PARSED_COLUMNS
from ..session import shared_dir
from ..store import EventStore
from ..tables import Tables

#: (application, folder of the tables) -> the store of this session and the state of the raw files that it has.
_OWN: dict[tuple[str, str], tuple[str, int | None]] = {}


def session_store(spark: SparkSession, tables: Tables) -> EventStore:
    key = spark.sparkContext.applicationId, tables.root
    root, loaded = _OWN.get(key, (None, None))
    store, state = EventStore(spark, root or shared_dir(spark, "events")), tables.state("lane_messages", "lane_registry")
    if state != loaded:
        store.load(tables.lane_messages(), tables.lane_registry())
        _OWN[key] = store.root, state
    return store


class JobContext:
    def __init__(self, spark: SparkSession, tables: str | Tables):
        self.spark = spark
        self.tables = tables if isinstance(tables, Tables) else Tables(spark, tables)

    @cached_property
    def store(self) -> EventStore:
        return EventStore(self.spark, self.tables.store) if self.tables.store else session_store(self.spark, self.tables)

    @property
    def decoded(self) -> DataFrame:
        """The raw records decoded anew, in one lazy plan from the scan on."""
        return decode.decode_records(self.tables.lane_messages(), self.tables.lane_registry())

    @property
    def parsed(self) -> DataFrame:
        return self.store.parsed().select(*PARSED_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        return self.store.rejects()

    @property
    def counts(self) -> DataFrame:
        """One row per minute, namespace, type, op and lane."""
        return self.store.counts().select(*COUNT_COLUMNS)

    @property
    def count_deltas(self) -> DataFrame:
        """Counts that readers add up themselves, with the date ``d`` of the minute to prune on."""
        return self.store.count_deltas()

    def latency(self, cap_ms: int | None = facts.DEFAULT_CAP_MS) -> DataFrame:
        """Lag percentiles from the stored histograms, or from the events for lags above their cap."""
        if cap_ms is not None and cap_ms <= facts.DEFAULT_CAP_MS:
            return self.store.latency(cap_ms)
        return facts.fact_latency_minute(self.parsed, cap_ms)

    def watermark(self) -> Column:
        """Latest ingest time of the raw records: the data's own "now".

        A scalar subquery, evaluated by Spark once per query; jobs use it as
        the default ``as_of`` so that look-back panels cover the newest data.
        """
        return self.tables.lane_messages().select(F.max("ts_ingest")).scalar()

    def as_of(self, as_of=None) -> Column:
        return self.watermark() if as_of is None else ts(as_of)
