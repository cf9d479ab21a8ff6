"""Jobs that keep an event store: daily loads, upkeep of its files, and what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cutover, lane_facts, publishing
from ..session import shared_dir
from ..sources import landing
from ..sources.raw import jsonl_stream, lines_to_raw, parquet_lane_stream
from ..store import EventStore
from ..streaming import lanes
from ..tables import Tables
from .context import JobContext


def daily_report(store: EventStore) -> DataFrame:
    """Per arrival date and lane: raw rows received, records stored and rejected, and how many event dates they reach."""
    records = store.read("records").groupBy(F.to_date("ts_ingest").alias("load_date"), F.col("source").alias("lane")).agg(
        F.count_if(~F.col("rejected")).alias("stored"), F.count_if("rejected").alias("rejected"),
        F.count_distinct(F.when(~F.col("rejected"), F.to_date("ts_event"))).alias("event_dates"))
    received = store.arrivals().select(F.col("d").alias("load_date"), "lane", "received")
    return received.join(records, ["load_date", "lane"], "left").select(
        "load_date", "lane", "received", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stored", "rejected", "event_dates")])


def arrivals_by_day(spark: SparkSession, raw: DataFrame) -> list[DataFrame]:
    """The raw records of each UTC date of arrival, in date order, each read from files of its own."""
    path = shared_dir(spark, "arrivals")
    dated = raw.withColumn("day", F.to_date("ts_ingest"))
    dated.write.mode("append").partitionBy("day").parquet(path)
    stored = spark.read.schema(dated.schema).parquet(path)
    days = stored.select("day").filter("day is not null").distinct().orderBy("day").collect()
    return [stored.filter(F.col("day") == F.lit(day)).select(*raw.columns) for (day,) in days]


def load_lanes_daily(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load the arrivals of each UTC date into one event store, in date order, and report what each load held.

    A load adds what the store doesn't have yet: run again it changes nothing,
    and late events join those of their date that are stored already.  The
    records are first dealt to one folder for each date, copies included, so
    that a load reads its own date and not the whole table.
    """
    tables = JobContext(spark, tables_dir).tables
    registry, store = tables.lane_registry(), EventStore(spark, out or shared_dir(spark, "daily"))
    for arrived in arrivals_by_day(spark, tables.lane_messages()):
        store.load(arrived, registry)
    return daily_report(store)


def store_contents(store: EventStore) -> DataFrame:
    """Rows per table and lane, and the events that these rows stand for."""
    events, counts, lags = store.parsed(), store.read("counts"), store.read("lags")
    one = F.lit(1)
    per_table = [events.groupBy(F.lit("parsed").alias("table_name"), F.col("source").alias("lane")).agg(F.count(one).alias("rows_after"), F.count(one).alias("events")),
                 counts.groupBy(F.lit("counts").alias("table_name"), "lane").agg(F.count(one).alias("rows_after"), F.sum("c").alias("events")),
                 lags.groupBy(F.lit("lags").alias("table_name"), "lane").agg(F.count(one).alias("rows_after"), F.sum("c").alias("events"))]
    return per_table[0].unionByName(per_table[1]).unionByName(per_table[2])


def compact_event_store(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Run the lane streams over landed records in several micro-batches, merge what they stored, and report the merged tables.

    The landing has a file or more for each arrival date; a micro-batch takes
    about one of ``batches`` equal shares of them.
    """
    tables = JobContext(spark, tables_dir).tables
    landed, root = shared_dir(spark, "landed"), shared_dir(spark, "lane-streams")
    landing.append_new_records(spark, tables.lane_messages(), landed)
    files = len(spark.read.parquet(landed).inputFiles()) if not tables.lane_messages().isEmpty() else 0
    lanes.run_until_caught_up(lanes.start_lane_streams(
        spark, lambda topic: parquet_lane_stream(spark, landed, max(1, -(-files // batches))), tables.lane_registry(), root))
    store = EventStore(spark, root)
    store.compact()
    return store_contents(store)


def feed_json_lines(spark: SparkSession, folders: dict[str, str], registry: DataFrame, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream JSON-lines files into the lanes and count the accepted lines.

    ``folders`` has the folder of files for each topic to feed.  The event store
    and the progress of the streams are under ``root``: another run goes on with
    files that came in since.
    """
    fed = registry.filter(F.col("topic").isin(list(folders)))
    lanes.run_until_caught_up(lanes.start_lane_streams(
        spark, lambda topic: jsonl_stream(spark, folders[topic], topic, max_files_per_trigger), fed, root, to_raw=lines_to_raw))
    return EventStore(spark, root).count_deltas().groupBy("lane", "ns", "event_type", "op").agg(F.sum("c").alias("c"))


def build_lane_facts(spark: SparkSession, tables_dir: str | Tables, out: str | None = None) -> DataFrame:
    """Build for each lane the facts its registry entries ask for, store them by lane, and report what each holds."""
    ctx = JobContext(spark, tables_dir)
    return lane_facts.build_lane_facts(ctx.parsed, ctx.tables.lane_registry(), out or shared_dir(spark, "lane-facts"))


def publish_checked_facts(spark: SparkSession, tables_dir: str | Tables, out: str | None = None, max_ns: int = 10_000, limit_ms: int = 30_000) -> DataFrame:
    """Publish minute counts and latency of those lanes and dates that pass their quality gates, and report the gates.

    Dashboards read the event store at ``out``.  A date that fails keeps there
    what an earlier run published of it.
    """
    ctx = JobContext(spark, tables_dir)
    return publishing.publish(EventStore(spark, out or shared_dir(spark, "published")), ctx.parsed, ctx.tables.lane_registry(), max_ns, limit_ms)


def merge_lane_versions(spark: SparkSession, tables_dir: str | Tables, out: str | None = None) -> DataFrame:
    """One history of the events of a lane that moves to a new version, each event from the newest version that has it.

    Loads into the same ``out`` add up: later records of either version find their place.
    """
    tables, store = JobContext(spark, tables_dir).tables, EventStore(spark, out or shared_dir(spark, "history"))
    store.load(tables.lane_messages("cutover_messages"), tables.lane_registry())
    cutover.update_history(store)
    return store.read("history").select(
        "topic", F.col("kafka_partition").cast("long").alias("kafka_partition"), "kafka_offset", "lane", "version", "ts_event", "ts_ingest",
        "event_type", "ns", "event_id", "severity", "op", "status", "message", "payload_json")
