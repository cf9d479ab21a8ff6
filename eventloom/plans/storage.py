"""Jobs that write tables: ingestion, landing, exports, maintenance, CDC.

Each job writes into a fresh folder under the session's shared checkpoint
directory (``spark.checkpoint.dir``), so it is visible to every executor and
survives executor loss, and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import facts, maintenance, panels, quality, specs
from ..schema import COUNT_COLUMNS, EVENT_VIEW_COLUMNS, LATENCY_KEYS, PARSED_COLUMNS
from ..session import has_files, shared_dir
from ..sources import cdc, landing, sinks
from ..store import EventStore
from ..tables import Tables
from .context import JobContext
from .streams import run_streams


def ingest_lanes_batch(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decode every lane into an event store, by event date, and quarantine rejects.

    Loads into the same ``out`` add up: each adds the records that are not
    stored yet, so re-running one changes nothing.
    """
    tables = JobContext(spark, tables_dir).tables
    store = EventStore(spark, out or shared_dir(spark, "ingest"))
    store.load(tables.lane_messages(), tables.lane_registry())
    return store.parsed().select(*PARSED_COLUMNS)


def raw_landing(spark: SparkSession, tables_dir: str, as_of=None, ttl_days: int = 3,
                out: str | None = None) -> DataFrame:
    """Land every raw record untouched by arrival date; keep the last ``ttl_days`` days."""
    ctx = JobContext(spark, tables_dir)
    out = out or shared_dir(spark, "landing")
    return landing.land_raw(spark, ctx.tables.lane_messages(), out, ctx.as_of(as_of), ttl_days)


def export_events_csv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Export parsed events as ordered headerless CSV and read the export back."""
    ctx = JobContext(spark, tables_dir)
    out = out or shared_dir(spark, "export")
    sinks.export_events_csv(ctx.parsed, out)
    schema = ctx.parsed.select(*EVENT_VIEW_COLUMNS).schema
    return sinks.read_csv_export(spark, out, schema)


def raw_to_top_namespaces(spark: SparkSession, tables_dir: str | Tables, as_of=None, k: int = 10) -> DataFrame:
    """Load raw records into a store of their own and rank namespaces by its minute counts."""
    ctx = JobContext(spark, tables_dir)
    store = EventStore(spark, shared_dir(spark, "top-ns"))
    store.load(ctx.tables.lane_messages(), ctx.tables.lane_registry())
    return panels.top_noisy_namespaces(store.count_deltas(), ctx.as_of(as_of), k)


def build_fact(spark: SparkSession, tables_dir: str, spec: specs.FactSpec = specs.EVENTS_MINUTE) -> DataFrame:
    """Build a fact from a declarative spec (by default the minute-count fact)."""
    return specs.build_fact(JobContext(spark, tables_dir).parsed, spec)


def _fact_rows(store: EventStore) -> dict[str, int]:
    """Rows of each stored table, with one row per key for the facts."""
    one = F.count(F.lit(1)).alias("n")
    tables = {"parsed": store.parsed(), "fact_events_minute": store.counts(), "fact_latency_minute": store.lags().select(*LATENCY_KEYS).distinct(),
              "fact_jira_start_hour": store.read("ticket_starts").select("t_hour", "ns", "lane").distinct()}
    counted = [df.agg(one).select(F.lit(name).alias("table_name"), "n") for name, df in tables.items()]
    return {r["table_name"]: r["n"] for r in reduce(DataFrame.unionByName, counted).collect()}


def apply_retention(spark: SparkSession, tables_dir: str | Tables, as_of=None) -> DataFrame:
    """Expire event dates and facts past their time to live; report rows kept and removed.

    Works on the deployment's event store where ``tables_dir`` names one, else
    on a new store of all records, so that the session's own stays whole.
    """
    ctx = JobContext(spark, tables_dir)
    store = EventStore(spark, ctx.tables.store or shared_dir(spark, "retention"))
    if not ctx.tables.store:
        store.load(ctx.tables.lane_messages(), ctx.tables.lane_registry())
    before, now = _fact_rows(store), spark.range(1).select(ctx.as_of(as_of)).first()[0]
    if now is not None:
        store.expire(now, specs.RETENTION)
    kept = _fact_rows(store)
    return spark.createDataFrame([(name, kept[name], n - kept[name]) for name, n in before.items()], "table_name string, rows_kept long, rows_removed long")


def _day_range(df: DataFrame, col: str) -> tuple[dt.date, dt.date]:
    row = df.agg(F.min(F.to_date(col)), F.max(F.to_date(col))).first()
    return row[0], row[1]


def backfill_window(spark: SparkSession, tables_dir: str, start_day=None, end_day=None,
                    out: str | None = None) -> DataFrame:
    """Rebuild minute counts and latency of a day range over a stored fact.

    A fact that ``out`` doesn't have yet is first built from all parsed events.
    Of a stored one only the range is recomputed and replaced.  Open range ends
    default to the first and last stored day.
    """
    ctx = JobContext(spark, tables_dir)
    out = out or shared_dir(spark, "backfill")
    counts_path, latency_path = f"{out}/fact_events_minute", f"{out}/fact_latency_minute"
    if not has_files(spark, counts_path, "d=*"):
        maintenance.write_fact_by_day(ctx.counts, counts_path)
    if not has_files(spark, latency_path, "d=*"):
        maintenance.write_fact_by_day(ctx.latency(), latency_path)
    held = T.StructType([*ctx.counts.schema.fields, T.StructField("d", T.DateType())])
    lo, hi = _day_range(spark.read.schema(held).parquet(counts_path), "t_min")
    if lo is None:
        return ctx.counts.limit(0)
    start = dt.date.fromisoformat(str(start_day)) if start_day else lo
    end = dt.date.fromisoformat(str(end_day)) if end_day else hi
    maintenance.backfill_window(spark, facts.fact_events_minute(ctx.parsed), counts_path, start, end)
    maintenance.backfill_window(spark, facts.fact_latency_minute(ctx.parsed), latency_path, start, end)
    stored = spark.read.schema(held).parquet(counts_path)
    return stored.filter(F.col("d").between(F.lit(start), F.lit(end))).select(*COUNT_COLUMNS)


def backfill_full(spark: SparkSession, tables_dir: str, spec: specs.FactSpec = specs.EVENTS_MINUTE,
                  out: str | None = None) -> DataFrame:
    """Empty a fact and write it again from all parsed events, when its spec allows it."""
    ctx = JobContext(spark, tables_dir)
    out = out or shared_dir(spark, "backfill-full")
    path = f"{out}/{spec.name}"
    fact = specs.build_fact(ctx.parsed, spec)
    maintenance.backfill_full(spark, fact, path, spec)
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def compact_additive_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the lane streams, then merge the counts that their batches left into one row per key."""
    store = EventStore(spark, run_streams(spark, tables_dir))
    store.compact()
    return store.read("counts").select(*COUNT_COLUMNS)


def qa_snapshot_diff(spark: SparkSession, tables_dir: str | Tables, actual: DataFrame | None = None, expected: DataFrame | None = None) -> DataFrame:
    """Compare two tables row by row, by default the stored minute counts with their snapshot.

    The snapshot lies beside the event store and is the fact as the first run
    of this check found it.
    """
    ctx = JobContext(spark, tables_dir)
    actual = ctx.counts if actual is None else actual
    if expected is None:
        path = f"{ctx.store.root}/snapshots/fact_events_minute"
        if not has_files(spark, path, "_SUCCESS"):
            maintenance.save_snapshot(ctx.counts, path)
        expected = spark.read.schema(actual.schema).parquet(path)
    return quality.qa_snapshot_diff(actual, expected)


def ingest_cdc_changes(spark: SparkSession, tables_dir: str, collections=cdc.DEFAULT_COLLECTIONS) -> DataFrame:
    """Change records of the listed collections as parsed events, tombstones dropped."""
    return cdc.cdc_to_envelope(JobContext(spark, tables_dir).tables.cdc_changes(), collections)


def mirror_cdc_documents(spark: SparkSession, tables_dir: str, collections=cdc.DEFAULT_COLLECTIONS,
                         out: str | None = None) -> DataFrame:
    """Merge the change records into the documents stored under ``out`` and serve the live ones.

    Each run writes a new version of the state, built from the last whole one;
    changes that it has seen already do no harm.
    """
    changes = cdc.cdc_to_envelope(JobContext(spark, tables_dir).tables.cdc_changes(), collections)
    folder, version, state = f"{out or shared_dir(spark, 'mirror')}/documents", 0, None
    while has_files(spark, f"{folder}/{version}"):
        if has_files(spark, f"{folder}/{version}", "_SUCCESS"):
            state = spark.read.parquet(f"{folder}/{version}")
        version += 1
    merged = cdc.merge_documents(state, changes)
    merged.write.parquet(f"{folder}/{version}")
    return cdc.live_documents(spark.read.schema(merged.schema).parquet(f"{folder}/{version}"))


def document_history(spark: SparkSession, tables_dir: str | Tables, collections=cdc.DEFAULT_COLLECTIONS) -> DataFrame:
    """Every state a watched document has had, with the period it held."""
    return cdc.document_history(cdc.cdc_to_envelope(JobContext(spark, tables_dir).tables.cdc_changes(), collections))


def audit_landing(spark: SparkSession, tables_dir: str | Tables, out: str | None = None) -> DataFrame:
    """Records that never arrived, per topic partition; the missing offset ranges are written to ``out``, to fetch them again."""
    raw = JobContext(spark, tables_dir).tables.lane_messages()
    path = f"{out or shared_dir(spark, 'audit')}/missing_ranges"
    ranges = landing.missing_ranges(raw)
    ranges.write.parquet(path)
    return landing.audit_landing(raw, spark.read.schema(ranges.schema).parquet(path))
