"""One growing store of decoded events with their minute counts and lag histograms.

Records come in batches: a day's arrivals, a micro-batch of a lane stream, or
everything at once.  A batch writes new folders only, then one entry of the log
that names them; readers take the folders the log has.  So a batch counts as a
whole or not at all, one that failed half-way is simply written again, and
nothing stored before is touched.  Merging small batches and expiring old dates
are log entries too: they take folders out and put others in at one stroke.
No file is ever deleted here: ``unlisted_folders`` names what is no longer read.

Tables:

``records``   every record once: accepted ones by event date, rejected ones with a reason
``counts``    events per minute, namespace, type, op and lane, by lane and date; equal keys add up
``lags``      events per minute, namespace, lane and lag in milliseconds, likewise
``ticket_starts``  tickets going into progress per hour, likewise
``entities``  the newest event of each entity
``scores``    rarity scores per kind of event, one version for each moment scored
``arrivals``  raw rows per arrival date and lane, copies included
``held``      events kept back from published facts, by lane and arrival date
``history``   events of lanes that change their version, each from one version only
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.quantiles import histogram_percentiles
from .operators import decode, facts
from .schema import COUNT_COLUMNS, COUNT_KEYS, LATENCY_COLUMNS, LATENCY_KEYS, PARSED_COLUMNS, RECORD_KEY
from .session import ensure_small_splits, ensure_utc

_KEY = "topic string, kafka_partition int, kafka_offset long, "
_EVENT = ("ts_event timestamp, ts_ingest timestamp, event_type string, ns string, event_id string, severity string, op string, status string, "
          "message string, payload_json string, ")
#: Columns, partition columns and sort order of each table.  ``d`` is the date of the event, minute or arrival.
TABLES = {
    "records": (_KEY + "ts_event timestamp, ts_ingest timestamp, source string, event_type string, ns string, event_id string, severity string, "
                "op string, status string, message string, payload_json string, version int, msg_key string, value string, reason string, "
                "rejected boolean, d date", ["rejected", "d"], ["ns", "event_type", "ts_event", "event_id"]),
    "counts": ("t_min timestamp, ns string, event_type string, op string, c long, lane string, d date", ["lane", "d"], ["t_min", "ns"]),
    "lags": ("t_min timestamp, ns string, lag_ms long, c long, lane string, d date", ["lane", "d"], ["t_min", "ns"]),
    "ticket_starts": ("t_hour timestamp, ns string, c long, lane string, d date", ["lane", "d"], ["t_hour", "ns"]),
    "entities": ("ns string, event_id string, ts_event timestamp, ts_ingest timestamp, event_type string, op string, status string, message string, "
                 + _KEY.rstrip(", "), [], ["ns", "event_id"]),
    "arrivals": ("d date, lane string, received long", [], ["d", "lane"]),
    "scores": ("ns string, event_type string, op string, status string, asof_ts timestamp, surprisal double, d date", ["d"], ["ns", "event_type"]),
    "alerts_enriched": ("ts_event timestamp, ts_ingest timestamp, source string, ns string, event_type string, op string, status string, "
                        "severity string, event_id string, message string, surprisal_24h double", [], ["ts_ingest", "event_id"]),
    "held": (_KEY + _EVENT + "lane string, d date", ["lane", "d"], ["ts_ingest"]),
    "history": (_KEY + _EVENT + "lane string, version int, d date", ["d"], ["lane", "ns", "ts_event"]),
}

#: Most raw text of one arrival date that one task sorts and writes; a load too small to fill every core that way is cut finer, down to an eighth.
PIECE_BYTES = 64 << 20


class EventStore:
    """The tables under ``root``, a folder that the whole cluster shares."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = ensure_small_splits(ensure_utc(spark)), root.rstrip("/")
        self._known: dict[str, dict] = {}

    # -- log ----------------------------------------------------------------------

    def log(self) -> list[dict]:
        """The entries, one per batch: if two drivers wrote the same batch at once, one of them counts."""
        for name in self._glob("_log/*.json"):
            if name not in self._known:
                self._known[name] = json.loads(self._text(name))
        entries = {}
        for name in sorted(self._known):
            entries.setdefault(self._known[name]["batch"], self._known[name])
        return list(entries.values())

    def folders(self, table: str) -> list:
        """The folders of ``table`` that count."""
        log = self.log()
        gone = {folder for entry in log for folder in entry["removed"]}
        return [f for entry in log for f in entry["added"] if f["table"] == table and f["folder"] not in gone]

    def unlisted_folders(self) -> list[str]:
        """Folders of merged or expired data, to be deleted by whoever owns the storage once no reader is open."""
        return sorted({folder for entry in self.log() for folder in entry["removed"]})

    def _file(self, name: str):
        """The Hadoop path of a name under the root, and its file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root, name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _glob(self, pattern: str) -> list[str]:
        """Names under the root."""
        path, fs = self._file(pattern)
        depth = pattern.count("/") + 1
        return ["/".join(f.getPath().toString().split("/")[-depth:]) for f in fs.globStatus(path) or []]

    def _text(self, name: str) -> str:
        path, fs = self._file(name)
        stream = fs.open(path)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _put(self, name: str, text: str) -> None:
        """A new small file, which appears as a whole."""
        (path, fs), (draft, _) = self._file(name), self._file(f"{name}.draft")
        stream = fs.create(draft, False)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        if not fs.rename(draft, path):
            raise OSError(f"{name} can't be written")

    def commit(self, batch: str, frames: dict[str, DataFrame], removed: list[str] = (), spans: dict[str, list[int]] | None = None,
               attempt: str | None = None, made_from: list[str] = ()) -> None:
        """Write ``frames`` to their tables, then add the new folders to the log and take ``removed`` out of it.

        ``made_from`` notes the folders that the frames were derived from.
        """
        attempt = attempt or self.new_attempt(batch)
        with ThreadPoolExecutor(max(1, len(frames))) as pool:
            list(pool.map(inheritable_thread_target(self.spark)(lambda item: self.write(*item, attempt)), frames.items()))
        added = []
        for table, (_, parts, _) in TABLES.items():
            for folder in self._glob("/".join([table, f"batch={attempt}", *["*=*"] * len(parts)])):
                added.append({"table": table, "folder": folder, "arrivals": (spans or {}).get(folder)})
        self._put(f"_log/{attempt}.json", json.dumps({"batch": batch, "added": added, "removed": list(removed), "made_from": list(made_from)}))

    @staticmethod
    def new_attempt(batch: str) -> str:
        return f"{batch}-{uuid.uuid4().hex[:12]}"

    def write(self, table: str, df: DataFrame, attempt: str) -> None:
        """Rebalancing splits a busy date over as many tasks as its size needs, and puts small dates together, without a second look at the rows."""
        schema, parts, order = TABLES[table]
        columns = [c.split()[0] for c in schema.split(", ")]
        out = df.select(*columns).hint("rebalance", *parts).sortWithinPartitions(*parts, *order)
        (out.write.partitionBy(*parts) if parts else out.write).parquet(f"{self.root}/{table}/batch={attempt}")

    def read(self, table: str, folders: list | None = None) -> DataFrame:
        """All rows of a table as they are stored; no rows if it has none."""
        folders = self.folders(table) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], TABLES[table][0])
        paths = [f"{self.root}/{f if isinstance(f, str) else f['folder']}" for f in folders]
        # The base path is that of the table, so the batch is a partition column as well; it isn't part of a row.
        return self.spark.read.schema(TABLES[table][0]).option("basePath", f"{self.root}/{table}").parquet(*paths).drop("batch")

    # -- loading --------------------------------------------------------------------

    def _missing(self, decoded: DataFrame, first: int, last: int) -> DataFrame:
        """Records that the store doesn't have; all arrived between ``first`` and ``last`` (microseconds).

        Copies share their arrival time, so only folders of that time are looked at.
        """
        overlap = [f for f in self.folders("records") if f["arrivals"][0] <= last and f["arrivals"][1] >= first]
        if not overlap:
            return decoded
        known = self.read("records", overlap).filter(F.col("ts_ingest").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))).select(*RECORD_KEY, "ts_ingest")
        return decoded.join(known, [*RECORD_KEY, "ts_ingest"], "left_anti")

    def _write_records(self, records: DataFrame, pieces: dict[dt.date, int], attempt: str) -> None:
        """Write each record once, in one shuffle and one sort.

        Copies are equal in everything, so they have the same date and piece,
        and lie side by side once the rows have the order of the files.
        ``pieces`` says over how many tasks to deal the arrivals of a busy date.
        """
        schema, parts, order = TABLES["records"]
        busy = [F.lit(x) for item in pieces.items() if item[1] > 1 for x in item]
        n = F.coalesce(F.try_element_at(F.create_map(*busy), F.to_date("ts_ingest")), F.lit(1)) if busy else F.lit(1)
        keys = [*parts, "piece", *order, *RECORD_KEY, "ts_ingest"]
        columns = [c.split()[0] for c in schema.split(", ")]
        dealt = records.withColumn("piece", F.pmod(F.xxhash64(*RECORD_KEY), n)).select(*columns, "piece").repartition(*parts, "piece")
        once = dealt.sortWithinPartitions(*keys).groupBy(*keys).agg(*[F.first(c).alias(c) for c in columns if c not in keys])
        once.select(*columns).write.partitionBy(*parts).parquet(f"{self.root}/records/batch={attempt}")

    def load(self, raw: DataFrame, registry: DataFrame, batch: str | None = None, latest_scores: DataFrame | None = None) -> None:
        """Decode raw records and add those that the store doesn't have yet, with their counts and lags.

        A ``batch`` that has a name is loaded once: with a name that the log has
        nothing happens.  Loads without one can be repeated as well, since known
        records are left out.  The records are decoded once and written; what is
        derived from them is read from there.
        """
        if batch and any(entry["batch"] == batch for entry in self.log()):
            return
        us = F.unix_micros("ts_ingest")
        arrived = decode.attach_lanes(raw, registry).groupBy(F.to_date("ts_ingest").alias("d"), "lane").agg(
            F.count(F.lit(1)).alias("received"), F.min(us).alias("first"), F.max(us).alias("last"), F.sum(F.octet_length("value")).alias("bytes")).collect()
        if not arrived:
            return
        size = Counter()
        for r in arrived:
            size[r["d"]] += r["bytes"] or 0
        piece = min(PIECE_BYTES, max(PIECE_BYTES // 8, sum(size.values()) // self.spark.sparkContext.defaultParallelism))
        name = batch or f"load-{uuid.uuid4().hex[:12]}"
        attempt = self.new_attempt(name)
        fresh = self._missing(decode.decode_records(raw, registry), min(r["first"] for r in arrived), max(r["last"] for r in arrived))
        rejected = F.col("reject_reason").isNotNull()
        self._write_records(fresh.select(
            "*", F.col("reject_reason").alias("reason"), rejected.alias("rejected"),
            F.to_date(F.when(rejected, F.col("ts_ingest")).otherwise(F.col("ts_event"))).alias("d"),
        ).withColumn("value", F.when(F.col("rejected"), F.col("value"))), {day: -(-n // piece) for day, n in size.items()}, attempt)

        written = self.read("records", self._glob(f"records/batch={attempt}/*=*/*=*"))
        spans = {f"records/batch={attempt}/rejected={str(r['rejected']).lower()}/d={r['d']}": [r["first"], r["last"]]
                 for r in written.groupBy("rejected", "d").agg(F.min(us).alias("first"), F.max(us).alias("last")).collect()}
        received = self.spark.createDataFrame([(r["d"], r["lane"], r["received"]) for r in arrived], TABLES["arrivals"][0])
        if not spans and received.exceptAll(self.arrivals()).isEmpty():
            return
        frames = {"arrivals": received}
        if spans:
            events = written.filter(~F.col("rejected")).select(*PARSED_COLUMNS)
            frames |= {"counts": facts.fact_events_minute(events).withColumn("d", F.to_date("t_min")),
                       "lags": facts.latency_histogram(events).withColumn("d", F.to_date("t_min")),
                       "ticket_starts": facts.fact_jira_start_hour(events).withColumn("d", F.to_date("t_hour")),
                       "entities": facts.entity_latest_rows(events)}
            if latest_scores is not None:
                from .operators import scores, views
                frames["alerts_enriched"] = scores.vw_events_enriched(views.alert_rows(events), latest_scores)
        self.commit(name, frames, spans=spans, attempt=attempt)

    def add_scores(self, scores: DataFrame, moments: list[dt.datetime]) -> None:
        """Add those versions of ``moments`` that aren't stored yet; a version is never changed."""
        stored = {r["asof_ts"] for r in self.read("scores").select("asof_ts").distinct().collect()}
        new = sorted(set(moments) - stored)
        if new:
            name = f"scores-{new[0]:%Y%m%dT%H%M%S.%f}-{len(new)}"
            self.commit(name, {"scores": scores.filter(F.col("asof_ts").isin(new)).withColumn("d", F.to_date("asof_ts"))})

    # -- reading --------------------------------------------------------------------

    def parsed(self) -> DataFrame:
        """The accepted records, with their event date ``d`` to prune on."""
        return self.read("records").filter(~F.col("rejected")).select(*PARSED_COLUMNS, "d")

    def rejects(self) -> DataFrame:
        return self.read("records").filter("rejected").select(*RECORD_KEY, F.col("source").alias("lane"), "version", "msg_key", "ts_ingest", "value", "reason")

    def count_deltas(self) -> DataFrame:
        """Minute counts as the batches left them, for readers that add up anyway."""
        return self.read("counts").select(*COUNT_COLUMNS, "d")

    def counts(self) -> DataFrame:
        """One row per minute, namespace, type, op and lane."""
        return self.count_deltas().groupBy(*COUNT_KEYS, "d").agg(F.sum("c").alias("c")).select(*COUNT_COLUMNS, "d")

    def lags(self, cap_ms: int = facts.DEFAULT_CAP_MS) -> DataFrame:
        """Events per minute, namespace, lane and lag; lags above ``cap_ms`` (at most the stored cap) count as that."""
        return self.read("lags").withColumn("lag_ms", F.least("lag_ms", F.lit(cap_ms).cast("long"))).select(*LATENCY_KEYS, "lag_ms", "c")

    def latency(self, cap_ms: int = facts.DEFAULT_CAP_MS) -> DataFrame:
        """Median and 95th percentile of the lag per minute, ranked over all batches of the minute."""
        return histogram_percentiles(self.lags(cap_ms), LATENCY_KEYS, {"p50_ms": 0.5, "p95_ms": 0.95}).select(*LATENCY_COLUMNS)

    def entity_state(self) -> DataFrame:
        return facts.entity_last_value(self.read("entities"))

    def arrivals(self) -> DataFrame:
        """Raw rows per arrival date and lane; of a date that was loaded more than once the largest number."""
        return self.read("arrivals").groupBy("d", "lane").agg(F.max("received").alias("received"))

    # -- upkeep ---------------------------------------------------------------------

    def compact(self) -> None:
        """Merge what several batches hold of the same date, so that readers open few files and find one row per key.

        Dates that only one batch has stay as they are, so a second run changes
        nothing.  Batches that come in meanwhile stay beside the merged folders.
        Run one compaction or expiry at a time.
        """
        merges = {
            "records": lambda df: df,
            "counts": lambda df: df.groupBy(*COUNT_KEYS, "d").agg(F.sum("c").alias("c")),
            "lags": lambda df: df.groupBy(*LATENCY_KEYS, "lag_ms", "d").agg(F.sum("c").alias("c")),
            "ticket_starts": lambda df: df.groupBy("t_hour", "ns", "lane", "d").agg(F.sum("c").alias("c")),
            "entities": facts.entity_latest_rows,
            "arrivals": lambda df: df.groupBy("d", "lane").agg(F.max("received").alias("received")),
            "scores": lambda df: df,
            "alerts_enriched": lambda df: df,
        }
        frames, removed, spans = {}, [], {}
        attempt = self.new_attempt("merged")
        for table, merge in merges.items():
            by_part = {}
            for f in self.folders(table):
                by_part.setdefault("/".join(f["folder"].split("/")[2:]), []).append(f)
            several = {part: fs for part, fs in by_part.items() if len(fs) > 1}
            if several:
                old = reduce(list.__add__, several.values())
                frames[table] = merge(self.read(table, old))
                removed += [f["folder"] for f in old]
                if table == "records":
                    spans = {f"{table}/batch={attempt}/{part}": [min(f["arrivals"][0] for f in fs), max(f["arrivals"][1] for f in fs)]
                             for part, fs in several.items()}
        if frames:
            self.commit(attempt, frames, removed, spans, attempt)

    def expire(self, as_of: dt.datetime, ttl: dict[str, str]) -> list[str]:
        """Take dates out of the tables once ``date + ttl <= as_of`` (from midnight UTC), such as ``{"counts": "365 days"}``.

        Whole date folders leave the log; no file is read or rewritten.  Rejected
        records stay.  Returns the folders taken out.
        """
        dated = [(table, f["folder"], f["folder"].rsplit("d=", 1)[1]) for table in ttl for f in self.folders(table) if "/rejected=true/" not in f["folder"]]
        if not dated:
            return []
        over = F.lit(False)
        for table, span in ttl.items():
            over = over | ((F.col("table") == table) & (F.to_date("d").cast("timestamp") + F.expr(f"interval {span}") <= F.lit(as_of)))
        expired = [r["folder"] for r in self.spark.createDataFrame(dated, "table string, folder string, d string").filter(over).collect()]
        if expired:
            self.commit(self.new_attempt("expired"), {}, expired)
        return expired
