"""Two versions of a lane that run side by side: comparing them, and joining them into one history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast

EVENT = ["lane", "ns", "event_id", "ts_event"]
COMPARED = ["event_type", "op", "severity", "status", "message"]


def lane_version_overlap(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Per event of either version: its records on both sides, and whether these say the same.

    Each version of a lane that has events is compared with the next higher one
    that has any.  Records are first counted by what they say, so an event that
    is repeated very often is small before the sides meet; repeats don't change
    the outcome.
    """
    versions = registry.select("topic", "lane", "version").distinct()
    said = (parsed.join(bounded_broadcast(versions), "topic").groupBy(*EVENT, "version", *COMPARED).agg(F.count(F.lit(1)).alias("n")))
    present = said.select("lane", "version").distinct()
    pairs = present.select("lane", F.col("version").alias("old_version"),
                           F.lead("version").over(Window.partitionBy("lane").orderBy("version")).alias("new_version")).filter("new_version is not null")
    sides = pairs.select("*", F.explode(F.array("old_version", "new_version")).alias("version"))
    old = F.col("version") == F.col("old_version")
    by_content = (said.join(bounded_broadcast(sides), ["lane", "version"]).groupBy(*EVENT, "old_version", "new_version", *COMPARED)
                  .agg(F.sum(F.when(old, F.col("n")).otherwise(0)).alias("o"), F.sum(F.when(old, 0).otherwise(F.col("n"))).alias("w")))
    events = by_content.groupBy(*EVENT, "old_version", "new_version").agg(
        F.sum("o").alias("old_records"), F.sum("w").alias("new_records"), F.bool_or((F.col("o") == 0) | (F.col("w") == 0)).alias("differ"))
    outcome = (F.when(F.col("new_records") == 0, "old_only").when(F.col("old_records") == 0, "new_only")
               .when(F.col("differ"), "changed").otherwise("same"))
    return events.select("lane", "old_version", "new_version", "ns", "event_id", "ts_event", "old_records", "new_records", outcome.alias("outcome"))


def from_newest_version(records: DataFrame) -> DataFrame:
    """The records of each event (``lane, ns, event_id, ts_event``) from the highest version that has it.

    Repeats within that version stay.  An event that reached one version only is kept.
    """
    newest = records.groupBy(*EVENT).agg(F.max("version").alias("version"))
    return records.join(newest, [*EVENT, "version"], "left_semi")


def update_history(store) -> None:
    """Bring the table ``history`` of an event store up to date with its records.

    All records of an event have the same event date, so only dates with
    records that the history wasn't made from are done again, each as a whole.
    A late record of the newer version thereby takes the place of the older
    version's, and the order of loads doesn't matter.
    """
    records = [f["folder"] for f in store.folders("records") if "/rejected=false/" in f["folder"]]
    done = {folder for entry in store.log() for folder in entry.get("made_from", [])}
    date = lambda folder: folder.rsplit("d=", 1)[1]
    changed = {date(f) for f in records if f not in done}
    if not changed:
        return
    sources = [f for f in records if date(f) in changed]
    merged = from_newest_version(store.read("records", sources).withColumn("lane", F.col("source")))
    store.commit(store.new_attempt("history"), {"history": merged}, [f["folder"] for f in store.folders("history") if date(f["folder"]) in changed],
                 made_from=sources)
