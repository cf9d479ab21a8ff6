"""Document-store change records (change-data-capture) onto the event envelope.

A change record carries ``op`` (``c``, ``u``, ``d`` or ``r`` for snapshot
reads), the source ``db`` and ``collection``, the change time ``ts_ms`` and
the full document after the change as JSON text (NULL on deletes).  Only the
listed collections are kept; tombstones (NULL values) and undecodable values
are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsonx import CORRUPT, is_one_value, parse_wrapped, strip_ws
from ..operators.asof import next_value
from ..schema import RECORD_KEY

DEFAULT_COLLECTIONS = ("demo.orders",)

CHANGE_SCHEMA = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("after", T.StringType()),
    T.StructField("source", T.StructType([
        T.StructField("db", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
    ])),
])
_DOC_KEY = T.StructType([T.StructField("id", T.StringType())])
_OID = T.StructType([T.StructField("$oid", T.StringType())])


def cdc_to_envelope(changes: DataFrame, collections=DEFAULT_COLLECTIONS) -> DataFrame:
    """Change records of the listed ``db.collection`` names as parsed events."""
    parsed = parse_wrapped(strip_ws(F.col("value")), CHANGE_SCHEMA)
    rec = parsed["v"]
    staged = changes.filter(is_one_value(strip_ws(F.col("value")))).select(
        *RECORD_KEY, "ts_ingest", "doc_key",
        parsed[CORRUPT].alias("__bad"), rec.alias("__r"))
    rec = F.col("__r")
    ns_full = F.concat_ws(".", rec["source"]["db"], rec["source"]["collection"])
    kept = staged.filter(F.col("__bad").isNull() & rec.isNotNull() & ns_full.isin(*collections))
    out = kept.select(
        *RECORD_KEY,
        F.timestamp_millis(rec["source"]["ts_ms"]).alias("ts_event"),
        "ts_ingest",
        F.lit("mongodb_cdc").alias("source"),
        F.lit("cdc").alias("event_type"),
        rec["source"]["collection"].alias("ns"),
        F.coalesce(F.from_json(F.from_json(F.col("doc_key"), _DOC_KEY)["id"], _OID)["$oid"], F.lit("")).alias("event_id"),
        F.lit("info").alias("severity"),
        F.coalesce(rec["op"], F.lit("")).alias("op"),
        F.coalesce(F.get_json_object(rec["after"], "$.status"), F.lit("")).alias("status"),
        F.lit("").alias("message"),
        F.coalesce(rec["after"], F.lit("{}")).alias("payload_json"),
    )
    return out.dropDuplicates(RECORD_KEY)


def merge_documents(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert change records into the document state (idempotent).

    The state holds one row per document with the ordering columns of its
    newest change, so merging is "newest wins" over the union: replaying
    changes or merging the same batch twice gives the same state.
    """
    cols = ["ns", "event_id", "ts_event", "kafka_partition", "kafka_offset", "topic", "op", "status", "payload_json"]
    batch = changes.select(*cols)
    both = batch if state is None else state.select(*cols).unionByName(batch)
    order = F.struct("ts_event", "kafka_partition", "kafka_offset", "topic")
    latest = both.groupBy("ns", "event_id").agg(F.max_by(F.struct(*cols[2:]), order).alias("r"))
    return latest.select("ns", "event_id", "r.*")


def live_documents(state: DataFrame) -> DataFrame:
    """Current documents: the state without deleted ones."""
    return state.filter(F.col("op") != "d").select(
        "ns", "event_id", F.col("ts_event").alias("updated_at"), "op", "status",
        F.col("payload_json").alias("document"))


def document_history(changes: DataFrame) -> DataFrame:
    """Every state a document has had, from its change until the next one; deletes end a state and start none.

    Of changes at the same moment only the last holds, the others have a period
    of no length.  ``valid_to`` is NULL while a state holds.  The next change is
    found by day, so a document with very many changes is spread over tasks.
    """
    order = ["ts_event", *RECORD_KEY]
    rows = next_value(changes, ["ns", "event_id"], order, "ts_event", "valid_to", "ts_event", bin_seconds=86_400)
    return rows.filter(F.col("op") != "d").select(
        *RECORD_KEY, "ns", "event_id", F.col("ts_event").alias("valid_from"), "valid_to", "op", "status", F.col("payload_json").alias("document"))
