"""Raw landing: every record untouched, by arrival date, before decoding.

The landing keeps the original bytes of each value (including broken and
null values) for a short time, so that a lane can be re-decoded after a
parser fix.  It is append-only: a load appends only records whose key is not
stored yet for that arrival date, so re-running a load adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.asof import neighbours
from ..schema import RAW_LANE_SCHEMA, RECORD_KEY
from ..session import has_files

#: Offsets of a partition that one task puts in order.
OFFSETS_AT_ONCE = 1 << 20
LANDING_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "ts_ingest", "value", "d"]


def retained(df: DataFrame, as_of: Column, ttl_days: int) -> DataFrame:
    """Rows whose arrival date is still inside the time to live."""
    return df.filter(F.date_add("d", ttl_days) > F.to_date(as_of))


def append_new_records(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Append the records of ``raw`` whose key is not stored yet for its arrival date.

    Safe to repeat: a retried or replayed load finds its records stored and
    appends nothing.
    """
    staged = raw.withColumn("d", F.to_date("ts_ingest")).dropDuplicates(RECORD_KEY)
    append_missing(spark, staged.select(*LANDING_COLUMNS), path)


def land_raw(spark: SparkSession, raw: DataFrame, path: str, as_of: Column, ttl_days: int = 3) -> DataFrame:
    """Append new raw records to the landing at ``path``; return the retained landing."""
    staged = raw.withColumn("d", F.to_date("ts_ingest"))
    staged = retained(staged, as_of, ttl_days).dropDuplicates(RECORD_KEY)
    append_missing(spark, staged.select(*LANDING_COLUMNS), path)
    stored = T.StructType([*RAW_LANE_SCHEMA.fields, T.StructField("d", T.DateType())])
    return retained(spark.read.schema(stored).parquet(path), as_of, ttl_days).select(*LANDING_COLUMNS)


def append_missing(spark: SparkSession, staged: DataFrame, path: str, sort_cols: tuple[str, ...] = tuple(RECORD_KEY)) -> None:
    """Append the records whose key is not stored yet under their date ``d``; nothing stored is touched."""
    if has_files(spark, path, "d=*"):
        # Only the dates of this load can hold its records again.
        days = [r[0] for r in staged.select("d").distinct().collect()]
        stored = spark.read.parquet(path).filter(F.col("d").isin(days)).select(*RECORD_KEY, "d")
        staged = staged.join(stored, [*RECORD_KEY, "d"], "left_anti")
    (staged.repartitionByRange("d", *sort_cols).sortWithinPartitions("d", *sort_cols)
        .write.mode("append").partitionBy("d").parquet(path))


def start_landing_stream(spark: SparkSession, raw_stream: DataFrame, path: str, checkpoint: str,
                         available_now: bool = True):
    """Land a stream of raw records, micro-batch by micro-batch.

    Each batch appends only records not stored yet for their arrival date,
    so copies delivered in later batches and retried batches store nothing
    twice, and no record is dropped for arriving late.
    """
    def land_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_records(batch.sparkSession, batch, path)

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def missing_ranges(raw: DataFrame) -> DataFrame:
    """``topic, kafka_partition, from_offset, to_offset``: the offsets between the first and last of a partition that never arrived."""
    steps = neighbours(raw, ["topic", "kafka_partition"], "kafka_offset", OFFSETS_AT_ONCE).filter(F.col("kafka_offset") - F.col("previous") > 1)
    return steps.select("topic", "kafka_partition", (F.col("previous") + 1).alias("from_offset"), (F.col("kafka_offset") - 1).alias("to_offset"))


def audit_landing(raw: DataFrame, missing: DataFrame) -> DataFrame:
    """Per topic partition: offsets, copies, what is ``missing`` (see :func:`missing_ranges`) and the longest time without an arrival.

    Offsets and arrival times are ordered in pieces, so a partition with most
    of the records is spread over tasks.
    """
    keys = ["topic", "kafka_partition"]
    rows = raw.groupBy(*keys).agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"), F.count(F.lit(1)).alias("n"))
    gaps = missing.groupBy(*keys).agg(F.sum(F.col("to_offset") - F.col("from_offset") + 1).alias("missing"), F.min("from_offset").alias("first_missing"))
    arrivals = neighbours(raw.select(*keys, F.unix_micros("ts_ingest").alias("us")), keys, "us", 3_600_000_000)
    silence = arrivals.groupBy(*keys).agg((F.max(F.col("us") - F.col("previous")) / 1e6).alias("longest_silence_s"))
    gone = F.coalesce("missing", F.lit(0))
    records = F.col("last_offset") - F.col("first_offset") + 1 - gone
    return rows.join(gaps, keys, "left").join(silence, keys, "left").select(
        *keys, "first_offset", "last_offset", records.alias("records"), (F.col("n") - records).alias("copies"), gone.alias("missing"), "first_missing",
        F.coalesce("longest_silence_s", F.lit(0.0)).alias("longest_silence_s"))
