"""Access to the stored tables a deployment provides.

A ``Tables`` object names a folder that holds one Parquet dataset per table
(``<root>/<name>.parquet``).  Readers apply declared schemas where the
operators rely on exact types, and never infer them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .session import ensure_utc


class Tables:
    """Named Parquet tables under one root folder, and the event store that jobs read, if the deployment keeps one."""

    def __init__(self, spark: SparkSession, root: str, store: str | None = None):
        self.spark = ensure_utc(spark)
        self.root = root.rstrip("/")
        self.store = store

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def state(self, *names: str) -> int:
        """A number that changes when files of these tables come, go or change; no content is read."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([self.path(n) for n in names])
        return files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def lane_messages(self, name: str = "lane_messages") -> DataFrame:
        """Raw records of lane topics; ``name`` is that of any table with their layout."""
        df = self.read(name)
        return df.select(
            F.col("topic").cast("string"),
            F.col("kafka_partition").cast("int"),
            F.col("kafka_offset").cast("long"),
            F.col("msg_key").cast("string"),
            F.col("ts_ingest").cast("timestamp"),
            F.col("value").cast("string"),
        )

    def lane_registry(self) -> DataFrame:
        return self.read("lane_registry")

    def cdc_changes(self) -> DataFrame:
        df = self.read("cdc_changes")
        return df.select(
            F.col("topic").cast("string"),
            F.col("kafka_partition").cast("int"),
            F.col("kafka_offset").cast("long"),
            F.col("doc_key").cast("string"),
            F.col("ts_ingest").cast("timestamp"),
            F.col("value").cast("string"),
        )

    def severity_levels(self) -> DataFrame:
        return self.read("severity_levels")

    def service_catalog(self) -> DataFrame:
        return self.read("service_catalog")

    def service_aliases(self) -> DataFrame:
        return self.read("service_aliases")

    def score_versions(self) -> DataFrame:
        return self.read("score_versions").withColumn(
            "surprisal", F.col("surprisal").cast("double"))

    def text_vectors(self) -> DataFrame:
        return self.read("text_vectors")
