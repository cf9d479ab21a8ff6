"""Session settings the library relies on.

All timestamps are UTC.  Facts bucket on ingest time and percentiles are
computed on millisecond differences, so the session time zone must be UTC
for minute and day boundaries to line up with the stored data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet timestamps as INT64 micros keep min/max statistics usable for
    # row-group skipping on ts_ingest / ts_event filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Stored events take a few dozen bytes each in Parquet and ten times as much in
# memory, and rare event dates have tiny files.  With Spark's own values the
# tiny files make splits large, and a few tasks sort most of the events.
SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": ("134217728b", "32m"),
    "spark.sql.files.openCostInBytes": ("4194304b", "256k"),
}


def ensure_small_splits(spark: SparkSession) -> SparkSession:
    """Read files in splits that a task can sort in memory, unless the session has sizes of its own."""
    for key, (default, value) in SPLIT_SETTINGS.items():
        if spark.conf.get(key) == default:
            spark.conf.set(key, value)
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session settings the operators assume."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "eventloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    On a cluster pass ``master=None`` and size ``shuffle_partitions`` so that
    one shuffle partition holds roughly 128-256 MB of the largest shuffle.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **UTC_SETTINGS,
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return ensure_utc(spark)


def has_files(spark: SparkSession, path: str, pattern: str = "*") -> bool:
    """Whether a folder has entries that match ``pattern``, asked of the file system that Spark itself would use."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(where) and len(fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(where, pattern))))


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The location comes from ``spark.checkpoint.dir`` so that it is visible to
    every executor and survives executor loss.  Only a local session may leave
    the setting out: it gets a folder under the system temp dir, which is
    recorded in the session.  On a cluster that would scatter the data over the
    disks of single machines, so there a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master != "local" and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        import tempfile
        root = tempfile.mkdtemp(prefix="eventloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(where)
    return path


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a plan reads the same intermediate result several times
    (multi-pass algorithms): the passes read the stored copy instead of
    recomputing it, and the copy survives executor loss because it lives in
    the folder named by ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            shared_dir(spark, "checkpoint")
            root = spark.conf.get("spark.checkpoint.dir")
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)
