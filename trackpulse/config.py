"""Defaults and session settings shared by every job."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Defaults:
    """Parameters of the share pipeline and dashboard, with their usual values.

    phrases    keyword phrases; a post matches when all words of one phrase occur
    languages  language codes kept by the language filter
    window     trailing window length of the dashboard
    lag        how far the window's upper bound trails the evaluation time
    k          leaderboard size
    ingest_trigger, refresh   micro-batch interval and dashboard refresh period
    state_partitions   state partitions of stateful streams (fixed at the
               first start of a query; size it to the state, not the input)
    """

    phrases: tuple[str, ...] = ("spotify com",)
    languages: tuple[str, ...] = ("en",)
    window: dt.timedelta = dt.timedelta(minutes=60)
    lag: dt.timedelta = dt.timedelta(seconds=30)
    k: int = 20
    ingest_trigger: str = "30 seconds"
    refresh: str = "5 seconds"
    state_partitions: int = 8


DEFAULTS = Defaults()

# Settings every job relies on. UTC makes hour and day boundaries, date
# partitions and text rendering independent of where the job runs; adaptive
# execution re-plans joins from measured sizes (broadcasting a side only when
# its shuffled size is under the threshold) and splits skewed partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Settings for a large cluster (hundreds of executors, tens of terabytes per
# job). Shuffles start with many partitions and adaptive execution coalesces
# them towards the advisory size, so each task's share fits executor memory
# whatever the input size; a partition five times the median and over the
# threshold (a hot track in the lookup join, a burst minute in the sliding
# board) is split; lookups are broadcast only under the measured threshold.
SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure_for_scale(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply ``SCALE_SETTINGS`` (and the job settings) to a session."""
    configure_session(spark)
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only when neither is set and all tasks run on this
    machine, a fresh local folder is made and installed as the checkpoint
    directory; on a cluster that is an error, as each machine would keep its
    own part of the files.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # The context appends a per-application subfolder; keep using it.
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="trackpulse-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path under the checkpoint root for one job's outputs.

    Nothing is created here; the writer that uses the path creates it.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/trackpulse/{label}-{uuid.uuid4().hex[:12]}"


def as_timestamp(value) -> dt.datetime:
    """Accept a datetime or ISO text and return a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    parsed = dt.datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder on whatever file system ``path`` names (local, HDFS,
    object store) through the Hadoop FileSystem API Spark itself uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


class Staged:
    """Materialise DataFrames as parquet under the checkpoint root for the
    length of a ``with`` block, then delete what was written.

    Cuts lineage like ``checkpoint()`` (a lost executor cannot make two
    reads of the data differ), but leaves nothing behind, which matters for
    a stream that stages data every micro-batch.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.label = label
        self.paths: list[str] = []

    def __enter__(self) -> "Staged":
        return self

    def __call__(self, df):
        path = work_dir(self.spark, self.label)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def __exit__(self, *exc) -> None:
        for path in self.paths:
            remove_dir(self.spark, path)


def start_with_state_partitions(spark: SparkSession, writer, partitions: int | None):
    """Start a streaming query whose stateful operators get ``partitions``
    state partitions.

    Spark takes the number of state partitions from
    ``spark.sql.shuffle.partitions`` when a query first starts and keeps it
    in the checkpoint for good; a batch-sized default (often hundreds) would
    make every micro-batch run that many state-store tasks. The setting is
    changed only around ``start()`` and restored afterwards.
    """
    if not partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a catalog namespace if absent. A new one is placed under the
    checkpoint root rather than the default warehouse folder, which is
    relative to the working directory unless configured."""
    if spark.catalog.databaseExists(namespace):
        return
    location = f"{checkpoint_root(spark).rstrip('/')}/warehouse/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
