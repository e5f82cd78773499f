"""Ingest metrics for each landed topic file.

A landed file counts as one micro-batch, however many of them Spark reads at once
and in whatever order. A file's rows are read together, so its counts are final
when written; a batch repeated after a failure replaces its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS
from trackpulse.operators import links as link_ops

METRICS = "file_name string, records long, tracks long, shares long"


def file_counts(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """``records``, ``tracks`` and ``shares`` for each ``file_name``. Repeated
    records count, but of equal shares in a file one does."""
    classified = link_ops.classify(link_ops.decode(records, keep=["file_name"]), catalog)
    share = F.when(F.col("reason").isNull(), F.struct("artist", "shared_at"))
    return classified.groupBy("file_name").agg(
        F.count("*").alias("records"), F.count_if(F.col("ok") & F.col("track_id").isNotNull()).alias("tracks"),
        F.count_distinct(share).alias("shares"))


class FileMetrics:
    def __init__(self, spark: SparkSession, catalog_loader: Callable[[], DataFrame], output: str):
        self.spark = spark
        self.catalog_loader = catalog_loader
        self.output = output

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        file_counts(batch, self.catalog_loader()).write.mode("overwrite").parquet(f"{self.output}/batch_id={batch_id}")

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None):
        return (records.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": DEFAULTS.ingest_trigger})).start())

    def metrics(self) -> DataFrame:
        return self.spark.read.schema(METRICS).parquet(f"{self.output}/*")
