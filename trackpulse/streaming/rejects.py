"""Running count of link records per outcome over the topic as a stream.

Every micro-batch is classified and counted as a batch job, so the catalog
lookup is planned adaptively and a hot track can be split. The counts of a
batch replace those of an earlier attempt at it, and reading adds them up:
one small row per outcome and batch, whatever the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.operators import links as link_ops


def reject_counts(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """``records`` per ``reason`` (``ok`` for records that become shares)."""
    classified = link_ops.classify(link_ops.decode(records), catalog)
    return (classified.select(F.coalesce(F.col("reason"), F.lit("ok")).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("records")))


def start(records: DataFrame, catalog: DataFrame, output: str, checkpoint: str,
          trigger: dict | None = None):
    """Start counting a stream of link records into the folder ``output``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reject_counts(batch, catalog).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def totals(spark: SparkSession, output: str) -> DataFrame:
    """The counts so far, over all micro-batches."""
    return (spark.read.schema("reason string, records long").parquet(f"{output}/*")
            .groupBy("reason").agg(F.sum("records").alias("records")))
