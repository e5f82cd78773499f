"""The producer stream: landed feed lines to link records on the topic.

Per micro-batch: decode lines against the post schema, quarantine lines that
are no posts (notices too) with their file and line number, keep posts passing the keyword,
language and has-link filters, and publish one JSON record (event time text
and first link) per kept post. Publishing to a folder writes each batch into
its own ``batch_id`` partition with overwrite, so a replayed batch replaces
itself; progress is kept in the checkpoint for restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS
from trackpulse.plans.feed import link_records
from trackpulse.sinks import quarantine, topic
from trackpulse.sources import feed


class LinkProducer:
    def __init__(self, spark: SparkSession, target: str, quarantine_path: str,
                 fmt: str = "text", options: dict | None = None,
                 phrases: Sequence[str] = DEFAULTS.phrases,
                 languages: Sequence[str] = DEFAULTS.languages):
        self.spark = spark
        self.target = target
        self.fmt = fmt
        self.options = options or {}
        self.quarantine_path = quarantine_path
        self.phrases = phrases
        self.languages = languages

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        decoded = feed.decode_lines(lines).persist()
        try:
            quarantine.write(decoded.where(F.col("kind") != "post")
                             .select("file_name", "line_no", "value"),
                             self.quarantine_path, batch_id)
            out = link_records(decoded, self.phrases, self.languages)
            if self.fmt == "kafka":
                topic.publish(out, self.target, "kafka", self.options)
            else:
                (out.select(F.decode("value", "UTF-8").alias("value"),
                            F.lit(batch_id).cast("bigint").alias("batch_id"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").text(self.target))
        finally:
            decoded.unpersist()

    def start(self, lines: DataFrame, checkpoint: str, trigger: dict | None = None):
        trigger = trigger or {"processingTime": DEFAULTS.ingest_trigger}
        return (lines.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())

    def published(self) -> DataFrame:
        """Records published to the folder, decoded back to their fields."""
        from trackpulse.schemas import LINK_RECORD
        text = self.spark.read.text(self.target)
        return text.select(F.from_json("value", LINK_RECORD).alias("r")).select("r.*")
