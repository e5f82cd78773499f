"""Read link records from the links topic.

With a broker: the Kafka source (``subscribe`` + ``startingOffsets``), which
yields part_no/msg_offset-like columns as partition/offset. Without one: a
folder (or file pattern) of landed topic records in parquet with the same
columns, or ("text") the folder of JSON lines the producer publishes to when
no broker is reachable, where partition and offset are unknown (null).
Either way only the record value is decoded downstream.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.config import configure_session
from trackpulse.functions.times import ts_literal
from trackpulse.schemas import LANDED_LINKS, LINK_MESSAGES


def _from_text(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(None).cast("int").alias("part_no"), F.lit(None).cast("bigint").alias("msg_offset"),
        F.col("_metadata.file_modification_time").alias("msg_time"),
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("binary").alias("key"),
        F.encode("value", "UTF-8").alias("value"))


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"), "topic", "key", "value")


def read_links(spark: SparkSession, source: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Batch read of link records."""
    configure_session(spark)
    options = dict(options or {})
    if fmt == "kafka":
        return _from_kafka(spark.read.format("kafka").option("subscribe", source)
                           .option("startingOffsets", options.pop("startingOffsets", "earliest"))
                           .options(**options).load())
    if fmt == "text":
        return _from_text(spark.read.options(**options).text(source))
    return spark.read.schema(LINK_MESSAGES).options(**options).parquet(source)


def offsets_at(records: DataFrame, time) -> dict[int, int]:
    """For each partition the lowest offset of a record that arrived at ``time``
    or later; partitions without one are left out."""
    late = records.where(F.col("msg_time") >= ts_literal(time)).groupBy("part_no").agg(F.min("msg_offset"))
    return dict(map(tuple, late.collect()))


def from_offsets(records: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Records from the offset of their partition on; others give nothing."""
    kept = F.lit(False)
    for part_no, offset in offsets.items():
        kept = kept | ((F.col("part_no") == part_no) & (F.col("msg_offset") >= offset))
    return records.where(kept)


def stream_links(spark: SparkSession, source: str, fmt: str = "parquet",
                 starting: str | dict[int, int] = "earliest", options: dict | None = None) -> DataFrame:
    """Streaming read of link records from a chosen starting offset: one for each
    partition (see ``offsets_at``), or a word that the topic knows.

    It counts when a query first starts; after that its checkpoint does.

    For the file form, ``source`` is a folder or glob of landed records;
    ``maxFilesPerTrigger`` bounds a micro-batch. For Kafka,
    ``maxOffsetsPerTrigger`` does.
    """
    configure_session(spark)
    options = dict(options or {})
    if fmt == "kafka":
        if isinstance(starting, dict):
            starting = json.dumps({source: starting})
        return _from_kafka(spark.readStream.format("kafka").option("subscribe", source)
                           .option("startingOffsets", starting).options(**options).load())
    if fmt == "text":
        return _from_text(spark.readStream.options(**options).text(source))
    records = spark.readStream.schema(LINK_MESSAGES).options(**options).parquet(source)
    return from_offsets(records, starting) if isinstance(starting, dict) else records


def stream_landed(spark: SparkSession, source: str, options: dict | None = None) -> DataFrame:
    """Streaming read of landed records with the ``file_name`` each landed in."""
    configure_session(spark)
    return spark.readStream.schema(LANDED_LINKS).options(**(options or {})).parquet(source)
