"""Publish link records to the links topic, or to a folder of JSON lines
where no broker is reachable. Records carry no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(records: DataFrame, target: str, fmt: str = "text",
            options: dict | None = None) -> None:
    """Write a batch of records (a binary ``value`` column).

    fmt "kafka": ``target`` is the topic; pass ``kafka.bootstrap.servers`` in
    options. fmt "text": ``target`` is a folder; each value becomes one line.
    """
    options = dict(options or {})
    if fmt == "kafka":
        (records.select("value").write.format("kafka")
         .option("topic", target).options(**options).save())
    else:
        (records.select(F.decode("value", "UTF-8").alias("value"))
         .write.mode("append").options(**options).text(target))
