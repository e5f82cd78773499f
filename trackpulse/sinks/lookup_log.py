"""What was asked of the lookup service, and what it answered.

The log outlives a run: ids with a conclusive answer are not asked for again, and
a service is told how often an id was asked for before. Requests are recorded
before they are made, so a run that breaks off counts as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.operators import enrich
from trackpulse.schemas import LOOKUP_RESPONSES

REQUESTS = "track_id string, asked_before int"


class LookupLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        for name, schema in (("requests/none", REQUESTS), ("answers", LOOKUP_RESPONSES)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.path}/{name}")

    def requests(self) -> DataFrame:
        return self.spark.read.schema(REQUESTS).parquet(f"{self.path}/requests/*")

    def answers(self) -> DataFrame:
        return self.spark.read.schema(LOOKUP_RESPONSES).parquet(f"{self.path}/answers")

    def ask(self, track_ids: DataFrame, catalog: DataFrame, resolver) -> None:
        """Ask once for every id that is neither in the catalog nor answered
        conclusively, and keep the answers. ``resolver`` gets (track_id, attempt),
        attempts counted from 0, and returns rows like those of the log; ids it
        leaves out count as failed."""
        asked = self.requests().groupBy("track_id").agg(F.count("*").cast("int").alias("asked_before"))
        pending = (enrich.unanswered_ids(track_ids, catalog, self.answers()).join(asked, "track_id", "left")
                   .withColumn("asked_before", F.coalesce("asked_before", F.lit(0))))
        run = f"{self.path}/requests/{uuid.uuid4().hex[:12]}"
        pending.write.parquet(run)
        pending = self.spark.read.schema(REQUESTS).parquet(run).withColumnRenamed("asked_before", "attempt")
        (resolver(pending, 0).select(*LOOKUP_RESPONSES.names).where("track_id is not null")
         .write.mode("append").parquet(f"{self.path}/answers"))

    def summary(self) -> DataFrame:
        """``track_id``, ``asks`` (requests made), ``status`` of the last answer
        and ``artists``: the names a conclusive one gives, null without one."""
        latest = self.answers().groupBy("track_id").agg(
            F.max_by("status", F.struct("requested_at", "status")).alias("status"))
        known = enrich.latest_conclusive(self.answers()).select("track_id", F.col("artists.name").alias("artists"))
        return (self.requests().groupBy("track_id").agg(F.count("*").cast("int").alias("asks"))
                .join(latest, "track_id", "left").join(known, "track_id", "left"))
