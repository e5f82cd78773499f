"""The live leaderboard: every refresh period, the trailing-window top k and
grand total over the stored shares.

Driven by its own clock (a ``rate`` source at the refresh trigger), because
the ingest stream runs no batch while idle yet old shares must still leave
the window. Each tick re-reads the share table through ``shares_loader`` and
appends its board and total to the output folder, one ``tick`` partition per
micro-batch (overwritten on replay).

``replay_from`` evaluates ticks at a historical time instead of the wall
clock: tick n is evaluated at replay_from + n * refresh.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS, as_timestamp
from trackpulse.functions import times
from trackpulse.operators import aggregates
from trackpulse.operators import shares as share_ops


def board_at(shares: DataFrame, t: dt.datetime, k: int = DEFAULTS.k,
             window: dt.timedelta = DEFAULTS.window, lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """(date, rank, artist, total_count) for one evaluation time: the top k
    with ranks 1..k, plus a rank-0 row with a null artist holding the grand
    total over all artists (0 for an empty window)."""
    t = t.replace(microsecond=0)
    hi = t - lag
    lo = hi - window
    totals = aggregates.artist_totals(share_ops.range_filter(shares, lo, hi))
    board = aggregates.top_k(totals, k).select("rank", "artist", "total_count")
    # The grand total is the sum of the per-artist totals, so both branches
    # share one scan and one shuffle (the exchange is reused).
    total = totals.agg(F.coalesce(F.sum("total_count"), F.lit(0)).cast("bigint")
                       .alias("total_count")).select(
        F.lit(0).alias("rank"), F.lit(None).cast("string").alias("artist"), "total_count")
    return total.unionByName(board).select(times.ts_literal(t).alias("date"), "rank", "artist",
                                           "total_count")


class LiveLeaderboard:
    def __init__(self, spark: SparkSession, shares_loader: Callable[[], DataFrame], output: str,
                 k: int = DEFAULTS.k, replay_from=None,
                 refresh: dt.timedelta = dt.timedelta(seconds=5)):
        self.spark = spark
        self.shares_loader = shares_loader
        self.output = output
        self.k = k
        self.replay_from = as_timestamp(replay_from) if replay_from is not None else None
        self.refresh = refresh

    def evaluation_time(self, batch_id: int) -> dt.datetime:
        if self.replay_from is not None:
            return self.replay_from + batch_id * self.refresh
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    @classmethod
    def from_table(cls, spark: SparkSession, table, output: str, **kwargs) -> "LiveLeaderboard":
        """A board over a share table: each tick scans only the dates its
        window touches."""
        board = cls(spark, table.read, output, **kwargs)
        board.window_scan = table.scan
        return board

    window_scan = None

    def process_batch(self, ticks: DataFrame, batch_id: int) -> None:
        t = self.evaluation_time(batch_id).replace(microsecond=0)
        if self.window_scan is not None:
            hi = t - DEFAULTS.lag
            shares = self.window_scan(hi - DEFAULTS.window, hi)
        else:
            shares = self.shares_loader()
        board = board_at(shares, t, self.k)
        (board.withColumn("tick", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("tick").parquet(self.output))

    def start(self, checkpoint: str):
        secs = int(self.refresh.total_seconds())
        ticks = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        return (ticks.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint)
                .trigger(processingTime=f"{secs} seconds").start())

    def run_ticks(self, checkpoint: str, n: int, timeout_s: float = 120.0) -> DataFrame:
        """Run until ``n`` ticks have been written, then stop; returns them.

        Raises ``TimeoutError`` if that takes longer than ``timeout_s``.
        """
        q = self.start(checkpoint)
        deadline = time.time() + timeout_s
        try:
            while time.time() < deadline:
                if q.exception() is not None:
                    raise q.exception()
                progress = q.lastProgress
                if progress is not None and progress.get("batchId", -1) >= n - 1 \
                        and not q.status.get("isTriggerActive", False):
                    break
                time.sleep(0.5)
            else:
                raise TimeoutError(f"fewer than {n} ticks were written in {timeout_s} s")
        finally:
            q.stop()
        return self.results()

    def results(self) -> DataFrame:
        return self.spark.read.parquet(self.output).select(
            "tick", "date", "rank", "artist", "total_count")
