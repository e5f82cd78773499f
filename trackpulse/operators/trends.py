"""Reports that compare boards: live with final, now with the day before, and all
accounts with a single one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS
from trackpulse.functions.times import seconds
from trackpulse.operators.aggregates import total_of

HOUR = 3600


def whole_hours(created_at: Column, window: dt.timedelta, lag: dt.timedelta) -> Column:
    """The whole hours whose closed trailing window holds a share, ascending."""
    first = F.ceil((F.unix_seconds(created_at) + seconds(lag)) / HOUR)
    last = F.floor((F.unix_seconds(created_at) + seconds(lag) + seconds(window)) / HOUR)
    hours = F.when(first <= last, F.sequence(first, F.greatest(first, last)))
    return F.transform(hours, lambda h: F.timestamp_seconds(h * HOUR))


def board_accuracy(shares: DataFrame, k: int = DEFAULTS.k, window: dt.timedelta = DEFAULTS.window,
                   lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """Each whole hour's board as it was shown at that time, beside the one that
    all links give that arrived later.

    ``shares`` has ``artist``, ``created_at`` (whole seconds) and ``msg_time``, the
    arrival of a record; a second counts once, from its first record on. Returns
    ``date``, ``artist``, ``live_count``, ``final_count``, ``live_rank`` and
    ``final_rank`` for artists among the first ``k`` of either board.
    """
    known = shares.groupBy("artist", "created_at").agg(F.min("msg_time").alias("known_at"))
    counts = (known.withColumn("date", F.explode(whole_hours(F.col("created_at"), window, lag)))
              .groupBy("date", "artist").agg(F.count_if(F.col("known_at") <= F.col("date")).alias("live_count"),
                                             F.count("*").alias("final_count")))

    def rank(count: str) -> Column:
        best = Window.partitionBy("date").orderBy(F.desc(count), "artist")
        return F.when(F.col(count) > 0, F.row_number().over(best))

    return (counts.withColumn("live_rank", rank("live_count")).withColumn("final_rank", rank("final_count"))
            .where((F.col("live_rank") <= k) | (F.col("final_rank") <= k)))


def rising(shares: DataFrame, k: int = DEFAULTS.k, lag: dt.timedelta = DEFAULTS.lag, before: int = 24) -> DataFrame:
    """Each whole hour's ``k`` artists furthest above what they would have had if
    their part of all shares were that of the ``before`` hours up to then.

    Returns ``date``, ``rank``, ``artist``, ``total_count`` and ``expected``. Gains
    are compared as exact fractions, ties by artist. Time is summed in hours that
    begin where a window does; a share on the border counts for both windows.
    """
    micros = F.unix_micros("created_at") + (seconds(lag) + HOUR) * 1_000_000
    hour = F.floor(micros / (HOUR * 1_000_000))
    count = F.coalesce(F.col("count").cast("long"), F.lit(0))
    border = F.when(micros % (HOUR * 1_000_000) == 0, F.struct((hour - 1).alias("hour"), count.alias("now"),
                                                                F.lit(0).cast("long").alias("own")))
    parts = F.array_compact(F.array(F.struct(hour.alias("hour"), count.alias("now"), count.alias("own")), border))
    totals = (shares.where("artist is not null and created_at is not null").select("artist", F.inline(parts))
              .groupBy("artist", "hour").agg(total_of("now").alias("total_count"), total_of("own").alias("own")))

    def earlier(window) -> Column:
        return F.coalesce(F.sum("own").over(window.orderBy("hour").rangeBetween(-before, -1)), F.lit(0))

    # One row for every hour of history.
    everyone = (totals.groupBy("hour").agg(F.sum("total_count").alias("n"), F.sum("own").alias("own"))
                .select("hour", "n", earlier(Window.partitionBy()).alias("b")))
    scored = totals.withColumn("before", earlier(Window.partitionBy("artist"))).join(F.broadcast(everyone), "hour")
    n, b, total, before_ = (F.col(c).cast("decimal(18,0)") for c in ("n", "b", "total_count", "before"))
    gain = F.when(F.col("b") > 0, total * b - n * before_).otherwise(total)
    expected = F.when(F.col("b") > 0, (n * before_).cast("double") / F.col("b")).otherwise(F.lit(0.0))
    best = Window.partitionBy("hour").orderBy(F.desc("gain"), "artist")
    return (scored.withColumn("gain", gain).where("gain > 0").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select(F.timestamp_seconds(F.col("hour") * HOUR).alias("date"), "rank", "artist", "total_count",
                    expected.alias("expected")))


def account_dependence(shares: DataFrame) -> DataFrame:
    """How much of each artist's total rests on a single account.

    ``shares`` has ``artist``, ``created_at`` (whole seconds) and ``author_id``. An
    account's loss is the number of seconds in which nobody else shared the artist.
    Returns ``artist``, ``total_count``, ``accounts``, and ``top_account`` with the
    greatest ``top_loss``, ties by the smallest id.
    """
    by_second = shares.groupBy("artist", "created_at").agg(F.min("author_id").alias("author_id"),
                                                           F.max("author_id").alias("other"))
    alone = by_second.where("author_id = other").groupBy("artist", "author_id").agg(F.count("*").alias("loss"))
    accounts = (shares.select("artist", "author_id", F.lit(0).cast("long").alias("loss")).distinct().union(alone)
                .groupBy("artist", "author_id").agg(F.sum("loss").alias("loss")))
    top = accounts.groupBy("artist").agg(
        F.count("*").alias("accounts"),
        F.min(F.struct((-F.col("loss")).alias("order"), "author_id", "loss")).alias("top"))
    return (by_second.groupBy("artist").agg(F.count("*").alias("total_count")).join(top, "artist")
            .select("artist", "total_count", "accounts", F.col("top.author_id").alias("top_account"),
                    F.col("top.loss").alias("top_loss")))
