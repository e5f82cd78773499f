"""Live boards at many refresh times, by a sweep over entries and expiries.

A share enters the window at the first refresh that is ``lag`` later and leaves
after the last one that is ``lag + window`` later. Between such events an artist's
total doesn't change, so a board is swept from event to event instead of being
summed anew at every refresh.

Most artists are never near the board. Bounds on their totals over short panes of
time, summed without looking at single refreshes, tell which ones may be on it, and
only the shares of these are swept. So the rows that are ranked at a refresh hardly
grow with the number of artists.

Time is cut into pieces of two hours, and a piece with very many such artists into
slices of them. Each piece and slice is swept in one task, as a matrix of totals by
artist and refresh; only the artists that may be on the whole board leave it.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS, checkpoint_root
from trackpulse.functions.times import seconds

PIECE = 7200            # seconds; at most as many refreshes
SLICE = 500             # artists swept together, about
SHARES = 50_000         # shares whose panes are summed in one task, about

RUNS = "artist string, total_count long, times array<long>"


def runs_of(values: np.ndarray, shown: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of every run of equal ``values`` where ``shown``."""
    same = shown[:, 1:] & shown[:, :-1] & (values[:, 1:] == values[:, :-1])
    edge = np.zeros((len(values), 1), bool)
    row, first = np.nonzero(shown & ~np.hstack((edge, same)))
    return row, first, np.nonzero(shown & ~np.hstack((same, edge)))[1]


def sweep(shares: pd.DataFrame, times: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best artists of ``shares`` (artist, total, first, last: the
    refreshes it counts for) at each of the sorted ``times``, as runs of refreshes
    with the same total."""
    artists, row = np.unique(shares["artist"].to_numpy(object), return_inverse=True)
    enter = np.searchsorted(times, shares["first"].to_numpy(np.int64), side="left")
    leave = np.searchsorted(times, shares["last"].to_numpy(np.int64), side="right")
    totals = np.zeros((len(artists), len(times) + 1), np.int64)
    held = np.zeros_like(totals, np.int32)
    for change, by in ((totals, shares["total"].to_numpy(np.int64)), (held, np.ones(len(row), np.int32))):
        np.add.at(change, (row, enter), by)
        np.add.at(change, (row, leave), -by)
        np.cumsum(change, axis=1, out=change)
    totals, shown = totals[:, :-1], held[:, :-1] > 0
    if len(artists) > k:
        place = np.where(shown, totals * len(artists) + np.arange(len(artists))[::-1, None], np.iinfo(np.int64).min)
        shown &= place >= np.partition(place, -k, axis=0)[-k]
    row, first, last = runs_of(totals, shown)
    return pd.DataFrame({"artist": artists[row], "total_count": totals[row, first],
                         "times": [times[a:b + 1] for a, b in zip(first, last)]})


def sums_at(shares: pd.DataFrame, refreshes: pd.DataFrame) -> pd.DataFrame:
    """The sum of all ``shares`` (total, first, last) at each of the ``refreshes``."""
    times = np.sort(refreshes["time"].to_numpy(np.int64))
    change = np.zeros(len(times) + 1, np.int64)
    total = shares["total"].to_numpy(np.int64)
    np.add.at(change, np.searchsorted(times, shares["first"].to_numpy(np.int64), side="left"), total)
    np.add.at(change, np.searchsorted(times, shares["last"].to_numpy(np.int64), side="right"), -total)
    return pd.DataFrame({"time": times, "total_count": np.cumsum(change)[:-1]})


def contenders(shares: DataFrame, panes: DataFrame, length: int, k: int) -> DataFrame:
    """``pane`` and ``artist`` of all artists that may be among the ``k`` best at a
    refresh within one of the ``panes`` of ``length`` seconds.

    Shares (artist, total, first, last) that count throughout a pane give the least
    that an artist has at its refreshes, those that count at some time the most. Who
    has at most less than ``k`` artists have at least is never on the board. Of equal
    totals, the initial letter decides as far as it can.
    """
    sums = (shares.groupBy("artist", F.floor(F.col("first") / length).alias("enters"),
                           F.floor(F.col("last") / length).alias("leaves"))
            .agg(F.sum("total").alias("total"), F.sum(F.least("total", F.lit(0))).alias("down")))
    # By artist, so that the sums of a pane meet without being shuffled once for each pane.
    # Rows multiply after that shuffle, so the number of partitions follows the shares.
    parts = shares.count() // SHARES + 1
    through = F.expr("pane > enters AND pane < leaves")
    bounds = (sums.repartition(parts, "artist").withColumn("pane", F.explode(F.sequence("enters", "leaves")))
              .join(F.broadcast(panes), "pane").groupBy("pane", "artist")
              .agg(F.sum(F.when(through, F.col("total")).otherwise(F.col("down"))).alias("least"),
                   F.sum(F.when(through, F.col("total")).otherwise(F.col("total") - F.col("down"))).alias("most"),
                   F.max(through).alias("steady"))
              .withColumn("initial", F.substring("artist", 1, 1)))
    better = Window.partitionBy("pane").orderBy(F.desc("least"), "initial")
    # One small row for every pane: the level that k artists reach.
    level = (bounds.where("steady").groupBy("pane", "least", "initial").agg(F.count("*").alias("n"))
             .withColumn("reached", F.sum("n").over(better))
             .where((F.col("reached") >= k) & (F.col("reached") - F.col("n") < k))
             .select("pane", F.col("least").alias("level"), F.col("initial").alias("until")))
    return (bounds.join(F.broadcast(level), "pane", "left")
            .where("level IS NULL OR most > level OR (most = level AND initial <= until)").select("pane", "artist"))


def live_boards(shares: DataFrame, refreshes: DataFrame, k: int = DEFAULTS.k,
                window: dt.timedelta = DEFAULTS.window, lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """``date``, ``rank``, ``artist`` and ``total_count``: the top ``k`` at each
    distinct ``date`` of ``refreshes`` (whole seconds), ties by artist, and a row
    of rank 0 without artist that holds the sum over all artists, 0 if there are
    none. Null counts add nothing."""
    checkpoint_root(shares.sparkSession)
    shortest, longest = seconds(lag), seconds(lag) + seconds(window)
    # Panes are short beside the window, so that most shares count throughout them.
    pane = min(max(seconds(window) // 6, 1), PIECE)
    piece = PIECE // pane * pane
    at = refreshes.select(F.unix_seconds("date").alias("time")).where("time is not null").distinct()
    at = at.withColumn("piece", F.floor(F.col("time") / piece))
    # A share between two seconds enters with the later and leaves with the earlier one.
    later = F.unix_seconds(F.col("created_at") + F.expr("INTERVAL '0.999999' SECOND"))
    rows = (shares.where("artist is not null and created_at is not null")
            .select("artist", F.coalesce(F.col("count").cast("long"), F.lit(0)).alias("total"),
                    (later + shortest).alias("first"), (F.unix_seconds("created_at") + longest).alias("last")))
    pieces = F.explode(F.sequence(F.floor(F.col("first") / piece), F.floor(F.col("last") / piece)))
    near = (contenders(rows, at.select(F.floor(F.col("time") / pane).alias("pane")).distinct(), pane, k)
            .select(F.floor(F.col("pane") * pane / piece).alias("piece"), "artist").distinct().checkpoint())
    # One small row for every piece that a refresh falls into.
    slices = F.broadcast(near.groupBy("piece").agg(F.ceil(F.count("*") / SLICE).alias("n")))
    near = near.join(slices, "piece").select("piece", "artist", F.expr("pmod(xxhash64(artist), n)").alias("slice"))
    dealt = at.join(slices, "piece").select("piece", F.explode(F.expr("sequence(0L, n - 1)")).alias("slice"), "time")

    def boards(shares: pd.DataFrame, refreshes: pd.DataFrame) -> pd.DataFrame:
        return sweep(shares, np.sort(refreshes["time"].to_numpy(np.int64)), k)

    each = (rows.withColumn("piece", pieces).join(near, ["piece", "artist"]).groupBy("piece", "slice")
            .cogroup(dealt.groupBy("piece", "slice")).applyInPandas(boards, RUNS)
            .select("artist", "total_count", F.explode("times").alias("time")))
    best = Window.partitionBy("time").orderBy(F.desc("total_count"), "artist")
    board = each.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    whole = (rows.groupBy("first", "last").agg(F.sum("total").alias("total")).withColumn("piece", pieces)
             .groupBy("piece").cogroup(at.groupBy("piece")).applyInPandas(sums_at, "time long, total_count long")
             .select(F.lit(None).cast("string").alias("artist"), "total_count", "time", F.lit(0).alias("rank")))
    return board.union(whole).select(F.timestamp_seconds("time").alias("date"), "rank", "artist", "total_count")


def refresh_times(shares: DataFrame, start=None, refresh: dt.timedelta = dt.timedelta(seconds=5),
                  window: dt.timedelta = DEFAULTS.window, lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """``tick`` from 0 and ``date`` of every refresh from ``start`` (by default the
    earliest share), until the last share has left the window."""
    first, last = shares.agg(F.unix_seconds(F.min("created_at")), F.unix_seconds(F.max("created_at"))).first()
    if start is not None:
        first = shares.sparkSession.range(1).select(F.unix_seconds(start)).first()[0]
    step = seconds(refresh)
    ticks = 0 if last is None else max(0, (last + seconds(lag) + seconds(window) - first) // step + 1)
    return shares.sparkSession.range(ticks).select(
        F.col("id").alias("tick"), F.timestamp_seconds(F.col("id") * step + (first or 0)).alias("date"))


def stays(board: DataFrame) -> DataFrame:
    """Every unbroken stay on a board given by ``tick``, ``date``, ``rank``,
    ``artist`` and ``total_count``: ``artist``, ``entered_at``, ``last_at``,
    ``best_rank`` and ``peak_count``.

    In a stay, ticks grow as fast as their number within the artist.
    """
    order = Window.partitionBy("artist").orderBy("tick")
    return (board.withColumn("stay", F.col("tick") - F.row_number().over(order)).groupBy("artist", "stay")
            .agg(F.min("date").alias("entered_at"), F.max("date").alias("last_at"),
                 F.min("rank").alias("best_rank"), F.max("total_count").alias("peak_count")).drop("stay"))
