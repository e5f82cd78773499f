"""Trailing-window totals for many evaluation times at once.

The dashboard asks, at each evaluation time t, for per-artist totals over
[t - lag - window, t - lag]. Evaluating many t's is a range join. Spark has no
range-join operator, and its sliding ``window`` function is half-open and
would copy each row window/slide times, so the range join is rewritten as
equi-joins on fixed-size time panes:

* shares are first summed per (artist, pane): a pane fully inside a tick's
  window contributes its sum without looking at single rows;
* each tick is expanded to the pane starts it fully covers (at most
  window/pane of them) and equi-joined with the pane sums, which are
  partitioned by artist so that a tick's panes for one artist are merged in
  one task before anything is shuffled;
* the at most two panes cut by the window's ends are joined on their pane key
  with the raw rows and filtered to the exact closed range.

The work per tick is bounded by the number of panes and of active artists per
pane, not by the number of shares in the window; the shuffle after the join
carries about one row per (tick, artist); every step is an equi-join or a
partially aggregated group-by.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS
from trackpulse.functions.times import seconds
from trackpulse.operators.aggregates import total_of

DEFAULT_PANE = dt.timedelta(minutes=1)


def _epoch(col: str):
    return F.unix_seconds(F.col(col))


def tick_times(ticks: DataFrame, col: str = "tick_at") -> DataFrame:
    """Distinct evaluation times, cut to the whole second, as ``date``."""
    return (ticks.select(F.date_trunc("second", F.col(col)).alias("date"))
            .where(F.col("date").isNotNull()).distinct())


def trailing_totals(shares: DataFrame, evals: DataFrame,
                    window: dt.timedelta = DEFAULTS.window,
                    lag: dt.timedelta = DEFAULTS.lag,
                    pane: dt.timedelta = DEFAULT_PANE) -> DataFrame:
    """(date, artist, total_count) for every evaluation time in ``evals.date``
    and every artist with at least one share row in that time's window."""
    p = seconds(pane)
    w, l = seconds(window), seconds(lag)
    evals = evals.select("date").distinct()
    # Only shares inside the union of all windows can count: bound the scan
    # by the evaluation times' span (one row), which reaches the parquet
    # scan as a pushed range filter.
    span = evals.agg(F.unix_micros(F.min("date")).alias("a"), F.unix_micros(F.max("date")).alias("b")).first()
    if span["a"] is not None:
        shares = shares.where(
            (F.col("created_at") >= F.timestamp_micros(F.lit(span["a"])) - F.make_dt_interval(secs=F.lit(w + l)))
            & (F.col("created_at") <= F.timestamp_micros(F.lit(span["b"])) - F.make_dt_interval(secs=F.lit(l))))
    rows = (shares.select("artist", "count", _epoch("created_at").alias("s"))
            .where(F.col("s").isNotNull() & F.col("artist").isNotNull())
            .withColumn("pane", F.floor(F.col("s") / p) * p))
    # Pane sums are hash-partitioned by artist: the (small) tick side is
    # broadcast into the join, so every pane of an artist meets its ticks in
    # one task and the partial aggregation below merges a tick's panes into
    # one row per (tick, artist) before the shuffle. After the pane sum an
    # artist has at most one row per pane of the span, so a hot artist does
    # not overload its task. (Should the expanded ticks exceed the broadcast
    # limit, the join shuffles both sides on the pane instead and the merge
    # happens after the shuffle.)
    pane_sums = (rows.groupBy("pane", "artist").agg(total_of().alias("part"))
                 .repartition("artist"))

    t = (evals
         .withColumn("hi", _epoch("date") - l)
         .withColumn("lo", F.col("hi") - w)
         # First full pane start and the exclusive end of the full panes.
         .withColumn("fs", F.ceil(F.col("lo") / p) * p)
         .withColumn("fe", F.floor((F.col("hi") + 1) / p) * p))

    full = (t.where(F.col("fs") < F.col("fe"))
            .select("date", F.explode(F.sequence(F.col("fs"), F.col("fe") - p, F.lit(p)))
                    .alias("pane")))
    full_parts = full.join(pane_sums, "pane").select("date", "artist", "part")

    # Panes cut by the window's ends, or the whole window when it is shorter
    # than one pane.
    lo_pane = F.floor(F.col("lo") / p) * p
    hi_pane = F.floor(F.col("hi") / p) * p
    no_full = F.col("fs") >= F.col("fe")
    edge_panes = F.array_compact(F.array(
        F.when(no_full, lo_pane),
        F.when(no_full & (hi_pane > lo_pane), hi_pane),
        F.when(~no_full & (F.col("lo") < F.col("fs")), F.col("fs") - p),
        F.when(~no_full & (F.col("hi") >= F.col("fe")), F.col("fe")),
    ))
    edges = t.select("date", "lo", "hi", F.explode(edge_panes).alias("pane"))
    edge_parts = (edges.join(rows, "pane")
                  .where((F.col("s") >= F.col("lo")) & (F.col("s") <= F.col("hi")))
                  .groupBy("date", "artist").agg(total_of().alias("part")))

    return (full_parts.unionByName(edge_parts)
            .groupBy("date", "artist")
            .agg(F.sum("part").cast("bigint").alias("total_count")))


def hourly_evaluation_times(shares: DataFrame) -> DataFrame:
    """Every whole UTC hour from the hour of the earliest share to one hour
    after the latest, as ``date``. Generated by Spark from the data's span."""
    span = shares.agg(F.date_trunc("hour", F.min("created_at")).alias("a"),
                      F.date_trunc("hour", F.max("created_at")).alias("b"))
    return span.where(F.col("a").isNotNull()).select(
        F.explode(F.sequence(F.col("a"), F.col("b") + F.expr("INTERVAL 1 HOUR"),
                             F.expr("INTERVAL 1 HOUR"))).alias("date"))
