"""Sliding-window totals and distributed ranking against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from trackpulse.operators import aggregates, windows

BASE = dt.datetime(2025, 6, 1, 0, 0, 0)


def _shares(spark, rows):
    return spark.createDataFrame(
        [((BASE + dt.timedelta(seconds=s)).isoformat(sep=" "), a, c) for s, a, c in rows],
        "t string, artist string, count int",
    ).select(F.col("t").cast("timestamp").alias("created_at"), "artist", "count")


def _brute(rows, evals, window=3600, lag=30):
    out = {}
    for e in evals:
        hi, lo = e - lag, e - lag - window
        for s, a, c in rows:
            if lo <= s <= hi:
                out[(e, a)] = out.get((e, a), 0) + (c or 0)
    return out


def test_trailing_totals_match_brute_force(spark):
    rnd = random.Random(11)
    artists = ["a", "b", "c", "d", "e"]
    rows = sorted({(rnd.randrange(0, 4 * 3600), rnd.choice(artists)) for _ in range(600)})
    rows = [(s, a, rnd.choice([1, 1, 1, 2, None])) for s, a in rows]
    # Odd rows: shares exactly on pane edges and window bounds, a null count.
    rows += [(3600, "edge", 1), (3659, "edge", 1), (3660, "edge", 1), (7170, "edge", None)]
    evals = [rnd.randrange(0, 5 * 3600) for _ in range(40)] + [3630, 3690, 7200, 7230, 7260, 7261]
    evals_df = spark.createDataFrame(
        [((BASE + dt.timedelta(seconds=e)).isoformat(sep=" "),) for e in evals], "d string"
    ).select(F.col("d").cast("timestamp").alias("date"))
    got = windows.trailing_totals(_shares(spark, rows), evals_df).collect()
    got = {(int((r["date"] - BASE).total_seconds()), r["artist"]): r["total_count"] for r in got}
    assert got == _brute(rows, set(evals))


def test_trailing_totals_short_window_and_small_pane(spark):
    rows = [(s, "x", 1) for s in range(0, 600, 7)]
    evals = [100, 130, 131, 400]
    evals_df = spark.createDataFrame(
        [((BASE + dt.timedelta(seconds=e)).isoformat(sep=" "),) for e in evals], "d string"
    ).select(F.col("d").cast("timestamp").alias("date"))
    got = windows.trailing_totals(_shares(spark, rows), evals_df, window=dt.timedelta(seconds=45),
                                  lag=dt.timedelta(seconds=5), pane=dt.timedelta(seconds=60)).collect()
    got = {(int((r["date"] - BASE).total_seconds()), r["artist"]): r["total_count"] for r in got}
    assert got == _brute(rows, set(evals), window=45, lag=5)


def test_rank_all_matches_sorted_order(spark):
    rnd = random.Random(5)
    totals = [(f"artist{i:03d}", rnd.randrange(0, 20)) for i in range(300)]
    totals += [("Ärtist", 5), ("artist", 5), ("Zed", 5)]  # ties broken by code point
    df = spark.createDataFrame(totals, "artist string, total_count bigint")
    got = [(r["rank"], r["artist"]) for r in aggregates.rank_all(df, num_partitions=7).collect()]
    expected = sorted(totals, key=lambda t: (-t[1], t[0].encode("utf-8")))
    assert sorted(got) == [(i + 1, a) for i, (a, _) in enumerate(expected)]


def test_top_k_per_group(spark):
    rows = [("d1", "a", 3), ("d1", "b", 3), ("d1", "c", 1), ("d2", "a", 1)]
    df = spark.createDataFrame(rows, "day string, artist string, total_count bigint")
    got = sorted((r["day"], r["rank"], r["artist"])
                 for r in aggregates.top_k_per(df, ["day"], 2).collect())
    assert got == [("d1", 1, "a"), ("d1", 2, "b"), ("d2", 1, "a")]


@pytest.mark.parametrize("window,lag,pane", [(90, 5, 60), (59, 0, 60), (3600, 30, 60),
                                             (600, 30, 45), (120, 1, 7)])
def test_trailing_totals_any_window_and_pane(spark, window, lag, pane):
    rnd = random.Random(window * 31 + pane)
    rows = sorted({(rnd.randrange(0, 3 * 3600), rnd.choice("abcdefg")) for _ in range(400)})
    rows = [(s, a, rnd.choice([1, 1, 2, None])) for s, a in rows]
    evals = [rnd.randrange(0, 4 * 3600) for _ in range(30)]
    # Ticks whose windows start or end exactly on pane and block edges.
    evals += [window + lag + k * pane for k in range(0, 6)] + [lag + k * pane - 1 for k in (1, 2, 61)]
    evals_df = spark.createDataFrame(
        [((BASE + dt.timedelta(seconds=e)).isoformat(sep=" "),) for e in evals], "d string"
    ).select(F.col("d").cast("timestamp").alias("date"))
    got = windows.trailing_totals(_shares(spark, rows), evals_df, window=dt.timedelta(seconds=window),
                                  lag=dt.timedelta(seconds=lag),
                                  pane=dt.timedelta(seconds=pane)).collect()
    got = {(int((r["date"] - BASE).total_seconds()), r["artist"]): r["total_count"] for r in got}
    assert got == _brute(rows, set(evals), window=window, lag=lag)
