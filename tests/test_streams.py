"""Streaming jobs: restarts, replays, catalog refresh, running counts, the
producer's quarantine and the live board."""

import datetime as dt
import os

from pyspark.sql import functions as F
from trackpulse.schemas import LINK_MESSAGES
from trackpulse.sinks.share_table import ShareTable
from trackpulse.streaming import rejects
from trackpulse.streaming.leaderboard import LiveLeaderboard, board_at

ONCE = {"availableNow": True}


def test_live_board_ticks_replay_history(spark, scratch):
    rows = [("2025-06-01 10:00:00", "A", 1), ("2025-06-01 10:00:05", "B", 1),
            ("2025-06-01 10:30:00", "A", 1)]
    shares = spark.createDataFrame(rows, "t string, artist string, count int").select(
        F.col("t").cast("timestamp").alias("created_at"), "artist", "count")
    path = os.path.join(scratch, "shares")
    shares.write.parquet(path)
    board = LiveLeaderboard(spark, lambda: spark.read.parquet(path), os.path.join(scratch, "out"),
                            replay_from="2025-06-01 10:30:30")
    got = board.run_ticks(os.path.join(scratch, "ckpt"), 2)
    tick0 = sorted((r["rank"], r["artist"], r["total_count"]) for r in got.where("tick = 0").collect())
    want = sorted((r["rank"], r["artist"], r["total_count"])
                  for r in board_at(shares, dt.datetime(2025, 6, 1, 10, 30, 30)).collect())
    assert tick0 == want == [(0, None, 3), (1, "A", 2), (2, "B", 1)]


def test_live_board_over_share_table(spark, scratch):
    from trackpulse.sinks.share_table import ShareTable
    rows = [("2025-06-01 23:59:00", "A", 1), ("2025-06-02 00:00:10", "B", 1),
            ("2025-05-30 10:00:00", "C", 1)]
    shares = spark.createDataFrame(rows, "t string, artist string, count int").select(
        F.col("t").cast("timestamp").alias("created_at"), "artist", "count")
    table = ShareTable(spark, os.path.join(scratch, "shares"), "trackpulse_test.live").create()
    table.append_rows(shares)
    board = LiveLeaderboard.from_table(spark, table, os.path.join(scratch, "out"),
                                       replay_from="2025-06-02 00:00:40")
    got = board.run_ticks(os.path.join(scratch, "ckpt"), 1).where("tick = 0").collect()
    assert sorted((r["rank"], r["artist"], r["total_count"]) for r in got) == [
        (0, None, 2), (1, "A", 1), (2, "B", 1)]


def _land_records(spark, folder, name, records, first_offset):
    """Land made-up link records (event time text, track link) as one file."""
    import json
    data = [(0, first_offset + i, dt.datetime(2025, 6, 1, 13, 0, 0), "links", None,
             json.dumps({"created_at": c, "expanded_url": u}).encode())
            for i, (c, u) in enumerate(records)]
    spark.createDataFrame(data, LINK_MESSAGES).coalesce(1).write.parquet(os.path.join(folder, name))


def test_links_given_as_plain_texts_are_a_post(spark, scratch):
    from trackpulse.plans.feed import decode_feed_lines
    # Made-up lines: urls holds texts, mixed elements, a text instead of an array, nothing.
    urls = ['["https://a.example"]', '[{"expanded_url": "https://b.example"}, 5]', '"[]"', "null", "[]"]
    lines = [("f", i, '{"id": 1, "entities": {"urls": %s}}' % u) for i, u in enumerate(urls)]
    spark.createDataFrame(lines, "file_name string, line_no long, value string").write.parquet(
        os.path.join(scratch, "feed_lines.parquet"))
    bad = os.path.join(scratch, "bad")
    got = {r["line_no"]: (r["kind"], r["urls"]) for r in decode_feed_lines(spark, scratch, bad).collect()}
    assert got == {0: ("post", [None]), 1: ("post", ["https://b.example", None]), 2: ("malformed", None),
                   3: ("malformed", None), 4: ("post", [])}
    assert sorted(r["line_no"] for r in spark.read.parquet(bad).collect()) == [2, 3]


def test_live_board_expires_rows_without_new_input(spark, scratch):
    rows = [("2025-06-01 10:00:00", "A", 1), ("2025-06-01 10:30:00", "B", 1)]
    shares = spark.createDataFrame(rows, "t string, artist string, count int").select(
        F.col("t").cast("timestamp").alias("created_at"), "artist", "count")
    path = os.path.join(scratch, "shares")
    shares.write.parquet(path)
    # Tick 0 at 11:00:30 still holds the 10:00:00 share; tick 1, five seconds
    # later, no longer does.
    board = LiveLeaderboard(spark, lambda: spark.read.parquet(path), os.path.join(scratch, "out"),
                            replay_from="2025-06-01 11:00:30")
    got = board.run_ticks(os.path.join(scratch, "ckpt"), 2)
    by_tick = {}
    for r in got.where("rank = 0").collect():
        by_tick[r["tick"]] = r["total_count"]
    assert by_tick[0] == 2 and by_tick[1] == 1
