"""What must hold across sessions, time zones, bad records and replays."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from trackpulse.config import checkpoint_root
from trackpulse.functions.records import is_json_object, utf8_text
from trackpulse.functions.times import parse_post_time
from trackpulse.operators.windows import trailing_totals
from trackpulse.plans import posts
from trackpulse.sinks.share_table import ShareTable
from trackpulse.streaming.leaderboard import LiveLeaderboard


def shares(spark, *rows):
    return spark.createDataFrame(rows, "created_at string, artist string, count int").withColumn(
        "created_at", F.to_timestamp("created_at"))


@pytest.fixture()
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_a_new_catalog_finds_the_current_files(spark):
    table = ShareTable.in_work_dir(spark).create()
    table.append_rows(shares(spark, ("2025-06-02 10:00:00", "a", 1), ("2025-06-02 11:00:00", "b", 3),
                             ("2025-06-03 10:00:00", "a", 1)))
    table.compact()
    table.upsert(shares(spark, ("2025-06-02 11:00:00", "b", 1), ("2025-06-02 12:00:00", "c", 1)))
    table.compact(["2025-06-03"])
    table.upsert(shares(spark, ("2025-06-03 12:00:00", "d", 1), ("2025-06-04 12:00:00", "d", 1)))
    before = sorted(table.read().collect())
    assert len(before) == 6 and all(r["count"] == 1 for r in before)
    spark.sql(f"DROP TABLE {table.name}")
    assert sorted(table.create().read().collect()) == before


def test_an_upsert_repeats_without_copies_around_a_clock_change(spark, new_york):
    table = ShareTable.in_work_dir(spark).create()
    batch = shares(spark, ("2025-11-02 06:30:00", "a", 1))
    for _ in range(2):
        table.upsert(batch)
    assert table.read().count() == 1


def test_a_window_around_a_clock_change_keeps_its_shares(spark, new_york):
    ticks = spark.sql("SELECT timestamp'2025-11-02 06:40:00' AS date")
    totals = trailing_totals(shares(spark, ("2025-11-02 06:20:00", "a", 1)), ticks)
    assert [(r.artist, r.total_count) for r in totals.collect()] == [("a", 1)]


def test_only_whole_json_objects_in_utf8_are_records(spark):
    values = {b'{"a": 1}': True, b" {} ": True, b"{'a': 1}": False, b'{"a": 1} more': False, b'{"a": 1}{"b": 2}': False,
              b"[1]": False, b'{"a": "\xff"}': False, '{"a": "é"}'.encode(): True}
    df = spark.createDataFrame([(bytearray(v),) for v in values], "value binary")
    got = df.select("value", is_json_object(utf8_text(F.col("value"))).alias("ok")).collect()
    assert {bytes(r.value): r.ok for r in got} == values


def test_times_without_seconds_and_unknown_weekdays(spark):
    given = ["2025-06-02T02:21Z", "2025-06-02T02:21+02:00", "Xyz Jun 02 18:50:00 +0000 2025"]
    df = spark.createDataFrame([(t,) for t in given], "t string")
    got = {r.t: r.at for r in df.select("t", parse_post_time(F.col("t")).cast("string").alias("at")).collect()}
    assert [got[t] for t in given] == ["2025-06-02 02:21:00", "2025-06-02 00:21:00", None]


def test_a_live_run_that_ends_short_is_an_error(spark, scratch):
    board = LiveLeaderboard(spark, lambda: shares(spark, ("2025-06-02 10:00:00", "a", 1)), f"{scratch}/out",
                            refresh=dt.timedelta(seconds=5))
    with pytest.raises(TimeoutError):
        board.run_ticks(f"{scratch}/checkpoint", 50, timeout_s=3)


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_encoded_link_records_are_written_as_returned(spark, data_dir, scratch):
    returned = posts.encode_link_records(spark, f"{data_dir}/sf0.001", target=f"{scratch}/topic").collect()
    written = [r.value for r in spark.read.text(f"{scratch}/topic").collect()]
    assert returned and sorted(written) == sorted(r.value.decode() for r in returned)
