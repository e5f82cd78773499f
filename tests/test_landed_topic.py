"""Landed topic records: start offsets, metrics for each file, and restarts."""

import datetime as dt

from trackpulse.operators import trends
from trackpulse.plans import links
from trackpulse.schemas import CATALOG, LANDED_LINKS
from trackpulse.sources import topic
from trackpulse.streaming.file_metrics import FileMetrics

NOON = dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc)


def record(file_name, part_no, offset, second, track="t"):
    # A made-up link record that arrives a minute after its post.
    value = f'{{"created_at": "Mon Jun 02 11:59:{second:02} +0000 2025", "expanded_url": "x/track/{track}"}}'
    return file_name, part_no, offset, NOON + dt.timedelta(seconds=second), value.encode()


def catalog(spark):
    return spark.createDataFrame([("t", "song", [("a", "Ada")], None), ("none", "", [], None)], CATALOG)


def test_offsets_of_each_partition(spark):
    rows = [record("a", 0, 3, 1), record("a", 0, 9, 30), record("b", 0, 5, 40), record("b", 1, 7, 2)]
    records = spark.createDataFrame(rows, LANDED_LINKS)
    # The lowest offset counts, even if a later one arrived before it.
    offsets = topic.offsets_at(records, NOON + dt.timedelta(seconds=30))
    assert offsets == {0: 5}
    assert sorted(r.msg_offset for r in topic.from_offsets(records, offsets).collect()) == [5, 9]
    assert topic.from_offsets(records, {}).isEmpty()


def test_decoding_from_an_offset(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = links.decode_link_messages(spark, folder, {0: 5})
    assert got.exceptAll(links.decode_link_messages(spark, folder).where("part_no = 0 and msg_offset >= 5")).isEmpty()
    assert got.count() == links.decode_link_messages(spark, folder).where("part_no = 0 and msg_offset >= 5").count()


def test_metrics_have_one_row_for_each_file_after_a_restart(spark, scratch):
    landings = [[record("b", 0, 4, 4), record("b", 0, 4, 4), record("b", 0, 5, 5, "none"), ("b", 0, 6, NOON, b"{")],
                [record("a", 0, 1, 4), record("c", 0, 2, 4), record("c", 0, 3, 6)]]
    for landed in landings:
        spark.createDataFrame(landed, LANDED_LINKS).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        job = FileMetrics(spark, lambda: catalog(spark), f"{scratch}/metrics")
        stream = topic.stream_landed(spark, f"{scratch}/topic")
        job.start(stream, f"{scratch}/ckpt", {"availableNow": True}).awaitTermination()
    assert sorted(map(tuple, job.metrics().collect())) == [("a", 1, 1, 1), ("b", 4, 3, 1), ("c", 2, 2, 2)]


def test_a_share_on_the_border_counts_for_both_hours(spark):
    shares = spark.sql("SELECT timestamp'2025-06-02 10:59:30' AS created_at, 'a' AS artist, 2 AS count")
    assert [(r.date.hour, r.total_count) for r in trends.rising(shares).orderBy("date").collect()] == [(11, 2), (12, 2)]
