"""Column expressions: track ids, keyword tokens, time parsing and labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trackpulse.functions import links, text, times

TRACK_CASES = [
    ("https://open.spotify.com/track/AAA?si=x", "AAA"),
    ("https://open.spotify.com/track/AAA", "AAA"),
    ("https://open.spotify.com/track/AAA.html", "AAA"),
    ("https://open.spotify.com/track/AAA/extra", "AAA/extra"),
    ("https://open.spotify.com/track/AAA#t", "AAA#t"),
    ("https://example.org/soundtrack/AAA", "AAA"),
    ("https://open.spotify.com/intl-es/track/AAA", "AAA"),
    ("https://open.spotify.com/album/AAA", None),
    ("https://open.spotify.com/TRACK/AAA", None),
    ("spotify:track:AAA", None),
    ("", None),
    ("https://open.spotify.com/track/", None),
    ("https://x.org/track/?u=track/BBB", None),
    (None, None),
]


def test_track_id_cases(spark):
    df = spark.createDataFrame(TRACK_CASES, "url string, want string")
    got = df.select("want", links.track_id(F.col("url")).alias("got")).collect()
    for r in got:
        assert r["got"] == r["want"]


def test_phrase_tokens():
    assert text.phrase_tokens("Spotify.COM") == ["spotify", "com"]
    assert text.phrase_tokens("  ") == []


@pytest.mark.parametrize("txt,urls,phrases,want", [
    ("see Spotify.COM", [], ["spotify com"], True),
    ("spotify community", [], ["spotify com"], False),
    ("hi", ["https://open.spotify.com/track/t1"], ["spotify com"], True),
    (None, None, ["spotify com"], False),
    ("com spotify", [], ["spotify com"], True),
    ("spotifycom", [], ["spotify com"], False),
    ("x", [None, "https://a.spotify.com"], ["spotify com"], True),
    ("nothing", [], ["spotify com", "nothing"], True),
    ("nothing", [], [], False),
    ("ÉTÉ spotify_com", [], ["été"], True),
])
def test_keyword_match(spark, txt, urls, phrases, want):
    df = spark.createDataFrame([(txt, urls)], "t string, u array<string>")
    got = df.select(text.matches_phrases(F.col("t"), F.col("u"), phrases).alias("m")).first()["m"]
    assert got is want


def test_adding_a_phrase_never_removes_rows(spark):
    rows = [("spotify com",), ("hello",), ("com",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    no_urls = F.array().cast("array<string>")
    one = df.where(text.matches_phrases(F.col("t"), no_urls, ["spotify com"])).count()
    two = df.where(text.matches_phrases(F.col("t"), no_urls, ["spotify com", "hello"])).count()
    assert two >= one


TIME_CASES = [
    ("Sun Oct 27 18:50:00 +0000 2019", dt.datetime(2019, 10, 27, 18, 50)),
    ("Sun Oct 27 20:45:00 +0200 2019", dt.datetime(2019, 10, 27, 18, 45)),
    ("Fri Jun 06 07:11:58 -0700 2025", dt.datetime(2025, 6, 6, 14, 11, 58)),
    ("Mon Jun 06 07:11:58 -0700 2025", dt.datetime(2025, 6, 6, 14, 11, 58)),  # weekday not checked
    ("2025-06-02T02:21:05Z", dt.datetime(2025, 6, 2, 2, 21, 5)),
    ("2025-06-02T02:21:05.900+02:00", dt.datetime(2025, 6, 2, 0, 21, 5)),
    ("2025-06-02T02:21:05", None),
    ("2025-06-02T02:21:05+02", dt.datetime(2025, 6, 2, 0, 21, 5)),
    ("2025-06-02 02:21:05Z", None),
    ("yesterday", None),
    ("1749000000", None),
    ("", None),
    ("null", None),
    ("not a date", None),
    ("Mon Feb 30 10:00:00 +0000 2025", None),
    (None, None),
]


def test_parse_post_time(spark):
    df = spark.createDataFrame(TIME_CASES, "s string, want timestamp")
    for r in df.select("want", times.parse_post_time(F.col("s")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_labels_and_iso(spark):
    df = spark.createDataFrame([("2019-10-07 08:05:03.7",)], "s string").select(
        F.col("s").cast("timestamp").alias("t"))
    r = df.select(times.date_label(F.col("t")).alias("d"), times.time_label(F.col("t")).alias("c"),
                  times.iso_utc_text(F.col("t")).alias("i")).first()
    assert (r["d"], r["c"], r["i"]) == ("October 07, 2019", "08:05:03", "2019-10-07T08:05:03+00:00")


def test_window_bounds(spark):
    df = spark.createDataFrame([("2019-10-27 19:00:30",)], "s string").select(
        F.col("s").cast("timestamp").alias("t"))
    lo, hi = times.window_bounds(F.col("t"), dt.timedelta(minutes=60), dt.timedelta(seconds=30))
    r = df.select(lo.alias("lo"), hi.alias("hi")).first()
    assert r["lo"] == dt.datetime(2019, 10, 27, 18, 0, 0)
    assert r["hi"] == dt.datetime(2019, 10, 27, 19, 0, 0)
