"""A small hand-written fixture of posts and catalog rows with odd cases.

All records are made up for the tests. ``n`` is the test label, used as
post_id; the last two lines are a notice without entities and a line that is
not JSON at all.
"""

CATALOG_LINES = [
    '{"track_id":"t1","track_name":"a","artists":[{"artist_id":"1","name":"Ada"},{"artist_id":"2","name":"Bo"}],"fetched_at":"2019-01-01T00:00:00Z"}',
    '{"track_id":"t2","track_name":"b","artists":[{"artist_id":"1","name":"Ada"}],"fetched_at":"2019-01-01T00:00:00Z"}',
    '{"track_id":"t3","track_name":"c","artists":[{"artist_id":"2","name":"Bo"}],"fetched_at":"2019-01-01T00:00:00Z"}',
    '{"track_id":"t4","track_name":"d","artists":[],"fetched_at":"2019-01-01T00:00:00Z"}',
    '{"track_id":"t5","track_name":"e","artists":[{"artist_id":"3","name":"Ćira"}],"fetched_at":"2019-01-01T00:00:00Z"}',
]

_U = "https://open.spotify.com/track/"

POST_LINES = [
    '{"n":1,"created_at":"Sun Oct 27 18:00:00 +0000 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't1?si=a"}]}}',
    '{"n":2,"created_at":"Sun Oct 27 19:00:00 +0000 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't1"}]}}',
    '{"n":3,"created_at":"Sun Oct 27 17:59:59 +0000 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't1"}]}}',
    '{"n":4,"created_at":"Sun Oct 27 19:00:01 +0000 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't1"}]}}',
    '{"n":5,"created_at":"Sun Oct 27 18:30:00 +0000 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't1"}]}}',
    '{"n":6,"created_at":"Sun Oct 27 18:30:00 +0000 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't2"}]}}',
    '{"n":7,"created_at":"Sun Oct 27 18:30:00 +0000 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't3"}]}}',
    '{"n":8,"created_at":"Sun Oct 27 20:45:00 +0200 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't5"}]}}',
    '{"n":9,"created_at":"Sun Oct 27 18:10:09 +0000 2019","lang":"es","text":"hola","entities":{"urls":[{"expanded_url":"' + _U + 't1"}]}}',
    '{"n":10,"created_at":"Sun Oct 27 18:10:10 +0000 2019","lang":"en","text":"spotify community","entities":{"urls":[{"expanded_url":"https://example.org/track/t1"}]}}',
    '{"n":11,"created_at":"Sun Oct 27 18:10:11 +0000 2019","lang":"en","text":"see Spotify.COM","entities":{"urls":[]}}',
    '{"n":12,"created_at":"Sun Oct 27 18:10:12 +0000 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"https://open.spotify.com/album/a1"},{"expanded_url":"' + _U + 't1"}]}}',
    '{"n":13,"created_at":"Sun Oct 27 18:10:13 +0000 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't4"}]}}',
    '{"n":14,"created_at":"Sun Oct 27 18:10:14 +0000 2019","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't9"}]}}',
    '{"n":15,"created_at":"Sun Oct 27 18:10:15 +0000 2019","lang":"en","text":"spotify com","entities":{"urls":[{"expanded_url":null}]}}',
    '{"n":16,"created_at":"not a date","lang":"en","text":"hi","entities":{"urls":[{"expanded_url":"' + _U + 't1"}]}}',
    '{"n":17,"limit":{"track":3}}',
    '{oops',
]

EXPECTED_REASON = {
    1: None, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None,
    9: "language", 10: "keyword", 11: "no_url", 12: "no_track", 13: "no_artist",
    14: "no_artist", 15: "no_track", 16: "bad_timestamp", 17: "malformed", 18: "malformed",
}


def catalog_df(spark, lines=CATALOG_LINES):
    from pyspark.sql import functions as F

    from trackpulse.schemas import CATALOG
    raw = spark.createDataFrame([(x,) for x in lines], "value string")
    return raw.select(F.from_json("value", CATALOG).alias("c")).select("c.*")


def feed_lines_df(spark, lines=POST_LINES, start=1):
    rows = [("landing/fixture.jsonl", i + start, x) for i, x in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
