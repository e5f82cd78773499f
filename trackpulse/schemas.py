"""Declared schemas for every table and record the jobs read or write.

Nothing is inferred: each boundary (landed text, topic value, parquet table)
is decoded against one of these.
"""

from pyspark.sql import types as T

URL_ENTRY = T.StructType([
    T.StructField("expanded_url", T.StringType()),
    T.StructField("display_url", T.StringType()),
])

ENTITIES = T.StructType([T.StructField("urls", T.ArrayType(URL_ENTRY))])

# Decoded posts as delivered by the feed.
POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("entities", ENTITIES),
    T.StructField("received_at", T.TimestampType()),
])

# Landed raw feed, one text line per row.
FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Raw feed files as landed, one file per row.
FEED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

# One raw feed record. A post carries entities; a notice carries a
# top-level delete or limit object. Fields not listed are ignored.
FEED_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("entities", T.StructType([
        T.StructField("urls", T.ArrayType(T.StructType([
            T.StructField("url", T.StringType()),
            T.StructField("expanded_url", T.StringType()),
            T.StructField("display_url", T.StringType()),
        ]))),
    ])),
    T.StructField("delete", T.StringType()),
    T.StructField("limit", T.StringType()),
])

# Records of the topic that carries links.
LINK_MESSAGES = T.StructType([
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Topic records as landed in files, one record per row.
LANDED_LINKS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# The JSON value of one link record.
LINK_RECORD = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("expanded_url", T.StringType()),
])

ARTIST = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artists", T.ArrayType(ARTIST)),
    T.StructField("fetched_at", T.TimestampType()),
])

LOOKUP_RESPONSES = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Body of a successful track lookup.
LOOKUP_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
    ]))),
    T.StructField("duration_ms", T.LongType()),
])

# Stored shares: one row per artist and second.
SHARES = T.StructType([
    T.StructField("created_at", T.TimestampType()),
    T.StructField("artist", T.StringType()),
    T.StructField("count", T.IntegerType()),
])

SHARES_DDL = "created_at TIMESTAMP, artist STRING, count INT"

REFRESH_TICKS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("n_intervals", T.IntegerType()),
    T.StructField("tick_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "posts": POSTS,
    "feed_lines": FEED_LINES,
    "feed_files": FEED_FILES,
    "landed_links": LANDED_LINKS,
    "link_messages": LINK_MESSAGES,
    "catalog": CATALOG,
    "lookup_responses": LOOKUP_RESPONSES,
    "artist_shares": SHARES,
    "refresh_ticks": REFRESH_TICKS,
}
