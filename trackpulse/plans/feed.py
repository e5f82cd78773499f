"""The producer side: decode landed feed lines and publish link records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS, work_dir
from trackpulse.functions import records
from trackpulse.operators import posts as post_ops
from trackpulse.sinks import quarantine
from trackpulse.sources import feed
from trackpulse.sources.tables import Tables


def decode_feed_lines(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Every landed feed line classified as post, notice or malformed, with
    the decoded post fields for posts. Malformed lines are also written to a
    quarantine folder with their file and line number."""
    decoded = feed.decode_lines(Tables(spark, folder).feed_lines())
    quarantine.write(decoded.where(F.col("kind") == "malformed").select("file_name", "line_no", "value"),
                     quarantine_path or work_dir(spark, "feed-quarantine"))
    return decoded.drop("entities", "value")


def link_records(decoded: DataFrame, phrases: Sequence[str] = DEFAULTS.phrases,
                 languages: Sequence[str] = DEFAULTS.languages) -> DataFrame:
    """Link records (created_at, expanded_url, value) of decoded feed posts
    that pass the keyword, language and has-link filters."""
    posts = decoded.where(F.col("kind") == "post")
    kept = post_ops.link_posts(posts, phrases, languages)
    out = kept.select("created_at", F.get(F.col("urls"), 0).alias("expanded_url"))
    return out.withColumn("value", records.encode_link_value(F.col("created_at"),
                                                             F.col("expanded_url")))


# -- reference SQL (DuckDB) over the same tables, used by the tests ----------

DECODE_FEED_LINES_SQL = """
WITH d AS (
  SELECT file_name, line_no, value,
    CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj
  FROM feed_lines),
k AS (
  SELECT *, CASE WHEN NOT obj THEN 'malformed'
    WHEN coalesce(json_type(value, '$.entities') = 'OBJECT'
         AND json_type(value, '$.entities.urls') = 'ARRAY', false) THEN 'post'
    WHEN json_exists(value, '$.delete') OR json_exists(value, '$.limit') THEN 'notice'
    ELSE 'malformed' END AS kind
  FROM d)
SELECT file_name, line_no, kind,
  CASE WHEN kind = 'post' THEN CAST(json_extract_string(value, '$.id') AS BIGINT) END AS post_id,
  CASE WHEN kind = 'post' THEN json_extract_string(value, '$.created_at') END AS created_at,
  CASE WHEN kind = 'post' THEN json_extract_string(value, '$.lang') END AS lang,
  CASE WHEN kind = 'post' THEN json_extract_string(value, '$.text') END AS text,
  CASE WHEN kind = 'post' THEN list_transform(CAST(json_extract(value, '$.entities.urls') AS JSON[]),
       lambda x: json_extract_string(x, '$.expanded_url')) END AS urls
FROM k
"""
