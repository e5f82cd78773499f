"""Jobs over link records read from the links topic (batch form)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS, work_dir
from trackpulse.functions import times
from trackpulse.operators import enrich, links as link_ops, trends
from trackpulse.sinks import quarantine
from trackpulse.plans import sqlparts as sp
from trackpulse.sources import topic
from trackpulse.sources.tables import Tables


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return link_ops.decode(Tables(spark, folder).link_messages())


def decode_link_messages(spark: SparkSession, folder: str, starting: dict[int, int] | None = None) -> DataFrame:
    """Every topic record with its value decoded: ok, created_at text and
    link. ``starting`` names the first offset to read of each partition."""
    decoded = _decoded(spark, folder)
    if starting is not None:
        decoded = topic.from_offsets(decoded, starting)
    return decoded.select("part_no", "msg_offset", "ok", "created_at", "expanded_url")


def track_links(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose link yields a track id, with that id and the time text."""
    return link_ops.track_records(_decoded(spark, folder)).select(
        "part_no", "msg_offset", "track_id", "created_at")


def resolve_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Track records resolved to the first credited artist; failed lookups
    dropped."""
    catalog = Tables(spark, folder).catalog()
    return link_ops.mentions(_decoded(spark, folder), catalog).select(
        "part_no", "msg_offset", "artist", "created_at")


def share_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved mentions with a parseable time as share rows (second, count
    1), before any collapse."""
    catalog = Tables(spark, folder).catalog()
    return link_ops.share_rows(link_ops.mentions(_decoded(spark, folder), catalog))


def link_rejects(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Records that cannot become a share, with the first reason; written to
    a quarantine table that keeps the value for re-ingestion."""
    catalog = Tables(spark, folder).catalog()
    rejected = link_ops.rejects(link_ops.classify(_decoded(spark, folder), catalog))
    path = quarantine_path or work_dir(spark, "link-rejects")
    quarantine.write(rejected, path)
    return quarantine.read(spark, path).drop("batch_id")


def second_collapse_by_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist: mentions, distinct seconds, and how many collapsed."""
    tables = Tables(spark, folder)
    decoded = link_ops.decode(link_ops.dedupe_records(tables.link_messages()))
    rows = link_ops.share_rows(link_ops.mentions(decoded, tables.catalog()))
    per_second = rows.groupBy("artist", "created_at").agg(F.count(F.lit(1)).alias("n"))
    return (per_second.groupBy("artist")
            .agg(F.sum("n").cast("bigint").alias("mentions"),
                 F.count(F.lit(1)).cast("bigint").alias("seconds"))
            .withColumn("collapsed", F.col("mentions") - F.col("seconds")))


def late_link_counts(spark: SparkSession, folder: str, lag: dt.timedelta = DEFAULTS.lag,
                     window: dt.timedelta = DEFAULTS.window) -> DataFrame:
    """Per event hour: valid records, those appended after the window's lag
    had passed them (late) and after every window had (very late)."""
    decoded = link_ops.decode(link_ops.dedupe_records(Tables(spark, folder).link_messages()))
    ev = times.parse_post_time(F.col("created_at"))
    valid = (decoded.where(F.col("ok")).withColumn("ev", ev).where(F.col("ev").isNotNull())
             .withColumn("delay", F.unix_micros("msg_time") - F.unix_micros("ev")))
    late_us = int(lag.total_seconds()) * 1_000_000
    very_us = int((lag + window).total_seconds()) * 1_000_000
    return (valid.groupBy(F.date_trunc("hour", "ev").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("delay") > late_us).alias("late"),
                 F.count_if(F.col("delay") > very_us).alias("very_late")))


def live_board_accuracy(spark: SparkSession, folder: str, k: int = DEFAULTS.k) -> DataFrame:
    """Each hour's top k as viewers saw it live, beside the same board once late
    links had arrived."""
    mentions = link_ops.mentions(_decoded(spark, folder), Tables(spark, folder).catalog())
    shares = mentions.select("artist", "msg_time", times.parse_post_time(F.col("created_at")).alias("created_at"))
    return trends.board_accuracy(shares.where("created_at is not null"), k)


def unseen_track_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Track ids from link records that still need a lookup."""
    tables = Tables(spark, folder)
    ids = link_ops.with_track(link_ops.decode(tables.link_messages())).where(F.col("ok"))
    return enrich.unseen_track_ids(ids, tables.catalog(), tables.lookup_responses())


def reingest_resolved_links(spark: SparkSession, folder: str) -> DataFrame:
    """Shares gained from records whose track was missing from the catalog
    when they arrived and that a later lookup found."""
    tables = Tables(spark, folder)
    recs = (link_ops.with_track(link_ops.decode(tables.link_messages()))
            .withColumn("shared_at", times.parse_post_time(F.col("created_at")))
            .where(F.col("ok") & F.col("track_id").isNotNull() & F.col("shared_at").isNotNull())
            .join(tables.catalog().select("track_id"), "track_id", "left_anti"))
    found = enrich.found_artists(tables.lookup_responses())
    return (recs.join(found, "track_id")
            .select(F.col("shared_at").alias("created_at"), "artist")
            .dropDuplicates(["artist", "created_at"])
            .select("created_at", "artist", F.lit(1).alias("count")))


# -- reference SQL (DuckDB) over the same tables, used by the tests ----------

_DECODED = sp.LINKS_DECODED
_TRACKS = f"SELECT *, {sp.track_id('expanded_url')} AS track_id FROM ({_DECODED})"
_MENTIONS = (f"SELECT t.*, c.artist FROM ({_TRACKS}) t JOIN ({sp.CATALOG_ARTISTS}) c "
             f"ON c.track_id = t.track_id WHERE t.ok")

DECODE_LINK_MESSAGES_SQL = f"SELECT part_no, msg_offset, ok, created_at, expanded_url FROM ({_DECODED})"

TRACK_LINKS_SQL = (f"SELECT part_no, msg_offset, track_id, created_at FROM ({_TRACKS}) "
                   f"WHERE ok AND track_id IS NOT NULL")

RESOLVE_MENTIONS_SQL = f"SELECT part_no, msg_offset, artist, created_at FROM ({_MENTIONS})"

SHARE_ROWS_SQL = (
    f"SELECT part_no, msg_offset, {sp.parse_time('created_at')} AS created_at, artist, "
    f"CAST(1 AS INTEGER) AS count FROM ({_MENTIONS}) "
    f"WHERE {sp.parse_time('created_at')} IS NOT NULL")

_REASONS = (
    f"SELECT t.part_no, t.msg_offset, t.msg_time, t.value, c.artist, "
    f"{sp.parse_time('t.created_at')} AS ts, CASE WHEN NOT t.ok THEN 'malformed' "
    f"WHEN t.track_id IS NULL THEN 'no_track' WHEN c.artist IS NULL THEN 'no_artist' "
    f"WHEN {sp.parse_time('t.created_at')} IS NULL THEN 'bad_timestamp' END AS reason "
    f"FROM ({_TRACKS}) t LEFT JOIN ({sp.CATALOG_ARTISTS}) c ON c.track_id = t.track_id")

LINK_REJECTS_SQL = f"SELECT part_no, msg_offset, reason, value FROM ({_REASONS}) WHERE reason IS NOT NULL"

_ONCE = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY part_no, msg_offset) AS rn "
         f"FROM link_messages) WHERE rn = 1")

SECOND_COLLAPSE_BY_ARTIST_SQL = (
    f"SELECT artist, count(*)::BIGINT AS mentions, count(DISTINCT ts)::BIGINT AS seconds, "
    f"(count(*) - count(DISTINCT ts))::BIGINT AS collapsed FROM "
    f"({_REASONS.replace('FROM link_messages', 'FROM (' + _ONCE + ')')}) "
    f"WHERE reason IS NULL GROUP BY artist")

LATE_LINK_COUNTS_SQL = (
    f"SELECT date_trunc('hour', ev) AS hour, count(*)::BIGINT AS records, "
    f"count(*) FILTER (WHERE epoch_us(msg_time) - epoch_us(ev) > 30000000)::BIGINT AS late, "
    f"count(*) FILTER (WHERE epoch_us(msg_time) - epoch_us(ev) > 3630000000)::BIGINT AS very_late "
    f"FROM (SELECT *, {sp.parse_time('created_at')} AS ev FROM "
    f"({_DECODED.replace('FROM link_messages', 'FROM (' + _ONCE + ')')})) "
    f"WHERE ok AND ev IS NOT NULL GROUP BY 1")

LIVE_BOARD_ACCURACY_SQL = f"""
WITH s AS (SELECT artist, ts, min(msg_time) AS known FROM ({_REASONS}) WHERE reason IS NULL GROUP BY ALL),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(ts)), max(ts) + INTERVAL 2 HOUR, INTERVAL 1 HOUR)) AS date
      FROM s),
c AS (SELECT date, artist, count(*) FILTER (WHERE known <= date) AS live_count, count(*) AS final_count
      FROM h JOIN s ON ts BETWEEN date - INTERVAL 3630 SECOND AND date - INTERVAL 30 SECOND GROUP BY ALL),
r AS (SELECT *, CASE WHEN live_count > 0 THEN CAST(row_number() OVER (PARTITION BY date
             ORDER BY live_count DESC, artist) AS INTEGER) END AS live_rank,
        CAST(row_number() OVER (PARTITION BY date ORDER BY final_count DESC, artist) AS INTEGER) AS final_rank FROM c)
SELECT * FROM r WHERE live_rank <= 20 OR final_rank <= 20
"""

UNSEEN_TRACK_IDS_SQL = (
    f"SELECT DISTINCT track_id FROM ({_TRACKS}) WHERE ok AND track_id IS NOT NULL "
    f"AND track_id NOT IN (SELECT track_id FROM catalog WHERE track_id IS NOT NULL) "
    f"AND track_id NOT IN (SELECT track_id FROM lookup_responses WHERE status IN (200, 404))")

REINGEST_RESOLVED_LINKS_SQL = (
    f"WITH r AS (SELECT * FROM ({_TRACKS}) WHERE ok AND track_id IS NOT NULL "
    f"AND {sp.parse_time('created_at')} IS NOT NULL "
    f"AND track_id NOT IN (SELECT track_id FROM catalog WHERE track_id IS NOT NULL)), "
    f"a AS (SELECT track_id, arg_max(json_extract_string(body, '$.artists[0].name'), requested_at) "
    f"AS artist FROM lookup_responses WHERE status = 200 AND CASE WHEN {sp.json_object('body')} "
    f"THEN coalesce(json_type(body, '$.artists') = 'ARRAY' "
    f"AND json_array_length(body, '$.artists') > 0, false) ELSE false END GROUP BY track_id) "
    f"SELECT DISTINCT {sp.parse_time('r.created_at')} AS created_at, a.artist, "
    f"CAST(1 AS INTEGER) AS count FROM r JOIN a ON a.track_id = r.track_id "
    f"WHERE a.artist IS NOT NULL")

STREAM_LINK_REJECT_COUNTS_SQL = (f"SELECT coalesce(reason, 'ok') AS reason, count(*)::BIGINT AS records "
                                 f"FROM ({_REASONS}) GROUP BY 1")
