"""Jobs over decoded posts: the producer's filters, the batch share job, the
per-post outcome report and stage counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS, work_dir
from trackpulse.functions import links, records, times
from trackpulse.operators import enrich, posts as post_ops, sketches, trends
from trackpulse.operators.shares import in_range
from trackpulse.plans import sqlparts as sp
from trackpulse.plans.params import AS_OF
from trackpulse.sinks import quarantine, topic
from trackpulse.sinks.share_table import ShareTable
from trackpulse.sources.tables import Tables


def keyword_filter(spark: SparkSession, folder: str,
                   phrases: Sequence[str] = DEFAULTS.phrases) -> DataFrame:
    """Posts whose text or links hold every token of some tracked phrase."""
    return post_ops.keyword_filter(Tables(spark, folder).posts(), phrases).select(
        "post_id", "received_at")


def language_filter(spark: SparkSession, folder: str,
                    languages: Sequence[str] = DEFAULTS.languages) -> DataFrame:
    """Posts whose language code is one of the tracked languages."""
    return post_ops.language_filter(Tables(spark, folder).posts(), languages).select(
        "post_id", "received_at", "lang")


def has_link_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with at least one link entry, with the number of entries."""
    return post_ops.has_link_filter(Tables(spark, folder).posts()).select(
        "post_id", "received_at", links.n_urls(F.col("entities")).alias("n_urls"))


def first_link(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with links projected to their time text and first link."""
    return post_ops.first_link(Tables(spark, folder).posts())


def extract_track_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct link of any position in posts, with its track id."""
    urls = (Tables(spark, folder).posts()
            .select(F.explode(links.url_list(F.col("entities"))).alias("expanded_url"))
            .where(F.col("expanded_url").isNotNull()).distinct())
    return urls.select("expanded_url", links.track_id(F.col("expanded_url")).alias("track_id"))


def parse_post_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct time text of the feed with its UTC instant."""
    texts = (Tables(spark, folder).posts().select("created_at")
             .where(F.col("created_at").isNotNull()).distinct())
    return texts.select("created_at", times.parse_post_time(F.col("created_at")).alias("created_ts"))


def dedupe_post_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id: its earliest arrival, all columns unchanged."""
    return post_ops.dedupe_redeliveries(Tables(spark, folder).posts())


def shares_from_posts(posts: DataFrame, catalog: DataFrame,
                      phrases: Sequence[str] = DEFAULTS.phrases,
                      languages: Sequence[str] = DEFAULTS.languages,
                      keep: Sequence[str] = ("post_id", "received_at")) -> DataFrame:
    """Share rows (created_at, artist) of posts that pass every rule, before
    the per-second collapse; one row per surviving post, with its columns
    ``keep``."""
    kept = post_ops.link_posts(posts, phrases, languages).select(
        *keep,
        links.track_id(links.first_url(F.col("entities"))).alias("track_id"),
        times.parse_post_time(F.col("created_at")).alias("created_at"))
    kept = kept.where(F.col("track_id").isNotNull() & F.col("created_at").isNotNull())
    return enrich.resolve_artists(kept, catalog, "inner")


def posts_to_shares(spark: SparkSession, folder: str, table_location: str | None = None,
                    table_name: str | None = None,
                    phrases: Sequence[str] = DEFAULTS.phrases,
                    languages: Sequence[str] = DEFAULTS.languages) -> DataFrame:
    """Batch job: posts to stored shares, written to a date-partitioned table.

    Returns the table's rows after the write.
    """
    tables = Tables(spark, folder)
    if table_location:
        table = ShareTable(spark, table_location, table_name or "trackpulse.artist_shares")
    else:
        table = ShareTable.in_work_dir(spark, "shares")
    table.create()
    table.upsert(shares_from_posts(tables.posts(), tables.catalog(), phrases, languages))
    return table.read()


def account_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each artist's total rests on a single account alone."""
    tables = Tables(spark, folder)
    return trends.account_dependence(shares_from_posts(tables.posts(), tables.catalog(), keep=["author_id"]))


def post_outcomes(spark: SparkSession, folder: str, quarantine_path: str | None = None,
                  phrases: Sequence[str] = DEFAULTS.phrases,
                  languages: Sequence[str] = DEFAULTS.languages) -> DataFrame:
    """One outcome per post row; rejects are also written to a quarantine
    table with their reason."""
    tables = Tables(spark, folder)
    outcomes = post_ops.post_outcomes(tables.posts(), enrich.catalog_artists(tables.catalog()),
                                      phrases, languages)
    # Written once: the quarantine and the caller read the same rows.
    written = work_dir(spark, "post-outcomes")
    outcomes.write.parquet(written)
    outcomes = spark.read.schema(outcomes.schema).parquet(written)
    path = quarantine_path or work_dir(spark, "post-rejects")
    quarantine.write(outcomes.where(F.col("reason").isNotNull())
                     .select("post_id", "received_at", "reason"), path)
    return outcomes


STAGES = ("posts", "decoded", "links", "tracks", "mentions", "timed", "shares")


def stage_counts(spark: SparkSession, folder: str,
                 phrases: Sequence[str] = DEFAULTS.phrases,
                 languages: Sequence[str] = DEFAULTS.languages) -> DataFrame:
    """Rows surviving each stage of the batch share job, in one pass over
    the posts: each stage is a flag, counted by one aggregate."""
    tables = Tables(spark, folder)
    posts = tables.posts()
    urls = F.col("entities").getField("urls")
    flagged = (posts.select(
        urls.isNotNull().alias("decoded"),
        (urls.isNotNull() & post_ops.language_match(languages) & post_ops.has_urls()
         & post_ops.keyword_match(posts, phrases)).alias("link"),
        links.track_id(links.first_url(F.col("entities"))).alias("track_id"),
        times.parse_post_time(F.col("created_at")).alias("ts")))
    joined = flagged.join(enrich.catalog_artists(tables.catalog()), "track_id", "left")
    track = F.col("link") & F.col("track_id").isNotNull()
    mention = track & F.col("artist").isNotNull()
    timed = mention & F.col("ts").isNotNull()
    # One pass: the distinct (artist, second) count is the only distinct
    # aggregate, so it is planned as a two-level aggregation keyed by the
    # share, with the stage counts carried as partial sums.
    counts = joined.agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("decoded")).alias("decoded"),
        F.count_if(F.col("link")).alias("links"),
        F.count_if(track).alias("tracks"),
        F.count_if(mention).alias("mentions"),
        F.count_if(timed).alias("timed"),
        F.count_distinct(F.when(timed, F.struct("artist", "ts"))).alias("shares"))
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("row_count"))
        for s in STAGES])).alias("r")).select("r.*")


def raw_mention_counts(spark: SparkSession, folder: str, as_of=AS_OF,
                       window: dt.timedelta = DEFAULTS.window,
                       lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """Per artist in the trailing window: posts (mentions) beside distinct
    seconds (what the keyed table stores). Posts are deduplicated first."""
    tables = Tables(spark, folder)
    posts = tables.posts()
    # Derive the few fields the count needs first, then keep the earliest
    # arrival per post id: the dedupe shuffles narrow rows, not whole posts.
    derived = posts.select(
        "post_id", "received_at",
        F.struct(
            post_ops.link_posts_match(posts).alias("link"),
            links.track_id(links.first_url(F.col("entities"))).alias("track_id"),
            times.parse_post_time(F.col("created_at")).alias("created_at")).alias("d"))
    earliest = (derived.groupBy("post_id")
                .agg(F.min_by("d", "received_at").alias("d")).select("d.*")
                .where(F.col("link") & F.col("track_id").isNotNull()
                       & F.col("created_at").isNotNull()))
    t = F.date_trunc("second", times.ts_literal(as_of))
    lo, hi = times.window_bounds(t, window, lag)
    rows = enrich.resolve_artists(earliest.where(in_range(lo, hi)), tables.catalog(), "inner")
    per_second = rows.groupBy("artist", "created_at").agg(F.count(F.lit(1)).alias("n"))
    return per_second.groupBy("artist").agg(
        F.sum("n").cast("bigint").alias("mentions"),
        F.count(F.lit(1)).cast("bigint").alias("seconds"))


def encode_link_records(spark: SparkSession, folder: str,
                        phrases: Sequence[str] = DEFAULTS.phrases,
                        languages: Sequence[str] = DEFAULTS.languages,
                        target: str | None = None) -> DataFrame:
    """Topic records for kept posts: time text, first link and JSON value.

    The values are also written to ``target``, by default a new folder, one
    record a line.
    """
    kept = post_ops.link_posts(Tables(spark, folder).posts(), phrases, languages)
    out = kept.select("created_at", links.first_url(F.col("entities")).alias("expanded_url"))
    out = out.withColumn("value", records.encode_link_value(F.col("created_at"),
                                                            F.col("expanded_url")))
    topic.publish(out, target or work_dir(spark, "link-records"))
    return out


def approx_arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC creation day, approximate p50/p95/p99 of arrival lag in seconds
    (earliest arrival per post; unparseable times left out)."""
    posts = post_ops.dedupe_redeliveries(
        Tables(spark, folder).posts().select("post_id", "created_at", "received_at"))
    return sketches.arrival_lag_quantiles(posts)


# -- reference SQL (DuckDB) over the same tables, used by the tests ----------

_RECEIVED = f"{sp.utc('received_at')} AS received_at"
_FIRST_TRACK = sp.track_id(sp.first_url("p.entities"))
_PASSES_LINK_RULES = (f"coalesce(p.lang IN ('en'), false) AND coalesce(len(p.entities.urls) > 0, false) "
                      f"AND {sp.keyword('p.text', 'p.entities')}")

KEYWORD_FILTER_SQL = f"SELECT post_id, {_RECEIVED} FROM posts WHERE {sp.keyword()}"

LANGUAGE_FILTER_SQL = f"SELECT post_id, {_RECEIVED}, lang FROM posts WHERE lang IN ('en')"

HAS_LINK_FILTER_SQL = (f"SELECT post_id, {_RECEIVED}, CAST(len(entities.urls) AS INTEGER) AS n_urls "
                       f"FROM posts WHERE len(entities.urls) > 0")

FIRST_LINK_SQL = (f"SELECT post_id, {_RECEIVED}, created_at, {sp.first_url()} AS expanded_url "
                  f"FROM posts WHERE len(entities.urls) > 0")

EXTRACT_TRACK_ID_SQL = (
    f"SELECT u AS expanded_url, {sp.track_id('u')} AS track_id FROM "
    f"(SELECT DISTINCT unnest({sp.url_texts()}) AS u FROM posts) WHERE u IS NOT NULL")

PARSE_POST_TIME_SQL = (f"SELECT created_at, {sp.parse_time('created_at')} AS created_ts FROM "
                       f"(SELECT DISTINCT created_at FROM posts WHERE created_at IS NOT NULL)")

DEDUPE_POST_REDELIVERIES_SQL = (
    f"SELECT post_id, created_at, lang, text, author_id, entities, {_RECEIVED} FROM "
    f"(SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM posts) "
    f"WHERE rn = 1")

_CANDIDATES = (
    f"SELECT p.post_id, p.received_at, p.author_id, c.artist, {sp.parse_time('p.created_at')} AS created_at "
    f"FROM {{posts}} p JOIN ({sp.CATALOG_ARTISTS}) c ON c.track_id = {_FIRST_TRACK} "
    f"WHERE {_PASSES_LINK_RULES} AND {sp.parse_time('p.created_at')} IS NOT NULL")

POSTS_TO_SHARES_SQL = (f"SELECT DISTINCT created_at, artist, CAST(1 AS INTEGER) AS count "
                       f"FROM ({_CANDIDATES.replace('{posts}', 'posts')})")

ACCOUNT_DEPENDENCE_SQL = f"""
WITH s AS (SELECT DISTINCT artist, created_at, author_id FROM ({_CANDIDATES.replace('{posts}', 'posts')})),
o AS (SELECT *, count(*) OVER (PARTITION BY artist, created_at) = 1 AS alone FROM s),
a AS (SELECT artist, author_id, count(*) FILTER (WHERE alone) AS loss FROM o GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY artist ORDER BY loss DESC, author_id) AS place FROM a)
SELECT t.artist, (SELECT count(DISTINCT created_at) FROM s WHERE s.artist = t.artist) AS total_count,
  (SELECT count(*) FROM a WHERE a.artist = t.artist) AS accounts, author_id AS top_account, loss AS top_loss
FROM t WHERE place = 1
"""

POST_OUTCOMES_SQL = (
    f"SELECT post_id, {_RECEIVED}, reason, CASE WHEN reason IS NULL THEN artist END AS artist, "
    f"CASE WHEN reason IS NULL THEN ts END AS shared_at FROM ("
    f"SELECT p.post_id, p.received_at, c.artist, {sp.parse_time('p.created_at')} AS ts, CASE "
    f"WHEN p.entities IS NULL OR p.entities.urls IS NULL THEN 'malformed' "
    f"WHEN NOT {sp.keyword('p.text', 'p.entities')} THEN 'keyword' "
    f"WHEN p.lang IS NULL OR p.lang NOT IN ('en') THEN 'language' "
    f"WHEN len(p.entities.urls) = 0 THEN 'no_url' "
    f"WHEN {_FIRST_TRACK} IS NULL THEN 'no_track' "
    f"WHEN c.artist IS NULL THEN 'no_artist' "
    f"WHEN {sp.parse_time('p.created_at')} IS NULL THEN 'bad_timestamp' END AS reason "
    f"FROM posts p LEFT JOIN ({sp.CATALOG_ARTISTS}) c ON c.track_id = {_FIRST_TRACK})")

STAGE_COUNTS_SQL = (
    f"WITH f AS (SELECT p.entities.urls IS NOT NULL AS decoded, "
    f"(p.entities.urls IS NOT NULL AND {_PASSES_LINK_RULES}) AS link, "
    f"{_FIRST_TRACK} AS tid, {sp.parse_time('p.created_at')} AS ts FROM posts p), "
    f"j AS (SELECT f.*, c.artist FROM f LEFT JOIN ({sp.CATALOG_ARTISTS}) c ON c.track_id = f.tid) "
    f"SELECT 'posts' AS stage, count(*)::BIGINT AS row_count FROM j "
    f"UNION ALL SELECT 'decoded', count(*) FILTER (WHERE decoded) FROM j "
    f"UNION ALL SELECT 'links', count(*) FILTER (WHERE link) FROM j "
    f"UNION ALL SELECT 'tracks', count(*) FILTER (WHERE link AND tid IS NOT NULL) FROM j "
    f"UNION ALL SELECT 'mentions', count(*) FILTER (WHERE link AND tid IS NOT NULL "
    f"AND artist IS NOT NULL) FROM j "
    f"UNION ALL SELECT 'timed', count(*) FILTER (WHERE link AND tid IS NOT NULL "
    f"AND artist IS NOT NULL AND ts IS NOT NULL) FROM j "
    f"UNION ALL SELECT 'shares', count(*) FROM (SELECT DISTINCT artist, ts FROM j WHERE link "
    f"AND tid IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL)")

_T, _LO, _HI = sp.trailing()
_EARLIEST_POSTS = ("(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id "
                   "ORDER BY received_at) AS rn FROM posts) WHERE rn = 1)")
RAW_MENTION_COUNTS_SQL = (
    f"SELECT artist, count(*)::BIGINT AS mentions, count(DISTINCT created_at)::BIGINT AS seconds "
    f"FROM ({_CANDIDATES.replace('{posts}', _EARLIEST_POSTS)}) "
    f"WHERE created_at BETWEEN {_LO} AND {_HI} GROUP BY artist")

ENCODE_LINK_RECORDS_SQL = (
    f"SELECT created_at, expanded_url, encode(json_object('created_at', created_at, "
    f"'expanded_url', expanded_url)::VARCHAR) AS value FROM (SELECT p.created_at, "
    f"{sp.first_url('p.entities')} AS expanded_url FROM posts p "
    f"WHERE p.entities.urls IS NOT NULL AND {_PASSES_LINK_RULES})")
