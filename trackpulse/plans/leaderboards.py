"""Reports over the stored share table: windowed totals, top-k boards,
history backfills, the sliding dashboard and its labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS
from trackpulse.functions import times
from trackpulse.operators import aggregates, boards, sketches, trends, windows
from trackpulse.operators import shares as share_ops
from trackpulse.plans import sqlparts as sp
from trackpulse.plans.params import AS_OF, RANGE_HI, RANGE_LO
from trackpulse.sources.tables import Tables


def _shares(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).artist_shares()


def artist_totals_window(spark: SparkSession, folder: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """Total shares per artist over [lo, hi], every artist present."""
    return aggregates.artist_totals(share_ops.range_filter(_shares(spark, folder), lo, hi))


def top_k_artists(spark: SparkSession, folder: str, lo=RANGE_LO, hi=RANGE_HI,
                  k: int = DEFAULTS.k) -> DataFrame:
    """The k artists with the most shares in [lo, hi], ranked."""
    totals = artist_totals_window(spark, folder, lo, hi)
    return aggregates.top_k(totals, k).select("rank", "artist", "total_count")


def all_time_artist_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every artist ranked by its all-time total (distributed ranking)."""
    totals = aggregates.artist_totals(_shares(spark, folder))
    return aggregates.rank_all(totals).select("rank", "artist", "total_count")


def hourly_artist_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per artist and UTC clock hour."""
    hourly = _shares(spark, folder).withColumn("hour", F.date_trunc("hour", "created_at"))
    return aggregates.artist_totals(hourly, ["hour"]).select("hour", "artist", "total_count")


def daily_top_artists(spark: SparkSession, folder: str, k: int = DEFAULTS.k) -> DataFrame:
    """Top k artists of each UTC day."""
    daily = _shares(spark, folder).withColumn("day", F.to_date("created_at"))
    totals = aggregates.artist_totals(daily, ["day"])
    return aggregates.top_k_per(totals, ["day"], k).select("day", "rank", "artist", "total_count")


def _trailing(as_of, window: dt.timedelta, lag: dt.timedelta):
    t = F.date_trunc("second", times.ts_literal(as_of))
    lo, hi = times.window_bounds(t, window, lag)
    return t, lo, hi


def trending_leaderboard(spark: SparkSession, folder: str, as_of=AS_OF, k: int = DEFAULTS.k,
                         window: dt.timedelta = DEFAULTS.window,
                         lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """The dashboard's top k for the trailing window at ``as_of``, stamped
    with as_of cut to the second."""
    t, lo, hi = _trailing(as_of, window, lag)
    totals = aggregates.artist_totals(share_ops.range_filter(_shares(spark, folder), lo, hi))
    return (aggregates.top_k(totals, k).withColumn("date", t)
            .select("rank", "date", "artist", "total_count"))


def window_grand_total(spark: SparkSession, folder: str, as_of=AS_OF,
                       window: dt.timedelta = DEFAULTS.window,
                       lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """One row: total shares of all artists in the trailing window."""
    t, lo, hi = _trailing(as_of, window, lag)
    total = aggregates.grand_total(share_ops.range_filter(_shares(spark, folder), lo, hi))
    return total.select(t.alias("date"), "total_count")


def sliding_leaderboard(spark: SparkSession, folder: str, k: int = DEFAULTS.k,
                        window: dt.timedelta = DEFAULTS.window,
                        lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """The top k for every distinct refresh time of the dashboard pages."""
    tables = Tables(spark, folder)
    evals = windows.tick_times(tables.refresh_ticks())
    return boards.live_boards(tables.artist_shares(), evals, k, window, lag).where("rank > 0")


def live_leaderboard_replay(spark: SparkSession, folder: str, start=None, k: int = DEFAULTS.k) -> DataFrame:
    """The live board at every refresh from ``start`` on (by default from the
    earliest share): the top k, and the grand total as rank 0."""
    shares = _shares(spark, folder)
    ticks = boards.refresh_times(shares, None if start is None else times.ts_literal(start))
    return ticks.join(boards.live_boards(shares, ticks, k), "date").select(
        "tick", "date", "rank", "artist", "total_count")


def board_stays(spark: SparkSession, folder: str, start=None, k: int = DEFAULTS.k) -> DataFrame:
    """Chart history: each unbroken stay of an artist on the live board."""
    return boards.stays(live_leaderboard_replay(spark, folder, start, k).where("rank > 0"))


def rising_artists(spark: SparkSession, folder: str, k: int = DEFAULTS.k) -> DataFrame:
    """What is trending rather than always popular: each hour's artists furthest
    above their part of the day before."""
    return trends.rising(_shares(spark, folder), k)


def hourly_leaderboard_history(spark: SparkSession, folder: str, k: int = DEFAULTS.k,
                               window: dt.timedelta = DEFAULTS.window,
                               lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """The top k as the dashboard would have shown it at every whole hour."""
    shares = _shares(spark, folder)
    evals = windows.hourly_evaluation_times(shares)
    totals = windows.trailing_totals(shares, evals, window, lag)
    return aggregates.top_k_per(totals, ["date"], k).select("date", "rank", "artist", "total_count")


def window_bounds(spark: SparkSession, folder: str, window: dt.timedelta = DEFAULTS.window,
                  lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """Closed window bounds for every distinct refresh time."""
    evals = windows.tick_times(Tables(spark, folder).refresh_ticks())
    lo, hi = times.window_bounds(F.col("date"), window, lag)
    return evals.select("date", lo.alias("lo"), hi.alias("hi"))


def leaderboard_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Date and clock labels for every distinct refresh time."""
    evals = windows.tick_times(Tables(spark, folder).refresh_ticks())
    return evals.select("date", times.date_label(F.col("date")).alias("date_label"),
                        times.time_label(F.col("date")).alias("time_label"))


def scan_share_range(spark: SparkSession, folder: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """Stored rows with lo <= created_at <= hi, unchanged."""
    return share_ops.range_filter(_shares(spark, folder), lo, hi).select(
        "created_at", "artist", "count")


def export_shares_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Stored shares with the time as ISO 8601 text and a +00:00 offset."""
    return share_ops.export_iso(_shares(spark, folder))


def approx_artist_totals(spark: SparkSession, folder: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    """Distinct share seconds per artist in [lo, hi] (exact by default; see
    ``sketches.approx_distinct_seconds``)."""
    return sketches.approx_distinct_seconds(_shares(spark, folder), lo, hi)


def approx_heavy_hitters(spark: SparkSession, folder: str, lo=RANGE_LO, hi=RANGE_HI,
                         phi: float = 0.01) -> DataFrame:
    """Artists with at least phi of all shares in [lo, hi]."""
    return sketches.heavy_hitters(_shares(spark, folder), lo, hi, phi)


# -- reference SQL (DuckDB) over the same tables, used by the tests ----------

RISING_ARTISTS_SQL = f"""
WITH s AS (SELECT created_at AS moment, artist, coalesce(count, 0) AS count FROM ({sp.SHARES})),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(moment)), max(moment) + INTERVAL 2 HOUR, INTERVAL 1 HOUR)) AS date
      FROM s),
t AS (SELECT date, artist, sum(count) FILTER (WHERE moment >= date - INTERVAL 3630 SECOND) AS total,
        coalesce(sum(count) FILTER (WHERE moment < date - INTERVAL 3630 SECOND), 0) AS before
      FROM h JOIN s ON moment BETWEEN date - INTERVAL 90030 SECOND AND date - INTERVAL 30 SECOND GROUP BY ALL),
e AS (SELECT *, sum(total) OVER w AS n, sum(before) OVER w AS b FROM t WINDOW w AS (PARTITION BY date)),
g AS (SELECT *, CASE WHEN b > 0 THEN total * b - n * before ELSE total END AS gain FROM e WHERE total > 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY gain DESC, artist) AS INTEGER) AS rank
      FROM g WHERE gain > 0)
SELECT date, rank, artist, CAST(total AS BIGINT) AS total_count,
  CASE WHEN b > 0 THEN CAST(n * before AS DOUBLE) / b ELSE 0 END AS expected FROM r WHERE rank <= 20
"""

_TOTALS_IN_RANGE = (f"SELECT artist, coalesce(sum(count), 0)::BIGINT AS total_count "
                    f"FROM ({sp.SHARES}) WHERE created_at BETWEEN {{lo}} AND {{hi}} GROUP BY artist")
_RANKED = ("SELECT *, CAST(row_number() OVER (ORDER BY total_count DESC, artist) AS INTEGER) "
           "AS rank FROM ({inner})")

ARTIST_TOTALS_WINDOW_SQL = _TOTALS_IN_RANGE.format(lo=sp.LO, hi=sp.HI)

TOP_K_ARTISTS_SQL = ("SELECT rank, artist, total_count FROM ("
                     + _RANKED.format(inner=ARTIST_TOTALS_WINDOW_SQL) + ") WHERE rank <= 20")

ALL_TIME_ARTIST_RANKING_SQL = (
    "SELECT rank, artist, total_count FROM ("
    + _RANKED.format(inner=f"SELECT artist, coalesce(sum(count), 0)::BIGINT AS total_count "
                           f"FROM ({sp.SHARES}) GROUP BY artist") + ")")

HOURLY_ARTIST_TOTALS_SQL = (
    f"SELECT date_trunc('hour', created_at) AS hour, artist, "
    f"coalesce(sum(count), 0)::BIGINT AS total_count FROM ({sp.SHARES}) GROUP BY 1, 2")

DAILY_TOP_ARTISTS_SQL = (
    f"SELECT day, rank, artist, total_count FROM ("
    f"SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY total_count DESC, artist) "
    f"AS INTEGER) AS rank FROM (SELECT CAST(created_at AS DATE) AS day, artist, "
    f"coalesce(sum(count), 0)::BIGINT AS total_count FROM ({sp.SHARES}) GROUP BY 1, 2)) "
    f"WHERE rank <= 20")

_T, _LO, _HI = sp.trailing()

TRENDING_LEADERBOARD_SQL = (
    f"SELECT rank, {_T} AS date, artist, total_count FROM ("
    + _RANKED.format(inner=_TOTALS_IN_RANGE.format(lo=_LO, hi=_HI)) + ") WHERE rank <= 20")

WINDOW_GRAND_TOTAL_SQL = (
    f"SELECT {_T} AS date, coalesce(sum(count), 0)::BIGINT AS total_count "
    f"FROM ({sp.SHARES}) WHERE created_at BETWEEN {_LO} AND {_HI}")

_TICKS = (f"SELECT DISTINCT date_trunc('second', {sp.utc('tick_at')}) AS date "
          f"FROM refresh_ticks WHERE tick_at IS NOT NULL")

_BOARD_AT_TIMES = (
    "SELECT date, rank, artist, total_count FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY total_count DESC, artist) "
    "AS INTEGER) AS rank FROM ("
    "SELECT e.date, s.artist, coalesce(sum(s.count), 0)::BIGINT AS total_count "
    f"FROM ({{evals}}) e JOIN ({sp.SHARES}) s ON s.created_at BETWEEN "
    "e.date - INTERVAL 3630 SECOND AND e.date - INTERVAL 30 SECOND "
    "GROUP BY 1, 2)) WHERE rank <= 20")

SLIDING_LEADERBOARD_SQL = _BOARD_AT_TIMES.format(evals=_TICKS)

HOURLY_LEADERBOARD_HISTORY_SQL = _BOARD_AT_TIMES.format(evals=(
    f"SELECT unnest(generate_series(date_trunc('hour', min(created_at)), "
    f"date_trunc('hour', max(created_at)) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS date "
    f"FROM ({sp.SHARES})"))

WINDOW_BOUNDS_SQL = (f"SELECT date, date - INTERVAL 3630 SECOND AS lo, "
                     f"date - INTERVAL 30 SECOND AS hi FROM ({_TICKS})")

LEADERBOARD_LABELS_SQL = (f"SELECT date, strftime(date, '%B %d, %Y') AS date_label, "
                          f"strftime(date, '%H:%M:%S') AS time_label FROM ({_TICKS})")

SCAN_SHARE_RANGE_SQL = f"SELECT * FROM ({sp.SHARES}) WHERE created_at BETWEEN {sp.LO} AND {sp.HI}"

EXPORT_SHARES_ISO_SQL = (
    f"SELECT strftime(date_trunc('second', created_at), '%Y-%m-%dT%H:%M:%S') || '+00:00' "
    f"AS created_text, artist, count FROM ({sp.SHARES})")

APPROX_HEAVY_HITTERS_SQL = (
    f"WITH r AS (SELECT * FROM ({sp.SHARES}) WHERE created_at BETWEEN {sp.LO} AND {sp.HI}), "
    f"f AS (SELECT artist, coalesce(sum(count), 0) AS f FROM r GROUP BY artist) "
    f"SELECT artist, f::DOUBLE AS est_count FROM f "
    f"WHERE f >= 0.01 * (SELECT coalesce(sum(count), 0) FROM r) "
    f"AND (SELECT coalesce(sum(count), 0) FROM r) > 0")

APPROX_ARTIST_TOTALS_SQL = (
    f"SELECT artist, count(DISTINCT created_at)::DOUBLE AS est_total FROM ({sp.SHARES}) "
    f"WHERE created_at BETWEEN {sp.LO} AND {sp.HI} GROUP BY artist")


def trending_from_table(table, as_of, k: int = DEFAULTS.k,
                        window: dt.timedelta = DEFAULTS.window,
                        lag: dt.timedelta = DEFAULTS.lag) -> DataFrame:
    """The dashboard's top k read from a stored share table
    (``sinks.share_table.ShareTable``): only the dates the window touches
    are scanned."""
    from trackpulse.config import as_timestamp
    t = as_timestamp(as_of).replace(microsecond=0)
    hi = t - lag
    totals = aggregates.artist_totals(table.scan(hi - window, hi))
    return (aggregates.top_k(totals, k).withColumn("date", times.ts_literal(t))
            .select("rank", "date", "artist", "total_count"))


def artist_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored artist names that differ only by case, edge white space or
    Unicode form, with each exact name's all-time total: the leaderboard
    counts them as different artists."""
    from trackpulse.operators import quality
    return quality.name_variants(aggregates.artist_totals(_shares(spark, folder)))
