"""Operators on decoded posts: the producer's filters, the link projection,
redelivery dedupe and the per-post outcome with its first reject reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.config import DEFAULTS
from trackpulse.functions import links, text, times


def keyword_match(df: DataFrame, phrases: Sequence[str] = DEFAULTS.phrases) -> Column:
    return text.matches_phrases(F.col("text"), links.url_list(F.col("entities")), phrases)


def language_match(languages: Sequence[str] = DEFAULTS.languages) -> Column:
    # Exact, case-sensitive codes; a null lang is never kept.
    return F.coalesce(F.col("lang").isin(list(languages)), F.lit(False))


def has_urls() -> Column:
    # size() of a null array is null under ANSI mode, which the filter drops.
    return F.coalesce(links.n_urls(F.col("entities")) > 0, F.lit(False))


def keyword_filter(posts: DataFrame, phrases: Sequence[str] = DEFAULTS.phrases) -> DataFrame:
    """Posts whose text or links hold every token of some phrase (any case)."""
    return posts.where(keyword_match(posts, phrases))


def language_filter(posts: DataFrame, languages: Sequence[str] = DEFAULTS.languages) -> DataFrame:
    """Posts whose lang is exactly one of ``languages``."""
    return posts.where(language_match(languages))


def has_link_filter(posts: DataFrame) -> DataFrame:
    """Posts with at least one link entry (even one whose URL is null)."""
    return posts.where(has_urls())


def first_link(posts: DataFrame) -> DataFrame:
    """Time text and first link of each post that has links; later links,
    even track links, are ignored."""
    return has_link_filter(posts).select(
        "post_id", "received_at", "created_at",
        links.first_url(F.col("entities")).alias("expanded_url"),
    )


def link_posts_match(posts: DataFrame, phrases: Sequence[str] = DEFAULTS.phrases,
                     languages: Sequence[str] = DEFAULTS.languages) -> Column:
    """The producer's filters as one condition, cheap tests first."""
    return language_match(languages) & has_urls() & keyword_match(posts, phrases)


def link_posts(posts: DataFrame, phrases: Sequence[str] = DEFAULTS.phrases,
               languages: Sequence[str] = DEFAULTS.languages) -> DataFrame:
    """The producer's filters in cost order: language and link count are
    cheap column tests and run before the keyword search."""
    return posts.where(link_posts_match(posts, phrases, languages))


def dedupe_redeliveries(posts: DataFrame) -> DataFrame:
    """One row per post_id: its earliest arrival.

    An aggregation (min_by) rather than a window, so map-side partial
    aggregation collapses redeliveries before the shuffle and a hot post id
    never gathers all its copies in one task.
    """
    cols = [c for c in posts.columns if c != "post_id"]
    earliest = F.min_by(F.struct(*cols), F.col("received_at")).alias("_row")
    return posts.groupBy("post_id").agg(earliest).select("post_id", "_row.*").select(posts.columns)


REJECT_REASONS = (
    "malformed", "keyword", "language", "no_url", "no_track", "no_artist", "bad_timestamp",
)


def with_post_fields(posts: DataFrame) -> DataFrame:
    """Adds track_id (from the first link) and shared_at (parsed time)."""
    return posts.withColumn(
        "track_id", links.track_id(links.first_url(F.col("entities")))
    ).withColumn("shared_at", times.parse_post_time(F.col("created_at")))


def post_outcomes(posts: DataFrame, catalog_artists: DataFrame,
                  phrases: Sequence[str] = DEFAULTS.phrases,
                  languages: Sequence[str] = DEFAULTS.languages) -> DataFrame:
    """Every post row with exactly one outcome.

    reason is the first failing check in pipeline order, or null for a share;
    artist and shared_at are set only for shares. ``catalog_artists`` is
    (track_id, artist) with one row per track that has a credited artist.
    """
    fields = with_post_fields(posts)
    joined = fields.join(catalog_artists, on="track_id", how="left")
    urls = F.col("entities").getField("urls")
    reason = (
        F.when(F.col("entities").isNull() | urls.isNull(), F.lit("malformed"))
        .when(~keyword_match(posts, phrases), F.lit("keyword"))
        .when(~language_match(languages), F.lit("language"))
        .when(links.n_urls(F.col("entities")) == 0, F.lit("no_url"))
        .when(F.col("track_id").isNull(), F.lit("no_track"))
        .when(F.col("artist").isNull(), F.lit("no_artist"))
        .when(F.col("shared_at").isNull(), F.lit("bad_timestamp"))
    )
    ok = reason.isNull()
    return joined.select(
        "post_id", "received_at",
        reason.alias("reason"),
        F.when(ok, F.col("artist")).alias("artist"),
        F.when(ok, F.col("shared_at")).alias("shared_at"),
    )
