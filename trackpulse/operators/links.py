"""Operators on link records from the topic: decode, track records, mentions,
share rows and the first reject reason of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.functions import links, records, times
from trackpulse.operators import enrich


def dedupe_records(messages: DataFrame) -> DataFrame:
    """One row per (part_no, msg_offset): replayed copies of a record."""
    return messages.dropDuplicates(["part_no", "msg_offset"])


def decode(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """part_no, msg_offset, msg_time, value plus ok, created_at, expanded_url,
    and the columns ``keep``.

    ok is true when the UTF-8 value is a JSON object; then the two fields are
    read as text (null when missing), extra fields ignored.
    """
    text = records.utf8_text(F.col("value"))
    rec = F.from_json(text, records.LINK_RECORD)
    ok = records.is_json_object(text)
    return messages.select(
        "part_no", "msg_offset", "msg_time", "value",
        ok.alias("ok"),
        F.when(ok, rec.getField("created_at")).alias("created_at"),
        F.when(ok, rec.getField("expanded_url")).alias("expanded_url"),
        *keep,
    )


def with_track(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("track_id", links.track_id(F.col("expanded_url")))


def track_records(decoded: DataFrame) -> DataFrame:
    """Records of JSON objects whose link yields a non-empty track id."""
    return with_track(decoded).where(F.col("ok") & F.col("track_id").isNotNull())


def mentions(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Track records resolved to their first artist; failed lookups dropped."""
    return enrich.resolve_artists(track_records(decoded), catalog, "inner")


def share_rows(mentions_df: DataFrame) -> DataFrame:
    """Mentions with a parseable time, cut to the second, count 1."""
    return (mentions_df
            .withColumn("shared_at", times.parse_post_time(F.col("created_at")))
            .where(F.col("shared_at").isNotNull())
            .select("part_no", "msg_offset", F.col("shared_at").alias("created_at"),
                    "artist", F.lit(1).alias("count")))


def classify(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every record with ``reason`` (first failing check, null when it becomes
    a share), plus track_id, artist and the parsed second ``shared_at``."""
    joined = enrich.resolve_artists(with_track(decoded), catalog, "left")
    shared_at = times.parse_post_time(F.col("created_at"))
    reason = (
        F.when(~F.col("ok"), F.lit("malformed"))
        .when(F.col("track_id").isNull(), F.lit("no_track"))
        .when(F.col("artist").isNull(), F.lit("no_artist"))
        .when(shared_at.isNull(), F.lit("bad_timestamp"))
    )
    return joined.withColumn("shared_at", shared_at).withColumn("reason", reason)


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "part_no", "msg_offset", "reason", "value")


def accepted_shares(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        F.col("shared_at").alias("created_at"), "artist", F.lit(1).alias("count"))
