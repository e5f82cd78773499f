"""Data-quality checks on the track catalog before it is used for lookups."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, and any non-ASCII character.
WHITE_EDGES = r"(?U)^\s+|\s+$"
NON_ASCII = r"[^\x00-\x7F]"

PROBLEMS = ("duplicate_id", "no_artists", "blank_name", "padded_name", "not_nfc")


class CatalogError(ValueError):
    """The catalog cannot be used: a track id occurs on more than one row."""


def catalog_problems(catalog: DataFrame) -> DataFrame:
    """(track_id, problem) for every problem that applies to a track.

    One scan and one shuffle for the structural checks: each row gets its
    name flags from higher-order functions over its artist list, then a
    group-by on track_id counts rows (duplicate ids) and ORs the flags, so a
    repeated id never gathers its rows in a list. Spark has no built-in
    Unicode normalisation, so the NFC test is a vectorised pandas UDF, run
    only on the exploded names that are not plain ASCII (ASCII text is always
    NFC; Spark would evaluate a UDF on every row even under a condition).
    """
    no_artists = F.array().cast("array<struct<artist_id:string,name:string>>")
    names = F.transform(F.coalesce(F.col("artists"), no_artists), lambda a: a.getField("name"))
    flags = catalog.select(
        "track_id",
        (F.coalesce(F.size("artists"), F.lit(0)) == 0).alias("no_artists"),
        F.exists(names, lambda n: n.isNull() | (_trimmed(n) == "")).alias("blank_name"),
        F.exists(names, lambda n: n.isNotNull() & (_trimmed(n) != n)).alias("padded_name"))
    per_track = flags.groupBy("track_id").agg(
        (F.count(F.lit(1)) > 1).alias("duplicate_id"),
        *[F.bool_or(c).alias(c) for c in PROBLEMS[1:4]])
    found = F.array_compact(F.array(*[F.when(F.col(p), F.lit(p)) for p in PROBLEMS[:4]]))
    structural = per_track.select("track_id", F.explode(found).alias("problem"))
    non_ascii = (catalog.select("track_id", F.explode("artists.name").alias("name"))
                 .where(F.col("name").rlike(NON_ASCII)))
    not_nfc = (non_ascii.where(~_is_nfc(F.col("name")))
               .select("track_id", F.lit("not_nfc").alias("problem")).distinct())
    return structural.unionByName(not_nfc)


def _trimmed(n):
    return F.regexp_replace(n, WHITE_EDGES, "")


def _nfc_flags(names: pd.Series) -> pd.Series:
    return names.map(lambda n: n is None or unicodedata.is_normalized("NFC", n))


def _is_nfc(col):
    # Built on use: creating a UDF needs an active session.
    return F.pandas_udf(_nfc_flags, "boolean")(col)


def require_unique_ids(catalog: DataFrame) -> None:
    dup = catalog.groupBy("track_id").count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        ids = ", ".join(str(r["track_id"]) for r in dup)
        raise CatalogError(f"catalog has repeated track ids, e.g. {ids}")


def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(lambda n: None if n is None
                     else unicodedata.normalize("NFC", n).strip().casefold())


def name_key(col):
    """Comparison key of an artist name: NFC form, edge white space removed,
    case folded. Plain-ASCII names are keyed with Spark expressions; only the
    others go through a vectorised pandas UDF."""
    ascii_key = F.lower(F.regexp_replace(col, WHITE_EDGES, ""))
    return F.when(col.rlike(NON_ASCII), F.pandas_udf(_name_keys, "string")(col)).otherwise(ascii_key)


def name_variants(totals: DataFrame) -> DataFrame:
    """Artists (exact text) whose names collide on ``name_key`` with another
    artist: (name_key, artist, total_count, variants).

    Keyed per distinct artist, so the UDF sees each name once; the collision
    count is a window over the key, whose groups are the few spellings of
    one name.
    """
    from pyspark.sql import Window
    keyed = totals.withColumn("name_key", name_key(F.col("artist")))
    counted = keyed.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("name_key")))
    return (counted.where(F.col("variants") > 1)
            .select("name_key", "artist", "total_count", "variants"))
