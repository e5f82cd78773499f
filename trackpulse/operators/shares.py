"""Share rows, the per-second collapse and range filters on stored shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions import times


def collapse(share_rows: DataFrame) -> DataFrame:
    """One share per (artist, second) with count 1.

    Planned as a hash aggregate with a partial (map-side) step, so repeated
    posts and same-second shares shrink before the shuffle.
    """
    return (share_rows.select("created_at", "artist")
            .where(F.col("artist").isNotNull() & F.col("created_at").isNotNull())
            .dropDuplicates(["artist", "created_at"])
            .select("created_at", "artist", F.lit(1).alias("count")))


def in_range(lo, hi, col: str = "created_at") -> Column:
    """lo <= col <= hi, both ends inclusive; bounds are literals or columns."""
    lo_c = lo if isinstance(lo, Column) else times.ts_literal(lo)
    hi_c = hi if isinstance(hi, Column) else times.ts_literal(hi)
    return (F.col(col) >= lo_c) & (F.col(col) <= hi_c)


def range_filter(shares: DataFrame, lo, hi) -> DataFrame:
    """Stored rows with lo <= created_at <= hi (pushed to the parquet scan)."""
    return shares.where(in_range(lo, hi))


def export_iso(shares: DataFrame) -> DataFrame:
    """created_at rendered as ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    return shares.select(times.iso_utc_text(F.col("created_at")).alias("created_text"),
                         "artist", "count")
