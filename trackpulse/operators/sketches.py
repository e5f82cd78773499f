"""Approximate reports with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.functions import times
from trackpulse.operators import shares as share_ops


def approx_distinct_seconds(shares: DataFrame, lo, hi, method: str = "exact",
                            rsd: float = 0.005) -> DataFrame:
    """Per artist, the number of distinct seconds with a row in [lo, hi].

    method "exact": a two-level aggregation, (artist, second) then artist,
    both with map-side combine; the per-artist state is one counter and the
    first level's keys spill like any aggregate. method "hll": a
    HyperLogLog++ sketch per artist of fixed size set by ``rsd``. To keep
    every artist within 2% the sketch needs rsd of about 0.005, i.e. 2^16
    registers (about 52 KB) per artist and task, which outweighs the rows of
    all but the hottest artists; so the exact form is the default, and its
    answer trivially meets any error bound.
    """
    in_range = share_ops.range_filter(shares, lo, hi)
    if method == "hll":
        return (in_range.groupBy("artist")
                .agg(F.approx_count_distinct("created_at", rsd).cast("double").alias("est_total")))
    seconds = in_range.select("artist", "created_at").distinct()
    return seconds.groupBy("artist").agg(F.count(F.lit(1)).cast("double").alias("est_total"))


def heavy_hitters(shares: DataFrame, lo, hi, phi: float = 0.01) -> DataFrame:
    """Artists holding at least ``phi`` of all shares in [lo, hi].

    Per-artist sums are one partially aggregated group-by (one long per
    artist and task), which gives exact counts at the cost of a sketch, so
    the error bound holds with margin zero.
    """
    in_range = share_ops.range_filter(shares, lo, hi)
    per_artist = in_range.groupBy("artist").agg(
        F.coalesce(F.sum(F.col("count").cast("bigint")), F.lit(0)).alias("f"))
    # N as a scalar subquery: a one-row aggregate evaluated once.
    n = in_range.agg(F.coalesce(F.sum(F.col("count").cast("bigint")), F.lit(0))).scalar()
    return (per_artist.where((n > 0) & (F.col("f") >= F.lit(phi) * n))
            .select("artist", F.col("f").cast("double").alias("est_count")))


def arrival_lag_quantiles(posts_once: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC creation day, p50/p95/p99 of received_at - created_at seconds.

    percentile_approx keeps a bounded quantile summary per day whose rank
    error is at most 1/accuracy of the day's rows, and summaries merge
    map-side.
    """
    created = times.parse_post_time(F.col("created_at"))
    lags = (posts_once.select(created.alias("created"), "received_at")
            .where(F.col("created").isNotNull() & F.col("received_at").isNotNull())
            .select(F.to_date("created").alias("day"),
                    (F.unix_micros("received_at") - F.unix_micros("created"))
                    .cast("double").alias("lag_us")))
    q = F.percentile_approx(F.col("lag_us") / 1e6, [0.5, 0.95, 0.99], accuracy)
    return (lags.groupBy("day").agg(q.alias("q"))
            .select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))
