"""Totals and rankings over stored shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.config import checkpoint_root


def total_of(col: str = "count") -> Column:
    """Sum that ignores nulls and is 0 (not null) when every value is null."""
    return F.coalesce(F.sum(F.col(col).cast("bigint")), F.lit(0).cast("bigint"))


def artist_totals(shares: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total per artist (and any extra keys); artists with no rows are absent."""
    return shares.groupBy(*keys, "artist").agg(total_of().alias("total_count"))


def grand_total(shares: DataFrame) -> DataFrame:
    """One row: the sum over all artists, 0 for an empty input."""
    return shares.agg(total_of().alias("total_count"))


def leaderboard_order() -> list[Column]:
    # Total descending, ties by artist text ascending. Spark compares strings
    # by UTF-8 bytes, which is Unicode code-point order.
    return [F.col("total_count").desc(), F.col("artist").asc()]


def top_k(totals: DataFrame, k: int) -> DataFrame:
    """The first k rows by total (ties by artist) with rank 1..k.

    orderBy + limit plans as TakeOrderedAndProject: each task keeps its own k
    best rows and only those reach the final merge, so there is no global
    sort. The rank is numbered over those k rows.
    """
    best = totals.orderBy(*leaderboard_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*leaderboard_order())).cast("int")
    return best.withColumn("rank", rank)


def top_k_per(totals: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """Rank within each group and keep rank <= k.

    The rank filter plans as a WindowGroupLimit, which also runs before the
    shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*leaderboard_order())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def rank_all(totals: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Rank every row by total (ties by artist), 1..n with no gaps, without
    moving all rows into one task.

    Rows are range-partitioned on the ranking key and sorted within each
    partition; a row's rank is the number of rows in earlier partitions plus
    its position in its own. The sorted data is checkpointed first so that
    the per-partition counts and the positions come from the same files even
    if tasks are retried. Only one small row per partition is gathered.
    """
    spark = totals.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (totals.repartitionByRange(n, *leaderboard_order())
               .sortWithinPartitions(*leaderboard_order())
               .withColumn("_pos", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the position within the partition in the lower 33.
    with_part = (ordered.withColumn("_part", F.shiftright(F.col("_pos"), 33))
                 .withColumn("_local", F.col("_pos") - F.shiftleft(F.col("_part"), 33)))
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    # One row per partition: a size bounded by the partition count.
    return (with_part.join(F.broadcast(offsets), "_part")
            .withColumn("rank", (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_part", "_local", "_offset", "_pos"))
