"""The hand-written fixture end to end: outcomes, shares and the board."""

import datetime as dt

from pyspark.sql import functions as F
from trackpulse.operators import aggregates
from trackpulse.operators import shares as share_ops
from trackpulse.plans.posts import shares_from_posts


def test_totals_null_counts_add_nothing(spark):
    # Made-up stored rows: one artist whose only count is null, a legacy count.
    rows = [("2025-06-01 10:00:00", "A", None), ("2025-06-01 10:00:01", "B", 3),
            ("2025-06-01 10:00:02", "B", 1), ("2025-06-01 11:00:00", "C", 1)]
    df = spark.createDataFrame(rows, "created_at string, artist string, count int").select(
        F.col("created_at").cast("timestamp").alias("created_at"), "artist", "count")
    got = {r["artist"]: r["total_count"] for r in aggregates.artist_totals(
        share_ops.range_filter(df, "2025-06-01 10:00:00", "2025-06-01 10:59:59")).collect()}
    assert got == {"A": 0, "B": 4}
