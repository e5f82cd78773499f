"""Physical plans have the shape the jobs are designed for."""

import os

from trackpulse.plans import leaderboards, posts


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_top_k_uses_take_ordered(spark, data_dir, capsys):
    plan = _plan(leaderboards.top_k_artists(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "TakeOrderedAndProject" in plan


def test_range_filter_reaches_scan(spark, data_dir, capsys):
    plan = _plan(leaderboards.scan_share_range(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_share_job_is_jvm_only_and_pruned(spark, data_dir, capsys):
    from trackpulse.sources.tables import Tables
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(posts.shares_from_posts(t.posts(), t.catalog()), capsys)
    assert "EvalPython" not in plan and "ArrowEval" not in plan
    assert "display_url" not in plan  # nested column pruning
    assert "author_id" not in plan


def test_sliding_board_has_no_cartesian_join(spark, data_dir, capsys):
    plan = _plan(leaderboards.sliding_leaderboard(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "WindowGroupLimit" in plan


def test_redelivery_dedupe_combines_map_side(spark, data_dir, capsys):
    plan = _plan(posts.dedupe_post_redeliveries(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "partial_min_by" in plan


def test_hot_track_is_split_when_the_catalog_cannot_be_broadcast(spark, capsys):
    """A third of the posts link one track; with broadcast disabled the
    lookup is a sort-merge join whose hot partition adaptive execution
    splits. Thresholds are lowered to this test's size and restored."""
    from pyspark.sql import functions as F

    from fixture_posts import catalog_df
    from trackpulse.plans.posts import shares_from_posts
    from trackpulse.schemas import ENTITIES
    # Made-up posts: every third links t1, the rest spread over t2, t3, t5.
    n = 30000
    posts = spark.range(n).select(
        F.col("id").alias("post_id"),
        F.format_string("Sun Oct 27 %02d:%02d:%02d +0000 2019", F.expr("id div 3600 % 24"),
                        F.expr("id div 60 % 60"), F.col("id") % 60).alias("created_at"),
        F.lit("en").alias("lang"), F.lit("now playing").alias("text"),
        F.lit(None).cast("bigint").alias("author_id"),
        F.struct(F.array(F.struct(
            F.concat(F.lit("https://open.spotify.com/track/"),
                     F.when(F.col("id") % 3 == 0, F.lit("t1"))
                     .otherwise(F.element_at(F.array(F.lit("t2"), F.lit("t3"), F.lit("t5")),
                                             (F.col("id") % 3 + 1).cast("int")))).alias("expanded_url"),
            F.lit(None).cast("string").alias("display_url")))).alias("entities").cast(ENTITIES),
        F.lit("2019-10-28 00:00:00").cast("timestamp").alias("received_at")).repartition(8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = shares_from_posts(posts, catalog_df(spark))
        assert df.count() == n
        df.collect()
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan
