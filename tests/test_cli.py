"""The command-line runner converts parameters by their defaults."""

import datetime as dt

from trackpulse.__main__ import convert, jobs
from trackpulse.plans import leaderboards, posts


def test_every_job_is_listed():
    names = jobs()
    assert "trending_leaderboard" in names and "posts_to_shares" in names


def test_parameter_conversion():
    assert convert(posts.keyword_filter, "phrases", "spotify com, new music") == (
        "spotify com", "new music")
    assert convert(leaderboards.top_k_artists, "k", "5") == 5
    assert convert(leaderboards.trending_leaderboard, "window", "1800") == dt.timedelta(minutes=30)
    assert convert(leaderboards.trending_leaderboard, "as_of", "2025-06-20 20:00:30") == \
        "2025-06-20 20:00:30"


def test_run_writes_output(spark, data_dir, scratch, capsys):
    import os

    from trackpulse.__main__ import main
    out = os.path.join(scratch, "board")
    folder = os.path.join(data_dir, "sf0.01")
    assert main(["run", "trending_leaderboard", "--tables", folder,
                 "--param", "as_of=2025-06-20 20:00:30", "--param", "k=3",
                 "--output", out, "--show", "3"]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
    assert "total_count" in capsys.readouterr().out
