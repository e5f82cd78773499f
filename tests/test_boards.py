"""The swept live boards equal boards summed anew at every refresh."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from duck import run_sql
from trackpulse.operators import boards
from trackpulse.plans import leaderboards

UTC = dt.timezone.utc


def expected(shares, times, k=20, window=3600, lag=30):
    """(time, rank, artist, total) with every window summed on its own."""
    out = []
    shares = sorted(shares)
    for t in times:
        totals = defaultdict(int)
        for at, artist, count in shares:
            if t - lag - window <= at <= t - lag:
                totals[artist] += count or 0
        out.append((t, 0, None, sum(totals.values())))
        best = sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(t, i, artist, total) for i, (artist, total) in enumerate(best, 1)]
    return out


def rows(df):
    return sorted((int(r.date.replace(tzinfo=UTC).timestamp()), r.rank, r.artist, r.total_count) for r in df.collect())


def test_many_artists_are_swept_in_slices(spark, monkeypatch):
    monkeypatch.setattr(boards, "SLICE", 4)
    base = 1_750_000_000
    shares = [(base + i * 97 % 9000, f"artist {i * i % 41}", (None, 1, 3)[i % 3]) for i in range(400)]
    times = sorted({base + i * i % 14_000 for i in range(300)})
    df = spark.createDataFrame([(dt.datetime.fromtimestamp(s, UTC), a, c) for s, a, c in shares],
                               "created_at timestamp, artist string, count int")
    at = spark.createDataFrame([(dt.datetime.fromtimestamp(t, UTC),) for t in times + times], "date timestamp")
    assert rows(boards.live_boards(df, at, 5)) == sorted(expected(shares, times, 5))


def test_few_of_many_artists_contend(spark):
    """Rows to rank at a refresh follow the size of the board, not the number of artists."""
    shares = [(f"artist {i}", 1 if i > 30 else 9, at, at + 3600)
              for i in range(3000) for at in [i * 7 % 7200 if i > 30 else i * 240]]
    df = spark.createDataFrame(shares, "artist string, total long, first long, last long")
    panes = spark.range(6, 12).withColumnRenamed("id", "pane")
    found = {(r.pane, r.artist) for r in boards.contenders(df, panes, 600, 5).collect()}
    assert len(found) <= 6 * 20
    for t in range(3600, 7200, 50):
        totals = defaultdict(int)
        for artist, total, first, last in shares:
            totals[artist] += total * (first <= t <= last)
        best = sorted((a for a in totals if totals[a]), key=lambda a: (-totals[a], a))[:5]
        assert found >= {(t // 600, a) for a in best}


@pytest.mark.parametrize("window, lag", [(0, 0), (45, 7), (3601, 30), (50_000, 3)])
def test_any_window_with_counts_taken_back(spark, window, lag):
    base = 1_750_000_000
    span = 3 * window + 500
    counts = {(base + i * i * 31 % span, f"{'abé'[i % 3]}{i * i % 37}"): (2, -1, 1, None, 3)[i % 5] for i in range(600)}
    shares = [(*at, count) for at, count in counts.items()]
    times = sorted({base + i * 997 % (2 * span) for i in range(150)})
    df = spark.createDataFrame([(dt.datetime.fromtimestamp(s, UTC), a, c) for s, a, c in shares],
                               "created_at timestamp, artist string, count int")
    at = spark.createDataFrame([(dt.datetime.fromtimestamp(t, UTC),) for t in times], "date timestamp")
    got = boards.live_boards(df, at, 4, dt.timedelta(seconds=window), dt.timedelta(seconds=lag))
    assert rows(got) == sorted(expected(shares, times, 4, window, lag))


def test_shares_between_seconds(spark):
    """The window is closed, so a share counts only if it lies within its exact ends."""
    df = spark.sql("SELECT timestamp'2025-06-01 10:00:00.5' AS created_at, 'a' AS artist, 1 AS count")
    at = spark.sql("SELECT explode(array(timestamp'2025-06-01 10:00:30', timestamp'2025-06-01 10:00:31', "
                   "timestamp'2025-06-01 11:00:30', timestamp'2025-06-01 11:00:31')) AS date")
    assert [r[3] for r in rows(boards.live_boards(df, at)) if r[1] == 0] == [0, 1, 1, 0]


@pytest.fixture(scope="module")
def replay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    _, found = run_sql(folder, "SELECT CAST(floor(epoch(created_at)) AS BIGINT), artist, count FROM artist_shares")
    return folder, found, leaderboards.live_leaderboard_replay(spark, folder).cache()


def test_replay_equals_brute_force(replay):
    folder, shares, got = replay
    first, last = min(s[0] for s in shares), max(s[0] for s in shares)
    times = range(first, last + 3630 + 1, 5)
    assert got.where("rank = 0").count() == len(times)
    # Every refresh of ten hours, and every thousandth one.
    some = [t for i, t in enumerate(times) if i < 7200 or i % 1000 == 0 or i > len(times) - 10]
    wanted, picked = sorted(expected(shares, some)), {t for t in some}
    found = [(int(r.date.replace(tzinfo=UTC).timestamp()), r.rank, r.artist, r.total_count, r.tick)
             for r in got.collect()]
    assert sorted(r[:4] for r in found if r[0] in picked) == wanted
    assert all(r[0] == first + 5 * r[4] for r in found)


def test_replay_from_a_later_start(spark, replay):
    folder, _, whole = replay
    start = whole.where("tick = 400000").first()["date"]
    later = leaderboards.live_leaderboard_replay(spark, folder, start=start)
    want = whole.where("tick >= 400000").selectExpr("tick - 400000", "date", "rank", "artist", "total_count")
    assert later.exceptAll(want).isEmpty() and want.exceptAll(later).isEmpty()


def test_stays_equal_the_runs_of_the_board(spark, replay):
    folder, _, board = replay
    want, open_ = [], {}
    for r in sorted(board.where("rank > 0").collect(), key=lambda r: r.tick):
        stay = open_.get(r.artist)
        if stay and stay[0] == r.tick - 1:
            open_[r.artist] = (r.tick, stay[1], r.date, min(stay[3], r.rank), max(stay[4], r.total_count))
        else:
            want += [(r.artist, *stay[1:])] if stay else []
            open_[r.artist] = (r.tick, r.date, r.date, r.rank, r.total_count)
    want += [(artist, *stay[1:]) for artist, stay in open_.items()]
    assert sorted(map(tuple, leaderboards.board_stays(spark, folder).collect())) == sorted(want)


def test_no_shares_give_no_refreshes(spark):
    empty = spark.createDataFrame([], "created_at timestamp, artist string, count int")
    assert boards.refresh_times(empty).count() == 0
