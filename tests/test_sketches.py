"""Approximate reports stay within their stated error bounds."""

import os

import pytest

from duck import run_sql
from trackpulse.plans import posts, sqlparts as sp
from trackpulse.plans.params import RANGE_HI, RANGE_LO


@pytest.mark.parametrize("method", ["exact", "hll"])
def test_approx_artist_totals_within_bounds(spark, data_dir, method):
    from trackpulse.operators import sketches
    from trackpulse.sources.tables import Tables
    folder = os.path.join(data_dir, "sf0.1")
    shares = Tables(spark, folder).artist_shares()
    got = {r["artist"]: r["est_total"] for r in sketches.approx_distinct_seconds(
        shares, RANGE_LO, RANGE_HI, method).collect()}
    _, rows = run_sql(folder, f"SELECT artist, count(DISTINCT created_at) FROM ({sp.SHARES}) "
                              f"WHERE created_at BETWEEN {sp.LO} AND {sp.HI} GROUP BY artist")
    exact = dict(rows)
    assert set(got) == set(exact)
    for a, e in exact.items():
        assert abs(got[a] - e) <= (1 if e < 50 else 0.02 * e), (a, got[a], e)


def test_arrival_lag_quantiles_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r["day"].isoformat(): r for r in posts.approx_arrival_lag_quantiles(spark, folder).collect()}
    _, rows = run_sql(folder, (
        f"SELECT CAST(c AS DATE)::VARCHAR AS day, list_sort(list(lag)) FROM ("
        f"SELECT {sp.parse_time('created_at')} AS c, "
        f"(epoch_us(received_at) - epoch_us(timezone('UTC', {sp.parse_time('created_at')}))) / 1e6 AS lag "
        f"FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM posts) "
        f"WHERE rn = 1) WHERE c IS NOT NULL GROUP BY 1"))
    assert set(got) == {d for d, _ in rows}
    for day, lags in rows:
        n = len(lags)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got[day][col]
            ranks = [i for i, x in enumerate(lags) if abs(x - v) < 1e-6]
            assert ranks, (day, col, v)
            target = q * n
            assert min(abs(i + 1 - target) for i in ranks) <= max(1.0, 0.01 * n) + 1


def test_artist_name_variants_equal_python_grouping(spark, data_dir):
    import unicodedata
    from collections import defaultdict

    from trackpulse.plans import leaderboards
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r["name_key"], r["artist"], r["total_count"], r["variants"])
           for r in leaderboards.artist_name_variants(spark, folder).collect()}
    _, rows = run_sql(folder, f"SELECT artist, coalesce(sum(count), 0) FROM ({sp.SHARES}) GROUP BY artist")
    groups = defaultdict(list)
    for artist, total in rows:
        groups[unicodedata.normalize("NFC", artist).strip().casefold()].append((artist, total))
    want = {(k, a, t, len(v)) for k, v in groups.items() if len(v) > 1 for a, t in v}
    assert got == want and want
