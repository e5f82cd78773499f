import numpy as np
import pytest

from trackpulse.llm.vector_search import nearest_neighbours

COLUMNS = "vec_id long, embedding array<float>, leaf string, score int"


def expected(rows, query_ids, k):
    """All pairs, compared one by one."""
    whole = {i: np.array(v, np.float64) for i, v in rows if i is not None and v is not None
             and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q in query_ids & whole.keys():
        scored = sorted((-float((whole[q] * v).sum()), i) for i, v in whole.items() if i != q)
        out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def got(spark, rows, query_ids, k, **how):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS).repartition(3)
    out = {}
    for r in sorted(nearest_neighbours(df, df.filter(df.vec_id.isin(*query_ids)), k, **how).collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def vectors(n, size=16, seed=1):
    drawn = np.random.default_rng(seed).normal(size=(n, size)).astype(np.float32)
    return [(i, row.tolist()) for i, row in enumerate(drawn)]


def test_all_leaves_give_the_exact_neighbours(spark):
    rows = vectors(400) + [(i, vectors(1)[0][1]) for i in range(400, 460)]
    ids = set(range(0, 460, 20))
    assert got(spark, rows, ids, 5, recall=1.0, leaf_rows=50).keys() == ids
    found, true = got(spark, rows, ids, 30, recall=1.0, leaf_rows=10 ** 6), expected(rows, ids, 30)
    assert {q: [i for i, _ in r] for q, r in found.items()} == {q: [i for i, _ in r] for q, r in true.items()}
    assert all(np.allclose([s for _, s in found[q]], [s for _, s in true[q]], rtol=1e-14) for q in ids)


def test_recall_against_brute_force(spark):
    rows, ids = vectors(3000), set(range(0, 3000, 20))
    found, true = got(spark, rows, ids, 20, leaf_rows=100), expected(rows, ids, 20)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in ids]
    assert 0.9 <= np.mean(hits) / 20 < 1


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (None, [1.0, 1.0]), (7, []), (8, [-1.0, 0.0]), (9, [0.5, 0.5])]
    assert got(spark, rows, {0, 2, 3, 8}, 20) == {
        0: [(1, 0.5), (9, 0.5), (8, -1.0)], 8: [(1, -0.5), (9, -0.5), (0, -1.0)]}


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_no_neighbours(spark, rows):
    assert got(spark, rows, {0}, 20) == {}
