"""Top-k search against scoring every pair, with ties and odd rows."""

import random

import numpy as np

from meterflow.llm.top_k import nearest_vectors, search_block


def brute(rows, queries, k):
    return [(q, rank, i, s) for q, v in queries for rank, (s, i) in enumerate(sorted(((-int(np.dot(v, w)), i) for i, w in rows if i != q))[:k], 1) for s in [-s]]


def test_skewed_lists_stop_early_with_exact_results():
    draw = np.random.default_rng(1)
    rows = (draw.pareto(1.0, (4000, 3)) * 9).astype(np.int64).clip(0, 10**6) * draw.choice([-1, 1], (4000, 3))
    found = search_block(np.arange(20), rows[:20], np.arange(4000), rows, 4)
    listed = list(zip(found.query_id.tolist(), found.groupby("query_id").cumcount().add(1).tolist(), found.vec_id.tolist(), found.score.tolist()))
    assert sorted(listed) == brute(list(enumerate(rows)), list(enumerate(rows[:20])), 4)


def test_depth_grows_until_the_bound_holds():
    draw = np.random.default_rng(4)
    rows = (draw.standard_normal((4000, 4)) * 1000).astype(np.int64)
    found = search_block(np.arange(50), rows[:50], np.arange(4000), rows, 40)
    listed = list(zip(found.query_id.tolist(), found.groupby("query_id").cumcount().add(1).tolist(), found.vec_id.tolist(), found.score.tolist()))
    assert sorted(listed) == brute(list(enumerate(rows)), list(enumerate(rows[:50])), 40)
    seen = found.groupby("query_id").seen.first()
    assert seen.nunique() > 1 and seen.max() < 4000


def test_ranks_equal_scoring_every_pair(spark):
    draw = random.Random(3)
    rows = [(i, [draw.randint(-2, 2) for _ in range(4)]) for i in range(300)]
    odd = [(None, [1, 1, 1, 1]), (900, None), (901, [1, None, 1, 1]), (902, []), (903, [1, 2])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, vector array<long>, score int")
    got = nearest_vectors(table, table.where("vec_id % 7 = 0 or vec_id = 903"), 5).collect()
    assert sorted(map(tuple, got)) == brute(rows, [r for r in rows if r[0] % 7 == 0], 5)
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
