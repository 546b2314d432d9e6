"""Graph search against brute force."""

import numpy as np
import pytest

from vitalstream.llm import graph_search
from vitalstream.llm.graph_search import near_vectors

SCHEMA = "vec_id long, embedding array<double>, query_id int, length string, score double"


def exact(ids, vectors, query_id, query, k):
    scores = np.zeros(len(vectors))
    for d in range(vectors.shape[1]):
        scores += query[d] * vectors[:, d]
    best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != query_id)[:k]
    return [(i, -s) for s, i in best]


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_recall_over_clusters_and_lengths(spark, monkeypatch, spread):
    """Made-up clusters; with ``spread`` the vectors also differ much in length."""
    monkeypatch.setattr(graph_search, "SHARD", 700)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 24))) * np.exp(spread * rng.normal(size=(3000, 1)))
    table = spark.createDataFrame([(k, v.tolist(), None, None, None) for k, v in enumerate(vectors)], SCHEMA)
    hits = 0
    for query, rows in near_vectors(table, table.where("vec_id % 20 = 0")).toPandas().groupby("query_id"):
        want = exact(np.arange(3000), vectors, query, vectors[query], 20)
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 21))
        scores = dict(zip(rows["vec_id"], rows["score"]))
        assert all(scores.get(i, s) == s for i, s in want) and list(scores.values()) == sorted(scores.values(), reverse=True)
        hits += len(scores.keys() & {i for i, _ in want})
    assert hits >= 0.95 * 150 * 20


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(k, [1.0, 2.0]) for k in range(60)]  # equal vectors: ties go to smaller ids
    rows += [(100, [3.0, 0.5]), (100, [3.0, 0.5]), (100, [9.0, 9.0]), (101, None), (102, [0.0, 0.0]), (103, [nan, 1.0]), (104, [inf, 1.0])]
    rows += [(105, [None, 1.0]), (106, []), (None, [5.0, 5.0]), (107, [1e200, 1.0]), (200, [1.0, 2.0, 3.0]), (220, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*row, 1, "x", 0.5) for row in rows], SCHEMA)
    got = {}
    for r in near_vectors(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got[0] == [(107, 1e200 + 2), (100, 27.0), (1, 5.0), (2, 5.0), (3, 5.0)]
    assert got[100] == [(107, 3e200 + 0.5), (0, 4.0), (1, 4.0), (2, 4.0), (3, 4.0)]
    assert got[200] == [(220, 1.0)] and got[220] == [(200, 1.0)]
    assert set(got) == {0, 20, 40, 100, 200, 220}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(20, [1.0], 1, "x", 0.1)], SCHEMA)
    assert near_vectors(empty, empty).isEmpty() and near_vectors(one, empty).isEmpty() and near_vectors(one, one).isEmpty()
