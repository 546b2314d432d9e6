"""Exact search over large values and repeated rows."""

import math

import pytest
from pyspark.errors import PySparkException

from vitalstream.llm.search import top_vectors

SCHEMA = "vec_id long, embedding array<double>"


def test_large_values_and_repeated_rows(spark):
    rows = [(k, [float(k % 7), 1.5, -0.25]) for k in range(60)] * 2
    rows += [(100, [3e6 / 10, 1.0, 2.0]), (104, [-2e7, 1.0, 1.0]), (101, [1e7, 0.0, -1e-9]), (102, [1.0]), (103, [1.0, None, 1.0]), (0, [0.0, 1.0, 0.0])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {}
    for r in top_vectors(table, table.where("vec_id in (1, 2, 100)")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = {}
    for i, v in rows:
        if None not in v:
            usable.setdefault(i, []).append([math.floor(1024 * x) for x in v])
    for query in (1, 2, 100):
        score = {i: max(sum(a * b for a, b in zip(usable[query][0], v)) for v in vs) for i, vs in usable.items() if i != query}
        assert got[query] == sorted(score.items(), key=lambda x: (-x[1], x[0]))[:10]


def test_score_beyond_64_bits_is_an_error(spark):
    table = spark.createDataFrame([(1, [1e200]), (2, [1e200])], SCHEMA)
    with pytest.raises(PySparkException):
        top_vectors(table, table).collect()
