"""Nearest neighbours against brute force: recall on random vectors, exact order on ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score double, block int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0.0, 0) for i, v in rows], SCHEMA)


def brute(rows, query, nearest):
    scores = [(-float(np.dot(np.float32(v).astype(float), np.float32(query[1]).astype(float))), i)
              for i, v in rows if i != query[0]]
    return [i for _, i in sorted(scores)[:nearest]]


def test_recall_on_vectors_of_different_lengths(spark):
    draw = np.random.default_rng(1)
    data = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 1.5, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    got = nearest_neighbours(vectors(spark, rows), F.col("vec_id") % 20 == 0, 20, block_rows=1000).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r)
        assert r["rank"] == len(found[r.query_id])
        exact = np.dot(np.float32(data[r.query_id]).astype(float), np.float32(data[r.vec_id]).astype(float))
        assert abs(r.score - exact) < 1e-9
    assert set(found) == set(range(0, 3000, 20)) and all(len(v) == 20 for v in found.values())
    hits = sum(len({r.vec_id for r in v} & set(brute(rows, rows[q], 20))) for q, v in found.items())
    assert hits >= 0.93 * 20 * len(found)


@pytest.mark.parametrize("factor", [1e4, 1e20])
def test_one_long_vector_does_not_blur_the_others(spark, factor):
    data = np.random.default_rng(2).normal(size=(2000, 24))
    data /= np.linalg.norm(data, axis=1)[:, None]
    data[7] *= factor
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    found = {}
    for r in nearest_neighbours(vectors(spark, rows), F.col("vec_id") % 20 == 0, 20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == set(range(0, 2000, 20))
    assert sum(len(v & set(brute(rows, rows[q], 20))) for q, v in found.items()) >= 0.93 * 20 * len(found)
    assert all((7 in v) == (data[q] @ data[7] > 0) for q, v in found.items())


def test_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(k, [1.0, 2.0, 3.0]) for k in range(40)] + [(k, [float(k), 1.0, -2.0]) for k in range(40, 50)]
    odd = [(60, None), (80, [0.0, 0.0, 0.0]), (100, [1.0, None, 2.0]), (120, [nan, 1.0, 1.0]), (140, [inf, 1.0, 1.0]),
           (160, []), (180, [1.0]), (None, [1.0, 2.0, 3.0]), (7, [1.0, 2.0, 3.0])]
    got = nearest_neighbours(vectors(spark, rows + odd), F.col("vec_id") % 20 == 0, 30, block_rows=16).collect()
    for query in (0, 20, 40):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r.vec_id for r in mine] == brute(rows, rows[query], 30)
    assert {r.query_id for r in got} == {0, 20, 40}


def test_few_or_no_vectors(spark):
    assert nearest_neighbours(vectors(spark, []), F.col("vec_id") % 20 == 0).collect() == []
    assert nearest_neighbours(vectors(spark, [(0, [1.0, 1.0])]), F.col("vec_id") % 20 == 0).collect() == []
    few = [(k, [1.0, float(-k)]) for k in range(5)]
    got = nearest_neighbours(vectors(spark, few), F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_vectors_of_each_number_of_components_are_searched(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=2 + i % 3).tolist()) for i in range(120)]
    got = nearest_neighbours(vectors(spark, rows), F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    for query in range(0, 120, 20):
        alike = [r for r in rows if len(r[1]) == len(rows[query][1])]
        assert [r.vec_id for r in got if r.query_id == query] == brute(alike, rows[query], 5)
