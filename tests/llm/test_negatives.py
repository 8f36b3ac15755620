"""Hard negatives against a plain search; ids, labels and vectors are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, row long"


def made_up(count, seed, ids=None):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for k in range(count):
        vector = [x + draw.gauss(0, 0.8) for x in draw.choice(centres)]
        rows.append((draw.randrange(ids) if ids else k, [round(x * 8) / 8 for x in vector], draw.choice([0, 0, 0, 1, 2])))
    return rows


def plain(rows, every, positives=5, negatives=5, percent=80):
    usable = []
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * x) for x in vector]
        if sum(x * x for x in whole) < 1 << 62:
            usable.append((vec_id, whole, label))
    result = []
    for k, (anchor, vector, label) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own == label)
                        for j, (i, v, own) in enumerate(usable) if j != k and len(v) == len(vector))
        for down, positive, _ in [s for s in scored if s[2]][:positives]:
            window = [s for s in scored if not s[2] and percent * -down <= 100 * -s[0] <= 100 * -down][:negatives]
            result += [(anchor, positive, n, i, -down, -s) for n, (s, i, _) in enumerate(window, 1)]
    return sorted(result)


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", -1) for row in rows], SCHEMA)


ODD = [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [1.0, 2.0], 2), (2, [1.0, 2.0], 2), (3, [1.0, 1.9], 2), (4, None, 1),
       (5, [1.0, None], 1), (6, [float("nan"), 1.0], 2), (7, [float("inf"), 1.0], 2), (8, [1.0, 2.0], None), (None, [1.0, 2.0], 1),
       (10, [], 1), (12, [], 2), (20, [1e9, 1.0], 1), (30, [4e6, 0.5], 1), (31, [4e6, 0.5], 1), (32, [3.9e6, 0.5], 2),
       (40, [-1.0, -2.0], 3), (41, [1.0, 2.0, 3.0], 1), (50, [1.0, 2.0, 3.0], 1), (51, [1.0, 2.0, 3.0], 5), (0, [1.0, 2.0], 1)]


@pytest.mark.parametrize("rows,every", [(made_up(400, 1), 10), (made_up(300, 2, ids=80), 5), (ODD, 10), ([], 1)],
                         ids=["plain", "repeated ids", "odd", "none"])
@pytest.mark.parametrize("block", [(16_384, 4096), (60, 9)], ids=["one block", "many blocks"])
def test_equals_plain_search(spark, rows, every, block):
    got = hard_negatives(table(spark, rows), F.col("vec_id") % every == 0, block_rows=block[0], block_anchors=block[1])
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = plain(rows, every)
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert expected or not rows


def test_many_copies_of_one_vector_leave_few_pairs(spark):
    rows = [(k, [0.5, 0.5, 0.5, 0.5], k % 2) for k in range(3000)]
    got = hard_negatives(table(spark, rows), F.col("vec_id") % 1000 == 0, block_rows=500)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 1000)
