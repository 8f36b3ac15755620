"""Text quality: held-out accuracy, odd rows, and the solver against a plain minimiser."""

import random

import numpy as np
import pytest

from tests.llm.documents import ODD, documents
from tidepool.llm.quality import FEATURES, Indicators, fit_hinge, score_quality

LABELS = "doc_id long, quality int, text string, score double"


def labelled(spark, rows):
    return spark.createDataFrame([(*row, "clash", 7.0) for row in rows], LABELS)


def made_up(count, seed=5):
    # Invented texts: bad ones shout or repeat a word.
    draw = random.Random(seed)
    rows, labels = [], []
    for k in range(count):
        words = ["".join(draw.choices(["ka", "lo", "mi", "ter"], k=3)) for _ in range(30)]
        good = draw.random() < 0.8
        text = " ".join(words) if good else draw.choice([" ".join(words).upper() + "!!", " ".join(words[:1] * 30)])
        rows.append((k, text, "en", "s"))
        labels.append((k, int(good)))
    return rows, labels


def test_held_out_documents_are_judged_right(spark):
    rows, labels = made_up(800)
    got = score_quality(documents(spark, rows), labelled(spark, labels)).collect()
    assert sorted(r.doc_id for r in got) == list(range(800)) and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.held_out]
    assert 100 < len(tested) < 220
    assert sum(r.predicted == labels[r.doc_id][1] for r in tested) >= 0.97 * len(tested)
    assert all(r.predicted == (r.score >= 0.3) for r in got)


@pytest.mark.parametrize("labels,score", [([], 0.5), ([(9, 1), (5, 1), (9, None), (None, 0)], 1.0), ([(3, 0), (3, 1)], 0.0)])
def test_odd_rows(spark, labels, score):
    got = score_quality(documents(spark, ODD), labelled(spark, labels)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(row[0]) for row in ODD)
    assert all(r.score == pytest.approx(score, abs=1e-6) for r in got)


def test_empty_table(spark):
    assert score_quality(documents(spark, []), labelled(spark, [(1, 1), (2, 0)])).collect() == []


def test_indicators_cover_long_texts_across_parts():
    text = ("aé b" * 400_000).encode()
    assert np.array_equal(Indicators().of(text), Indicators().of(text[:1 << 19]))
    assert len(Indicators().of(b"")) == 0 and len(Indicators().of(b"a")) == 1


def test_descent_reaches_the_minimum():
    draw = np.random.default_rng(1)
    texts = [np.sort(draw.choice(8, 3, replace=False)) for _ in range(40)]
    signs = np.where([(0 in t) != (draw.random() < 0.1) for t in texts], 1.0, -1.0)
    ratios, costs = np.zeros(FEATURES), np.full(40, 0.7)
    ratios[:8] = draw.normal(size=8)
    rows = np.zeros((40, 9))
    for k, found in enumerate(texts):
        rows[k, found] = ratios[found] / 3 ** 0.5
    rows[:, 8] = 1
    plain = np.zeros(9)
    for _ in range(20_000):  # gradient descent on half the squared norm plus the squared hinge losses
        loss = np.maximum(0, 1 - signs * (rows @ plain))
        plain -= 0.01 * (plain - 2 * (costs * loss * signs) @ rows)
    weights, bias = fit_hinge(texts, signs, ratios, costs, turns=500)
    assert np.allclose(weights[:8], plain[:8] * ratios[:8], atol=1e-4) and bias == pytest.approx(plain[8], abs=1e-4)
