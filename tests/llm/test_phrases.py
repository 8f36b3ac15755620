"""Collocations against a plain count of all phrases; texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.documents import ODD, documents
from tidepool.llm.phrases import SMALL, collocations, frequent_prefixes


def plain(rows, longest=3, at_least=10, covered=50, best=2000):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[k:k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1))
    found = {key: a for key, a in counts.items() if len(key) > 2 and a >= at_least}
    covering = Counter()
    for (lang, *words), a in found.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                part = (lang, *words[k:k + size])
                covering[part] = max(covering[part], a)
    result = []
    for lang in totals:
        scored = []
        for key, a in found.items():
            if key[0] == lang and not 100 * covering[key] >= covered * a:
                cuts = [(counts[key[:k + 1]], counts[(lang, *key[k + 1:])]) for k in range(1, len(key) - 1)]
                score, k = min((1_000_000 * a * a // (x * y), k) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, " ".join(key[1:]).encode(), *cuts[k]))
        result += [(lang, rank, phrase.decode(), -a, x, y, totals[lang], -score)
                   for rank, (score, a, phrase, x, y) in enumerate(sorted(scored)[:best], 1)]
    return sorted(result)


def made_up(count, seed, names=12):
    draw = random.Random(seed)
    words = ["Ka", "lo", "mi", "ß", "ÄB", "äb", "é", "#1", "to", "zz", " ", "x\x0by"][:names]
    rows = []
    for k in range(count):
        text = "".join(draw.choices(words, [2 ** -i for i in range(len(words))])[0] + draw.choice([" ", " ", "\t ", "  ", ". ", "\r\n", ";"])
                       for _ in range(draw.randrange(40)))
        rows.append((k, text, draw.choice(["en", "en", "und", None, "de", "en lo", "%é+"]), "s"))
    return rows


@pytest.mark.parametrize("rows", [made_up(300, 1), made_up(60, 2, names=2), ODD, [], [(1, " .\n", "en", "s"), (2, None, None, None)]],
                         ids=["plain", "two words", "odd", "none", "no words"])
@pytest.mark.parametrize("sizes", [{}, {"text_bytes": 500, "range_rows": 40}], ids=["few tasks", "many tasks"])
def test_equals_plain_count(spark, rows, sizes):
    got = collocations(documents(spark, rows), **sizes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain(rows)


def test_other_limits(spark):
    rows = made_up(200, 3, names=5)
    got = collocations(documents(spark, rows), longest=4, at_least=3, covered=80, best=7)
    expected = plain(rows, 4, 3, 80, 7)
    assert sorted(tuple(r) for r in got.collect()) == expected and len(expected) == 35


def test_quicksort_counts_all_frequent_prefixes():
    draw = np.random.default_rng(4)
    keys = [draw.zipf(1.3, 6 * SMALL).clip(0, 500) for _ in range(3)]
    weights = draw.integers(1, 4, len(keys[0]))
    expected = Counter()
    for *row, weight in zip(*keys, weights):
        for length in range(1, 4):
            expected[tuple(row[:length])] += weight
    found = {}
    for length, rows, sizes in frequent_prefixes(keys, weights, 30, np.array([5])):
        found.update({tuple(key[row] for key in keys[:length]): size for row, size in zip(rows, sizes)})
    always = {tuple(key[5] for key in keys[:length]) for length in (1, 2, 3)}
    assert found == {key: size for key, size in expected.items() if size >= 30 or key in always}
