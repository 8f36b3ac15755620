"""Language identification: held-out accuracy, and frozen code lengths against a plain escape chain."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.documents import ODD, documents
from tidepool.llm.language import drop_undetermined, identify_languages, train_languages


def made_up(count, seed=3):
    # Invented words from different letters for each language.
    draw = random.Random(seed)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["ka", "str", "ung"], "cc": ["eau", "lo", "ñi"]}
    langs = [draw.choice("aab") * 2 if draw.random() < 0.8 else "cc" for _ in range(count)]
    return [(i, " ".join("".join(draw.choices(parts[k], k=3)) for _ in range(8)), k, "s") for i, k in enumerate(langs)]


def test_held_out_documents_are_recognised(spark):
    rows = made_up(600)
    got = identify_languages(documents(spark, rows)).collect()
    assert Counter(r.doc_id for r in got) == Counter(range(600))
    tested = [r for r in got if r.held_out]
    assert 100 < len(tested) < 200 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in tested) >= 0.98 * len(tested)


@pytest.mark.parametrize("rows", [ODD, [], [(1, "text without language", None, "s")]], ids=["odd", "none", "unlabelled"])
def test_odd_rows(spark, rows):
    got = identify_languages(documents(spark, rows))
    assert Counter(r.doc_id for r in got.collect()) == Counter(r[0] for r in rows)
    labelled = any(r[2] for r in rows)
    for r in got.collect():
        text = next(t for i, t, _, _ in rows if i == r.doc_id)
        if r.doc_id is not None:
            assert (r.lang_pred == "und") == (not text or not labelled)


def test_only_documents_without_a_language_go(spark):
    docs = documents(spark, made_up(60) + [(100, "12 34 --", "aa", "s"), (101, None, None, "s"), (102, "", "bb", "s"),
                                               (103, "12 34 567\n" * 99 + "x", None, "s"), (104, "вгдж " * 99, None, "s")])
    kept = drop_undetermined(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_texts_stay_if_no_language_is_known(spark):
    docs = documents(spark, [(1, "some text", None, "s"), (2, "12 34", None, "s"), (3, None, None, "s")])
    assert [r.doc_id for r in drop_undetermined(docs).collect()] == [1]


def test_copies_count_once_in_training(spark):
    texts = [("kalomi lokami", "aa"), ("milo kaka", "aa"), ("strung kastr", "bb"), ("ungka strka", "bb")]
    rows = [(k, *text, "s") for k, text in enumerate(texts * 500)]
    once, often = (train_languages(documents(spark, some), 5) for some in (rows[:4], rows))
    assert once.languages == often.languages == ["aa", "bb"]
    assert all(np.array_equal(a, b) for a, b in zip(once.sequences + once.lengths, often.sequences + often.lengths))


def test_code_lengths_equal_a_plain_escape_chain(spark):
    rows = made_up(40)
    model = train_languages(documents(spark, rows))
    seen = {lang: [defaultdict(Counter) for _ in range(4)] for lang in model.languages}
    for _, text, lang, _ in rows:
        data = b"\n\n\n" + text.encode()
        for at in range(3, len(data)):
            for k in range(4):
                seen[lang][k][data[at - k:at]][data[at]] += 1

    def bits(lang, before, byte):
        total = 0.0
        for k in (3, 2, 1, 0):
            counts = seen[lang][k].get(before[3 - k:])
            if counts:
                size = sum(counts.values()) + len(counts)
                if byte in counts:
                    return total + math.log2(size / counts[byte])
                total += math.log2(size / len(counts))
        return total + 8

    text = "kalomi xkaung ñi\x01eau lol".encode()
    data = b"\n\n\n" + text
    expected = [sum(bits(lang, data[at - 3:at], data[at]) for at in range(3, len(data))) for lang in model.languages]
    assert model.total_bits(np.frombuffer(text, np.uint8)) == pytest.approx(expected, rel=1e-5)
