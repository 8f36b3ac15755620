"""Similar documents against a comparison of all pairs of shingle sets."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import ODD, documents
from tidepool.llm.components import connected_components
from tidepool.llm.overlap import drop_similar_documents, first_runs, link_similar, shared_runs, similar_documents, with_searches
from tidepool.llm.shingles import shingle_sets


def shingles(text, words):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def groups(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def expected(rows, words, percent):
    sets = {i: shingles(t, words) for i, t, _, _ in rows if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: len(s) for i, s in sets.items()}, groups(sets, links)


def made_up(seed, count=220):
    # Invented words; texts are copied with a few changes, and share one long passage.
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=3))
    passage = " ".join(word() for _ in range(30))
    texts = []
    for k in range(count):
        if texts and draw.random() < 0.6:
            words = texts[draw.randrange(max(0, k - 40), k)].split(" ")
            for _ in range(draw.choice([0, 1, 1, 2, 4])):
                words[draw.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            own = " ".join(word() for _ in range(draw.choice([1, 2, 5, 30, 60, 150])))
            texts.append(own + (" " + passage if draw.random() < 0.5 else ""))
    return [(i, t.upper() if i % 9 == 0 else t, "en", "s") for i, t in enumerate(texts)]


@pytest.mark.parametrize("rows,words,percent", [(made_up(1), 3, 90), (made_up(2), 5, 80), (ODD, 3, 90), ([], 3, 90)],
                         ids=["strict", "loose", "odd", "none"])
def test_groups_equal_those_of_all_pairs(spark, rows, words, percent):
    got = similar_documents(documents(spark, rows), words, percent).collect()
    sizes, least = expected(rows, words, percent)
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got) == sorted((i is None, i or 0) for i, *_ in rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.n_shingles, r.component_id) == (sizes[r.doc_id], least[r.doc_id])


@pytest.mark.parametrize("percent", [40, 51, 80, 90, 100])
def test_similar_sets_share_one_of_their_first_runs(percent):
    draw, similar = random.Random(percent), 0
    for _ in range(20_000):
        size = draw.choice([1, 2, 3, 5, 9, 20, 40])
        a = set(draw.sample(range(60), size))
        b = a ^ set(draw.sample(range(60), draw.randint(0, 1 + size * (100 - percent) // 100)))
        known = np.array(sorted(draw.sample(range(60), 10)), np.uint64)
        if b and 100 * len(a & b) >= percent * len(a | b):
            similar += 1
            runs = [set(first_runs(np.array(sorted(s), np.uint64), known, known % 4, percent).tolist()) for s in (a, b)]
            assert runs[0] & runs[1]
    assert similar > 1000


def test_documents_do_not_meet_over_single_phrases(spark):
    # Invented words; most phrases of three words occur in several texts, but no two texts are similar.
    draw = random.Random(6)
    rows = [(i, " ".join(f"w{draw.randrange(30)}" for _ in range(60)), "en", "s") for i in range(600)]
    phrases = [s for _, text, _, _ in rows for s in shingles(text, 3)]
    assert len(set(phrases)) < 0.6 * len(phrases)
    none = spark.sparkContext.broadcast((np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    docs = documents(spark, rows)
    assert shared_runs(docs, docs, none, 3, 90).select("doc_id").distinct().count() < 30


def test_large_groups_are_searched_in_chunks(spark):
    rows = [(k, 20 + k // 4) for k in range(400)]
    sized = spark.createDataFrame([(1, *row) for row in rows], "family int, doc_id long, n_shingles long")
    found = {}
    for r in with_searches(sized, ["family"], F.lit(1), 80, 30).collect():
        for search in r.searches:
            found.setdefault(search, set()).add(r.doc_id)
    assert max(map(len, found.values())) <= 60
    together = {(a, b) for ids in found.values() for a in ids for b in ids}
    assert all((a, b) in together for a, n in rows for b, m in rows if 100 * min(n, m) >= 80 * max(n, m))
    assert (0, 399) not in together


def test_groups_do_not_depend_on_the_size_of_chunks(spark):
    # Invented words; all texts are near copies of one.
    text = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join(text[:i % 60] + [f"x{i}"] + text[i % 60:]), "en", "s") for i in range(150)] + [
        (i + 1000, t, lang, s) for i, t, lang, s in made_up(5, 60)]
    got = similar_documents(documents(spark, rows), 5, 80, chunk_bytes=10_000).collect()
    assert {r.doc_id: r.component_id for r in got} == expected(rows, 5, 80)[1]


def test_one_document_of_each_group_stays(spark):
    rows = made_up(3, 80)
    kept = drop_similar_documents(documents(spark, rows))
    assert kept.schema == documents(spark, []).schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected(rows, 5, 80)[1].values()))


@pytest.mark.parametrize("seed", range(3))
def test_tree_search_links_what_all_pairs_link(seed):
    draw = random.Random(seed)
    base = [draw.sample(range(400), draw.choice([20, 50, 55])) for _ in range(6)]
    sets = sorted(({*b} ^ {*draw.sample(range(400), draw.choice([0, 1, 3, 6]))} for b in base * 40), key=len)
    bitmaps = [sum({1 << v % 64 for v in s}) for s in sets]
    close = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    links = link_similar([len(s) for s in sets], bitmaps, 80, close)
    every = [(a, b) for a in range(len(sets)) for b in range(a) if close(a, b)]
    assert all(close(a, b) for a, b in links)
    assert groups(range(len(sets)), links) == groups(range(len(sets)), every)


def test_shingles_are_counted_like_words():
    texts = [t for _, t, _, _ in made_up(4)] + ["", " ", "one", "one two", "Ünï ÜNÏ ünï x\x0by", None, "a b c a b c a"]
    for words in (1, 3, 5):
        assert [len(s) for s in shingle_sets(pa.array(texts), words)] == [len(shingles(t, words)) for t in texts]
    assert len(set(map(int, np.concatenate(list(shingle_sets(pa.array(["a b", "b a", "ab", "A B"]), 2)))))) == 3


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(200 + k, 200 + (k + 1) % 9) for k in range(9)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {
        n: c for n, c in groups({x for link in links for x in link}, links).items() if n != c}
