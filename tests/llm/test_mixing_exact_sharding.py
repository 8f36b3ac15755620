"""Source mixing, exact duplicates and curve shards against brute-force versions on small rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.documents import ODD, documents
from tidepool.llm.exact import Trie, drop_exact_duplicates, exact_duplicates
from tidepool.llm.mixing import mix_sources, take_mix
from tidepool.llm.overlap import drop_similar_documents
from tidepool.llm.sharding import hilbert_index, shard_along_curve, write_shards


def made_up(count, sources=("a", "b", "c", "d", None)):
    # One source holds half of the rows; texts repeat.
    return [(i, "word " * (i * 7 % 23), "en", sources[0] if i % 2 else sources[i % 5]) for i in range(count)]


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(rows, weights=(1, 2, 3), most=3):
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += words(text)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    targets, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return sizes, targets | {s: unit * weight[s] for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_ -= full
    return sizes, targets


@pytest.mark.parametrize("rows", [made_up(400), ODD, made_up(3), []], ids=["many", "odd", "few", "none"])
def test_mix_reaches_the_targets(spark, rows):
    got = mix_sources(documents(spark, rows)).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    sizes, targets = expected_targets(rows)
    taken, longest = defaultdict(int), defaultdict(int)
    by_id = {r[0]: r for r in rows}
    for r in got:
        source = by_id[r.doc_id][3]
        if r.doc_id is not None:
            assert (r.size, r.source_size) == (words(by_id[r.doc_id][1]), sizes[source])
            assert r.target == pytest.approx(targets[source])
        assert r.taken == r.copies * r.size <= 3 * r.size and len(r.times) == r.copies
        assert all(0 <= t <= 1 for t in r.times) and r.times == sorted(r.times)
        if r.doc_id is not None:
            taken[source] += r.taken
            longest[source] = max(longest[source], r.size)
    if rows is not ODD:
        assert all(abs(taken[s] - targets[s]) <= longest[s] for s in taken)
    firsts = [r.times[0] for r in got if r.times]
    assert firsts == sorted(firsts)


def test_mix_agrees_between_partitionings_and_follows_its_schedule(spark):
    docs = documents(spark, made_up(3000, ("a", "b", "c", "a", "b")))
    one = {r.doc_id: r.times for r in mix_sources(docs).collect()}
    assert one == {r.doc_id: r.times for r in mix_sources(docs.repartition(7)).collect()}
    source = {r[0]: r[3] for r in made_up(3000, ("a", "b", "c", "a", "b"))}
    late = [t > 0.5 for i, times in one.items() if source[i] == "c" for t in times]
    assert 0.5 < sum(late) / len(late) < 0.7  # the growing schedule has 7/12 of its area there


def test_taken_documents_keep_their_columns(spark):
    docs = documents(spark, made_up(300))
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    got = take_mix(docs)
    assert got.schema == docs.schema
    assert Counter(r.doc_id for r in got.collect()) == Counter({i: n for i, n in copies.items() if n})


@pytest.mark.parametrize("keep", ["largest", "smallest"])
@pytest.mark.parametrize("trie_bytes", [1, 1 << 20])
def test_exact_duplicates(spark, keep, trie_bytes):
    rows = ODD + made_up(300)[20:]
    got = exact_duplicates(documents(spark, rows).repartition(5), keep, trie_bytes).collect()
    groups = defaultdict(list)
    for i, text, _, _ in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(i)
    assert Counter((r.text_sha256, r.doc_id) for r in got) == Counter((k, i) for k, v in groups.items() for i in v)
    for r in got:
        ids = groups[r.text_sha256]
        known = [i for i in ids if i is not None]
        assert r.group_size == len(ids)
        assert r.keep_id == ((max if keep == "largest" else min)(known) if known else None)
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in got) == len(groups)


def test_no_rows_have_no_duplicates(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_dropping_duplicates_keeps_all_columns(spark):
    docs = documents(spark, made_up(100))
    kept = drop_exact_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted({t: i for i, t, _, _ in made_up(100)}.values())


def test_rows_are_documents_whatever_their_ids(spark):
    # Made-up rows: a row stored twice, an id used for two texts, and documents without id.
    rows = [(1, "twice the same row", "en", "a")] * 2 + [
        (2, "old and new", "en", "a"), (2, "only here", "en", "a"), (3, "old and new", "en", "a"),
        (None, "no id", "en", "a"), (None, "no id", "en", "a"), (None, "no id either", "en", "a")]
    left = {(1, "twice the same row"), (2, "only here"), (3, "old and new"), (None, "no id"), (None, "no id either")}
    once = drop_exact_duplicates(documents(spark, rows))
    assert Counter((r.doc_id, r.text) for r in once.collect()) == Counter(left)
    assert Counter((r.doc_id, r.text) for r in drop_similar_documents(documents(spark, rows)).collect()) == Counter(
        left - {(3, "old and new")} | {(2, "old and new")})
    flat = take_mix(once, [((0.0, 1.0), (1.0, 1.0))])
    assert Counter((r.doc_id, r.text) for r in flat.collect()) == Counter(left)


def test_trie_gives_back_what_it_was_given():
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab", b"xyz" * 50, b"xyz" * 49, b"xyzx"]
    trie = Trie()
    for k, text in enumerate(texts):
        trie.add(text, (k,))
    got = list(trie.take(len(texts) * 32)) + list(trie.take(0))
    assert trie.held == 0
    assert Counter((t, e[0]) for t, entries in got for e in entries) == Counter((t, k) for k, t in enumerate(texts))


def test_curve_visits_every_cell_in_steps_of_one():
    points = {hilbert_index([x, y, z], 3): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    assert sorted(points) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(points[k], points[k + 1])) == 1 for k in range(511))


@pytest.mark.parametrize("rows", [made_up(403), ODD, made_up(3), []], ids=["many", "odd", "few", "none"])
def test_shards_are_even_and_gapless(spark, rows):
    got = shard_along_curve(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    slots = defaultdict(list)
    for r in got:
        assert r.law == "rows" and r.grown_shard is None
        slots[r.shard].append(r.slot)
    counts = [len(slots[k]) for k in range(8)]
    assert set(slots) <= set(range(8)) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_let_filters_skip_files(spark, tmp_path):
    docs = documents(spark, [(i, "x" * (i % 50), "en", f"s{i * 31 % 10}") for i in range(2000)])
    write_shards(docs, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.doc_id for r in back.collect()) == list(range(2000))
    ranges = back.groupBy("_shard").agg({"source": "min", "n_chars": "min"}).collect()
    assert len(ranges) == 8
    holding = back.where("source = 's3'").select("_shard").distinct().count()
    assert holding <= 4


def test_similar_source_names_lie_apart(spark, tmp_path):
    docs = documents(spark, [(i, "x" * (i % 7), "en", f"common_crawl_202{i % 2}") for i in range(2000)])
    write_shards(docs, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    for k in range(2):
        assert back.where(f"source = 'common_crawl_202{k}'").select("_shard").distinct().count() <= 5


def test_written_shards_hold_rows_without_an_id_and_repeated_ones(spark, tmp_path):
    rows = [(None, "a", "en", "s"), (None, None, None, None), (1, "b", "en", "s"), (1, "b", "en", "s"), (1, "c", "de", "t")]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 2)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter(r[:2] for r in rows)
    assert sorted(r["count"] for r in back.groupBy("_shard").count().collect()) == [2, 3]
