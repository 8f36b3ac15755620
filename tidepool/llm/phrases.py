"""Collocations: words that stand together more often than each of them would suggest.

Every word begins a suffix of its piece of text, cut to the longest phrase. Each task adds up equal suffixes
first. Then they are routed by their leading words, in order, so that a range of suffixes
meets in one task. There, pointers to suffixes are partitioned by a multikey quicksort: word by
word into smaller, equal and larger ones. The size of an equal part is the count of its phrase; parts below
the least count are abandoned. Only the first and the last suffix of a range can
belong to phrases that go on in the next task; these parts are kept and added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import store

NO_LANGUAGE = "und"
TEXT_BYTES = 10 << 20
#: Suffixes that one task sorts.
RANGE_ROWS = 400_000
#: Parts up to this size are sorted at once.
SMALL = 1 << 13
#: Parts in which a language's best phrases are looked for before they are ranked together.
RANK_PARTS = 64

_SPACE, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _suffixes(langs: list[str], texts: list[bytes], longest: int) -> Iterator[pa.RecordBatch]:
    """The different suffixes of some texts with their counts.

    A suffix is the language and ``longest`` words, joined by spaces; words past the end of the piece are empty. So
    all suffixes that begin alike follow each other in order.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kind = _KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return
    offsets = np.concatenate(([0], np.cumsum(ends - begins))).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])])
    words = words.dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kind == _BREAK), begins)
    lang_names, lang_of_text = np.unique(langs, return_inverse=True)
    text_begins = np.cumsum([0] + [len(text) + 1 for text in texts[:-1]])
    columns = [lang_of_text.astype(np.int32)[np.searchsorted(text_begins, begins, "right") - 1]]
    ids = words.indices.to_numpy() + 1
    for ahead in range(longest):
        word = np.zeros(len(ids), np.int32)
        kept = len(ids) - ahead
        if kept > 0:
            word[:kept] = np.where(piece[ahead:] == piece[:kept], ids[ahead:], 0)
        columns.append(word)
    order = np.lexsort(columns[::-1])
    columns = [column[order] for column in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    firsts = np.flatnonzero(new)
    counts = np.diff(firsts, append=len(order))
    names = pa.concat_arrays([pa.array([""]), words.dictionary])
    for k in range(0, len(firsts), 50_000):
        some = firsts[k:k + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pc.binary_join_element_wise(pa.array(lang_names).take(pa.array(columns[0][some])),
                                         *[names.take(pa.array(c[some])) for c in columns[1:]], " "),
             pa.array(counts[k:k + 50_000])], names=["suffix", "n"])


def _count_suffixes(batches: Iterator[pa.RecordBatch], longest: int, limit: int) -> Iterator[pa.RecordBatch]:
    langs, texts, held = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if texts and held + len(text) > limit:
                yield from _suffixes(langs, texts, longest)
                langs, texts, held = [], [], 0
            langs.append(lang)
            texts.append(text)
            held += len(text)
    if texts:
        yield from _suffixes(langs, texts, longest)


def frequent_prefixes(keys: list[np.ndarray], weights: np.ndarray, at_least: int, open_rows: np.ndarray
                      ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey quicksort: which prefixes of the rows of ``keys`` weigh enough.

    Yields the length of some prefixes, a row that begins with each, and their weights. Prefixes of
    ``open_rows`` come whatever they weigh.
    """
    is_open = np.zeros(len(weights), bool)
    is_open[open_rows] = True
    stack = [(np.arange(len(weights)), 0)]
    while stack:
        rows, depth = stack.pop()
        if not len(rows) or (weights[rows].sum() < at_least and not is_open[rows].any()):
            continue
        if len(rows) <= SMALL:
            rows = rows[np.lexsort([key[rows] for key in keys[depth:][::-1]])]
            new = np.zeros(len(rows), bool)
            new[0] = True
            for length in range(depth + 1, len(keys) + 1):
                values = keys[length - 1][rows]
                new[1:] |= values[1:] != values[:-1]
                firsts = np.flatnonzero(new)
                sizes = np.add.reduceat(weights[rows], firsts)
                enough = (sizes >= at_least) | np.logical_or.reduceat(is_open[rows], firsts)
                yield length, rows[firsts[enough]], sizes[enough]
            continue
        values = keys[depth][rows]
        pivot = np.partition(values[::len(values) // 64], 32)[32]
        equal = rows[values == pivot]
        stack += [(rows[values < pivot], depth), (rows[values > pivot], depth)]
        size = weights[equal].sum()
        if size >= at_least or is_open[equal].any():
            yield depth + 1, equal[:1], np.array([size])
            if depth + 1 < len(keys):
                stack.append((equal, depth + 1))


def _count_phrases(batches: Iterator[pa.RecordBatch], longest: int, at_least: int) -> Iterator[pa.RecordBatch]:
    """Phrases of a range of suffixes: the frequent ones, and those that neighbouring ranges may share."""
    batches = list(batches)
    if not sum(map(len, batches)):
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    suffixes, weights = table["suffix"].combine_chunks(), table["n"].to_numpy()
    ends = pc.min_max(suffixes)
    outermost = np.array([pc.index(suffixes, ends[end]).as_py() for end in ("min", "max")])
    parts = pc.split_pattern(suffixes, " ").flatten().dictionary_encode()
    nothing = pc.index(parts.dictionary, "").as_py()
    keys = list(np.ascontiguousarray(parts.indices.to_numpy().reshape(-1, longest + 1).T))
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for length, rows, sizes in frequent_prefixes(keys, weights, at_least, outermost):
        if length > 1:
            real = keys[length - 1][rows] != nothing
            by_length.setdefault(length - 1, []).append((rows[real], sizes[real]))
    for count, found in by_length.items():
        rows, sizes = np.concatenate([r for r, _ in found]), np.concatenate([s for _, s in found])
        lang, *words = [parts.dictionary.take(pa.array(key[rows])) for key in keys[:count + 1]]
        yield pa.RecordBatch.from_arrays([lang, pc.binary_join_element_wise(*words, " "), pa.array(
            np.full(len(rows), count, np.int32)), pa.array(sizes.astype(np.int64))], names=["lang", "phrase", "words", "a"])


def count_phrases(docs: DataFrame, longest: int, at_least: int, text_bytes: int = TEXT_BYTES,
                  range_rows: int = RANGE_ROWS) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``at_least`` times (``lang, phrase, words, a``), and words per ``lang``."""
    # Encoded names hold no spaces.
    texts = docs.select(F.url_encode(F.coalesce("lang", F.lit(NO_LANGUAGE))).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    suffixes = store(texts.mapInArrow(partial(_count_suffixes, longest=longest, limit=text_bytes),
                                      "suffix string, n long"), "suffixes", "zstd")
    ranges = max(docs.sparkSession.sparkContext.defaultParallelism, suffixes.count() // range_rows + 1)
    counts = suffixes.repartitionByRange(ranges, "suffix").mapInArrow(
        partial(_count_phrases, longest=longest, at_least=at_least), "lang string, phrase string, words int, a long")
    counts = counts.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= at_least)
    totals = suffixes.groupBy(F.substring_index("suffix", " ", 1).alias("lang")).agg(F.sum("n").alias("n"))
    name = F.url_decode("lang")
    return store(counts.withColumn("lang", name), "phrases"), totals.withColumn("lang", name)


def collocations(docs: DataFrame, longest: int = 3, at_least: int = 10, covered: int = 50, best: int = 2000,
                 text_bytes: int = TEXT_BYTES, range_rows: int = RANGE_ROWS) -> DataFrame:
    """The phrases of 2 to ``longest`` words whose words belong together most, per language.

    ``A``-``Z`` count as ``a``-``z``. Phrases lie between line breaks and the marks ``.,;:!?``; words are what spaces and tabs
    separate. A phrase that occurs ``a`` times is cut in two where the parts, with ``l`` and ``r`` occurrences, explain it best:
    its score is the lowest 1,000,000 a a / (l r), rounded down. Phrases that occur fewer than ``at_least`` times don't
    count, and those of which ``covered`` percent lie in one longer phrase are left out.

    Returns ``lang, rank`` (from 1), ``phrase, a, l, r, n`` (words of the language) and ``score``, the ``best`` of each
    language by score, count and phrase. A missing language is ``und``; a missing text is empty.
    """
    counts, totals = count_phrases(docs, longest, at_least, text_bytes, range_rows)
    phrases = counts.where("words > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring(phrase, length(first) + 2)"))
    parts = [counts.select(F.col("lang"), F.col("phrase").alias(name), F.col("a").alias(size))
             for name, size in (("first", "l"), ("rest", "r"))]
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr("1000000 * cast(a as decimal(14)) * cast(a as decimal(14)) div (cast(l as decimal(14)) * cast(r as decimal(14)))")
    cuts = cuts.join(parts[0], ["lang", "first"]).join(parts[1], ["lang", "rest"]).withColumn("score", score)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                      begin -> array_join(slice(split(phrase, ' '), begin, size), ' '))))""")
    longer = counts.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    found = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return found.where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
