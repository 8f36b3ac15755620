"""Packing documents into training sequences by the histogram of their lengths.

There are at most as many different remainders as a sequence has tokens, however many documents there
are. So the plan is made on counts: the longest lengths are placed first, each into the pack
that is emptiest so far, for all sequences of the same pattern at once. Documents then find their
place by their rank among those of equal length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import running_totals, store
from tidepool.llm.tokens import encode_documents, share_tokenizer


@dataclass
class Pattern:
    """``count`` sequences with pieces of the same lengths; piece k of sequence i has rank ``pieces[k].rank + i``."""

    count: int
    room: int
    pieces: list[tuple[int, int, int, int]] = field(default_factory=list)  # remainder, start, rank, length

    def split(self, count: int) -> Pattern:
        """Take ``count`` sequences out into a pattern of their own."""
        taken = Pattern(count, self.room, list(self.pieces))
        self.count -= count
        self.pieces = [(of, start, rank + count, length) for of, start, rank, length in self.pieces]
        return taken

    def add(self, of: int, start: int, rank: int, length: int) -> None:
        self.pieces.append((of, start, rank, length))
        self.room -= length


class _Packs:
    """Open patterns by the room they have left."""

    def __init__(self, patterns: list[Pattern] = ()) -> None:
        self.by_room: dict[int, list[Pattern]] = defaultdict(list)
        self.most = 0
        for pattern in patterns:
            self.put(pattern)

    def put(self, pattern: Pattern) -> None:
        self.by_room[pattern.room].append(pattern)
        self.most = max(self.most, pattern.room)

    def emptiest(self, count: int) -> Pattern | None:
        """At most ``count`` sequences of a pattern with the most room, taken out; None if all are full."""
        while self.most and not self.by_room[self.most]:
            self.most -= 1
        if not self.most:
            return None
        pattern = self.by_room[self.most][-1]
        return pattern.split(count) if pattern.count > count else self.by_room[self.most].pop()


def plan_packs(histogram: dict[int, int], size: int) -> list[Pattern]:
    """Patterns that hold ``histogram[length]`` pieces of each length below ``size``.

    Pieces stay whole except for those of the emptiest sequences, which are cut up to fill the gaps
    in others until less than one sequence of padding is left.
    """
    packs = _Packs()
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            pattern = packs.emptiest(left)
            if pattern is None or pattern.room < length:
                if pattern:
                    packs.put(pattern)
                pattern = Pattern(left, size)
            pattern.add(length, 0, rank, length)
            packs.put(pattern)
            rank, left = rank + pattern.count, left - pattern.count
    patterns = [p for same in packs.by_room.values() for p in same]
    spare = sum(p.count * p.room for p in patterns) // size
    patterns.sort(key=lambda p: p.room)
    loose = []
    while spare:
        emptiest = patterns.pop()
        if emptiest.count > spare:
            patterns.append(emptiest)
            emptiest = emptiest.split(spare)
        spare -= emptiest.count
        loose += [(emptiest.count, *piece) for piece in emptiest.pieces]
    packs = _Packs(patterns)
    while loose:
        count, of, start, rank, length = loose.pop()
        pattern = packs.emptiest(count)
        cut, placed = min(length, pattern.room), pattern.count
        pattern.add(of, start, rank, cut)
        packs.put(pattern)
        if cut < length:
            loose.append((placed, of, start + cut, rank, length - cut))
        if placed < count:
            loose.append((count - placed, of, start, rank + placed, length))
    return [p for same in packs.by_room.values() for p in same]


class Places:
    """Where the pieces of a remainder of a given length and rank go."""

    def __init__(self, patterns: list[Pattern]) -> None:
        self.sequences = 0
        found = defaultdict(list)
        for pattern in patterns:
            offset = 0
            for of, start, rank, length in pattern.pieces:
                found[of, start].append((rank, length, self.sequences, offset))
                offset += length
            self.sequences += pattern.count
        self.runs = {key: sorted(runs) for key, runs in found.items()}
        self.ranks = {key: [run[0] for run in runs] for key, runs in self.runs.items()}

    def of(self, remainder: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """Start, length, sequence and offset of each piece."""
        start = 0
        while start < remainder:
            key = remainder, start
            first, length, sequence, offset = self.runs[key][bisect_right(self.ranks[key], rank) - 1]
            yield start, length, sequence + rank - first, offset
            start += length


def _tokenize(batches: Iterator[pa.RecordBatch], definition: Broadcast, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = encode_documents(batch.column("text"), definition, end_id)
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            ids = list(islice(encoded, 1000))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())],
                names=["row", "doc_id", "doc_tokens", "ids"])


def _place(batches: Iterator[pa.RecordBatch], places: Broadcast, size: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def pieces_of(out: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*out))]
        return pa.RecordBatch.from_arrays(columns, names=names)

    for batch in batches:
        out = []
        for doc_id, tokens, ids, rank, full_before in zip(*[c.to_pylist() for c in batch.columns]):
            full, remainder = divmod(tokens, size)
            pieces = [(k * size, size, places.value.sequences + full_before + k, 0) for k in range(full)]
            pieces += [(full * size + start, *rest) for start, *rest in places.value.of(remainder, rank)]
            out += [(doc_id, start, length, tokens, sequence, offset, ids[4 * start:4 * (start + length)])
                    for start, length, sequence, offset in pieces]
            if len(out) >= 2000:
                yield pieces_of(out)
                out = []
        if out:
            yield pieces_of(out)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``size`` tokens.

    Each document's ids are followed by ``end_id``. Longer documents fill whole sequences first; what
    remains is packed by the length histogram, with less than one sequence of padding in all.

    Returns one row per piece: ``doc_id, start`` (ids of the document before it), ``length,
    doc_tokens, sequence_id, offset`` (place in the sequence) and ``ids`` (unsigned little-endian
    32-bit numbers). A missing or empty text is a document of ``end_id`` alone; repeated rows are
    packed as often as they occur.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer_path)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    tokens = store(rows.mapInArrow(partial(_tokenize, definition=definition, end_id=end_id),
                                   "row long, doc_id long, doc_tokens long, ids binary"), "token-ids", "zstd")
    lengths = tokens.select("row", F.expr(f"doc_tokens div {size}").alias("full"),
                            (F.col("doc_tokens") % size).alias("remainder"))
    # At most one row for each length below that of a sequence.
    histogram = {r["remainder"]: r["count"] for r in lengths.groupBy("remainder").count().collect()}
    before, shorter = 0, {}
    for length in sorted(histogram):
        shorter[length], before = before, before + histogram[length]
    histogram.pop(0, None)
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_packs(histogram, size)))
    ranked = running_totals(lengths, [F.col("remainder"), F.xxhash64("row"), F.col("row")], ["full"], "pack-ranks")
    firsts = F.lit([shorter.get(length, 0) for length in range(size)])
    ranked = ranked.select("row", (F.col("position") - F.get(firsts, F.col("remainder").cast("int"))).alias("rank"),
                           "full_before")
    joined = tokens.join(ranked, "row").select("doc_id", "doc_tokens", "ids", "rank", "full_before")
    return joined.mapInArrow(partial(_place, places=places, size=size),
                             "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                             "ids binary")
