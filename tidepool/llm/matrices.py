"""Packed id matrices for training, by best-fit decreasing.

Each task packs the documents it reads, window by window: longest pieces first, each into the
sequence that it fills best. A segment tree over the rooms left finds that sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tokens import encode_documents, share_tokenizer

#: Tokens that a task gathers before it packs them.
WINDOW_TOKENS = 4 << 20


class Rooms:
    """Open sequences by room left, with a segment tree over which rooms occur."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _mark(self, room: int, there: bool) -> None:
        node = self.leaves + room
        self.tree[node] = there
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def put(self, room: int, sequence: int) -> None:
        if not self.open[room]:
            self._mark(room, True)
        self.open[room].append(sequence)

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room that still fits ``length``, and its room."""
        node = self.leaves + length
        while not self.tree[node]:
            while node & 1:  # a right child: go up to where there is more to the right
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self._mark(room, False)
        return sequence, room


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Deal pieces to sequences of ``size`` tokens; gives the pieces' numbers in each sequence."""
    rooms, sequences = Rooms(size), []
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = rooms.take(lengths[piece])
        if found is None:
            found = len(sequences), size
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(piece)
        if room > lengths[piece]:
            rooms.put(room - lengths[piece], sequence)
    return sequences


SCHEMA = ("input_ids binary, position_ids binary, cumulative_lengths array<int>, "
          "pieces array<struct<doc_id: long, start: long, length: int>>")
_PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())]))


def _matrices(pieces: list[tuple], size: int, pad_id: int) -> Iterator[pa.RecordBatch]:
    rows = []
    for members in best_fit([len(ids) for _, _, ids in pieces], size):
        ids, positions, ends = np.full(size, pad_id, "<u4"), np.zeros(size, "<u4"), [0]
        for k in members:
            part = pieces[k][2]
            ids[ends[-1]:ends[-1] + len(part)] = part
            positions[ends[-1]:ends[-1] + len(part)] = np.arange(len(part))
            ends.append(ends[-1] + len(part))
        rows.append((ids.tobytes(), positions.tobytes(), ends,
                     [{"doc_id": pieces[k][0], "start": pieces[k][1], "length": len(pieces[k][2])} for k in members]))
        if len(rows) == 500:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, positions, ends, pieces = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.binary()), pa.array(positions, pa.binary()), pa.array(ends, pa.list_(pa.int32())),
         pa.array(pieces, _PIECES)], names=["input_ids", "position_ids", "cumulative_lengths", "pieces"])


def _pack(batches: Iterator[pa.RecordBatch], definition: Broadcast, size: int, end_id: int, pad_id: int,
          window_tokens: int) -> Iterator[pa.RecordBatch]:
    held, window = 0, []
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                               encode_documents(batch.column("text"), definition, end_id)):
            window += [(doc_id, start, ids[start:start + size]) for start in range(0, len(ids), size)]
            held += len(ids)
            if held >= window_tokens:
                yield from _matrices(window, size, pad_id)
                held, window = 0, []
    yield from _matrices(window, size, pad_id)


def pack_matrices(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, pad_id: int = 0,
                  window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """The token ids of all documents as rows of a matrix that is ``size`` tokens wide.

    Returns one row per sequence: ``input_ids`` and ``position_ids`` (``size`` unsigned little-endian 32-bit
    numbers each; positions start again at 0 with each piece), ``cumulative_lengths`` (0 and the end of each
    piece; ``pad_id`` follows the last) and ``pieces`` (doc_id, ids of the document before the piece, length).
    Documents longer than a sequence are cut into pieces that together hold every id. A missing text is a
    document of ``end_id`` alone.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer_path)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_pack, definition=definition, size=size, end_id=end_id, pad_id=pad_id, window_tokens=window_tokens),
        SCHEMA)


def write_matrices(docs: DataFrame, tokenizer_path: str, path: str, **options: int) -> None:
    """Write what :func:`pack_matrices` returns as Parquet files."""
    pack_matrices(docs, tokenizer_path, **options).write.option("compression", "zstd").parquet(path)
