"""Exact duplicates found in Patricia tries.

Equal texts end in the same node of a compressed radix trie, and that node remembers which of them
stays. Tries are filled twice: first where the documents are read, so that a text with millions of
copies leaves each task once, then for all documents whose texts agree in length and content hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import numbered, store

#: Bytes of text that one trie holds before it hands finished subtrees on.
TRIE_BYTES = 48 << 20


class Node:
    """The edge leading here, the nodes below by their first byte, and the entries of a text ending here."""

    __slots__ = ("label", "below", "entries")

    def __init__(self, label: bytes) -> None:
        self.label, self.below, self.entries = label, {}, []


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` agree with ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed radix trie over byte strings with a list of entries per string."""

    def __init__(self) -> None:
        self.root, self.held = Node(b""), 0

    def add(self, text: bytes, entry: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.held += len(text) - at
            elif not text.startswith(child.label, at):
                shared = _shared(child.label, text, at)
                upper = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.below[child.label[0]] = child
                child = node.below[text[at]] = upper
            node, at = child, at + len(child.label)
        node.entries.append(entry)
        self.held += 64

    def take(self, leave: int) -> Iterator[tuple[bytes, list[tuple]]]:
        """Remove subtrees until at most ``leave`` bytes are held; yields their texts and entries."""
        while self.held > leave:
            if self.root.below:
                stack = [(b"", self.root.below.popitem()[1])]
            else:
                stack, self.root = [(b"", self.root)], Node(b"")
            while stack:
                before, node = stack.pop()
                text = before + node.label
                self.held -= len(node.label) + 64 * len(node.entries)
                if node.entries:
                    yield text, node.entries
                stack.extend((text, child) for child in node.below.values())


def _owner(entries: list[tuple], keep: str) -> tuple:
    """The entry that stays: extreme id first (a missing id last), then the first row read."""
    known = [e for e in entries if e[1] is not None] or entries
    if known[0][1] is None:
        return min(known)
    best = (max if keep == "largest" else min)(e[1] for e in known)
    return min(e for e in known if e[1] == best)


def _own_locally(batches: Iterator[pa.RecordBatch], keep: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Rows with the row that owns their text among those read here; owners keep text and count."""
    trie = Trie()

    def rows(leave: int) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for text, entries in trie.take(leave):
            owner = _owner(entries, keep)
            for entry in entries:
                owns = entry is owner
                out.append((*entry, owner[0], len(entries) if owns else 0, text if owns else None))
            if len(out) >= 2000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    def _batch(out: list[tuple]) -> pa.RecordBatch:
        row, doc_id, digest, owner, copies, text = zip(*out)
        return pa.RecordBatch.from_arrays(
            [pa.array(row, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(digest, pa.string()),
             pa.array(owner, pa.int64()), pa.array(copies, pa.int64()), pa.array(text, pa.binary())],
            names=["row", "doc_id", "text_sha256", "owner_row", "copies", "content"])

    for batch in batches:
        for row, doc_id, digest, text in zip(*[column.to_pylist() for column in batch.columns]):
            trie.add(text, (row, doc_id, digest))
            if trie.held > limit:
                yield from rows(limit // 2)
    yield from rows(0)


def _own_globally(batches: Iterator[pa.RecordBatch], keep: str, limit: int) -> Iterator[pa.RecordBatch]:
    """For each local owner, the row that stays of all equal texts, and how many there are.

    Batches come sorted by content hash, so subtrees are finished whenever the hash changes.
    """
    trie, last = Trie(), None

    def groups() -> Iterator[pa.RecordBatch]:
        out = []
        for _, entries in trie.take(0):
            owner, size = _owner(entries, keep), sum(e[2] for e in entries)
            out.extend((row, owner[0], owner[1], size) for row, _, _ in entries)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                             names=["owner_row", "keep_row", "keep_id", "group_size"])

    for batch in batches:
        for row, doc_id, copies, digest, text in zip(*[column.to_pylist() for column in batch.columns]):
            if digest != last and trie.held > limit:
                yield from groups()
            trie.add(text, (row, doc_id, copies))
            last = digest
    yield from groups()


def _losers(batches: Iterator[pa.RecordBatch], keep: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows that go: those that a task found to be copies, and local owners whose text stays elsewhere."""
    copies: list[pa.Array] = []

    def owners() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owns = pc.greater(batch.column("copies"), 0)
            copies.append(batch.filter(pc.invert(owns)).column("row"))
            yield batch.filter(owns)

    for groups in _own_globally(owners(), keep, limit):
        loses = pc.not_equal(groups.column("owner_row"), groups.column("keep_row"))
        yield pa.RecordBatch.from_arrays([groups.column("owner_row").filter(loses)], names=["row"])
    for rows in copies:
        yield pa.RecordBatch.from_arrays([rows], names=["row"])


def _owned_locally(rows: DataFrame, keep: str, trie_bytes: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = rows.select("row", F.col("doc_id").cast("long"),
                       F.sha2(text.cast("binary"), 256).alias("text_sha256"), text.cast("binary").alias("content"))
    schema = "row long, doc_id long, text_sha256 string, owner_row long, copies long, content binary"
    return rows.mapInArrow(partial(_own_locally, keep=keep, limit=trie_bytes), schema)


def exact_duplicates(docs: DataFrame, keep: str = "largest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per document with the document that stays of all those with an identical text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. A missing text counts as empty.
    ``keep`` says whether the ``largest`` or the ``smallest`` doc_id stays; a missing doc_id only
    stays where all are missing, and of rows that repeat the doc_id too, one is kept.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    local = store(_owned_locally(rows, keep, trie_bytes), "exact-copies")
    owners = local.where("copies > 0").select(F.col("row").alias("owner_row"), "doc_id", "copies", "text_sha256",
                                              "content")
    key = [F.octet_length("content"), F.col("text_sha256")]
    groups = owners.repartition(*key).sortWithinPartitions("text_sha256").mapInArrow(
        partial(_own_globally, keep=keep, limit=trie_bytes),
        "owner_row long, keep_row long, keep_id long, group_size long")
    return local.join(groups, "owner_row").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """The documents that stay, with all their columns; see :func:`exact_duplicates`."""
    rows = numbered(docs)
    local = _owned_locally(rows.select("row", "doc.doc_id", "doc.text"), keep, trie_bytes)
    # Copies without content are spread by their own number.
    key = [F.octet_length("content"), F.when(F.col("copies") > 0, F.col("text_sha256")).otherwise(F.col("row").cast("string"))]
    gone = local.repartition(*key).sortWithinPartitions("text_sha256").select(
        "row", "doc_id", "copies", "text_sha256", "content").mapInArrow(
        partial(_losers, keep=keep, limit=trie_bytes), "row long")
    return rows.join(store(gone, "copies"), "row", "left_anti").select("doc.*")
