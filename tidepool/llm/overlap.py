"""Documents whose word shingles overlap nearly completely, found with signature trees.

Shingles have an order, rare ones first. Two sets that are similar enough differ in so few shingles that somewhere
near the beginning of both, the same two shingles follow each other. Sets that share such a run meet in a block;
unrelated texts share single phrases, and the more of them the larger the corpus, but hardly ever a run.
In a block, a tree groups the signatures: each node knows the smallest and the largest
set below it and a bitmap of all their shingles. Two trees are descended together, and a pair of nodes is
left alone as soon as no two sets below them can overlap enough. Sets that pass are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.shingles import mix, shingle_sets
from tidepool.llm.tables import numbered, store

FAN_OUT = 8
#: Shingles that come last in the order, as so many documents have them.
COMMON_SHINGLES = 1 << 18
#: Bits of the map that tells apart documents with a likely partner.
MEMBER_BITS = 1 << 23
#: A shingle counts as frequent among the documents read together from so many on.
COMMON_FROM = 5
#: Memory for the sets of one chunk; a search holds two chunks.
CHUNK_BYTES = 32 << 20
LINKS_AT_ONCE = 10_000
RUNS_AT_ONCE = 1 << 17


class Tree:
    """A node over sets that follow each other in order of size."""

    __slots__ = ("first", "last", "low", "high", "slack", "bits", "below")

    def __init__(self, first: int, last: int, low: int, high: int, slack: int, bits: int, below: list[Tree]) -> None:
        self.first, self.last, self.low, self.high = first, last, low, high
        self.slack, self.bits, self.below = slack, bits, below


def build_tree(sizes: list[int], bitmaps: list[int]) -> Tree:
    """``sizes`` ascend. Slack is by how much a set may exceed the bits that are set for it."""
    nodes = [Tree(k, k + 1, n, n, n - bits.bit_count(), bits, []) for k, (n, bits) in enumerate(zip(sizes, bitmaps))]
    while len(nodes) > 1:
        groups = [nodes[k:k + FAN_OUT] for k in range(0, len(nodes), FAN_OUT)]
        nodes = []
        for below in groups:
            bits = 0
            for node in below:
                bits |= node.bits
            nodes.append(Tree(below[0].first, below[-1].last, below[0].low, below[-1].high,
                              max(node.slack for node in below), bits, below))
    return nodes[0]


class Joined:
    """Which sets are already connected."""

    def __init__(self, count: int) -> None:
        self.parent = list(range(count))

    def root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def join(self, a: int, b: int) -> None:
        self.parent[self.root(a)] = self.root(b)

    def common_root(self, node: Tree) -> int:
        """The root of all sets below a node, or -1 if they aren't connected."""
        root = self.root(node.first)
        return root if all(self.root(k) == root for k in range(node.first + 1, node.last)) else -1


def link_similar(sizes: list[int], bitmaps: list[int], percent: int,
                 similar: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Links that connect all sets that a chain of similar pairs connects.

    Pairs that can't reach ``percent`` by their sizes and bitmaps are ruled out, as are those that are
    connected already; ``similar`` decides the others.
    """
    tree, joined, links = build_tree(sizes, bitmaps), Joined(len(sizes)), []
    stack = [(tree, tree)]
    while stack:
        a, b = stack.pop()
        if a is not b:
            # b holds the larger sets. With an overlap of o, a pair is similar if 100 o >= percent (|a| + |b| - o).
            if 100 * a.high < percent * b.low:
                continue
            most = min((a.bits & b.bits).bit_count() + min(a.slack, b.slack), a.high)
            if (100 + percent) * most < percent * (a.low + b.low):
                continue
        if not a.below and not b.below:
            if a is not b and joined.root(a.first) != joined.root(b.first) and similar(a.first, b.first):
                joined.join(a.first, b.first)
                links.append((a.first, b.first))
            continue
        if a.last - a.first + b.last - b.first > 2 * FAN_OUT and (root := joined.common_root(a)) >= 0 \
                and root == joined.common_root(b):
            continue
        if a is b:
            stack += [(x, y) for k, x in enumerate(a.below) for y in a.below[k:]]
        else:
            stack += [(x, y) for x in a.below or [a] for y in b.below or [b]]
    return links


def _bitmap(shingles: np.ndarray, width: int) -> int:
    bits = np.zeros(width, np.uint8)
    bits[(shingles % np.uint64(width)).astype(np.int64)] = 1
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _width(size: int) -> int:
    """Bits in the bitmap of a set: a power of two, at least its size."""
    return max(64, 1 << (size - 1).bit_length())


def _fold(bits: int, width: int, to: int) -> int:
    while width > to:
        width //= 2
        bits = (bits >> width) | (bits & ((1 << width) - 1))
    return bits


def _count_common(batches: Iterator[pa.RecordBatch], words: int, at_least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(0), words))
        shingles, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        often = counts >= at_least
        yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])],
                                         names=["shingle", "n"])


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Per document: size and digest of its set, and its bitmap."""
    for batch in batches:
        rows = []
        for shingles in shingle_sets(batch.column("text"), words):
            size = len(shingles)
            bits = _bitmap(shingles, _width(size)).to_bytes(_width(size) // 8, "little") if size else b""
            rows.append((size, int(shingles.sum().view(np.int64)), int(mix(shingles).sum().view(np.int64)), bits))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                         names=["doc_id", "n_shingles", "digest_a", "digest_b", "bits"])


def first_runs(shingles: np.ndarray, known: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the runs of which a set shares at least one with every set that is similar to it.

    ``known`` ascends and holds the shingles that count as frequent. A run is a shingle and the next one in order; the
    first one follows the last. A shingle that only this set has breaks two runs, one that only the other set has
    breaks one. The most break if the other set is as small as can be, so it lacks ``100 - percent`` percent.
    """
    size = len(shingles)
    if not size:
        return shingles
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        shingles = shingles[np.argsort(np.where(known[at] == shingles, counts[at], 0), kind="stable")]
    if percent <= 50:  # All runs may be broken, so single shingles have to do.
        return shingles[:(100 - percent) * size // 100 + 1]
    some = 2 * (100 - percent) * size // 100 + 1
    return mix(mix(shingles[:some]) + np.roll(shingles, -1)[:some])


def _runs(batches: Iterator[pa.RecordBatch], members: Broadcast, common: Broadcast, words: int, percent: int
          ) -> Iterator[pa.RecordBatch]:
    known, counts = common.value

    def together(ids: list[int], runs: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.array(ids, np.int64), [len(r) for r in runs])),
            pa.array(np.concatenate([*runs, np.zeros(0, np.uint64)]).view(np.int64))], names=["doc_id", "run"])

    for batch in batches:
        batch = batch.filter(_may_be_member(members, batch.column("place")))
        ids, runs, held = [], [], 0
        for doc_id, shingles in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words)):
            ids.append(doc_id)
            runs.append(first_runs(shingles, known, counts, percent))
            held += len(runs[-1])
            if held >= RUNS_AT_ONCE:
                yield together(ids, runs)
                ids, runs, held = [], [], 0
        yield together(ids, runs)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Runs of rows that agree in their first column."""
    block: list[tuple] = []
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if block and row[0] != block[0][0]:
                yield block
                block = []
            block.append(row)
    if block:
        yield block


def _alike_in_size(blocks: Iterator[list[tuple]], percent: int) -> Iterator[list[tuple]]:
    """Cut blocks, whose third column ascends, wherever the next size is out of reach; single rows go."""
    for block in blocks:
        begin = 0
        for k in range(1, len(block) + 1):
            if k == len(block) or 100 * block[k - 1][2] < percent * block[k][2]:
                if k - begin > 1:
                    yield block[begin:k]
                begin = k


def _in_batches(links: Iterator[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(links, LINKS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some)], names=["a", "b"])


def _likely(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between documents of a block that signatures can't tell apart."""
    def links() -> Iterator[tuple[int, int]]:
        for block in _alike_in_size(_blocks(batches), percent):
            sizes = [row[2] for row in block]
            width = _width(sizes[0])
            bitmaps = [_fold(int.from_bytes(row[3], "little"), _width(row[2]), width) for row in block]
            for a, b in link_similar(sizes, bitmaps, percent, lambda a, b: True):
                yield block[a][1], block[b][1]

    return _in_batches(links())


def _link_sets(block: list[tuple[int, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    block.sort(key=lambda row: len(row[1]))
    sizes = [len(shingles) for _, shingles in block]
    # Wider maps would tell more apart, but one long text would widen those of all short ones.
    width = min(_width(sizes[-1]), 4 * _width(sizes[0]))

    def similar(a: int, b: int) -> bool:
        x, y = block[a][1], block[b][1]
        same = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * same >= percent * (len(x) + len(y) - same)

    for a, b in link_similar(sizes, [_bitmap(shingles, width) for _, shingles in block], percent, similar):
        yield block[a][0], block[b][0]


def _compare(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between documents of a search by their whole sets of shingles; texts aren't held."""
    def links() -> Iterator[tuple[int, int]]:
        block: list[tuple[int, np.ndarray]] = []
        last = None
        for batch in batches:
            for search, doc_id, shingles in zip(batch.column("search").to_pylist(), batch.column("doc_id").to_pylist(),
                                                shingle_sets(batch.column("text"), words)):
                if block and search != last:
                    yield from _link_sets(block, percent)
                    block = []
                block.append((doc_id, shingles))
                last = search
        if block:
            yield from _link_sets(block, percent)

    return _in_batches(links())


def with_searches(rows: DataFrame, group: list[str], weight: Column, percent: int, limit: int) -> DataFrame:
    """Add ``searches``, the pairs of chunks in which a row is compared with others of its group.

    Groups are cut into chunks of about ``limit`` by ``weight``, in order of ``n_shingles``. Two chunks of a
    group make a search unless all sets of one are too small for those of the other, so all similar pairs
    meet, and no search holds more than two chunks.
    """
    in_order = Window.partitionBy(*group).orderBy("n_shingles", "doc_id")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # No weight exceeds the limit, so no chunk number is left out.
    before = F.sum(F.least(weight.cast("long"), F.lit(limit))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("chunk", F.coalesce(F.floor(before / limit), F.lit(0)).cast("int"))
    begins = F.coalesce(F.lag("chunk").over(in_order) != F.col("chunk"), F.lit(True))
    rows = rows.withColumn("least", F.when(begins, F.col("n_shingles")))
    rows = rows.withColumn("least", F.collect_list("least").over(everything))

    def can_match(other: Column) -> Column:
        low, high = F.least(other, "chunk"), F.greatest(other, "chunk")
        # Sets of the lower chunk are at most as large as the first one of the next.
        return (high - low < 2) | (100 * F.get("least", low + 1) >= percent * F.get("least", high))

    others = F.filter(F.sequence(F.lit(0), F.size("least") - 1), can_match)
    return rows.withColumn("searches", F.transform(others, lambda other: F.struct(
        F.least(other, "chunk").alias("low"), F.greatest(other, "chunk").alias("high")))).drop("chunk", "least")


def _place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(MEMBER_BITS))


def _member_map(members: DataFrame) -> Broadcast:
    """A bitmap of fixed size over the hashed ids of ``members``."""
    words = members.select(_place().alias("place")).groupBy(F.shiftright("place", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(MEMBER_BITS // 32, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return members.sparkSession.sparkContext.broadcast(bitmap)


def _may_be_member(members: Broadcast, places: pa.Array) -> pa.Array:
    at = places.to_numpy(zero_copy_only=False)
    return pa.array((members.value[at >> 5] >> (at & 31) & 1).astype(bool))


def _only_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Leave out nearly all rows whose ``doc_id`` isn't in ``members``, before anything is shuffled.

    The bitmap says which rows may be there; the join that follows is exact.
    """
    shared = _member_map(members)

    @F.arrow_udf("boolean")
    def may_be_member(places: pa.Array) -> pa.Array:
        return _may_be_member(shared, places)

    return texts.where("doc_id IS NOT NULL").where(may_be_member(_place()))


def shared_runs(texts: DataFrame, members: DataFrame, common: Broadcast, words: int, percent: int) -> DataFrame:
    """Rows ``doc_id, run`` for the runs that more than one document has among its first ones.

    Only ``members`` count, and few others. They are told apart where the runs are computed: a function of its own would
    keep a second Python process busy beside each task.
    """
    runs = texts.where("doc_id IS NOT NULL").select("doc_id", "text", _place().alias("place")).mapInArrow(
        partial(_runs, members=_member_map(members), common=common, words=words, percent=percent), "doc_id long, run long")
    return runs.withColumn("n", F.count("*").over(Window.partitionBy("run"))).where("n > 1").drop("n")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80,
                      common_shingles: int = COMMON_SHINGLES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Group documents that chains of similar pairs connect.

    A document's set holds its distinct shingles of ``words`` words; with fewer words, the whole sequence.
    Two documents are similar if they share at least ``percent`` of the shingles that either has. No
    similar pair is missed, and copies are compared once.

    Returns one row per document: ``doc_id, n_shingles, component_id`` (the smallest doc_id that it is
    connected to, itself included). Texts without words are similar to nothing. Rows that repeat a
    ``doc_id`` count as one document; rows without one are connected to nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.select("text").mapInArrow(partial(_count_common, words=words, at_least=COMMON_FROM),
                                              "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = counted.orderBy(F.desc("n"), "shingle").limit(common_shingles).toArrow()
    known = common["shingle"].to_numpy().view(np.uint64)
    by_value = np.argsort(known)
    shared = spark.sparkContext.broadcast((known[by_value], common["n"].to_numpy()[by_value]))

    described = store(texts.mapInArrow(
        partial(_describe, words=words),
        "doc_id long, n_shingles long, digest_a long, digest_b long, bits binary"), "shingles")
    some = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = ["n_shingles", "digest_a", "digest_b"]
    firsts = some.groupBy(*equal).agg(F.min("doc_id").alias("first_id"))
    copies = store(some.select("doc_id", *equal).join(firsts, equal).select("doc_id", "n_shingles", "first_id"), "copies")
    different = copies.where("doc_id = first_id").select("doc_id", "n_shingles").distinct()
    sets = some.select("doc_id", "n_shingles", "bits")

    # Documents meet in a block if they share a run and no gap in size between them is too wide.
    runs = shared_runs(texts, different, shared, words, percent).join(different, "doc_id")
    by_size = Window.partitionBy("run").orderBy("n_shingles")
    too_small = 100 * F.lag("n_shingles").over(by_size) < percent * F.col("n_shingles")
    runs = runs.withColumn("gap", F.coalesce(too_small.cast("int"), F.lit(0)))
    runs = runs.withColumn("gaps", F.sum("gap").over(by_size))
    runs = with_searches(runs, ["run", "gaps"], 512 + F.col("n_shingles"), percent, chunk_bytes)
    block = Window.partitionBy("run", "gaps")
    # Similar documents share many runs: blocks are named by their members, so that equal ones become one.
    blocks = runs.select("doc_id", "searches", F.count("*").over(block).alias("n"), F.bit_xor(
        F.xxhash64("doc_id", "n_shingles")).over(block).alias("block")).where("n > 1")
    blocks = blocks.select("doc_id", "block", F.explode("searches").alias("search")).select(
        F.xxhash64("block", "search").alias("block"), "doc_id")
    met = blocks.distinct().join(sets.select("doc_id", "n_shingles", "bits"), "doc_id").select(
        "block", "doc_id", "n_shingles", "bits").repartition("block").sortWithinPartitions("block", "n_shingles")
    # The whole texts of a family are then compared, in searches that fit into memory.
    likely = connected_components(met.mapInArrow(partial(_likely, percent=percent), "a long, b long"))
    families = likely.select(F.col("component").alias("family"), F.col("node").alias("doc_id")).union(
        likely.select("component", "component").distinct())
    sized = families.join(sets.select("doc_id", "n_shingles").distinct(), "doc_id")
    searches = with_searches(sized, ["family"], 512 + 10 * F.col("n_shingles"), percent, chunk_bytes).select(
        "doc_id", "family", F.explode("searches").alias("search")).select(
        F.xxhash64("family", "search").alias("search"), "doc_id")

    whole = searches.join(_only_members(texts, families), "doc_id").select("search", "doc_id", "text")
    links = whole.repartition("search").sortWithinPartitions("search").mapInArrow(
        partial(_compare, words=words, percent=percent), "a long, b long")
    repeated = copies.where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    components = connected_components(links.union(repeated))
    return described.select("doc_id", "n_shingles").join(
        components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all its columns.

    Every row is a document of its own here, also if its ``doc_id`` is missing or repeated.
    """
    rows = numbered(docs)
    groups = store(similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"), words, percent).select(
        F.col("doc_id").alias("row"), "component_id"), "near-copy-groups")
    members = groups.join(rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id")), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = members.groupBy("component_id").agg(first.alias("row")).select("row")
    gone = groups.select("row").join(kept, "row", "left_anti")
    return rows.join(store(gone, "near-copies"), "row", "left_anti").select("doc.*")
