"""Hard negatives: rows of another label that score nearly as high as an anchor's own positives.

Anchors are scored against all rows in blocks. Only pairs that can matter leave a block: an anchor's best
rows of its label, and below each of its positives the best rows of other labels. These pairs are shuffled
by anchor and sorted by descending score and id within partitions. One pass over the sorted pairs then opens
a window at each positive and hands the negatives that follow to the open windows, without ever
holding an anchor's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import store

#: Rows, and anchors, that one task compares.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4096
PAIR = "anchor long, anchor_id long, score long, negative boolean, row long, vec_id long"
_PAIR_NAMES = ["anchor", "anchor_id", "score", "negative", "row", "vec_id"]
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_RESULT_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(values), len(flat) // max(1, len(values)))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floating point is used where no sum can leave its exact range."""
    longest = [float((m.astype(float) ** 2).sum(1).max(initial=0.0)) ** 0.5 for m in (a, b)]
    if longest[0] * longest[1] < 1 << 52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` largest scores; of equal ones, the earlier come first."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return at[np.argsort(-scores[at], kind="stable")[:count]]


def _pair_table(anchors: pa.Table, rows: pa.Table, found: list[tuple[int, np.ndarray, np.ndarray]], negative: bool
                ) -> pa.Table:
    asked = np.concatenate([np.full(len(at), k) for k, at, _ in found] or [np.zeros(0, int)]).astype(int)
    at = np.concatenate([at for _, at, _ in found] or [np.zeros(0, int)]).astype(int)
    scores = np.concatenate([s for *_, s in found] or [np.zeros(0, int)]).astype(np.int64)
    return pa.table([anchors["row"].to_numpy()[asked], anchors["vec_id"].to_numpy()[asked], scores,
                     np.full(len(at), negative), rows["row"].to_numpy()[at], rows["vec_id"].to_numpy()[at]],
                    names=_PAIR_NAMES)


def _same_label(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The best rows of each anchor's label in one block."""
    rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    found = []
    if len(anchors) and len(rows):
        vectors, members = _matrix(anchors["embedding"]), _matrix(rows["embedding"])
        own, labels, of_row = anchors["row"].to_numpy(), anchors["label"].to_numpy(), rows["label"].to_numpy()
        numbers = rows["row"].to_numpy()
        for label in np.unique(labels):
            asking, inside = np.flatnonzero(labels == label), np.flatnonzero(of_row == label)
            for k, scores in zip(asking, _products(vectors[asking], members[inside])):
                other = numbers[inside] != own[k]
                at = _first(scores[other], count)
                found.append((k, inside[other][at], scores[other][at]))
    return _pair_table(anchors, rows, found, negative=False)


def _other_labels(anchors: pa.Table, rows: pa.Table, count: int, percent: int) -> pa.Table:
    """For each positive of an anchor, the best rows of other labels in one block that lie in its window."""
    rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    found = []
    if len(anchors) and len(rows):
        vectors, members = _matrix(anchors["embedding"]), _matrix(rows["embedding"])
        labels, of_row, positives = anchors["label"].to_numpy(), rows["label"].to_numpy(), anchors["positives"].to_pylist()
        for begin in range(0, len(vectors), 256):
            for k, scores in enumerate(_products(vectors[begin:begin + 256], members), begin):
                limits = [(-(-percent * p // 100), p) for p in set(positives[k]) if p >= 0]
                if not limits:
                    continue  # no score lies between a negative number and a share of it
                near = np.flatnonzero((scores >= min(limits)[0]) & (scores <= max(limits)[1]) & (of_row != labels[k]))
                near = near[np.argsort(-scores[near], kind="stable")]
                down = -scores[near]
                windows = [(np.searchsorted(down, -high), np.searchsorted(down, -low, "right")) for low, high in limits]
                at = np.unique(np.concatenate([np.arange(a, min(a + count, b)) for a, b in windows]))
                found.append((k, near[at], -down[at]))
    return _pair_table(anchors, rows, found, negative=True)


def _windows(batches: Iterator[pa.RecordBatch], count: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Read sorted pairs once; a positive's window takes the next ``count`` negatives of at least ``percent``."""
    anchor, windows, out = None, [], []

    def emitted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _RESULT_TYPES)],
                                          names=[field.split()[0] for field in RESULT.split(", ")])

    for batch in batches:
        for key, anchor_id, score, negative, _, vec_id in zip(*[c.to_pylist() for c in batch.columns]):
            if key != anchor:
                anchor, windows = key, []
            if not negative:
                windows.append([vec_id, score, 0])
                continue
            windows = [w for w in windows if w[2] < count and 100 * score >= percent * w[1]]
            for window in windows:
                window[2] += 1
                out.append((anchor_id, window[0], window[2], vec_id, window[1], score))
        if len(out) >= 10_000:
            yield emitted()
            out = []
    if out:
        yield emitted()


def _quantised(vector: Column, steps: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def hard_negatives(vectors: DataFrame, asked: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   steps: int = 256, block_rows: int = BLOCK_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """For each row that meets ``asked``, negatives that score nearly as high as its positives.

    ``vectors`` has ``vec_id, embedding, label``. Numbers are rounded down to multiples of 1 / ``steps``, so a score,
    the inner product of two such vectors, is a whole number and exact. Higher scores come first, then smaller
    ``vec_id``. An anchor's positives are its first ``positives`` other rows of the same label; a positive's negatives
    are the first ``negatives`` rows of other labels with ``percent`` to 100 percent of the positive's score.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``. Rows without id,
    label or vector, or with missing or infinite numbers, take no part, nor do vectors of a length of 2^31 steps
    or more, whose scores may not fit 64 bits. Only vectors with the same number of components are compared. Rows that
    repeat a ``vec_id`` are rows of their own.
    """
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(_usable(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"),
        _quantised(F.col("embedding"), steps).alias("embedding"), asked.alias("asked"))
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = store(rows.where(length < float(1 << 62)).withColumn("columns", F.size("embedding")), "vectors")
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked")).first()
    slices, blocks = -(-sizes["rows"] // block_rows), -(-sizes["asked"] // block_anchors)

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, count) - 1).cast("long")))

    part = F.xxhash64("row")
    key = ["columns", "block", "slice"]
    anchors = rows.where("asked").withColumn("block", F.pmod(part, F.lit(max(1, blocks))))
    fields = [*key, "row", "vec_id", "label", "embedding"]
    members = rows.withColumn("slice", F.pmod(part, F.lit(max(1, slices)))).withColumn("block", every(blocks)).select(
        *fields).toDF(*fields).groupBy(*key)

    near = anchors.withColumn("slice", every(slices)).select(*fields).groupBy(*key).cogroup(members).applyInArrow(
        partial(_same_label, count=positives), PAIR)
    in_order = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id", "row")
    near = store(near.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= positives).drop("place"),
                 "positives")
    scores = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_list("score").alias("positives"))
    far = anchors.join(scores, "row").withColumn("slice", every(slices)).select(*fields, "positives").groupBy(
        *key).cogroup(members).applyInArrow(partial(_other_labels, count=negatives, percent=percent), PAIR)

    # Of equal scores, positives come first: their windows take negatives that score the same.
    pairs = near.union(far).repartition("anchor").sortWithinPartitions(
        "anchor", F.desc("score"), "negative", "vec_id", "row")
    return pairs.mapInArrow(partial(_windows, count=negatives, percent=percent), RESULT)
