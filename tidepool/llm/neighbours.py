"""Nearest neighbours by inner product, scanned dimension by dimension.

Vectors are grouped by length. Within a group, they are divided by a common length and get one more
coordinate that makes them equally long, so the largest inner product is the shortest distance, and a
long vector doesn't blur the distances of short ones. They are rotated at random and dealt to inverted lists by their nearest centre. In a
probed list, distances grow block of columns by block of columns; after each block, a test on the distance
so far abandons the candidates that hardly can be among the nearest any more.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLUMNS_AT_ONCE = 16
#: Vectors and queries that one task compares.
BLOCK_ROWS = 16_384
#: Neighbours in the sample from which the number of lists to probe is learned.
LEAST_NEIGHBOURS = 1000


@dataclass
class Index:
    """What all tasks need to know: rotation, list centres, and lists to probe by group of lengths."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: dict[int, int]
    doubt: float

    def place(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Vectors divided by ``lengths``, extended to length 1 and rotated."""
        vectors = vectors / lengths[:, None]
        rest = np.sqrt(np.maximum(1 - (vectors * vectors).sum(1), 0))
        return (np.column_stack((vectors, rest)) @ self.rotation).astype(np.float32)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1)
    return largest * np.sqrt(((vectors / largest[:, None]) ** 2).sum(1))


def _length_groups(vectors: np.ndarray) -> np.ndarray:
    """Numbers of groups whose lengths differ by a factor of up to 2; rounded unit vectors share one."""
    return np.ceil(np.log2(_lengths(vectors)) - 0.01).astype(int)


def _common_length(group: np.ndarray) -> np.ndarray:
    return np.exp2(group + 0.01)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit_index(sample: np.ndarray, lists: int, nearest: int, recall: float, doubt: float, seed: int = 7) -> Index:
    """Learn centres from a sample, and how many lists have to be probed.

    Enough lists are probed that, within the sample, they hold the share ``recall`` of the true neighbours in
    each group of lengths. Groups with too few neighbours to tell are searched in all lists.
    """
    draw = np.random.default_rng(seed)
    rotation = np.linalg.qr(draw.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = Index(rotation, np.zeros((0, len(rotation))), {}, doubt)
    groups = _length_groups(sample)
    placed = index.place(sample, _common_length(groups))
    centres = placed[draw.permutation(len(placed))[:lists]].copy()
    for _ in range(10):
        nearest_centre = _distances(placed, centres).argmin(1)
        for k in range(len(centres)):
            if (members := placed[nearest_centre == k]).size:
                centres[k] = members.mean(0)
    index.centres = centres
    asked = draw.permutation(len(sample))[:256]
    lengths = _lengths(sample[asked])
    scores = (sample[asked] / lengths[:, None]) @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    found = np.argsort(-scores, axis=1)[:, :min(nearest, len(sample) - 1)]
    ranks = _distances(index.place(sample[asked], lengths), centres).argsort(1).argsort(1)
    needed = np.take_along_axis(ranks, _distances(placed, centres).argmin(1)[found], 1)
    for group in np.unique(groups).tolist():
        of_group = needed[groups[found] == group]
        if len(of_group) >= LEAST_NEIGHBOURS:
            index.probes[group] = int(np.quantile(of_group, recall)) + 1
    return index


def scan(queries: np.ndarray, members: np.ndarray, limits: np.ndarray, doubt: float) -> np.ndarray:
    """Squared distances, infinite for candidates that were abandoned on the way.

    The distance over the first d of D rotated columns, scaled up by D / d, strays from the whole by a
    factor of about ``1 + doubt / sqrt(d)`` at most.
    """
    columns = queries.shape[1]
    so_far = np.zeros((len(queries), len(members)), np.float32)
    alive = np.ones(so_far.shape, bool)
    for begin in range(0, columns, COLUMNS_AT_ONCE):
        end = min(begin + COLUMNS_AT_ONCE, columns)
        if alive.mean() > 0.2:
            so_far += _distances(queries[:, begin:end], members[:, begin:end])
        else:
            asked, at = np.nonzero(alive)
            so_far[asked, at] += ((queries[asked, begin:end] - members[at, begin:end]) ** 2).sum(1)
        if end < columns:
            alive &= so_far * (columns / end) <= limits[:, None] * (1 + doubt / np.sqrt(end)) ** 2
    return np.where(alive, so_far, np.inf)


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _search(asked: pa.Table, rows: pa.Table, index: Broadcast, nearest: int) -> pa.Table:
    """The nearest rows of one block for each query of another."""
    names = ["query_id", "vec_id", "score"]
    if not len(asked) or not len(rows):
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
    index = index.value
    ids, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    # Equal vectors are compared once. Their ids stay in order, so the smallest come first.
    distinct, group = np.unique(_vectors(rows["embedding"])[first], axis=0, return_inverse=True)
    by_group = np.argsort(group.ravel(), kind="stable")
    sizes = np.bincount(group.ravel())
    begins = np.cumsum(sizes) - sizes
    query_ids, vectors = asked["vec_id"].to_numpy(), _vectors(asked["embedding"])
    groups = _length_groups(distinct)
    queries, members = index.place(vectors, _lengths(vectors)), index.place(distinct, _common_length(groups))
    lists = _distances(members, index.centres).argmin(1)
    ranks = _distances(queries, index.centres).argsort(1).argsort(1)
    best = np.full((len(queries), nearest + 1), -np.inf)
    held = np.full(best.shape, -1)
    for of_length in np.unique(groups)[::-1].tolist():
        length = _common_length(of_length)
        probed = ranks < index.probes.get(of_length, len(index.centres))
        for k in range(len(index.centres)):
            inside, asking = np.flatnonzero((lists == k) & (groups == of_length)), np.flatnonzero(probed[:, k])
            if len(inside) and len(asking):
                # Between vectors of length 1, the squared distance is 2 - 2 x their inner product.
                limits = np.maximum(2 - 2 * best[asking, -1] / length, 0) + 1e-5
                found = length * (1 - scan(queries[asking], members[inside], limits, index.doubt).astype(float) / 2)
                both = np.concatenate((best[asking], found), 1)
                names_of = np.concatenate((held[asking], np.broadcast_to(inside, found.shape)), 1)
                order = np.argsort(-both, axis=1, kind="stable")[:, :nearest + 1]
                best[asking] = np.take_along_axis(both, order, 1)
                held[asking] = np.take_along_axis(names_of, order, 1)
    query, place = np.nonzero(np.isfinite(best))
    vector = held[query, place]
    scores = np.concatenate([(vectors[query[k:k + 65536]] * distinct[vector[k:k + 65536]]).sum(1)
                             for k in range(0, len(query), 65536)] or [np.zeros(0)])
    copies = np.minimum(sizes[vector], nearest + 1)
    inner = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    found_ids = ids[by_group[np.repeat(begins[vector], copies) + inner]]
    query, scores = np.repeat(query, copies), np.repeat(scores, copies)
    other = found_ids != query_ids[query]
    query, scores, found_ids = query[other], scores[other], found_ids[other]
    order = np.lexsort((found_ids, -scores, query))
    query, scores, found_ids = query[order], scores[order], found_ids[order]
    counts = np.bincount(query, minlength=len(queries))
    rank = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
    top = rank < nearest
    return pa.table([query_ids[query[top]], found_ids[top], scores[top]], names=names)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, asked: Column, nearest: int = 20, recall: float = 0.97,
                       doubt: float = 2.0, sample_rows: int = 16_384, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row of ``vectors`` that meets ``asked``, the other rows with the largest inner product.

    The index is fitted on about ``sample_rows`` rows and holds all. Returns ``query_id, rank`` (from 1),
    ``vec_id, score`` (the inner product of the original vectors in double precision); equal scores go by
    ``vec_id``. Vectors are compared with those of as many components; each number of components has an index of its
    own. Vectors that are missing, zero, or that hold missing or infinite numbers take no part, nor do rows without
    ``vec_id``; of rows that repeat a ``vec_id`` with as many components, one counts.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        _usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("embedding").alias("columns")).agg(
        F.count("*").alias("n"), F.count_if(asked).alias("asked")).where("n > 1 AND asked > 0").orderBy("columns")
    found = [_of_one_size(rows.where(F.size("embedding") == size["columns"]), asked, size["n"], size["asked"], nearest,
                          recall, doubt, sample_rows, block_rows) for size in sizes.collect()]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def _of_one_size(rows: DataFrame, asked: Column, n: int, n_asked: int, nearest: int, recall: float, doubt: float,
                 sample_rows: int, block_rows: int) -> DataFrame:
    """The nearest rows that each block holds for each query, among vectors with the same number of components."""
    spark = rows.sparkSession
    share = min(1.0, sample_rows / n)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = _vectors(sample.orderBy("vec_id").limit(2 * sample_rows).select("embedding").toArrow()["embedding"])
    lists = max(1, min(1024, n // 500, len(sample) // 20))
    index = fit_index(sample, lists, nearest, recall, doubt)
    shared = spark.sparkContext.broadcast(index)

    blocks = -(-n // block_rows)
    asked_blocks = max(1, -(-n_asked // block_rows))
    own = F.xxhash64("vec_id")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    left = rows.where(asked).dropDuplicates(["vec_id"]).withColumn("asked_block", F.pmod(own, F.lit(asked_blocks)))
    left = left.withColumn("block", every(blocks))
    right = rows.withColumn("block", F.pmod(own, F.lit(blocks))).withColumn(
        "asked_block", every(asked_blocks))
    return left.groupBy("asked_block", "block").cogroup(right.groupBy("asked_block", "block")).applyInArrow(
        partial(_search, index=shared, nearest=nearest), "query_id long, vec_id long, score double")
