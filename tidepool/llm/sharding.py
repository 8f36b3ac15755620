"""Shards along a Hilbert curve through document metadata.

Documents that agree roughly in source, language and length lie close together on the curve. Equal
runs of the curve become shards, so a filter on any of these columns skips most files by their
minimum and maximum values.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import numbered, running_totals

BITS = 4


def hilbert_index(point: list[int], bits: int) -> int:
    """Position on the Hilbert curve of a point with coordinates of ``bits`` bits each."""
    x = list(point)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            if x[i] >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | (value ^ flip) >> level & 1
    return index


def _text_bounds(rows: DataFrame, name: str) -> list[str]:
    """Values at the ends of ``2 ** BITS - 1`` parts of similar size, by the whole texts in ``name``.

    A value that several parts end in is repeated. Only the different values are sorted.
    """
    counts = rows.where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("n"))
    counts = running_totals(counts, [F.col(name)], ["n"], f"{name}-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    parts = (1 << BITS) - 1
    ends = F.expr(f"(n_before + n) * {parts} div {total} - n_before * {parts} div {total}")
    found = counts.where(F.col("n_before") + F.col("n") < total).select(name, ends.alias("ends")).where("ends > 0")
    return [value for value, ends in found.collect() for _ in range(ends)]  # fewer than ``parts``


def _curve(rows: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """Adds ``curve``: the dimensions quantised at their own quantiles, as a place on the curve."""
    steps = 1 << BITS
    shares = F.array(*[F.lit(k / (steps - 1)) for k in range(1, steps - 1)])
    bounds = rows.agg(*[F.percentile_approx(d, shares, 10_000).alias(d) for d in numbers]).first().asDict()
    bounds |= {d: _text_bounds(rows, d) for d in texts}
    dimensions = [*texts, *numbers]
    cell = F.lit(0)
    for d in dimensions:
        step = F.lit(1)  # 0 is for missing values
        # A frequent value takes up several steps, so that values spread over the whole dimension.
        for bound, steps_wide in sorted(Counter(bounds[d] or []).items()):
            step = step + F.when(F.col(d) > F.lit(bound), steps_wide).when(F.col(d).isNotNull(), 0)
        cell = cell * steps + F.coalesce(step, F.lit(0))
    places = [hilbert_index([c >> BITS * k & steps - 1 for k in reversed(range(len(dimensions)))], BITS)
              for c in range(steps ** len(dimensions))]
    return rows.withColumn("curve", F.get(F.lit(places), cell)).drop(*dimensions)


def shard_along_curve(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents into ``shards`` runs of the curve whose row counts differ by one at most.

    Returns one row per document: ``doc_id, size`` (UTF-8 bytes and 1 more), ``text_crc32, law``
    (``rows``), ``shard``, ``slot`` (its place in the shard, from 0), ``grown_shard`` (null: with another
    number of shards, documents may move anywhere). A missing text has size 1; missing values of a
    dimension lie together. Equal texts with equal metadata are neighbours.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(content) + 1).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"), F.col("source").cast("string").alias("by_source"),
                       F.col("lang").cast("string").alias("by_lang"),
                       F.octet_length(content).cast("double").alias("by_size"))
    rows = _curve(rows, ["by_source", "by_lang"], ["by_size"])
    placed = running_totals(rows, [F.col(c) for c in ("curve", "text_crc32", "size", "doc_id")], [], "shards")
    total = placed.count()
    shard = F.expr(f"cast((position * {shards}L) div {max(total, 1)}L as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("position") - first).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write the documents with all their columns as one folder per shard, in curve order.

    Every row is written once, also rows without ``doc_id`` or that share one.
    """
    rows = numbered(docs)
    plan = shard_along_curve(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source", "doc.lang"), shards)
    plan = plan.select(F.col("doc_id").alias("row"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    rows = rows.join(plan, "row").select("doc.*", "_shard", "_slot")
    rows = rows.repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot").drop("_slot")
    rows.write.partitionBy("_shard").parquet(path)
