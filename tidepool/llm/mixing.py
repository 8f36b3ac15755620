"""Mixing sources to target weights along a curriculum.

Every source follows a weight schedule over training time, from 0 to 1. The area under a schedule
decides how many words its source contributes; its shape decides when. A source's documents are
laid end to end in a shuffled order, and again from the start if it has to repeat. A copy of a
document is trained on at the moment when the source's cumulative demand reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import WORDS, numbered, running_totals, store

Schedule = Sequence[tuple[float, float]]

#: Three schedules with areas 1, 2 and 3: the first fades out, the last grows.
FADE_STEADY_GROW: tuple[Schedule, ...] = (((0.0, 1.5), (1.0, 0.5)), ((0.0, 2.0), (1.0, 2.0)),
                                          ((0.0, 2.0), (1.0, 4.0)))


def _pieces(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """Start, length, weights at both ends, and the area before, of each straight piece."""
    pieces, area = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        pieces.append((t0, t1 - t0, w0, w1, area))
        area += (t1 - t0) * (w0 + w1) / 2
    if area <= 0 or min(w for _, w in schedule) < 0:
        raise ValueError("a schedule needs weights of at least 0 and an area above 0")
    return pieces


def _area(schedule: Schedule) -> float:
    _, length, w0, w1, before = _pieces(schedule)[-1]
    return before + length * (w0 + w1) / 2


def _time_of(share: Column, schedule: Schedule) -> Column:
    """The time at which ``share`` (0 to 1) of the area under the schedule has passed."""
    area = share * _area(schedule)
    time = None
    for start, length, w0, w1, before in _pieces(schedule):
        rest = F.greatest(area - before, F.lit(0.0))
        root = F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) / length * rest, F.lit(0.0)))
        moment = start + F.when(rest > 0, F.least(2 * rest / (w0 + root), F.lit(length))).otherwise(0.0)
        time = moment if time is None else F.when(area > before, moment).otherwise(time)
    return time


def _source_targets(sized: DataFrame, schedules: Sequence[Schedule], max_repeats: int) -> DataFrame:
    """One row per source: its size, target, schedule number and the words of all sources before it."""
    areas = F.array(*[F.lit(_area(s)) for s in schedules])
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy("source_key")
    sources = sources.withColumns({
        "schedule": (F.row_number().over(ordered) - 1) % len(schedules),
        "source_before": F.sum("source_size").over(ordered) - F.col("source_size")})
    sources = sources.withColumns({"weight": F.get(areas, F.col("schedule")),
                                   "most": F.col("source_size") * float(max_repeats)})
    # Sources that hit their limit come first. Each row's level is what one unit of weight gets if
    # all rows before it are at their limits; the highest such level is the one that uses up all words.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum("most").over(by_limit) + F.col("most")
    weights = F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")
    sources = sources.withColumn("level", left / weights)
    target = F.least(F.col("most"), F.max("level").over(everything) * F.col("weight"))
    return sources.select("source_key", "source_size", "source_before", "schedule", target.alias("target"))


def _plan(docs: DataFrame, schedules: Sequence[Schedule], max_repeats: int) -> DataFrame:
    """What :func:`mix_sources` returns, in any order and with the column ``row`` of ``docs``."""
    source_key = F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    shuffle = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    sized = docs.select("row", F.col("doc_id").cast("long"), source_key.alias("source_key"), size.alias("size"),
                        shuffle.alias("shuffle"))
    placed = running_totals(sized, [F.col(c) for c in ("source_key", "shuffle", "doc_id", "size")],
                            ["size"], "mix")
    rows = placed.join(_source_targets(placed, schedules, max_repeats), "source_key")
    middle = F.col("size_before") - F.col("source_before") + F.col("size") / 2
    copies = F.ceil((F.col("target") - middle) / F.col("source_size"))
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_repeats), copies))).otherwise(0)
    rows = rows.withColumns({"middle": middle, "copies": copies.cast("int")})

    def time_of_copy(number: Column) -> Column:
        share = (F.col("middle") + number * F.col("source_size")) / F.col("target")
        time = _time_of(share, schedules[-1])
        for k, schedule in enumerate(schedules[:-1]):
            time = F.when(F.col("schedule") == k, _time_of(share, schedule)).otherwise(time)
        return time

    times = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), time_of_copy))
    return rows.select("row", "doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "copies",
                       F.coalesce(times, F.array().cast("array<double>")).alias("times"))


def mix_sources(docs: DataFrame, schedules: Sequence[Schedule] = FADE_STEADY_GROW,
                max_repeats: int = 3) -> DataFrame:
    """What a mix takes of each document, in training order.

    Sources, in code-point order with the missing source last, get the schedules in turn. Together
    they supply as many words as the documents hold. No source is repeated more than
    ``max_repeats`` times; what it can't supply goes to the others by weight.

    Returns one row per input row: ``doc_id, size`` (words), ``source_size, target`` (words that the
    mix wants of the source), ``taken`` (words it takes of this document, repeats counted), ``copies``
    and ``times``, the training time of each copy. Rows are range-partitioned and sorted by the time
    of their first copy; documents that aren't taken come last. A missing or empty text has size 0 and
    is never taken. The choice depends on ``doc_id``, not on partitions, so reruns agree.
    """
    rows = _plan(docs.select(F.lit(0).alias("row"), "doc_id", "source", "text"), schedules, max_repeats).drop("row")
    order = [F.get("times", F.lit(0)).asc_nulls_last(), F.col("doc_id")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def take_mix(docs: DataFrame, schedules: Sequence[Schedule] = FADE_STEADY_GROW, max_repeats: int = 3) -> DataFrame:
    """The documents of the mix with all their columns, once per copy, in training order.

    Every row is a document of its own, also if its ``doc_id`` is missing or repeated.
    """
    docs = numbered(docs)
    plan = _plan(docs.select("row", "doc.doc_id", "doc.source", "doc.text"), schedules, max_repeats)
    times = store(plan.where("copies > 0").select("row", "times"), "times")
    rows = docs.join(times, "row").select("doc", "row", F.explode("times").alias("time"))
    order = ["time", F.col("doc.doc_id").cast("long"), "row"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*")
