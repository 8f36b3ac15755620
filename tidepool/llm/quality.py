"""Text quality by support vectors over naive Bayes features.

A text is described by which byte sequences of up to four bytes occur in it, and by whether any word
comes three times in a row. Each of these indicators is by how much more often it
occurs in good texts than in bad ones (the log-count ratio of naive Bayes). A linear model with hinge loss
is then fitted to the scaled indicators by dual coordinate descent, and its margins are turned into
probabilities on texts that it wasn't fitted to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.shingles import word_hashes

#: Hashed indicators; the size of the model doesn't depend on that of the corpus.
FEATURES = 1 << 18
#: The indicator of a word that comes three times in a row.
REPEATED_WORD = 0
LONGEST = 4
BYTES_AT_ONCE = 1 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Indicators:
    """Finds which hashed byte sequences occur in a text."""

    def __init__(self) -> None:
        self.seen = np.zeros(FEATURES, bool)

    def of(self, text: bytes | memoryview) -> np.ndarray:
        """The sorted distinct indicators of a whole text."""
        data, repeated = np.frombuffer(text, np.uint8), False
        for begin in range(0, len(data), BYTES_AT_ONCE):
            # Parts overlap, so sequences across their borders count too.
            part = data[max(0, begin - LONGEST + 1):begin + BYTES_AT_ONCE].astype(np.uint64)
            sequences = np.zeros(len(part), np.uint64)
            for length in range(1, min(LONGEST, len(part)) + 1):
                sequences = sequences[:len(part) - length + 1] << np.uint64(8) | part[length - 1:]
                mixed = (sequences + np.uint64(length << 40)) * _SPREAD
                self.seen[(mixed >> np.uint64(46)).astype(np.int64)] = True
            words, _ = word_hashes(part.astype(np.uint8), np.array([0, len(part)]))
            repeated |= bool(((words[2:] == words[1:-1]) & (words[1:-1] == words[:-2])).any())
        self.seen[REPEATED_WORD] = repeated
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


@dataclass
class QualityModel:
    """Weight per indicator, and how a margin becomes a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / max(1.0, len(found)) ** 0.5 + self.bias

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.shift, -500, 500))))


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per indicator, the log of its share among good texts over that among bad ones, with one added to all counts."""
    counts = np.ones((2, FEATURES))
    for found, label in zip(texts, good):
        counts[int(label), found] += 1
    shares = counts / counts.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(texts: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, costs: np.ndarray,
              turns: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias with the least squared hinge loss over scaled indicators, by dual coordinate descent.

    ``costs`` says how much the loss of each text counts. Each step solves the dual problem for one text exactly.
    """
    values = [ratios[found] / max(1.0, len(found)) ** 0.5 for found in texts]
    weights, bias, duals = np.zeros(FEATURES), 0.0, np.zeros(len(texts))
    curvature = np.array([v @ v + 1 for v in values]) + 1 / (2 * costs)
    draw = np.random.default_rng(seed)
    for _ in range(turns):
        for k in draw.permutation(len(texts)):
            found, value, sign = texts[k], values[k], signs[k]
            slope = sign * (weights[found] @ value + bias) - 1 + duals[k] / (2 * costs[k])
            step = max(duals[k] - slope / curvature[k], 0.0) - duals[k]
            if step:
                duals[k] += step
                weights[found] += step * sign * value
                bias += step * sign
    return weights * ratios, bias


def fit_probability(margins: np.ndarray, good: np.ndarray, shares: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins whose texts count by ``shares``, by Newton's method."""
    slope, shift = 1.0, 0.0
    rows = np.stack([margins, np.ones_like(margins)])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        gradient = rows @ (shares * (guess - good)) + 1e-3 * np.array([slope, shift])
        curve = (rows * (shares * guess * (1 - guess))) @ rows.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        slope, shift = slope - step[0], shift - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(slope), float(shift)


def fit_quality(texts: list[np.ndarray], good: np.ndarray, shares: np.ndarray) -> QualityModel:
    """Fit a model to indicator sets with labels; ``shares`` says how many rows of the corpus each text stands for."""
    if not len(texts) or good.all() or not good.any():
        # With one label there is nothing to tell apart.
        certainty = 0.0 if not len(texts) else 30.0 if good.all() else -30.0
        return QualityModel(np.zeros(FEATURES), 0.0, 1.0, certainty)
    tested = np.arange(len(texts)) % 5 == 4
    if len(np.unique(good[tested])) < 2 or len(np.unique(good[~tested])) < 2:
        tested = np.zeros(len(texts), bool)
    fitted = np.flatnonzero(~tested)
    ratios = log_count_ratios([texts[k] for k in fitted], good[fitted])
    each = np.bincount(good[fitted], minlength=2)
    costs = (len(fitted) / (2 * each))[good[fitted].astype(int)]
    model = QualityModel(*fit_hinge([texts[k] for k in fitted], np.where(good[fitted], 1.0, -1.0), ratios, costs), 1.0, 0.0)
    judged = np.flatnonzero(tested) if tested.any() else fitted
    margins = np.array([model.margin(texts[k]) for k in judged])
    model.slope, model.shift = fit_probability(margins, good[judged].astype(float), shares[judged])
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is kept for testing; one without id doesn't."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    indicators = Indicators()
    for batch in batches:
        found = [indicators.of(text.as_buffer()).astype(np.int32) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(found, pa.list_(pa.int32()))],
                                         names=["quality", "found"])


def train_quality(docs: DataFrame, labels: DataFrame, documents_per_label: int = 5000) -> QualityModel:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``documents_per_label`` documents of each label are used, chosen by a hash of their id, so the model
    costs the same for a table of any size. Where a doc_id has several labels the lowest counts, and where it
    has several texts the first in order. Documents without id or text are ignored.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").cast("int").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    bad, good = (known.where(F.col("quality") == k).orderBy(*by_hash).limit(documents_per_label) for k in (0, 1))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    # The chosen labels are at most twice documents_per_label rows.
    chosen = texts.join(F.broadcast(bad.union(good)), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    found = chosen.orderBy(*by_hash).select("quality", F.col("text").cast("binary").alias("text")).mapInArrow(
        _describe, "quality int, found array<int>").toArrow()
    quality = found["quality"].to_numpy().astype(int)
    used = np.bincount(quality, minlength=2)
    shares = np.array([sizes.get(k, 0) / max(1, used[k]) for k in (0, 1)])
    sets = [row.values.to_numpy() for row in found["found"]]
    return fit_quality(sets, quality, shares[quality] * len(sets) / max(1, sum(sizes.values())))


def quality_of(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function of a text column giving the probability, 0 to 1, that the text is good."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        indicators = Indicators()
        return pa.array([shared.value.score(indicators.of(text.as_buffer())) for text in texts], pa.float64())

    return lambda text: score(F.coalesce(text, F.lit("")).cast("binary"))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  documents_per_label: int = 5000) -> DataFrame:
    """The quality of every document by its text, learned from the labelled documents that aren't held out.

    Returns one row per document: ``doc_id, held_out, score`` (0 to 1, higher is better) and ``predicted`` (1 if
    the score reaches ``threshold``, else 0). A missing text counts as empty. If only one label occurs, every text gets
    it; without any label, the score is 0.5.
    """
    model = train_quality(docs.where(~held_out(F.col("doc_id"))), labels.where(~held_out(F.col("doc_id"))),
                          documents_per_label)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_of(docs.sparkSession, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
