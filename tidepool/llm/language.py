"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with counts of the bytes that follow.
A byte that a context hasn't seen escapes to the next shorter context. With the counts frozen after
training, the code length of a byte depends only on it and the three bytes before, so the lengths of
all sequences that training saw are computed once. The language whose tree codes a text in the
fewest bits is its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
LETTER = r"\p{L}"
CONTEXT = 3
BYTES_AT_ONCE = 1 << 20
#: Prose in a known language takes 2 to 4 bits a byte, tables of numbers and other scripts over 7. The bits that any
#: text may take besides let short ones hold a key or a phone number.
MOST_BITS_PER_BYTE = 7.0
SPARE_BITS = 200


def _sequences(text: np.ndarray) -> np.ndarray:
    """For each byte, the number made of it and the ``CONTEXT`` bytes before; texts begin after line breaks."""
    padded = np.concatenate((np.full(CONTEXT, 10, np.uint32), text.astype(np.uint32)))
    return padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).append(_sequences(np.frombuffer(text, np.uint8)))
        for lang, found in texts.items():
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(values), pa.string()), pa.array(values.astype(np.int64)),
                 pa.array(counts.astype(np.int64))], names=["lang", "sequence", "n"])


@dataclass
class LanguageModel:
    """Frozen code lengths in bits: per context length, for each known sequence and each escape."""

    languages: list[str]
    sequences: list[np.ndarray]
    lengths: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def bits(self, sequences: np.ndarray, context: int = CONTEXT) -> np.ndarray:
        """Code length of each sequence's last byte after ``context`` bytes, one column per language."""
        known = self.sequences[context]
        at = np.minimum(np.searchsorted(known, sequences), len(known) - 1)
        bits = self.lengths[context][at]
        new = np.flatnonzero(known[at] != sequences)
        if len(new):
            unseen = sequences[new]
            if context:
                contexts = self.contexts[context]
                before = unseen >> 8
                place = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
                escape = np.where((contexts[place] == before)[:, None], self.escapes[context][place], 0)
                bits[new] = escape + self.bits(unseen & np.uint32((1 << 8 * context) - 1), context - 1)
            else:
                bits[new] = self.escapes[0][0] + 8
        return bits

    def total_bits(self, text: np.ndarray) -> np.ndarray:
        return sum((self.bits(_sequences(text)[k:k + BYTES_AT_ONCE]).sum(0, dtype=np.float64)
                    for k in range(0, len(text), BYTES_AT_ONCE)), np.zeros(len(self.languages)))


def _freeze(languages: list[str], lang: np.ndarray, sequence: np.ndarray, n: np.ndarray) -> LanguageModel:
    model = LanguageModel(languages, [], [], [], [])
    for context in range(CONTEXT + 1):
        last = sequence & np.uint32((1 << 8 * (context + 1)) - 1)
        known, at = np.unique(last, return_inverse=True)
        seen = np.zeros((len(known), len(languages)))
        np.add.at(seen, (at, lang), n)
        contexts, where = np.unique(known >> 8 if context else np.zeros_like(known), return_inverse=True)
        total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, where, seen)
        np.add.at(kinds, where, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            own = np.log2((total + kinds)[where] / seen)
        if context:
            shorter = model.lengths[-1][np.searchsorted(model.sequences[-1],
                                                        known & np.uint32((1 << 8 * context) - 1))]
        else:
            shorter = np.full(seen.shape, 8.0)
        model.sequences.append(known)
        model.lengths.append(np.where(seen > 0, own, escape[where] + shorter).astype(np.float32))
        model.contexts.append(contexts)
        model.escapes.append(escape.astype(np.float32))
    return model


def train_languages(labelled: DataFrame, documents_per_language: int = 1500) -> LanguageModel:
    """Learn from ``lang`` and ``text`` of labelled documents.

    About ``documents_per_language`` different texts of each language are used, chosen by their hash, so
    the size of the model doesn't depend on that of the table. Copies count once. Rows without text or
    language are ignored.
    """
    known = labelled.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text")
    different = F.approx_count_distinct(F.xxhash64("text")).alias("n")
    sizes = {r["lang"]: max(1, r["n"]) for r in known.groupBy("lang").agg(different).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [], [], [], [])
    shares = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, documents_per_language / sizes[k]))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000).distinct()
    counts = chosen.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count_sequences, "lang string, sequence long, n long")
    counts = counts.groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toArrow()
    if not len(counts):
        return LanguageModel([], [], [], [], [])
    numbers = {name: k for k, name in enumerate(languages)}
    lang = np.array([numbers[name] for name in counts["lang"].to_pylist()])
    return _freeze(languages, lang, counts["sequence"].to_numpy().astype(np.uint32), counts["n"].to_numpy())


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A function of a text column giving ``struct<lang string, score double, bits double>``.

    ``score`` is the language's share of the probability that all trees together give the text, ``bits`` the length of
    the text as coded by its tree. A text that is missing or has no letter is ``und`` with score 0, as is every
    text if nothing was learned.
    """
    shared = spark.sparkContext.broadcast(model)
    schema = "struct<lang string, score double, bits double>"

    @F.arrow_udf(schema)
    def identify(texts: pa.Array) -> pa.Array:
        trees = shared.value
        names, scores, lengths = [], [], []
        for text in texts:
            content = text.as_buffer() if text.is_valid else None
            if content is None or not trees.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                lengths.append(0.0)
                continue
            bits = trees.total_bits(np.frombuffer(content, np.uint8))
            best = int(bits.argmin())
            names.append(trees.languages[best])
            scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            lengths.append(float(bits[best]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(lengths, pa.float64())], names=["lang", "score", "bits"])

    return lambda text: identify(F.when(text.rlike(LETTER), text.cast("binary")))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that is kept for testing; one without id doesn't."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, documents_per_language: int = 1500) -> DataFrame:
    """Predict the language of every document from its text after learning from those not held out.

    Returns one row per document: ``doc_id, held_out, lang_pred, score``.
    """
    model = train_languages(docs.where(~held_out(F.col("doc_id"))), documents_per_language)
    predict = language_of(docs.sparkSession, model)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def drop_undetermined(docs: DataFrame, documents_per_language: int = 1500, most_bits: float = MOST_BITS_PER_BYTE,
                      spare_bits: float = SPARE_BITS) -> DataFrame:
    """The documents whose text is in one of the languages that they name, with all their columns.

    Texts without a letter go, and so do those that even the best tree codes in more than ``most_bits`` per byte and
    ``spare_bits`` besides. If no document says its language, all texts with letters stay.
    """
    model = train_languages(docs.where(~held_out(F.col("doc_id"))), documents_per_language)
    if not model.languages:
        return docs.where(F.col("text").rlike(LETTER))
    predict = language_of(docs.sparkSession, model)
    found = docs.select(F.struct("*").alias("doc"), predict(F.col("text")).alias("found"))
    fits = F.col("found.bits") <= most_bits * F.octet_length("doc.text") + spare_bits
    return found.where((F.col("found.lang") != UNDETERMINED) & fits).select("doc.*")
