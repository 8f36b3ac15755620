"""Token ids of whole texts by a published tokenizer.

Running text repeats its words, and a tokenizer that drops white space treats each word alike
wherever it stands. So each distinct word of a batch is tokenized once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
BYTES_AT_ONCE = 8 << 20
#: Words whose ids are remembered from one batch to the next.
REMEMBERED_WORDS = 1_000_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")


class WordTokenizer:
    """Tokenizes batches of texts as the tokenizer itself would, word by word."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        letters = [chr(c) for c in range(0xDF, 0x100) if chr(c).isalpha()]
        self._forget()
        self.spelled = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})

    def _forget(self) -> None:
        # Words and ids stand one after the other: a Python object for each would take several times the memory.
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def word(self, word: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(word):  # nothing to split or to normalise but case
            return [t.id for t in self.tokenizer.model.tokenize(word.lower().translate(self.spelled))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; a missing text has none."""
        texts = texts.fill_null("")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        first = 0
        while first < len(texts):
            room = np.cumsum(sizes[first:])
            last = first + max(1, int(np.searchsorted(room, BYTES_AT_ONCE, side="right")))
            yield from self._encode_some(texts.slice(first, last - first))
            first = last

    def _encode_some(self, texts: pa.Array) -> Iterator[np.ndarray]:
        # A full stop or comma after a letter is a token of its own; set apart, it leaves fewer words.
        apart = pc.replace_substring_regex(texts, r"(\pL)([.,;:!?]+)(\s|$)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(apart)
        distinct = words.flatten().dictionary_encode()
        places = self._places(distinct.dictionary)[distinct.indices.to_numpy()]
        ids, ends = self.ids, self.ends
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            word = places[begin:end]
            first = ends[word]
            count = ends[word + 1] - first
            total = int(count.sum())
            yield ids[np.repeat(first - np.cumsum(count) + count, count) + np.arange(total)]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the words stand among the known ones; new words are tokenized and added."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        places = pc.index_in(words, value_set=self.words)
        new = words.filter(places.is_null())
        ids, ends = array("I"), array("q")
        for word in new.to_pylist():
            ids.extend(self.word(word))
            ends.append(len(ids))
        found = places.fill_null(0).to_numpy().copy()
        found[places.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(self.words), len(self.words) + len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ends = np.append(self.ends, np.frombuffer(ends, np.int64) + len(self.ids))
        self.ids = np.append(self.ids, np.frombuffer(ids, np.uint32))
        return found


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's contents for all tasks; it needs to exist on the driver's machine only."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(texts: pa.Array, definition: Broadcast, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text with ``end_id`` after them."""
    for ids in _tokenizer(definition.value).encode(texts):
        yield np.append(ids, np.uint32(end_id))
