"""Token ids against the tokenizer itself; packed pieces and matrices against the ids that went in."""

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.documents import ODD, documents
from tidepool.llm.matrices import best_fit, pack_matrices
from tidepool.llm.packing import Places, pack_documents, plan_packs
from tidepool.llm.tokens import WORD_TOKENIZER, WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
# Made up to hit the tokenizer's special cases.
TRICKY = ["", " ", "It's fine. We'll see, he'd say!", "a.b. c;d ;e", "<|endoftext|> x<|ENDOFTEXT|>.", "ÀÉîßÿ ÐÞ÷×",
          "été. ́x", "non breaking space\u0085next", "ΟΔΟΣ ΣΑΣ.", "İstanbul ŒUVRE Ÿ", "x\x00y\x1cz",
          "12,345.67 3rd", "日本語。テスト", "😀!? ok...", "\tlead\n\ntrail \r\n", "word. next", "a" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_ids_equal_the_tokenizers_own(spark, small_dir, tokenizer):
    texts = TRICKY + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    with open(PATH, encoding="utf-8") as file:
        got = list(WordTokenizer(file.read()).encode(pa.array([*texts, None])))
    assert not len(got.pop())
    for text, ids, own in zip(texts, got, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == own.ids, text[:80]


def test_known_words_take_little_memory():
    with open(PATH, encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    # Made-up words, so that each is new to the tokenizer.
    texts = pa.array([" ".join(f"word{k}x" for k in range(first, first + 1000)) for first in range(0, 30_000, 1000)])
    tracemalloc.start()
    try:
        before = pa.total_allocated_bytes()
        ids = [part.tolist() for part in words.encode(texts)]
        assert [part.tolist() for part in words.encode(texts)] == ids
        del ids
        assert tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before < 100 * 30_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once_with_little_padding(seed):
    draw = random.Random(seed)
    size = 64
    histogram = {draw.randrange(1, size): draw.randrange(1, 500) for _ in range(draw.choice([1, 3, 40]))}
    places = Places(plan_packs(histogram, size))
    used = defaultdict(list)
    for length, count in histogram.items():
        for rank in range(count):
            pieces = list(places.of(length, rank))
            assert sum(p[1] for p in pieces) == length
            for _, piece, sequence, offset in pieces:
                used[sequence].append((offset, piece))
    assert set(used) == set(range(places.sequences))
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    assert places.sequences == -(-sum(k * n for k, n in histogram.items()) // size)


def made_up_texts():
    draw = random.Random(5)
    return [(i, "lorem ipsum, dolor " * draw.choice([0, 1, 5, 5, 5, 40, 200]), "en", "s") for i in range(200)]


@pytest.mark.parametrize("rows", [made_up_texts(), ODD, []], ids=["many", "odd", "none"])
def test_packed_pieces_hold_every_id_once(spark, tokenizer, rows):
    size = 256
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, _, _ in rows if i is not None}
    got = pack_documents(documents(spark, rows), PATH, size).collect()
    sequences, found = defaultdict(list), defaultdict(set)
    for r in got:
        part = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(part) == r.length
        if r.doc_id is not None:
            assert part == ids[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(ids[r.doc_id])
            found[r.doc_id].update(range(r.start, r.start + r.length))
    assert found == {i: set(range(len(v))) for i, v in ids.items()}
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _, _ in rows)
    assert sum(r.length for r in got) == total and len(sequences) == -(-total // size)
    for pieces in sequences.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0
        assert sum(pieces[-1]) <= size


@pytest.mark.parametrize("rows", [made_up_texts(), ODD, []], ids=["many", "odd", "none"])
@pytest.mark.parametrize("window", [1000, 1 << 20])
def test_matrices_give_the_documents_back(spark, tokenizer, rows, window):
    size = 256
    got = pack_matrices(documents(spark, rows), PATH, size, window_tokens=window).collect()
    texts = defaultdict(dict)
    for r in got:
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(positions) == size and len(r.cumulative_lengths) == len(r.pieces) + 1
        for begin, end, piece in zip(r.cumulative_lengths, r.cumulative_lengths[1:], r.pieces):
            assert end - begin == piece.length and positions[begin:end].tolist() == list(range(piece.length))
            texts[piece.doc_id][piece.start] = ids[begin:end].tolist()
        assert not ids[r.cumulative_lengths[-1]:].any()
    for i, text, _, _ in rows:
        if i is not None:
            whole = sum((ids for _, ids in sorted(texts[i].items())), [])
            assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_best_fit_takes_the_fullest_sequence_that_fits():
    lengths = [random.Random(1).randrange(1, 101) for _ in range(500)]
    rooms, expected = [], []
    for piece in sorted(range(500), key=lambda k: -lengths[k]):
        fitting = [r for r in rooms if r >= lengths[piece]]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 100) - lengths[piece])
        expected.append(piece)
    got = best_fit(lengths, 100)
    assert sorted(k for s in got for k in s) == list(range(500))
    assert sorted(100 - sum(lengths[k] for k in s) for s in got) == sorted(rooms)
