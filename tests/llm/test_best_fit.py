"""Best-fit packing: ids as the vocabulary's own tokenizer gives them, and every token in one place."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorcast.llm import best_fit

FOLDER = os.environ["TOKENIZER_DIR"]


def test_ids_equal_those_of_the_plain_tokenizer():
    plain = Tokenizer.from_file(best_fit.vocabulary_file(FOLDER))
    encode = best_fit.load_word_vocabulary(best_fit.vocabulary_file(FOLDER))
    rng = random.Random(3)
    # Made-up corrupted text: mixed scripts, marks, spaces and special tokens.
    parts = [*"aAbStTdM'' éßİIıΣσ日本แ0٣½²!?.,<|>_-😀👍\t\n\r\x1c\x85\x00́ ​", "the", "hello world", "<|endoftext|>", "ababab"]
    for _ in range(5_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def naive_best_fit(lengths, capacity, most):
    """``(sequence, offset)`` for each piece, with a plain list of open sequences."""
    open_ones, started, places = [], 0, []
    for n in lengths:
        room = [s for s in open_ones if s[0] >= n]
        if room:
            chosen = min(room, key=lambda s: s[0])
            best = [s for s in room if s[0] == chosen[0]]
            chosen = best[-1]
            open_ones.remove(chosen)
        else:
            if len(open_ones) == most:
                fullest = min(open_ones, key=lambda s: s[0])[0]
                open_ones.remove([s for s in open_ones if s[0] == fullest][-1])
            chosen = (capacity, started)
            started += 1
        places.append((chosen[1], capacity - chosen[0]))
        if chosen[0] > n:
            open_ones.append((chosen[0] - n, chosen[1]))
    return places


@pytest.mark.parametrize("most", [1, 2, 5, 100])
def test_pieces_go_where_a_plain_list_of_open_sequences_sends_them(most):
    rng = random.Random(most)
    lengths = [rng.choice([rng.randrange(1, 65), rng.randrange(1, 9), 64]) for _ in range(3_000)]
    sequences = best_fit.OpenSequences(64, most)
    assert [sequences.place(n) for n in lengths] == naive_best_fit(lengths, 64, most)


def test_documents_come_back_whole_with_little_padding(spark):
    rng = random.Random(5)
    texts = [None, "", "Short", "x" * 40_000, "long text " * 60_000] + ["some words here " * rng.randrange(1, 40) for _ in range(900)]
    rows = [(i, t, "a", 7) for i, t in enumerate(texts)] + [(2, "Short", "b", 8), (2, "other text", "b", 8), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, length int")
    packed = best_fit.pack_documents_best_fit(docs, best_fit.vocabulary_file(FOLDER), capacity=256).collect()
    encode = best_fit.load_word_vocabulary(best_fit.vocabulary_file(FOLDER))
    for i, text in enumerate(texts):
        if i != 2:
            parts = sorted((r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in packed if r["doc_id"] == i)
            ids = np.frombuffer(b"".join(p[3] for p in parts), "<u4").tolist()
            assert ids == [*encode(text or "").tolist(), 1]
            assert [p[:3] for p in parts] == [(k, 256 * k, min(256, len(ids) - 256 * k)) for k in range(len(parts))]
    assert sum(r["doc_id"] == 2 for r in packed) == 3 and sum(r["doc_id"] is None for r in packed) == 1
    filled = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.98 * 256 * len(filled)


def test_large_inputs_are_packed_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(best_fit, "WINDOWS_PER_TASK", 2)
    rng = random.Random(6)
    lengths = [rng.randrange(1, 65) for _ in range(4_000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "row long, length long")
    packed = best_fit.pack_best_fit(pieces, capacity=64, open_sequences=64).collect()
    assert sorted((r["row"], r["length"]) for r in packed) == list(enumerate(lengths))
    assert len({r["sequence_id"] >> 32 for r in packed}) > 5
    filled = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64 and sum(filled.values()) > 0.95 * 64 * len(filled)


def test_an_empty_table_packs_into_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack_documents_best_fit(docs, best_fit.vocabulary_file(FOLDER)).count() == 0
