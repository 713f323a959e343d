"""Pack tokenized documents into training sequences as they come, each into the open sequence it fits best."""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from sensorcast.llm.common import cut_lineage, stored

END_OF_DOCUMENT = 1
# How the vocabulary's file marks a token that ends a word, and the byte that stands for it here.
WORD_END, END_BYTE = "</w>", b"\0"
# Windows of pieces that one task packs after another.
WINDOWS_PER_TASK = 16


def load_word_vocabulary(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to the token ids that the word vocabulary file ``path`` gives it.

    Words are found by the file's own pattern and get a byte appended that ends
    them, so that a merge table over plain bytes yields the same ids several
    times as fast.  Texts that hold this byte or a special token's name take the
    file's own, slower tokenizer.
    """
    plain: list[Tokenizer] = []
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    vocabulary, merges = settings["model"]["vocab"], settings["model"]["merges"]
    words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
    odd = regex.compile("|".join(["\0", *(regex.escape(t["content"]) for t in settings["added_tokens"])])).search
    # Printable bytes stand for themselves in the file, the others for characters from 256 on.
    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    letter = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    byte = {c: bytes([b]) for b, c in letter.items()}

    tokens = [*letter.values(), *(c + WORD_END for c in letter.values()), *(a + b for a, b in merges)]
    ranks = {b"".join(byte[c] for c in t.removesuffix(WORD_END)) + END_BYTE * t.endswith(WORD_END): i for i, t in enumerate(tokens)}
    merged = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    ids = np.array([vocabulary[t] for t in tokens], "<u4")

    def encode(text: str) -> np.ndarray:
        if odd(text):
            plain.extend([] if plain else [Tokenizer.from_file(path)])
            return np.array(plain[0].encode(text, add_special_tokens=False).ids, "<u4")
        # A capital sigma always turns into the same small one here, also at a word's end.
        lower = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return ids[merged.encode_ordinary("\0".join([*words(lower), ""]))]

    return encode


def tokenize_words(docs: DataFrame, vocabulary_path: str, capacity: int = 4096) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's token ids, cut only if longer than ``capacity``.

    A document is its whole text's ids, then id 1 (a null text is only that).
    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_word_vocabulary(vocabulary_path)
        for batch in batches:
            out, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    out.append((doc_id, piece, start, len(part), part.tobytes()))
                size += len(ids)
                if size > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """At most ``most`` unfinished sequences, found by their free space.

    Bit ``n`` of ``spaces`` is set while some open sequence has ``n`` tokens
    free, so the fullest one that still holds a piece is the lowest bit from
    the piece's length on.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.spaces, self.open, self.started = 0, 0, 0
        self.by_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """``(sequence, offset)`` for the next piece; without room for it the fullest sequence closes and a new one opens."""
        fits = self.spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.started
            self.started += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pack_best_fit(pieces: DataFrame, capacity: int = 4096, open_sequences: int = 1024) -> DataFrame:
    """Add ``sequence_id, offset`` to pieces with a ``length`` of 1 to ``capacity`` tokens.

    Pieces are dealt at random into windows that fill about half as many
    sequences as may be open, and every task packs its windows one after
    another, the longest piece of a window first.  A task keeps only its open
    sequences in memory.  Sequences never span tasks, and the number of tasks
    follows the number of tokens, so the padding is the same at every size.

    Every row gets a place of its own, repeated rows too.  Pieces lie in their
    sequence without gaps.  Columns of these two names are replaced.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = cut_lineage(pieces.select(F.struct(*kept).alias("piece"), F.col("length").cast("long").alias("tokens"), F.monotonically_increasing_id().alias("row")))
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    tasks = 1 + total // (capacity * open_sequences // 2 * WINDOWS_PER_TASK)
    windows = min(WINDOWS_PER_TASK, 1 + total // (capacity * open_sequences // 2))
    dealt = (
        rows.repartition(tasks, "row").withColumn("window", F.pmod(F.xxhash64("row"), F.lit(windows)))
        .sortWithinPartitions("window", F.desc("tokens"), "row").select("piece", "tokens", F.spark_partition_id().cast("long").alias("task"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences)
        for batch in batches:
            if batch.num_rows:
                places = np.array([sequences.place(n) for n in batch.column("tokens").to_pylist()], np.int64)
                first = batch.column("task")[0].as_py() << 32
                yield pa.RecordBatch.from_arrays([batch.column("piece"), pa.array(first + places[:, 0]), pa.array(places[:, 1])], ["piece", "sequence_id", "offset"])

    placed = StructType([rows.schema["piece"], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.mapInArrow(run, placed).select("piece.*", "sequence_id", "offset")


def pack_documents_best_fit(docs: DataFrame, vocabulary_path: str, capacity: int = 4096, open_sequences: int = 1024) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset``: whole documents tokenized and packed.

    Only ``doc_id`` and ``text`` are read.  Token ids are written once to the
    shared folder and joined to their places at the end.
    """
    tokens = stored(tokenize_words(docs, vocabulary_path, capacity).withColumn("_row", F.monotonically_increasing_id()), "word-tokens")
    return tokens.join(pack_best_fit(tokens.select("_row", "length"), capacity, open_sequences).drop("length"), "_row").drop("_row")


def vocabulary_file(folder: str, name: str = "word_bpe_49k") -> str:
    return os.path.join(folder, f"{name}.json")
