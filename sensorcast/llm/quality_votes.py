"""Quality scores by nearest-neighbour voting in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Symbol classes of bytes: each lower-case letter, capitals, digits, white
# space, common punctuation one by one, other marks, and bytes past ASCII by
# their value.  Terms are pairs of neighbouring symbols.
SYMBOLS = 64
REPEATS = SYMBOLS * SYMBOLS
TERMS = REPEATS + 1
MAX_LABELLED = 6_000
PARTS = 64


def _symbol_table() -> bytes:
    symbol = [0] * 256
    for byte in range(256):
        char = chr(byte)
        if "a" <= char <= "z":
            symbol[byte] = 1 + byte - ord("a")
        elif "A" <= char <= "Z":
            symbol[byte] = 27
        elif "0" <= char <= "9":
            symbol[byte] = 28
        elif char in " \n.,!?|-'\"":
            symbol[byte] = 29 + " \n.,!?|-'\"".index(char)
        elif byte >= 128:
            symbol[byte] = 40 + byte % 24
    return bytes(symbol)


SYMBOL_OF = _symbol_table()


def term_counts(text: bytes) -> np.ndarray:
    """Counts of symbol pairs in a whole text, and of words that repeat the word before."""
    symbols = np.frombuffer(text.translate(SYMBOL_OF), np.uint8).astype(np.int32)
    counts = np.bincount(symbols[:-1] * SYMBOLS + symbols[1:], minlength=TERMS) if len(symbols) > 1 else np.zeros(TERMS, np.int64)
    words = text.split()
    counts[REPEATS] = 8 * sum(map(eq, words, words[1:]))  # about as many as the pairs such a word fills
    return counts


class Voters(NamedTuple):
    """A fitted voting model; its size is bounded by the labelled sample."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Damped, weighted term shares, in one new array."""
    terms = counts.astype(np.float32)
    terms /= np.maximum(terms.sum(axis=1, keepdims=True), 1)
    np.sqrt(terms, out=terms)
    terms *= weights
    return terms


def _place(terms: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Latent-semantic unit vectors: weighted terms on the leading axes."""
    spots = terms @ axes
    return spots / np.maximum(np.linalg.norm(spots, axis=1, keepdims=True), 1e-12)


def fit_voters(counts: np.ndarray, labels: np.ndarray, dimensions: int = 64, neighbours: int = 15, seed: int = 3) -> Voters:
    """Find the latent axes of the labelled texts by a randomized singular value decomposition."""
    present = (counts > 0).sum(axis=0)
    weights = (np.log((1 + len(counts)) / (1 + present)) + 1).astype(np.float32)
    terms = _weighted(counts, weights)
    rank = min(dimensions, *terms.shape)
    basis = np.random.default_rng(seed).standard_normal((terms.shape[1], min(rank + 16, *terms.shape))).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
    _, _, right = np.linalg.svd(terms @ basis, full_matrices=False)
    axes = (basis @ right.T)[:, :rank]
    return Voters(weights, axes, _place(terms, axes), labels.astype(np.float32), neighbours)


def vote(model: Voters, counts: np.ndarray) -> np.ndarray:
    """The labels of the nearest labelled texts, weighted by similarity.

    Texts without terms get the labelled texts' mean.
    """
    mean = float(model.labels.mean())
    similar = _place(_weighted(counts, model.weights), model.axes) @ model.vectors.T
    k = min(model.neighbours, similar.shape[1])
    near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(similar, near, axis=1), 0).astype(np.float64) ** 8
    score = (weight * model.labels[near]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-300)
    return np.where(counts.any(axis=1) & (weight.sum(axis=1) > 0), np.clip(score, 0, 1), mean)


def learnable(doc_id: Column) -> Column:
    """False for the third of documents held out from learning, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 != 1


def _map_counts(rows: DataFrame, schema: str, finish) -> DataFrame:
    """Run ``finish(ids, counts)`` over term counts of ``doc_id, text`` rows, a bounded number at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                yield finish(part, np.array([term_counts(t.as_py() or b"") for t in part.column(1)]))

    return rows.mapInArrow(run, schema)


def train_voters(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, dimensions: int = 32, neighbours: int = 7) -> Voters:
    """Fit on at most ``max_labelled`` labelled documents, picked by a hash of their id, none of them held out.

    An id counts once: with one of its labels, if they differ, and the first of
    its texts in sort order.  Without any label to learn from, every text scores 0.5.
    """
    sample = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & learnable(F.col("doc_id"))).select(
        F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("quality")).groupBy("_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    # The labelled side has at most ``max_labelled`` rows.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    # In many partitions, since the Spark driver takes the counts of one partition at a time.
    texts = texts.repartition(PARTS, "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text")).select("doc_id", "text", "quality")

    def finish(part: pa.RecordBatch, counts: np.ndarray) -> pa.RecordBatch:
        rows = [c.astype("<u4").tobytes() for c in counts]
        return pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(rows, pa.binary())], ["doc_id", "quality", "counts"])

    rows = sorted((r["doc_id"], r["quality"], bytes(r["counts"])) for r in _map_counts(texts, "doc_id long, quality double, counts binary", finish).toLocalIterator())
    rows = rows or [(None, 0.5, bytes(4 * TERMS))]
    labels, counts = np.array([q for _, q, _ in rows]), np.empty((len(rows), TERMS), np.float32)
    while rows:  # frees each row as it is copied
        _, _, row = rows.pop()
        counts[len(rows)] = np.frombuffer(row, "<u4")
    return fit_voters(counts, labels, dimensions, neighbours)


def score_quality(docs: DataFrame, model: Voters) -> DataFrame:
    """``doc_id, score``: how likely each whole text is a good one, from its text alone.

    The model (a few megabytes, bounded by its labelled sample) goes to every
    task, which multiplies its documents with all labelled vectors in blocks.
    Null and empty texts get the labelled mean.
    """
    def finish(part: pa.RecordBatch, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(vote(model, counts), pa.float64())], ["doc_id", "score"])

    return _map_counts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), "doc_id long, score double", finish)
