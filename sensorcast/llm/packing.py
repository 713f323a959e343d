"""Pack tokenized documents into training sequences, planned as a cutting-stock problem."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import cut_lineage, running_total, stored

END_OF_DOCUMENT = 1
# How the vocabulary's text is split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Tokens packed together when sequences follow an order.
SEGMENT_TOKENS = 1 << 21


def load_vocabulary(folder: str, name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """The byte-pair vocabulary ``name`` of ``folder``, from its rank file."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def tokenize(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, order: str | None = None) -> DataFrame:
    """``doc_id, doc_tokens, start, length, ids``: every document's token ids in pieces of at most ``capacity``.

    A document is its whole text's ids, then id 1 (a null text is only that).
    It is cut into full pieces and one shorter rest.  ``ids`` holds little-endian
    unsigned 32-bit numbers.  The whole numbers of a column ``order`` are kept.
    """
    kept = [order] if order else []
    schema = pa.schema([("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        *((c, pa.int64()) for c in kept)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(tokenizer_dir)
        for batch in batches:
            out, size = [], 0
            for doc_id, text, *others in zip(*batch.columns):
                text = text.as_py() or ""
                ids = vocabulary.encode(text, allowed_special="all") if END_OF_TEXT in text else vocabulary.encode_ordinary(text)
                ids.append(END_OF_DOCUMENT)
                packed = np.array(ids, "<u4").tobytes()
                for start in range(0, len(ids), capacity):
                    length = min(capacity, len(ids) - start)
                    out.append((doc_id.as_py(), len(ids), start, length, packed[4 * start:4 * (start + length)], *(x.as_py() for x in others)))
                size += len(ids)
                if size > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *(F.col(c).cast("long") for c in kept)).mapInArrow(
        run, "doc_id long, doc_tokens long, start long, length long, ids binary" + "".join(f", `{c}` long" for c in kept))


def _best_pattern(value: np.ndarray, size: np.ndarray, demand: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of items worth most that fits ``room``: a knapsack over all sizes at once."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(size, space, side="right")
        if fits:
            worth = best[space - size[:fits]] + value[:fits]
            i = int(worth.argmax())
            if worth[i] > best[space - 1] + 1e-12:
                best[space], last[space] = worth[i], i
                continue
        best[space] = best[space - 1]
    pattern, space = np.zeros(len(size), np.int64), room
    while space > 0:
        if last[space] < 0 or best[space] == best[space - 1]:
            space -= 1
            continue
        pattern[last[space]] += 1
        space -= size[last[space]]
    return best[room], pattern


def plan_patterns(size: np.ndarray, demand: np.ndarray, room: int, rounds: int = 2_000) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)``: how often to use each pattern of items, so that few sequences hold all of ``demand``.

    Column generation solves the linear program of the cutting-stock problem:
    a basis of patterns gives each size a price, a knapsack finds the pattern
    worth most at these prices, and it enters the basis if worth over one
    sequence.  The solution is rounded down, and the few items left over are
    packed largest first.  ``size`` is ascending and ``room`` holds each size.
    """
    n = len(size)
    basis = np.diag((room // size).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    for _ in range(rounds):
        worth, pattern = _best_pattern(inverse.sum(axis=0), size, demand, room)
        if worth <= 1 + 1e-7:
            break
        used, step = inverse @ demand, inverse @ pattern
        ratio = np.where(step > 1e-9, np.maximum(used, 0) / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratio.argmin())
        basis[:, leaves] = pattern
        pivot = inverse[leaves] / step[leaves]
        inverse = inverse - np.outer(step, pivot)
        inverse[leaves] = pivot
    left, plan = demand.astype(np.int64).copy(), []
    used = np.linalg.solve(basis, demand.astype(float))
    for i in np.argsort(-used):
        pattern = basis[:, i].astype(np.int64)
        inside = pattern > 0
        times = min(int(used[i] + 1e-6), int((left[inside] // pattern[inside]).min()))
        if times > 0:
            plan.append((times, pattern))
            left -= times * pattern
    while left.any():
        pattern, space = np.zeros(n, np.int64), room
        for i in range(n - 1, -1, -1):
            pattern[i] = min(left[i], space // size[i])
            space -= pattern[i] * size[i]
        inside = pattern > 0
        times = int((left[inside] // pattern[inside]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048, step: int = 16, seed: int = 5) -> DataFrame:
    """Add ``sequence_id, offset`` to pieces (``doc_id, start, length`` and any payload) of at most ``capacity`` tokens.

    The histogram of lengths, rounded up to ``step``, has at most
    ``capacity / step`` entries whatever the input; the patterns for it are
    planned on the Spark driver.  Pieces of a length are ranked in hash order,
    and the rank says which use of which pattern a piece goes to.  Sequences
    are numbered from 0, and pieces lie in them without gaps.

    Ranks are taken over ``doc_id, start``; equal rows get places of their own.
    """
    room = capacity // step
    rows = pieces.withColumns({
        "_size": F.ceil(F.col("length") / step).cast("int"), "_one": F.lit(1).cast("long"),
        "_order": F.xxhash64(F.lit(seed), "doc_id", "start"),
    })
    counts = {r["_size"]: r["count"] for r in rows.groupBy("_size").count().collect()}
    size = np.array(sorted(counts), dtype=np.int64)
    plan = plan_patterns(size, np.array([counts[s] for s in size]), room) if counts else []
    slots, first, taken = [], 0, dict.fromkeys(counts, 0)
    for times, pattern in plan:
        for i in np.flatnonzero(pattern):
            s, copies = int(size[i]), int(pattern[i])
            slots.append({"s": s, "a": taken[s], "b": taken[s] + times * copies, "c": copies, "q": first})
            taken[s] += times * copies
        first += times
    # A few rows for each pattern; there are about as many patterns as sizes.
    table = pieces.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(slots)), "array<struct<s: int, a: long, b: long, c: long, q: long>>")))
    ranked = running_total(rows, "_size", "_one", "_order", "start", "_rank")
    placed = ranked.join(
        F.broadcast(table), (F.col("_size") == F.col("s")) & (F.col("_rank") >= F.col("a")) & (F.col("_rank") < F.col("b")),
    ).withColumn("sequence_id", F.col("q") + F.floor((F.col("_rank") - F.col("a")) / F.col("c")))
    # A sequence holds at most ``capacity`` pieces.
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")).select(
        *pieces.columns, "sequence_id", "offset")


def place_in_order(length: np.ndarray, capacity: int = 2048, step: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of pieces that are given in order, so that sequences keep about that order.

    The uses of each pattern are spread evenly over all sequences, and each use
    takes the next pieces of its sizes.  Sequences are then numbered by the mean
    place of their tokens.
    """
    rounded = -(-length // step)
    size, demand = np.unique(rounded, return_counts=True)
    plan = plan_patterns(size, demand, capacity // step)
    spread = np.concatenate([(np.arange(times) + 0.5) / times for times, _ in plan])
    uses = np.repeat(np.array([pattern for _, pattern in plan]), [times for times, _ in plan], axis=0)[np.argsort(spread, kind="stable")]
    sequence = np.empty(len(length), np.int64)
    for i, s in enumerate(size):
        sequence[rounded == s] = np.repeat(np.arange(len(uses)), uses[:, i])
    mean = np.bincount(sequence, length * np.arange(len(length), dtype=float)) / np.bincount(sequence, length)
    sequence = np.argsort(np.argsort(mean, kind="stable"))[sequence]
    inside = np.argsort(sequence, kind="stable")
    passed = np.cumsum(length[inside]) - length[inside]
    offset = np.empty(len(length), np.int64)
    offset[inside] = passed - passed[np.searchsorted(sequence[inside], sequence[inside])]
    return sequence, offset


def pack_in_order(pieces: DataFrame, order: str, capacity: int = 2048, step: int = 16, segment_tokens: int = SEGMENT_TOKENS) -> DataFrame:
    """``piece_id, sequence_id, offset`` for pieces (``piece_id, doc_id, start, length``), numbered along ``order``.

    ``order`` holds numbers from 0, each shared by few pieces.  Pieces are cut
    along it into segments of about ``segment_tokens`` tokens, and each segment
    is planned and packed by itself, so no piece leaves its segment however
    large the input is.
    """
    def numbered(df: DataFrame, amount: str, along: str, out: str) -> DataFrame:
        return running_total(df.withColumn("_all", F.lit(0)), "_all", amount, along, along, out, range_bits=10).select(along, out)

    def run(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by([(c, "ascending") for c in ("_at", "_hash", "start", "piece_id")])
        sequence, offset = place_in_order(segment["length"].to_numpy(), capacity, step)
        return pa.table({"piece_id": segment["piece_id"], "_segment": segment["_segment"], "_sequence": sequence, "offset": offset})

    rows = pieces.select("piece_id", "start", "length", F.xxhash64("doc_id").alias("_hash"), F.col(order).alias("_at"))
    before = numbered(rows.groupBy("_at").agg(F.sum("length").alias("_tokens")), "_tokens", "_at", "_passed")
    segments = rows.join(before, "_at").withColumn("_segment", F.floor(F.col("_passed") / segment_tokens))
    placed = cut_lineage(segments.select("piece_id", "start", "length", "_hash", "_at", "_segment").groupBy("_segment").applyInArrow(
        run, "piece_id long, _segment long, _sequence long, offset long"))
    first = numbered(placed.groupBy("_segment").agg((F.max("_sequence") + 1).alias("_n")), "_n", "_segment", "_first")
    return placed.join(first, "_segment").select("piece_id", (F.col("_first") + F.col("_sequence")).alias("sequence_id"), "offset")


def assemble(packed: DataFrame) -> DataFrame:
    """``sequence_id, n_tokens, ids, documents``: the packed sequences themselves, ids joined in order of offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens",
        F.aggregate("parts", F.lit(b""), lambda joined, p: F.concat(joined, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("documents"))


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, order: str | None = None) -> DataFrame:
    """``doc_id, doc_tokens, start, length, ids, sequence_id, offset``: whole documents tokenized and packed.

    Token ids are written once to the shared folder; the plan reads only the
    lengths.  Only ``doc_id`` and ``text`` of ``docs`` are read, and the column
    ``order`` if sequences are to follow one.
    """
    tokens = stored(tokenize(docs, tokenizer_dir, capacity, order).withColumn("piece_id", F.monotonically_increasing_id()), "tokens")
    pieces = tokens.drop("ids", "doc_tokens")
    places = pack_in_order(pieces, order, capacity) if order else pack_pieces(pieces, capacity).select("piece_id", "sequence_id", "offset")
    return tokens.drop(*([order] if order else [])).join(places, "piece_id").drop("piece_id")
