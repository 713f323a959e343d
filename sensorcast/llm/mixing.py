"""Mix sources to target weights with a proportionally fair block schedule."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.common import running_total
from sensorcast.session import work_dir

SLOTS_AT_ONCE = 1 << 16


def fair_slots(weights: dict, blocks: dict) -> Iterator[tuple]:
    """``(source, block, slot)`` in order of slot, for as many blocks of each source as ``blocks`` says.

    A source with the share ``p`` of all weights gets its block ``j`` released
    at ``floor(j / p)`` and due at ``ceil((j + 1) / p)``, in exact arithmetic.
    Every slot takes the released block that is due first, so until a source
    runs dry it is never a whole block ahead of or behind its share.  Slots for
    which no block is released stay empty.  Sources of weight zero come last.
    """
    start = 0
    for last in (False, True):
        names = sorted((s for s in blocks if (weights[s] <= 0) == last), key=str)
        exact = [Fraction(1 if last else weights[s]) for s in names]
        scale = lcm(*(w.denominator for w in exact))
        share = [int(w * scale) for w in exact]
        total = sum(share)
        waiting = [(0, i, 0) for i in range(len(names))]
        ready: list[tuple[int, int, int]] = []
        slot = 0
        while waiting or ready:
            if not ready:
                slot = max(slot, waiting[0][0])
            while waiting and waiting[0][0] <= slot:
                _, i, block = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(block + 1) * total // share[i]), i, block))
            _, i, block = heapq.heappop(ready)
            yield names[i], block, start + slot
            if block + 1 < blocks[names[i]]:
                heapq.heappush(waiting, ((block + 1) * total // share[i], i, block + 1))
            slot += 1
        start += slot


def _slot_table(spark: SparkSession, slots: Iterator[tuple]) -> DataFrame:
    """``s, b, k``: the slots as a table, written in parts since there is one for every block of the corpus."""
    path, more = work_dir(spark, "slots"), True
    while more:
        part = [{"s": s, "b": b, "k": k} for s, b, k in islice(slots, SLOTS_AT_ONCE)]
        rows = F.from_json(F.lit(json.dumps(part)), "array<struct<s: string, b: long, k: long>>")
        spark.range(1).select(F.inline(rows)).write.mode("append").parquet(path)
        more = len(part) == SLOTS_AT_ONCE
    return spark.read.parquet(path)


def tempered_weights(docs: DataFrame, power: float = 0.5) -> dict:
    """Each source's characters to ``power``: large sources stay ahead, small ones are heard."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("n")).collect()
    return {r["source"]: max(1, r["n"]) ** power for r in sizes}


def mix_sources(docs: DataFrame, weights: dict, blocks: int = 1 << 16, seed: int = 17, block_chars: int | None = None) -> DataFrame:
    """``doc_id, source, block, slot, place``: read in order of ``slot, place``, the sources mix to ``weights``.

    Documents of a source are shuffled by a seeded hash and cut into blocks, and
    the fair schedule gives each block its slot.  The whole corpus makes about
    ``blocks`` blocks, and one more for each source, whatever its size, so that
    the schedule on the Spark driver takes a fraction of a second; or give a
    block's size as ``block_chars``.  Every document appears once.  When a source runs dry its slots stay
    empty, and the others go on in their own ratio.

    A null text has no characters.  A null source is a source of its own.
    Sources missing from ``weights`` share the smallest weight given.  Repeated
    rows are all placed, in no fixed order among themselves.
    """
    amount = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", amount.alias("chars"), F.xxhash64(F.lit(seed), "doc_id").alias("place"))
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("chars").alias("n")).collect()}
    block_chars = block_chars or 1 + sum(sizes.values()) // blocks
    least = min(weights.values(), default=1)
    slots = _slot_table(docs.sparkSession, fair_slots({s: weights.get(s, least) for s in sizes}, {s: n // block_chars + 1 for s, n in sizes.items()}))
    placed = running_total(rows, "source", "chars", "place", "doc_id", "before")
    return (
        placed.withColumn("block", F.floor(F.col("before") / block_chars))
        .join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        .select("doc_id", "source", "block", F.col("k").alias("slot"), "place")
    )


def in_mixed_order(docs: DataFrame, mixed: DataFrame, slot: str | None = None) -> DataFrame:
    """The rows of ``docs`` in the order of the mix: sorted across partitions and inside each.

    With ``slot``, a column of that name keeps each row's slot for later steps;
    it takes the place of one that ``docs`` may have.
    """
    order = mixed.select(F.col("doc_id").alias("_id"), F.col("slot").alias("_slot"), F.col("place").alias("_place")).dropDuplicates(["_id"])
    ordered = docs.join(order, docs["doc_id"].eqNullSafe(order["_id"])).orderBy(order["_slot"], order["_place"])
    return ordered.select(*(docs[c] for c in docs.columns if c != slot), *([order["_slot"].alias(slot)] if slot else []))
