"""Near duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import cut_lineage, free_name, stored
from sensorcast.llm.components import connected_components

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased and words split at ASCII white space, which
    is what the ``bytes`` methods do; a text shorter than a shingle is one.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the 64 bits) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def _segment_counts(bits: Column) -> Column:
    """The number of ones in each of the 32 two-bit segments, packed two bits each."""
    odd, shifted = F.lit(0x5555555555555555), F.shiftrightunsigned(bits, 1)
    one, two = bits.bitwiseXOR(shifted).bitwiseAND(odd), bits.bitwiseAND(shifted).bitwiseAND(odd)
    return one.bitwiseOR(F.shiftleft(two, 1))


def _next_cells(cell: Column) -> Column:
    """The cell itself and those one count away in one segment (counts are 0, 1 and 2)."""
    def near(segment: Column) -> Column:
        count = F.call_function("shiftrightunsigned", cell, 2 * segment).bitwiseAND(F.lit(3).cast("long"))
        turned = lambda bits: cell.bitwiseXOR(F.call_function("shiftleft", F.lit(bits).cast("long"), 2 * segment))
        return F.array(F.when(count < 2, turned(1)), F.when(count > 0, turned(3)))

    return F.array_append(F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(31)), near))), cell)


def linked_fingerprints(classes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a, b`` of class ids whose ``fingerprint`` differ in at most ``max_bits`` bits.

    Fingerprints are placed on a grid by the number of ones in each segment.
    The Manhattan distance of two grid cells never exceeds the bit distance, so
    fingerprints within ``max_bits`` share a cell once each is entered in all
    cells within half that distance.  Shared cells only propose a pair; the
    exact bit distance decides inside the join.
    """
    cells = F.array(_segment_counts(F.col("fingerprint")))
    for _ in range((max_bits + 1) // 2):
        cells = F.array_distinct(F.flatten(F.transform(cells, _next_cells)))
    placed = classes.select("class_id", "fingerprint", F.explode(cells).alias("cell"))
    a, b = placed.alias("a"), placed.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    return (
        a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.class_id") < F.col("b.class_id")) & near)
        .select(F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b")).distinct()
    )


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row: its group is named by the smallest id in it.

    Equal fingerprints form one class first, so copies never meet in pairs.
    Texts that are null, empty or white space share fingerprint zero.  A null
    ``doc_id`` keeps its row and joins its fingerprint's group without naming
    it; if no row of a group has an id, ``component_id`` is null.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words))
    classes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id")))
    groups = connected_components(linked_fingerprints(classes.where("class_id is not null"), max_bits))
    named = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        F.col("fingerprint").alias("_bits"), F.coalesce("component", "class_id").alias("component_id"))
    return marked.join(named, marked["fingerprint"] == named["_bits"]).select("doc_id", "fingerprint", "component_id")


def hex_digits(bits: Column) -> Column:
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The first row of each group of near duplicates, with all columns.

    Rows are numbered and written once, and their numbers decide: repeated rows
    lose all but one, different texts under one id are judged each by itself, and
    rows without an id count like any other.
    """
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_groups(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, max_bits)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row))
    return rows.join(others, row, "left_anti").select(*docs.columns)
