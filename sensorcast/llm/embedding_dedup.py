"""Near-duplicate embeddings: random hyperplanes propose, exact cosines decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import cut_lineage
from sensorcast.llm.components import connected_components

BLOCK_ROWS = 1_000
# Groups up to this size are compared together, row against next row; larger ones by matrix products.
FEW_ROWS = 32


def tables_and_planes(rows: int, least_cosine: float, missed: float) -> tuple[int, int]:
    """How many tables of how many hyperplanes find all but a share ``missed`` of the pairs at ``least_cosine``.

    A table has more than twice as many codes as there are rows, so unrelated
    vectors rarely meet, however many there are.
    """
    planes = max(rows, 1).bit_length() + 1
    same_side = 1 - math.acos(min(least_cosine, 1 - 1e-12)) / math.pi
    return math.ceil(math.log(missed) / math.log1p(-same_side ** planes)), planes


def sign_codes(vectors: np.ndarray, tables: int, planes: int, seed: int) -> np.ndarray:
    """One code per vector and table: on which side of the table's random hyperplanes it lies."""
    normals = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * planes))
    sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return sides @ (1 << np.arange(planes, dtype=np.int64))


def _coded(classes: DataFrame, tables: int, planes: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sizes = pdf["vector"].map(len).to_numpy()
            for size in np.unique(sizes):
                part = pdf[sizes == size]
                codes = sign_codes(np.stack(part["vector"]), tables, planes, seed)
                yield part.assign(codes=list(codes))

    return classes.mapInPandas(run, "class_id long, copies long, vector array<double>, codes array<long>")


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links found among the rows of one pair of blocks: how many each row has, and one that spans its group.

    A pair counts only in the first table that brings it together, so sums over
    all tables count it once.
    """
    table, low, high = (int(rows[c].iat[0]) for c in ("table", "low", "high"))
    block, ids = rows["block"].to_numpy(), rows["class_id"].to_numpy()
    vectors, codes = _unit(rows["vector"]), np.stack(rows["codes"])
    linked = vectors @ vectors.T >= least_cosine
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= block[:, None] != block
    for earlier in range(table):
        linked &= codes[:, earlier, None] != codes[:, earlier]
    some = linked.any(axis=1)
    linked, ids, copies = linked[some][:, some], ids[some], rows["copies"].to_numpy()[some]
    group = ids
    while len(ids):
        nearer = np.minimum(group, np.where(linked, group, np.iinfo(np.int64).max).min(axis=1))
        if (nearer == group).all():
            break
        group = nearer
    return pd.DataFrame({"class_id": ids, "links": linked @ copies, "near": group})


def _compare_few(rows: pd.DataFrame, group: np.ndarray, least_cosine: float) -> pd.DataFrame:
    """The same for many small groups at once, given each row's group: one row for each end of a link."""
    vectors, codes = _unit(rows["vector"]), np.stack(rows["codes"])
    ids, copies, block, low, high, table = (rows[c].to_numpy() for c in ("class_id", "copies", "block", "low", "high", "table"))
    found = []
    for step in range(1, FEW_ROWS):
        i = np.flatnonzero(group[:-step] == group[step:])
        if not len(i):
            break
        j = i + step
        near = (np.einsum("ij,ij->i", vectors[i], vectors[j]) >= least_cosine) & ((low[i] == high[i]) | (block[i] != block[j]))
        i, j = i[near], j[near]
        met_before = ((codes[i] == codes[j]) & (np.arange(codes.shape[1]) < table[i, None])).any(axis=1)
        found.append((i[~met_before], j[~met_before]))
    i, j = (np.concatenate([x[k] for x in found]) if found else np.empty(0, int) for k in (0, 1))
    smaller = np.minimum(ids[i], ids[j])
    return pd.DataFrame({"class_id": np.concatenate([ids[i], ids[j]]), "links": np.concatenate([copies[j], copies[i]]), "near": np.concatenate([smaller, smaller])})


def _count_links(batches: Iterator[pd.DataFrame], least_cosine: float) -> Iterator[pd.DataFrame]:
    """Compare the rows of each group of equal keys; rows arrive sorted, and a group may span batches."""
    keys = ["size", "table", "code", "low", "high"]

    def compare(rows: pd.DataFrame, edges: np.ndarray) -> Iterator[pd.DataFrame]:
        sizes = np.diff(edges)
        few = np.repeat((sizes > 1) & (sizes <= FEW_ROWS), sizes)
        group = np.repeat(np.arange(len(sizes)), sizes)
        for size in np.unique(rows["size"][few]):
            part = few & (rows["size"] == size).to_numpy()
            yield _compare_few(rows[part], group[part], least_cosine)
        for k in np.flatnonzero(sizes > FEW_ROWS):
            yield _compare(rows.iloc[edges[k]:edges[k + 1]], least_cosine)

    rest = None
    for pdf in batches:
        pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
        if pdf.empty:
            continue
        values = pdf[keys].to_numpy()
        edges = np.array([0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(pdf)])
        yield from compare(pdf.iloc[:edges[-2]], edges[:-1])
        rest = pdf.iloc[edges[-2]:]
    if rest is not None:
        yield from compare(rest, np.array([0, len(rest)]))


def link_embeddings(vectors: DataFrame, least_cosine: float = 0.95, missed: float = 0.002, seed: int = 7) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Equal vectors form one class first.  Classes whose codes agree in any of
    the tables meet in a bucket; buckets are cut into blocks of bounded size,
    and every pair of blocks is compared by exact cosines in double precision.
    A task reports link counts and one link per vector, never all pairs.
    A pair right at ``least_cosine`` is missed with probability ``missed``, closer
    pairs far less often.  The numbers of hyperplanes and tables follow from that
    and the number of rows, by one rule at every size.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, as do vectors of different lengths.  Repeated ids are
    separate rows of one node.
    """
    tables, planes = tables_and_planes(vectors.count(), least_cosine, missed)
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, numbers).alias("vector"))
    classes = cut_lineage(
        _coded(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
               .where("class_id is not null").select("class_id", "copies", "vector"), tables, planes, seed))
    members = classes.select("class_id", F.posexplode("codes").alias("table", "code"))
    # Written before the join, so that Spark can split a crowded bucket.
    full = cut_lineage(members.groupBy("table", "code").agg(F.count("*").alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    met = members.join(full, ["table", "code"]).withColumn("blocks", blocks).withColumn("block", F.pmod(F.hash("class_id"), F.col("blocks")))
    pairs = met.select("class_id", "table", "code", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "class_id", "table", "code", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = (
        pairs.join(classes, "class_id").withColumn("size", F.size("vector"))
        .repartition("table", "code", "low", "high").sortWithinPartitions("size", "table", "code", "low", "high")
        .mapInPandas(lambda batches: _count_links(batches, least_cosine), "class_id long, links long, near long")
    )
    links = cut_lineage(found.groupBy("class_id", "near").agg(F.sum("links").alias("links")))
    groups = connected_components(links.select("class_id", "near"))
    counts = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    known = (
        classes.join(counts, "class_id", "left").join(groups, F.col("class_id") == F.col("node"), "left")
        .select(F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "class_id").alias("component_id"))
    )
    return rows.join(known, rows["vector"] == known["_vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
