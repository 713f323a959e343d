"""Remove passages of lines that stand earlier in the corpus, found through a suffix array of line ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import cut_lineage, let

DOC = ["doc_id", "copy"]


def _text_lines(docs: DataFrame) -> DataFrame:
    """One row per line: its place, two 64-bit halves of its id, and its number of words.

    Rows with the same id and text are one document, whose lines count once.
    """
    words = F.when(F.contains(F.col("line"), F.lit("  ")), F.size(F.array_remove(F.split("line", " +"), ""))).otherwise(
        F.when(F.col("line") == "", 0).otherwise(F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1))
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("copy"), "text")
    return texts.dropDuplicates(DOC).select(
        *DOC, F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    ).select(*DOC, "line_no", F.xxhash64("line").alias("first"), F.xxhash64(F.lit(1), "line").alias("second"), words.alias("words"))


def _ranked(blocks: DataFrame) -> DataFrame:
    """Replace each pair ``first, second`` by its rank in sort order; blocks that occur once drop out.

    Distinct pairs are sorted across the cluster, so equal blocks get equal
    ranks and smaller blocks smaller ones.
    """
    repeated = blocks.groupBy("first", "second").agg(F.count("*").alias("n")).where("n > 1")
    ranks = repeated.select("first", "second").orderBy("first", "second").withColumn("rank", F.monotonically_increasing_id())
    return cut_lineage(blocks.join(ranks, ["first", "second"]).drop("first", "second"))


def _least_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of repeated lines with ``min_words`` words: one from every start and one to every end.

    Every longer run is a union of these.  Boundaries between lines are put on
    a scale of words passed so far, where the other end of a run is the next
    boundary at least ``min_words`` away.
    """
    by_line = Window.partitionBy(*DOC).orderBy("line_no")
    stretch = lines.withColumn("stretch", F.col("line_no") - F.row_number().over(by_line))
    key = [*DOC, "stretch"]
    in_order = Window.partitionBy(*key).orderBy("line_no")
    placed = (
        stretch.withColumn("after", F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total", F.sum("words").over(Window.partitionBy(*key))).where(F.col("total") >= min_words)
    )
    before = F.col("after") - F.col("words")
    event = lambda kind, at, line: F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at"), line.cast("int").alias("line"))
    next_line = F.col("line_no") + 1
    events = placed.select(*key, F.inline(F.array(
        event("edge", before, F.col("line_no")), event("edge", F.col("after"), next_line),
        event("run from", before + min_words, F.col("line_no")), event("run to", F.col("after") - min_words, next_line)))).distinct()
    edge = F.when(F.col("kind") == "edge", F.col("line"))
    rows = (Window.unboundedPreceding, 0)
    upward = Window.partitionBy(*key).orderBy("at", "kind", "line").rowsBetween(*rows)
    downward = Window.partitionBy(*key).orderBy(F.desc("at"), "kind", F.desc("line")).rowsBetween(*rows)
    ends = events.withColumn("below", F.last(edge, ignorenulls=True).over(upward)).withColumn("above", F.last(edge, ignorenulls=True).over(downward))
    start = F.when(F.col("kind") == "run from", F.col("line")).otherwise(F.col("below"))
    end = F.when(F.col("kind") == "run to", F.col("line")).otherwise(F.col("above"))
    return ends.where("kind <> 'edge'").select(*DOC, start.alias("start"), (end - start).alias("size")).where("size > 0").distinct()


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, copy, cuts``: for each document the line ranges that repeat an earlier run of lines.

    Suffixes of the line sequences are ranked by their first 1, 2, 4, ... lines,
    each rank made of two of the step before; suffixes that share no further
    line with another leave early.  Two overlapping ranks name a run of any
    length, and runs with one name are an interval of the suffix array whose
    common prefix holds at least ``min_words`` words.  Of each such interval
    the first place in order of id and line stays.
    """
    blocks = _ranked(cut_lineage(_text_lines(docs)))
    runs = cut_lineage(_least_runs(blocks, min_words))
    longest = runs.agg(F.max("size")).first()[0] or 0
    blocks, named, half = blocks.drop("words"), None, 1
    while half <= longest:
        at = blocks.select(*(F.col(c).alias(f"_{c}") for c in DOC), F.col("line_no").alias("_line"), F.col("rank").alias("_rank"))
        same = [F.col(c) == F.col(f"_{c}") for c in DOC]
        take = lambda left, line, name: left.join(at, [*same, line == F.col("_line")]).withColumn(name, F.col("_rank")).drop(*at.columns)
        fitting = runs.where(F.col("size").between(half, 2 * half - 1))
        found = take(take(fitting, F.col("start"), "head"), F.col("start") + F.col("size") - half, "tail")
        named = found if named is None else named.unionByName(found)
        if 2 * half <= longest:
            blocks = _ranked(take(blocks.withColumnRenamed("rank", "first"), F.col("line_no") + half, "second"))
        half *= 2
    if named is None:
        named = runs.withColumns({"head": F.lit(0).cast("long"), "tail": F.lit(0).cast("long")})
    named = cut_lineage(named)
    name, place = ["size", "head", "tail"], F.struct(*DOC, "start")
    # Written before the join, so that Spark can split the copies of a very common passage.
    firsts = cut_lineage(named.groupBy(*name).agg(F.count("*").alias("n"), F.min(place).alias("kept")).where("n > 1").drop("n"))
    later = named.join(firsts, name).where(place != F.col("kept")).select(*DOC, "start", (F.col("start") + F.col("size")).alias("end"))
    seen = Window.partitionBy(*DOC).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = later.withColumn("start", F.greatest("start", F.max("end").over(seen))).where("start < end")
    return fresh.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, ranges: str | None = "cut_lines") -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``, and the column ``ranges`` added.

    A passage is a run of whole lines with at least ``min_words`` words in all;
    it may repeat inside one text.  Its first copy stays, in order of
    ``doc_id`` and line.  ``ranges`` lists the removed lines (from, up to); with
    None there is no such column.

    Rows with a null id or text stay as they are, and their lines do not count.
    Rows with the same id and text are one document, and all get its cuts.
    """
    cuts = later_copies(docs.select("doc_id", "text"), min_words).select(
        F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), F.col("cuts").alias("_cuts"))
    joined = docs.join(cuts, (docs["doc_id"] == cuts["_id"]) & (F.xxhash64(docs["text"]) == cuts["_copy"]), "left")
    lines, cut = F.split(docs["text"], "\n"), cuts["_cuts"]

    def between(x):
        end = lambda i: F.coalesce(F.get(cut, i - 1)["end"], F.lit(0))
        return F.transform(F.sequence(F.lit(0), F.size(cut)), lambda i: F.slice(
            x, end(i) + 1, F.coalesce(F.get(cut, i)["start"], F.size(x)) - end(i)))

    text = F.when(cut.isNull(), docs["text"]).otherwise(F.array_join(F.flatten(let(lines, between)), "\n"))
    return joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != ranges), *([cut.alias(ranges)] if ranges else []))
