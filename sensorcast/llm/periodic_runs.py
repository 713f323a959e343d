"""Find passages that repeat the same words over and over, and cut them to their first round."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: long, length: long, period: long>>"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair; 64 bits, so that different windows of one text practically never share one."""
    mixed = (left ^ (left >> np.uint64(29))) * _ODD + right
    return (mixed ^ (mixed >> np.uint64(32))) * _ODD


def _follow_diagonals(places: list[int], lags: list[int], window: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of every diagonal, as soon as it ends.

    ``places`` are the starts of windows that occurred before, in text order,
    ``lags`` how far back that was.  A window right after the last one at the
    same lag makes the match at this lag a word longer; any other ends it.
    """
    first = last = lag = 0
    for place, back in zip(places, lags):
        if place != last + 1 or back != lag:
            if lag:
                yield first - lag, last + window - first + lag, lag
            first, lag = place, back
        last = place
    if lag:
        yield first - lag, last + window - first + lag, lag


def find_runs(words: list, shortest: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every periodic run in a list of words, by start and period.

    A run is a stretch whose words equal those ``period`` places before, for its
    smallest period, with at least ``shortest`` words and ``repeats`` (3 or more)
    periods, and which no neighbouring word continues.

    The words are read in order, and each one's earlier occurrence makes the
    match at that lag longer.  A frequent word has too many occurrences to follow
    all of them, so a word is looked up together with those after it, in windows
    as long as any run with a period below the window's length must repeat.
    Inside such a run the latest occurrence is always exactly one period back,
    so one lag a place is enough.  Longer periods take windows of twice the
    length, until no window occurs twice.
    """
    if repeats < 3:
        raise ValueError("a periodic run needs three periods or more")
    number = defaultdict(count(1).__next__)
    ids = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    window, low, marks, runs = 1, 1, _joined(ids, ids), []
    while 2 * window * repeats <= shortest * (repeats - 1) and len(marks) > window:
        marks, window = _joined(marks[:-window], marks[window:]), 2 * window
    while len(words) >= max(shortest, repeats * low):
        order = np.argsort(marks, kind="stable")
        again = np.flatnonzero(marks[order[1:]] == marks[order[:-1]])
        if not len(again):
            break
        lag = np.zeros(len(marks), np.int64)
        lag[order[again + 1]] = order[again + 1] - order[again]
        places = np.flatnonzero((lag >= low) & (lag < window))
        for start, length, period in _follow_diagonals(places.tolist(), lag[places].tolist(), window):
            end = start + length
            if length >= max(shortest, repeats * period) and (ids[start:end - period] == ids[start + period:end]).all():
                runs.append((start, length, period))
        if len(marks) <= window:
            break
        marks, low, window = _joined(marks[:-window], marks[window:]), window, 2 * window
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row: its periodic runs and the text without their repetitions.

    Words are split at ASCII white space and joined by one space.  A word goes if
    any run contains it after the run's first period.  A null or empty text has
    no runs and stays empty.  Only ``doc_id`` and ``text`` are read; repeated rows
    are each returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                runs = find_runs(words, shortest, repeats)
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    words = compress(words, kept.tolist())
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, fields), pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def report_runs(found: DataFrame) -> DataFrame:
    """One row per text: how many runs it has, the one with most periods, and checksums of the runs and of the collapsed text.

    Among runs with equally many periods the first one counts, then the one with
    the smaller period.  Without runs the four columns on it are null.
    """
    def stronger(a, b):
        return b["length"] * a["period"] > a["length"] * b["period"]

    top = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.try_element_at("runs", F.lit(1)), lambda a, b: F.when(stronger(a, b), b).otherwise(a))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
