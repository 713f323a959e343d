"""Periodic runs against a search of every period at every place."""

import hashlib
import random

import pytest

from sensorcast.llm.periodic_runs import collapse_runs, find_runs, report_runs


def every_run(words, shortest, repeats):
    n, found = len(words), []
    for period in range(1, n // repeats + 1):
        i = period
        while i < n:
            first = i
            while i < n and words[i] == words[i - period]:
                i += 1
            start, length = first - period, i - first + period
            if i > first and length >= max(shortest, repeats * period):
                part = words[start:start + length]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    while len(words) < rng.randrange(0, 260):
        kind = rng.randrange(4)
        if kind == 0:
            words += [rng.randrange(50) for _ in range(rng.randrange(9))]
        elif kind == 1:
            words += [rng.randrange(2) for _ in range(rng.randrange(30))]
        elif kind == 2 and words:
            words += (words[-rng.randrange(1, 40):] * 8)[:rng.randrange(200)]
        else:
            words += ([rng.randrange(3) for _ in range(rng.randrange(1, 20))] * 9)[:rng.randrange(120)]
    return words


@pytest.mark.parametrize("shortest, repeats", [(24, 3), (10, 3), (2, 3), (40, 4), (6, 5)])
def test_runs_match_brute_force(shortest, repeats):
    rng = random.Random(shortest)
    total = 0
    for _ in range(300):
        words = made_up_words(rng)
        want = every_run(words, shortest, repeats)
        assert find_runs(words, shortest, repeats) == want, words
        total += len(want)
    assert total > 200


def test_two_periods_are_no_run():
    with pytest.raises(ValueError):
        find_runs(["a"] * 30, repeats=2)


def test_a_very_long_text_takes_one_pass_per_scale():
    rng = random.Random(1)
    unit = [rng.randrange(2_000) for _ in range(5_000)]
    assert find_runs(unit * 60 + [-1]) == [(0, 300_000, 5_000)]
    assert find_runs(["a"] * 300_000) == [(0, 300_000, 1)]


def test_texts_lose_the_repetitions_and_keep_the_rest(spark):
    again = "to be or not " * 10
    texts = [None, "", " \n\t ", "Just a few words", "before " + again + "\n after  it", "x " * 23, "x " * 24, "y y " * 24]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "again"), (None, "z " * 30, None)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    got = sorted(found.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    texts_left = ["", "", "", "Just a few words", "before to be or not after it", "before to be or not after it", " ".join(["x"] * 23), "x", "y y", "z"]
    assert [r["collapsed"] for r in got] == texts_left
    assert [tuple(r["runs"][0]) if r["runs"] else None for r in got] == [None] * 4 + [(1, 40, 4)] * 2 + [None, (0, 24, 1), (0, 24, 1), (0, 30, 1)]
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_report_names_the_run_with_most_periods(spark):
    words = ["a", "b"] * 20 + ["-"] + ["c"] * 30 + ["+"] + ["d"] * 30 + ["e", "f", "g"] * 10
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "none")], "doc_id long, text string")
    one, two = sorted(report_runs(collapse_runs(docs)).collect())
    assert one[1:6] == (4, 41, 30, 1, 30_000)
    runs = "".join(f"{s},{n},{p}\n" for s, n, p in every_run(words, 24, 3))
    assert one["runs_sha256"] == hashlib.sha256(runs.encode()).hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"a b - c + d e f g").hexdigest()
    assert two[1:6] == (0, None, None, None, None) and two["runs_sha256"] == hashlib.sha256(b"").hexdigest()
