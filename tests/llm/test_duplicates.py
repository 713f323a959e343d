"""Duplicate detection against brute force, on made-up texts and vectors with odd rows among them."""

import random

import numpy as np
import pytest
from reference import components, cosine, cut_lines, fingerprint

from sensorcast.llm import embedding_dedup, line_dedup, simhash
from sensorcast.llm.components import connected_components

TEXT = "doc_id long, text string"


def made_up_words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("aä bo cy du EF gi ho jü ka Lo".split()) + str(rng.randrange(60)) for _ in range(n)]


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, x) for x in range(200, 240)] + [(5, 5), (None, 3)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{x: 7 for x in range(200, 240)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_match_brute_force(spark):
    texts = []
    for k in range(12):
        words = made_up_words(k, 150)
        texts.append(" ".join(words))
        for change in range(4):
            words[change * 9] = "other"
            texts.append("\n\t ".join(words))
    texts += [None, "", " \n ", "One", "one two", texts[0], texts[0].upper()]
    rows = list(enumerate(texts, 10))
    got = {r["doc_id"]: r for r in simhash.simhash_groups(spark.createDataFrame(rows, TEXT)).collect()}
    bits = {i: fingerprint(t) for i, t in rows}
    want = components(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    assert {i: got[i]["fingerprint"] % (1 << 64) for i in got} == bits
    assert {i: got[i]["component_id"] for i in got} == want
    assert len(set(want.values())) < len(want) - 3


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_grid_join_finds_every_pair_within_the_bit_distance(spark, max_bits):
    rng = random.Random(4)
    bits = [0, (1 << 64) - 1, 1 << 63]
    for _ in range(30):
        start = rng.getrandbits(64)
        bits += [start, *(start ^ sum({1 << rng.randrange(64) for _ in range(n)}) for n in (1, 2, 3))]
    bits = sorted(set(bits))
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)]
    found = simhash.linked_fingerprints(spark.createDataFrame(rows, "class_id long, fingerprint long"), max_bits)
    want = {(i, j) for i, a in enumerate(bits) for j, b in enumerate(bits) if i < j and (a ^ b).bit_count() <= max_bits}
    assert {tuple(r) for r in found.collect()} == want


def test_one_row_of_each_group_stays_with_its_columns(spark):
    same = " ".join(made_up_words(1, 80))
    docs = spark.createDataFrame([(3, same, "x"), (1, same, "x"), (2, "quite another", None), (None, same, "x")], TEXT + ", component_id string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["component_id"]) for r in kept.collect()) == sorted([(same, "x"), ("quite another", None)])


def test_no_text_is_lost_to_shared_or_missing_ids(spark):
    a, b, c = (" ".join(made_up_words(seed, 60)) for seed in (5, 6, 7))
    rows = [(1, a, 0), (1, a, 0), (5, a, 0), (5, b, 0), (None, c, 0), (None, c, 0), (None, b, 0), (None, None, 0), (7, "", 0)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, TEXT + ", row int")).collect()
    assert sorted(r["text"] or "" for r in kept) == sorted(["", a, b, c])
    assert simhash.keep_one_of_each_group(spark.createDataFrame([], TEXT)).count() == 0


@pytest.mark.parametrize("least", [1, 6, 15])
def test_repeated_runs_of_lines_match_brute_force(spark, least):
    rng = random.Random(least)
    lines = ["", "one", "two  words", "three words here", "four words stand here", "a line of six words more"]
    docs = [(d, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 14)))) for d in range(30)]
    want = cut_lines(docs, least)
    for row in line_dedup.drop_repeated_lines(spark.createDataFrame(docs, TEXT), least).collect():
        text = dict(docs)[row["doc_id"]].split("\n")
        cut = {i for r in row["cut_lines"] or [] for i in range(r["start"], r["end"])}
        assert cut == want[row["doc_id"]], row["doc_id"]
        assert row["text"] == "\n".join(x for i, x in enumerate(text) if i not in cut)


def test_line_dedup_leaves_odd_rows_and_other_columns(spark):
    passage = "\n".join(" ".join(made_up_words(k, 30)) for k in range(3))
    rows = [(1, passage, 5), (1, passage, 5), (2, "own start\n" + passage, 6), (None, passage, 7), (3, None, 8), (4, "", 9)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, TEXT + ", words int")).select("doc_id", "text", "words").collect()
    want = [(1, passage, 5), (1, passage, 5), (2, "own start", 6), (None, passage, 7), (3, None, 8), (4, "", 9)]
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want))
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], TEXT)).count() == 0
    own = line_dedup.drop_repeated_lines(spark.createDataFrame([(1, passage, "mine")], TEXT + ", cut_lines string"), ranges=None)
    assert own.first()["cut_lines"] == "mine"


def test_repeated_rows_lose_a_passage_of_many_short_lines(spark):
    passage = "\n".join(" ".join(made_up_words(k, 5)) for k in range(12))
    rows = [(1, "first\n" + passage)] * 3 + [(2, "own start\n" + passage + "\nown end")] * 3 + [(3, "alone\n" + passage.upper())] * 2
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, TEXT)).select("doc_id", "text").collect()
    assert sorted(map(tuple, got)) == sorted(rows[:3] + [(2, "own start\nown end")] * 3 + rows[6:])


@pytest.mark.parametrize(("block_rows", "few_rows"), [(1_000, 32), (3, 32), (1_000, 2), (3, 2)])
def test_embedding_links_match_brute_force(spark, monkeypatch, block_rows, few_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(embedding_dedup, "FEW_ROWS", few_rows)
    rng = np.random.default_rng(2)
    vectors = []
    for _ in range(15):
        centre = rng.standard_normal(16)
        vectors += [centre + rng.standard_normal(16) * s for s in (0, 0, 0.03, 0.05, 0.1, 0.2)]
    vectors[1] = vectors[0]
    sound = dict(enumerate(v.tolist() for v in vectors))
    odd = {100: None, 101: [], 102: [0.0] * 16, 103: [float("nan")] * 16, 104: [None] + [1.0] * 15, 105: [1.0, 2.0], 106: [float("inf")] * 16}
    rows = spark.createDataFrame([*sound.items(), *odd.items()], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_dedup.link_embeddings(rows).collect()}
    near = lambda a, b: cosine(sound[a], sound[b]) >= 0.95
    want = components(list(sound), near)
    for i in sound:
        assert got[i]["n_links"] == sum(near(i, j) for j in sound if j != i)
        assert (got[i]["component_id"], got[i]["kept"]) == (want[i], want[i] == i)
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in odd)


@pytest.mark.parametrize("rows", [100, 50_000, 10**9])
def test_pairs_at_the_least_cosine_meet_in_some_table(rows):
    rng = np.random.default_rng(rows)
    one, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.standard_normal((2, 4_000, 64)))
    other -= (one * other).sum(axis=1, keepdims=True) * one
    near = 0.95 * one + np.sqrt(1 - 0.95**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    size = embedding_dedup.tables_and_planes(rows, 0.95, 0.002)
    codes = [embedding_dedup.sign_codes(v, *size, seed=7) for v in (one, near)]
    assert (codes[0] == codes[1]).any(axis=1).mean() > 0.99
    assert (codes[0] == np.roll(codes[1], 1, axis=0)).mean() < 2 / rows + 1e-4
