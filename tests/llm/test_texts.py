"""Quality, license, URL and chat operators on small made-up inputs."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from reference import measures

from sensorcast.llm import license_scan, preferences, quality_rules, quality_votes, url_rules

TEXT = "doc_id long, text string"
ODD = [None, "", " \t\n", "word", "a a a a a a", "x\n\nx\nx y\x0bz", "é ü|<>\r\n#", "the of " * 40 + "end"]


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice("abcdefg") for _ in range(n)).replace(" a ", "\n") for n in (3, 4, 60, 900)]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT)
    for r in quality_rules.measure_quality(docs).collect():
        got = r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]
        assert got == measures(texts[r["doc_id"]]), texts[r["doc_id"]]
        assert r["base_failed"] == (got[0] < 50 or 2 * got[4] > got[0])


def test_good_documents_keep_their_columns(spark):
    good = " ".join(f"the word{i} of" for i in range(40))
    shouting = " ".join(f"WORD{i}!!" for i in range(80))
    docs = spark.createDataFrame([(1, good, "a"), (2, shouting, "b"), (3, None, "c"), (None, good, None)], TEXT + ", kept string")
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, [(1, good, "a"), (None, good, None)]))


def test_quality_votes_rank_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = quality_votes.train_voters(docs, labels)
    rows = quality_votes.score_quality(docs, model).join(labels, "doc_id").where(~quality_votes.learnable(F.col("doc_id"))).collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.9
    empty = quality_votes.score_quality(spark.createDataFrame([(1, None), (2, "")], TEXT), model).collect()
    assert all(0 <= r["score"] <= 1 for r in empty)


def test_without_labels_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some other text"), (2, None)], TEXT)
    none = quality_votes.train_voters(docs, spark.createDataFrame([(9, 1), (2, None)], "doc_id long, quality int"))
    assert [r["score"] for r in quality_votes.score_quality(docs, none).collect()] == [0.5] * 3
    repeated = spark.createDataFrame([(i % 3, f"text {i}") for i in range(30)], TEXT)
    model = quality_votes.train_voters(repeated, spark.createDataFrame([(i, i % 2) for i in (0, 1, 2, 0)], "doc_id long, quality int"))
    assert len(model.labels) <= 3


def test_a_very_long_text_and_empty_tables(spark):
    long = "over and over it goes the same way\n" * 30_000
    docs = spark.createDataFrame([(1, long)], TEXT)
    r = quality_rules.measure_quality(docs).first()
    assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (240_000, 240_000, 29_999)
    assert license_scan.scan_licenses(docs).first()["n_words"] == 240_000
    empty = docs.limit(0)
    assert quality_rules.measure_quality(empty).count() == license_scan.scan_licenses(empty).count() == 0


@pytest.mark.parametrize(("text", "labels", "places"), [
    ("Released under the MIT License.", "mit", 1),
    ("x Licensed under the terms of the Apache License, Version 2.0!", "apache,apache-2.0", 1),
    ("Licensed under the Apache License, Version 3.0", "apache", 1),
    ("licensed under the GNU General Public License as published by the Free Software Foundation, version 3", "gpl,gpl-3.0", 1),
    ("licensed under the GNU General Public License as published by nobody, version 3", "gpl", 1),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0", 0),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, "
     "either version 3 of the License, or (at your option) any later version.", "gpl,gpl-3.0", 1),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License", "gpl,gpl-2.0", 1),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1", "gpl,lgpl-2.1", 1),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0", 0),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", "isc", 0),
    ("# SPDX-License-Identifier: MIT", "mit", 0), ("// SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3.0", 0),
    ("mit licenses, permit license, MIT\nLICENSE mit license", "mit", 2),
    (None, "", 0), ("", "", 0),
])
def test_license_wording(spark, text, labels, places):
    r = license_scan.scan_licenses(spark.createDataFrame([(1, text)], TEXT)).first()
    assert (r["labels"], r["n_base"]) == (labels, places)
    assert 0 <= r["score"] <= 1


def test_template_regions():
    matcher = license_scan.Matcher("one [[two three]] four {{1-3}} five")
    fits = lambda text: matcher.longest(text.encode().split(), 0)
    assert fits("one four x five") == 4 and fits("one two three four x y z five more") == 8
    assert not any(map(fits, ["one two four x five", "one four five", "one four a b c d five", "four x five", ""]))
    assert matcher.needed in (b"four", b"five")


def test_url_rules_match_a_direct_search(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"), ("block", "www.example.org/es/ok")]
    urls = [f"{s}://{h}{p}" for s in ("http", "HTTPS") for h in ("org", "Example.org", "www.example.org", "notexample.org", "a.b.com", "com", "")
            for p in ("", "/", "/es/ok?x", "/es", "/en/12#t", "/en/2", "/fr/", "/de/x", "?/es/")] + [None, "", "org/es/", "://"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[:3])], "page_id long, url string, path string")

    def judge(url):
        rest = (url or "").partition("://")[2]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(r), r, v) for v, r in rules for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls + urls[:3])}


def test_preference_parts(spark):
    # Made-up chat turns.
    shared = [(1, 0, "system", "be kind"), (1, 1, "user", "hi")]
    chosen = [*shared, (1, 2, "assistant", "hello"), (1, 300, "user", "ok"), (2, 0, "user", "same"), (3, 0, None, None), (2, 0, "user", "same")]
    rejected = [*shared, (1, 2, "assistant", "no"), (2, 0, "user", "same"), (None, 0, "user", "lost")]
    schema = "conv_id long, turn long, role string, text string"
    rows = preferences.preference_examples(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()
    got = {(r["conv_id"], r["part"], r["piece"]): (r["text"], [r["text"][a:b] for a, b in r["trained"]]) for r in rows}
    assert got == {
        (1, "prompt", 0): ("<|system|>\nbe kind<|end|>\n<|user|>\nhi<|end|>\n", []),
        (1, "chosen", 0): ("<|assistant|>\nhello<|end|>\n", ["hello<|end|>\n"]),
        (1, "chosen", 1): ("<|user|>\nok<|end|>\n", []),
        (1, "rejected", 0): ("<|assistant|>\nno<|end|>\n", ["no<|end|>\n"]),
        (2, "prompt", 0): ("<|user|>\nsame<|end|>\n", []),
        (3, "chosen", 0): ("<||>\n<|end|>\n", []),
    }
