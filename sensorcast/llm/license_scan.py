"""License scans: template markup compiled into token automata."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a license wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# How the notices of the GNU licenses go on after their name.
_PUBLISHED = "[[as published by the free software foundation]] [[either]] version"

# Mandatory wording, with [[optional]] and {{least-most}} replaceable words; a license may have several texts.
TEMPLATES = {
    "mit": ("released under the [[terms of the]] mit license", "spdx license identifier mit"),
    "apache-2.0": ("licensed under the [[terms of the]] apache license version 2 0", "spdx license identifier apache 2 0"),
    "gpl-2.0": (f"[[licensed]] under the [[terms of the]] [[gnu]] general public license {_PUBLISHED} 2 [[0]]", "spdx license identifier gpl 2 0"),
    "gpl-3.0": (f"[[licensed]] under the [[terms of the]] [[gnu]] general public license {_PUBLISHED} 3 [[0]]", "spdx license identifier gpl 3 0"),
    "lgpl-2.1": (f"[[licensed]] under the [[terms of the]] [[gnu]] lesser general public license {_PUBLISHED} 2 1", "spdx license identifier lgpl 2 1"),
    "lgpl-3.0": (f"[[licensed]] under the [[terms of the]] [[gnu]] lesser general public license {_PUBLISHED} 3 [[0]]", "spdx license identifier lgpl 3 0"),
    "agpl-3.0": (f"[[licensed]] under the [[terms of the]] [[gnu]] affero general public license {_PUBLISHED} 3 [[0]]", "spdx license identifier agpl 3 0"),
    "mpl-2.0": ("subject to the terms of the mozilla public license [[version]] [[v]] 2 0", "spdx license identifier mpl 2 0"),
    "isc": (
        "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies", "spdx license identifier isc"),
    "cc-by-nc-4.0": "licensed under [[a]] [[the]] [[creative commons]] cc by nc 4 0 [[international]] [[license]]",
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
        "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
        "furnished to do so subject to the following conditions the above copyright notice and this permission notice "
        "[[including the next paragraph]] shall be included in all copies or substantial portions of the software "
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties "
        "of merchantability fitness for a particular purpose and noninfringement in no event shall {{1-12}} be liable for any claim "
        "damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with "
        "the software or the use or other dealings in the software"),
    "bsd-text": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of conditions and "
        "the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice this list of "
        "conditions and the following disclaimer in the documentation and or other materials provided with the distribution "
        "[[3 neither the name of {{1-12}} nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission]] this software is provided by {{1-12}} as is"),
}

# Bytes of words: digits, letters (lower-cased) and all of every character past ASCII; the rest separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


class Automaton(NamedTuple):
    """States are places in a template; ``skips`` are moves that read no word."""

    words: tuple[bytes | None, ...]
    skips: tuple[tuple[int, ...], ...]

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for after in self.skips[todo.pop()]:
                if after not in found:
                    found.add(after)
                    todo.append(after)
        return frozenset(found)


def compile_template(markup: str) -> Automaton:
    """One state for each word; a replaceable word accepts any (``None``)."""
    words: list[bytes | None] = []
    skips: list[list[int]] = [[]]
    opened: list[int] = []
    for part in re.findall(r"\[\[|\]\]|\{\{\d+-\d+\}\}|[^\s\[\]{}]+", markup):
        if part == "[[":
            opened.append(len(words))
        elif part == "]]":
            skips[opened.pop()].append(len(words))
        elif part.startswith("{{"):
            least, most = map(int, part.strip("{}").split("-"))
            start = len(words)
            words += [None] * most
            skips += [[] for _ in range(most)]
            for k in range(least, most):
                skips[start + k].append(start + most)
        else:
            words.append(part.encode().lower())
            skips.append([])
    return Automaton((*words, None), tuple(map(tuple, skips)))


class Matcher:
    """Runs one automaton, remembering each set of states it has been in."""

    def __init__(self, markup: str) -> None:
        self.automaton = compile_template(markup)
        self.end = len(self.automaton.words) - 1
        self.start = self.automaton.closure({0})
        self.moves: dict[tuple[frozenset[int], bytes | None], frozenset[int]] = {}
        self.known = frozenset(w for w in self.automaton.words if w)

    @cached_property
    def first_words(self) -> frozenset[bytes | None]:
        return frozenset(self.automaton.words[s] for s in self.start if s < self.end)

    @cached_property
    def needed(self) -> bytes:
        """The longest word outside optional parts: without it no text matches."""
        jumped = {s for a, afters in enumerate(self.automaton.skips) for b in afters for s in range(a, b)}
        return max((w for s, w in enumerate(self.automaton.words) if w and s not in jumped), key=len)

    def longest(self, words: list[bytes], at: int) -> int:
        """How many words from ``at`` on the template covers at most; 0 if it does not fit."""
        states, best = self.start, 0
        for i in range(at, len(words)):
            word = words[i] if words[i] in self.known else None
            after = self.moves.get((states, word))
            if after is None:
                own = self.automaton.words
                after = self.automaton.closure({s + 1 for s in states if s < self.end and own[s] in (None, word)})
                self.moves[states, word] = after
            if not after:
                break
            states = after
            if self.end in states:
                best = i + 1 - at
        return best


def scan_text(text: bytes, phrases: dict[bytes, str], matchers: list[tuple[str, Matcher]]) -> tuple:
    """Word count, phrase places, and ``(label, first word, words)`` of every phrase and template found."""
    cleaned = text.translate(WORD_BYTES)
    words = cleaned.split()
    places, spans = [], []
    line = None
    for phrase, label in phrases.items():
        if phrase.rpartition(b" ")[2] not in cleaned:
            continue
        line = line or b" " + b" ".join(words) + b" "
        sought, at, seen, index = b" " + phrase + b" ", -1, 0, 0
        while (at := line.find(sought, at + 1)) >= 0:
            index += line.count(b" ", seen, at)
            seen = at
            places.append(index)
            spans.append((label, index, phrase.count(b" ") + 1))
    base = {s[0] for s in spans}
    for label, matcher in matchers:
        if matcher.needed not in cleaned:
            continue
        i, first = 0, matcher.first_words
        while i < len(words):
            if (words[i] in first or None in first) and (n := matcher.longest(words, i)):
                spans.append((label, i, n))
                i += n
            else:
                i += 1
    return len(words), places, base, spans


def _covered(spans: list[tuple[str, int, int]]) -> int:
    total = reached = 0
    for _, start, n in sorted(spans, key=lambda s: s[1:]):
        total += max(0, start + n - max(start, reached))
        reached = max(reached, start + n)
    return total


RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
          "spans array<struct<label: string, first_word: long, n_words: long>>")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str | tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """License wording in every whole text of ``doc_id, text``.

    ``n_base`` counts the places of ``phrases``; ``spans`` lists them and every
    text part that a template accepts: its mandatory words exactly, optional
    parts whole or absent, and replaceable parts of any words.  ``score`` is
    the share of the text's words inside spans.  Null and empty texts have no
    words, empty labels and score 0.  Rows are judged one by one.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")),
                        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                        ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = {" ".join(p.split()).encode(): label for p, label in phrases.items()}
        matchers = [(label, Matcher(m)) for label, texts in templates.items() for m in ([texts] if isinstance(texts, str) else texts)]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, places, base, spans = scan_text(text.as_py() or b"", sought, matchers)
                rows.append({
                    "doc_id": doc_id, "n_words": n, "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted({s[0] for s in spans})), "score": _covered(spans) / max(n, 1),
                    "spans": [dict(zip(("label", "first_word", "n_words"), s)) for s in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, RESULT)
