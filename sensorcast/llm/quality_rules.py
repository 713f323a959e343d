"""Quality rules: a threshold table compiled into one projection over whole texts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import let

WHITE_SPACE = " \t\n\x0b\f\r"
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on with be this are as by or "
    "le la les de des du un une et est que qui dans pour sur avec au "
    "der die das und den von zu mit ist im nicht ein eine auf dem "
    "el los las y en del se por una con para es al lo como"
).split()


class Rule(NamedTuple):
    """A text passes when ``low <= measure / per <= high``."""

    name: str
    measure: str
    per: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.25),
    Rule("exclamations", "n_exclamations", "n_words", 0.0, 0.25),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, 1.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def _in_repeated_windows(words: Column) -> Column:
    """Words that lie in a 3-word window occurring at least twice."""
    def windows(hashes: Column) -> Column:
        later = lambda n: F.slice(hashes, F.lit(n + 1), F.size(hashes) - n)
        pairs = F.zip_with(hashes, later(1), lambda a, b: F.xxhash64(a, b))
        return F.slice(F.zip_with(pairs, later(2), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.size(hashes) - 2)

    def covered(hashes: Column) -> Column:
        # Sorted by hash, then place, equal windows stand side by side.
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        both = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"]))
        equal = let(ordered, lambda o: F.array_compact(F.zip_with(o, F.slice(o, F.lit(2), F.size(o)), both)))
        starts = F.sort_array(F.array_distinct(F.flatten(equal)))
        steps = let(starts, lambda s: F.transform(s, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - p, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    found = let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)))
    return F.coalesce(F.when(F.size(words) > 3, found), F.lit(0))


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, carry: str | None = None) -> DataFrame:
    """One row per document with its measures, the rules it breaks and the verdict.

    Words are runs of characters other than ASCII white space; a null text has
    none.  A text fails the base rule with fewer than 50 words, or with over
    half of them inside repeated 3-word windows.  ``failed`` names the broken
    rules of the table.  A column named by ``carry`` is passed through.  Only ``doc_id`` and ``text`` are read, so further
    columns of any name do no harm; repeated rows are judged one by one.
    """
    text, carried = F.coalesce(F.col("text"), F.lit("")), [carry] if carry else []
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    split = docs.select(
        "doc_id", *carried, text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
    )
    words, stop_words = F.col("words"), [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    measured = split.select(
        "doc_id", *carried,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _in_repeated_windows(words).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.size(F.filter(words, lambda w: w.isin(stop_words))).cast("long").alias("n_stop_words"),
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    share = {r.name: F.col(r.measure) / F.greatest(F.col(r.per), F.lit(1)) for r in rules}
    broken = [F.when(~share[r.name].between(r.low, r.high), F.lit(r.name)) for r in rules]
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return measured.withColumns({"base_failed": base_failed, "failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed") == 0))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass every rule."""
    whole = docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns)).alias("whole"))
    # A filter does not pass the generator, so the measures are taken once and not again for the filter.
    verdict = measure_quality(whole, rules, carry="whole").select("whole", F.explode(F.array("kept")).alias("good"))
    return verdict.where("good").select("whole.*")
