"""Property tests: field splitting and deduplication against plain-Python rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import reading_lines
from sensorcast.functions.fields import split_fields
from sensorcast.operators import dedup, validation

FIELD = st.text(alphabet=" \t1a.,-", max_size=6)


def _python_split(line: str) -> list[str]:
    fields = [re.sub(r"^\s+|\s+$", "", f) for f in line.split(",")]
    while fields and fields[-1] == "":
        fields.pop()
    return fields


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" \t1a.,-x", max_size=12), min_size=1, max_size=8))
def test_split_fields_matches_plain_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields("line").alias("f")).collect()}
    assert got == {i: _python_split(s) for i, s in enumerate(lines)}


MINUTES = ["2024-01-01 00:00", "2024-1-1 0:0", "2024-01-01 00:10", "2024-01-02 23:50", "bad"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "a", " A"]), st.sampled_from(MINUTES),
                          st.sampled_from(["1", "2", " 3", None])), min_size=1, max_size=25),
       st.integers(min_value=1, max_value=5), st.randoms())
def test_latest_delivery_ignores_row_order(spark, rows, parts, rnd):
    lines = reading_lines(spark, rows).drop("source_file")
    expected = {}
    for i, (s, t, v) in enumerate(rows, start=1):
        if v is None or t == "bad":
            continue
        key = (s, "2024-01-01 00:00" if t in MINUTES[:2] else t)
        expected[key] = (i, v)
    shuffled = [r for r in lines.collect()]
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, lines.schema).repartition(parts)
    got = dedup.latest_per_minute(validation.valid_readings(df)).collect()
    assert {(r.sensor, r.ts_text if r.ts_text not in MINUTES[:2] else "2024-01-01 00:00"): (r.reading_id, r.value)
            for r in got} == expected
