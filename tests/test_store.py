"""The keyed store: round trip, replacement, merges, resumed loads and scans."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from helpers import complete_days, reading_lines
from sensorcast.operators import profiles, scan
from sensorcast.sources import store as store_source
from sensorcast.sources.store import ReadingTable, _steps, load_files
from sensorcast.functions.times import minute_fields, parsed_once
from sensorcast.plans import store as store_jobs


def _rows(store):
    return sorted(tuple(r) for r in store.rows().collect())


def test_round_trip_keeps_value_text(spark, scratch_dir):
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), copies=3, measures=2)
    store.replace(complete_days(spark))
    rows = store.rows()
    assert rows.count() == 1296
    assert rows.orderBy("row_key").first().row_key == "0-S0011704067200"
    extracts = set()
    for r in range(3):
        for m in range(2):
            part = parsed_once(scan.scan_replica(rows, r, m), "ts_text", "_l")
            f = minute_fields("_l")
            slotted = part.select("sensor", "value", f["date"].alias("date"), f["slot"].alias("slot"))
            prof = profiles.text_day_profiles(slotted)
            extracts.add(tuple(sorted((x.sensor, str(x.date), tuple(x["values"])) for x in prof.collect())))
    assert len(extracts) == 1
    (only,) = extracts
    assert only[0][2][0] == "10" and only[0][2][1] == "10.25"


def test_day_of_a_meter_is_stored_together(spark, scratch_dir):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ReadingTable(spark, os.path.join(scratch_dir, "store"), copies=2, measures=1).replace(complete_days(spark))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    stored = spark.read.parquet(os.path.join(scratch_dir, "store", "readings")).withColumn("file", F.input_file_name())
    files = stored.groupBy("tagged_sensor", F.to_date("ts")).agg(F.count_distinct("file").alias("files"), F.count("*").alias("rows"))
    assert [(r.files, r.rows) for r in files.collect()] == [(1, 144)] * 6


def test_minute_of_a_day_that_clocks_skip_is_one_of_the_next(spark, scratch_dir):
    lines = reading_lines(spark, [("A", "2011-12-30 10:00", "1"), ("A", "2011-12-31 10:00", "2")])
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), copies=1, measures=1, zone="Pacific/Apia")
    store.replace(lines)
    assert [(r.ts_text, r.measure_0) for r in store.rows().collect()] == [("2011-12-31 10:00", "2")]


def test_scan_rejects_bad_parameters(spark, scratch_dir):
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), copies=1, measures=1)
    store.replace(complete_days(spark))
    rows = store.rows()
    for replica, measure in ((-1, 0), (0, -1), (0, 1)):
        with pytest.raises(ValueError):
            scan.scan_replica(rows, replica, measure)
    assert scan.scan_replica(rows, 5, 0).count() == 0
    with pytest.raises(ValueError):
        ReadingTable(spark, os.path.join(scratch_dir, "other"), copies=0)


def test_prefix_scan_takes_replicas_sharing_digits(spark, scratch_dir):
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), copies=12, measures=1)
    store.replace(complete_days(spark))
    rows = store.rows()
    assert scan.scan_replica(rows, 1, 0).count() == 432
    pref = scan.scan_replica_prefix(rows, 1, 0)
    assert pref.count() == 1296
    assert {r.sensor for r in pref.where(F.col("replica") == 10).collect()} == {"0S001", "0S002"}


def test_merge_is_idempotent_and_order_free(spark, scratch_dir):
    a = reading_lines(spark, [("A", "2024-01-01 00:00", "1"), ("A", "2024-01-01 00:10", "2")], "a.csv")
    b = reading_lines(spark, [("A", "2024-01-01 00:00", "9"), ("B", "2024-01-01 00:00", "5")], "b.csv")
    b = b.withColumn("reading_id", F.col("reading_id") + 10)
    one = ReadingTable(spark, os.path.join(scratch_dir, "one"), 2, 1)
    one.replace(a, "a")
    one.merge(b, "b")
    before = _rows(one)
    one.merge(b, "b")
    assert _rows(one) == before
    two = ReadingTable(spark, os.path.join(scratch_dir, "two"), 2, 1)
    two.replace(b, "b")
    two.merge(a, "a")
    assert _rows(two) == before
    single = ReadingTable(spark, os.path.join(scratch_dir, "single"), 2, 1)
    single.replace(a.unionByName(b))
    assert _rows(single) == before
    values = {r.row_key: r.measure_0 for r in one.rows().collect()}
    assert values["0-A1704067200"] == "9"


def test_replace_leaves_only_the_new_lines(spark, scratch_dir):
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), 1, 1)
    store.replace(reading_lines(spark, [("A", "2024-01-01 00:00", "1")]))
    store.replace(reading_lines(spark, [("B", "2024-01-01 00:00", "2")]))
    assert [r.tagged_sensor for r in store.rows().collect()] == ["0B"]


def test_resumed_load_equals_uninterrupted_load(spark, scratch_dir):
    rows = [("A", f"2024-01-0{d} 00:00", str(d)) for d in range(1, 7)] + [("A", "2024-01-01 00:00", "late")]
    lines = reading_lines(spark, rows).withColumn(
        "source_file", F.concat(F.lit("f"), (F.col("reading_id") / 3).cast("int").cast("string")))
    full = ReadingTable(spark, os.path.join(scratch_dir, "full"), 2, 2)
    load_files(full, lines)
    resumed = ReadingTable(spark, os.path.join(scratch_dir, "resumed"), 2, 2)
    assert len(load_files(resumed, lines, stop_after=1)) == 1
    # A delivery that died half-written has rows but no entry among the loaded ones.
    full.spark.read.parquet(os.path.join(scratch_dir, "full", "readings", "delivery=f1")).withColumn("measure_0", F.lit("half")).write.partitionBy(
        "replica").parquet(os.path.join(scratch_dir, "resumed", "readings", "delivery=f1"))
    assert len(load_files(resumed, lines, stop_after=1)) == 1
    load_files(resumed, lines)
    assert load_files(resumed, lines) == []
    assert _rows(resumed) == _rows(full)
    assert resumed.deliveries() == ["f0", "f1", "f2"]


def test_quarantine_keeps_reasons(spark, scratch_dir):
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), 1, 1)
    # Made-up lines: one valid, two deliberately invalid.
    store.replace(reading_lines(spark, [("A", "2024-01-01 00:00", "1"), ("", "2024-01-01 00:00", "1"),
                                        ("A", "bad", "1")]))
    assert sorted(r.reason for r in store.refused().collect()) == ["bad_time", "empty_sensor"]
    assert store.rows().count() == 1


def test_merged_deliveries_are_known_after_reopening(spark, scratch_dir):
    a = reading_lines(spark, [("A", "2024-01-01 00:00", "1"), ("A", "2024-01-01 00:10", "2")], "a.csv")
    b = reading_lines(spark, [("A", "2024-01-01 00:00", "9")], "b.csv").withColumn("reading_id", F.lit(50).cast("long"))
    c = reading_lines(spark, [("A", "2024-01-01 00:10", "8")], "c.csv").withColumn("reading_id", F.lit(60).cast("long"))
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), 2, 1)
    for lines, name in ((a, "a"), (b, "2024-01-02"), (b, "2024-01-02"), (c, "c/d e")):
        store.merge(lines, name)
    values = {r.row_key: r.measure_0 for r in store.rows().collect()}
    assert values == {"0-A1704067200": "9", "1-A1704067200": "9", "0-A1704067800": "8", "1-A1704067800": "8"}
    reopened = ReadingTable(spark, os.path.join(scratch_dir, "store"), 2, 1)
    assert reopened.deliveries() == ["2024-01-02", "a", "c/d e"] and _rows(reopened) == _rows(store)


def test_an_empty_store_and_one_without_valid_lines(spark, scratch_dir):
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), 2, 1)
    assert store.deliveries() == [] and store.rows().count() == 0
    store.merge(reading_lines(spark, [("", "x", "1")]), "a")
    assert store.deliveries() == ["a"] and store.rows().count() == 0 and store.refused().count() == 1


def test_a_strict_load_fails_and_leaves_the_store(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    for name, rows in (("good", [("A", "2024-01-01 00:00", "1")]), ("bad", [("B", "2024-01-01 00:00", "1"), ("B", "2024-13-01 00:00", "1")])):
        reading_lines(spark, rows).write.parquet(os.path.join(scratch_dir, name, "readings.parquet"))
    before = store_jobs.load_reading_store(spark, os.path.join(scratch_dir, "good"), root=root, strict=True).collect()
    with pytest.raises(Exception, match="invalid reading line 2: bad_time"):
        store_jobs.load_reading_store(spark, os.path.join(scratch_dir, "bad"), root=root, strict=True)
    assert _rows(ReadingTable(spark, root)) == sorted(map(tuple, before)) and len(before) == 3


def test_local_times_across_clock_changes(spark, scratch_dir):
    texts = ["2024-10-27 01:30", "2024-10-27 02:30", "2024-10-27 03:30", "2024-3-31 02:30", "2024-03-31 03:30", "2024-07-01 12:00"]
    reading_lines(spark, [("A", t, str(i)) for i, t in enumerate(texts)]).write.parquet(os.path.join(scratch_dir, "readings.parquet"))
    want = {"2024-10-27 01:30": 1729985400, "2024-10-27 02:30": 1729989000, "2024-10-27 03:30": 1729996200,
            "2024-03-31 03:30": 1711848600, "2024-07-01 12:00": 1719828000}
    for session_zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            rows = store_jobs.load_store_local_time(spark, scratch_dir).where("replica = 1").selectExpr("ts_text", "row_key", "unix_seconds(ts) AS at").collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        # The skipped 02:30 is the same instant as 03:30, which arrived later.
        assert {r.ts_text: r["at"] for r in rows} == want
        assert all(r.row_key == f"1-A{r['at']}" for r in rows)


def test_a_delivery_with_a_bad_line_is_refused_whole(spark, scratch_dir):
    rows = [("a", "A", "2024-01-01 00:00", "1"), ("b", "A", "2024-01-01 00:00", "2"), ("b", "A", "oops", "3"), ("b", "", "oops", "4"),
            ("c", "A", "2024-01-01 00:10", "5"), ("a", "B", "2024-01-01 00:10", "6"), (None, "C", "2024-01-01 00:10", None)]
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "reading_id long, source_file string, sensor string, ts_text string, value string")
    got = store_jobs.load_whole_deliveries(spark, lines, copies=1, root=scratch_dir).collect()
    assert sorted((r.row_key, r.measure_1) for r in got) == [("0-A1704067200", "1"), ("0-A1704067800", "5"), ("0-B1704067800", "6")]
    refused = spark.read.parquet(f"{scratch_dir}/refused_deliveries").collect()
    assert {tuple(r) for r in refused} == {("b", 2, "bad_time"), (None, 6, "too_few_fields")}


def test_small_files_are_merged_in_few_steps(spark, scratch_dir, monkeypatch):
    rows = [("A", f"2024-01-0{d} 00:00", str(d)) for d in range(1, 9)] + [("A", "2024-01-01 00:00", "late")]
    lines = reading_lines(spark, rows).withColumn("source_file", F.concat(F.lit("f"), F.col("reading_id").cast("string")))
    merged, merge = [], ReadingTable.merge_files
    monkeypatch.setattr(ReadingTable, "merge_files", lambda table, part: (merged.append(part.count()), merge(table, part)))
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), 1, 1)
    assert load_files(store, lines) == [f"f{i}" for i in range(1, 10)] == store.deliveries()
    assert merged == [9]
    assert sorted(r.measure_0 for r in store.rows().collect()) == ["2", "3", "4", "5", "6", "7", "8", "late"]
    assert _steps(["a", "b", "c", "d"], {"a": 2, "b": 3, "c": 9, "d": 1}, most=5) == [["a", "b"], ["c"], ["d"]]


def test_row_copies_are_written_without_sorting_them_first(spark, scratch_dir, monkeypatch):
    setting, write, open_files = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, {}
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, path, *a, **k: (
        open_files.update({os.path.basename(path): int(spark.conf.get(setting))}), write(w, path, *a, **k))[1])
    before = spark.conf.get(setting)
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), 3, 1)
    store.replace(reading_lines(spark, [("A", "2024-01-01 00:00", "1"), ("B", "2024-01-01 00:00", "2")]))
    assert open_files["readings"] >= 3 and spark.conf.get(setting) == before
    assert sorted(r.row_key[:3] for r in store.rows().collect()) == ["0-A", "0-B", "1-A", "1-B", "2-A", "2-B"]


def test_files_are_copied_only_for_a_merge_in_several_steps(spark, scratch_dir, monkeypatch):
    rows = [("A", f"2024-01-0{d} 00:00", str(d)) for d in range(1, 7)] + [("A", "2024-01-02 00:00", "late"), ("", "2024-01-02 00:00", "1")]
    lines = reading_lines(spark, rows).withColumn("source_file", F.concat(F.lit("f"), F.col("reading_id").cast("string")))
    copied, split = [], store_source._split
    monkeypatch.setattr(store_source, "_split", lambda part, steps: (copied.append(len(steps)), split(part, steps))[1])
    stores = []
    for most in (100, 3):
        monkeypatch.setattr(_steps, "__defaults__", (most,))
        stores.append(ReadingTable(spark, os.path.join(scratch_dir, f"store-{most}"), 2, 1))
        load_files(stores[-1], lines)
    assert copied == [3]
    one, three = (sorted(map(tuple, s.rows().collect())) for s in stores)
    assert one == three and len(one) == 12 and [s.refused().count() for s in stores] == [1, 1]
