"""Wide profile lines: splitting, blanks, junk, labels and widening."""

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from sensorcast.operators import labelling
from sensorcast.sources import files

# Made-up profile lines with blanks, junk and repeats on purpose.
RAGGED = ["Sensor,Date,a,b,c", "B,2024-01-01,9,9", "A,2024-01-01,1,,3", "A,2024-01-02,4,8,",
          "A,2024-01-05, 6 ,6,6", "C,2024-01-01", "C,2024-01-02,5", "D,2024-01-01,1,n/a,2",
          "A,2024-01-02,4,8,\t", "E,2024-01-01,1,2", "E,2024-01-01,7,2"]


def _lines(spark, lines):
    data = [(i + 1, "f.csv", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "line_id long, file_name string, line_no int, line string")


def test_ragged_profiles_and_labels(spark):
    split = labelling.split_profile_lines(_lines(spark, RAGGED))
    parsed = labelling.parse_lines(split)
    labelled = labelling.label_next_day(labelling.latest_line_per_day(parsed))
    got = {(r.sensor, str(r.date)): (list(r["values"]), r.average) for r in labelled.collect()}
    assert got[("A", "2024-01-01")] == ([1.0, 0.0, 3.0], 4.0)
    assert got[("A", "2024-01-02")] == ([4.0, 8.0], 9.0)
    assert got[("A", "2024-01-05")] == ([6.0, 6.0, 6.0], 0.0)
    assert got[("B", "2024-01-01")] == ([9.0, 9.0], 0.0)
    assert got[("C", "2024-01-01")] == ([], 0.0)
    assert got[("C", "2024-01-02")] == ([5.0], 0.0)
    assert got[("E", "2024-01-01")] == ([7.0, 2.0], 0.0)
    assert ("D", "2024-01-01") not in got
    assert [r.line_id for r in labelling.quarantined_lines(split).collect()] == [8]
    w = labelling.profile_width(parsed).first()
    assert (w.width, w.shortest, w.lines) == (3, 0, 9)


def test_profile_means_count_inner_blanks(spark):
    parsed = labelling.parse_lines(labelling.split_profile_lines(_lines(spark, RAGGED)))
    means = {r.line_id: (r.total, r.n, r.mean) for r in labelling.profile_means(parsed).collect()}
    assert means[3] == (4.0, 3, 4.0 / 3)
    assert means[4] == (12.0, 2, 6.0)
    assert means[6] == (0.0, 0, 0.0)


def test_training_csv_prints_doubles_with_fraction(spark, scratch_dir):
    days = spark.createDataFrame(
        [("2024-01-01", [36.0, 1.5], 2.0), ("2024-01-02", [7.0], 0.0)], "d string, values array<double>, average double"
    ).select(F.to_date("d").alias("date"), "values", "average")
    out = os.path.join(scratch_dir, "train")
    files.write_training_csv(days, out, 2)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    lines = [x for x in text.splitlines() if x]
    assert lines[0] == "Date,V1,V2,Average"
    assert lines[1] == "2024-01-02,7.0,,0.0"
    assert lines[2] == "2024-01-01,36.0,1.5,2.0"
    back = files.read_training_csv(spark, out)
    assert back.count() == 2 and dict(back.dtypes)["Date"] == "date"


def test_profiles_csv_has_slot_header_and_crlf(spark, scratch_dir):
    prof = spark.createDataFrame([("S1", "2024-01-01", ["1"] + [None] * 143)], "sensor string, d string, values array<string>")
    prof = prof.select("sensor", F.to_date("d").alias("date"), "values")
    out = os.path.join(scratch_dir, "profiles")
    files.write_profiles_csv(prof, out)
    raw = b"".join(open(os.path.join(out, f), "rb").read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    header, first = raw.split(b"\r\n")[:2]
    assert header.startswith(b"Sensor,Date,00:00,00:10") and header.endswith(b"23:50")
    assert first.startswith(b"S1,2024-01-01,1,")


def _csv_lines(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    text = "".join(open(os.path.join(folder, f), newline="").read() for f in parts)
    return text


def test_jobs_write_their_csv_files(spark, scratch_dir):
    from sensorcast.plans import profiles as jobs
    from sensorcast.plans import store

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = os.path.join(scratch_dir, "training")
    days = jobs.label_next_day(spark, d, out=out)
    width = max(len(r["values"]) for r in days.collect())
    for sensor_dir in os.listdir(out):
        if not sensor_dir.startswith("sensor="):
            continue
        lines = [x for x in _csv_lines(os.path.join(out, sensor_dir)).splitlines() if x]
        assert lines[0] == ",".join(["Date", *[f"V{i}" for i in range(1, width + 1)], "Average"])
        dates = [x.split(",")[0] for x in lines[1:]]
        assert dates == sorted(dates, reverse=True)
    prof_out = os.path.join(scratch_dir, "profiles")
    store.extract_daily_profiles(spark, d, out=prof_out)
    text = _csv_lines(prof_out)
    rows = [x for x in text.split("\r\n") if x]
    assert rows[0].startswith("Sensor,Date,00:00,") and "\n" not in text.replace("\r\n", "")
    keys = [tuple(x.split(",")[:2]) for x in rows[1:]]
    assert keys == sorted(keys) and len(keys) > 0


def test_fields_with_commas_quotes_and_line_breaks_come_back(spark, scratch_dir):
    # Made-up values that a meter would not send.
    odd = ["1,5", 'say "7"', "two\nlines", "three\r\nlines", " 41.2 ", "", None, "\r", '"'] + [None] * 135
    rows = [(" A,1", dt.date(2024, 1, 2), odd), ("B", dt.date(2024, 1, 1), odd[::-1])]
    out = os.path.join(scratch_dir, "profiles")
    for _ in range(2):
        files.write_profiles_csv(spark.createDataFrame(rows, "sensor string, date date, values array<string>"), out, mode="overwrite")
    read = list(csv.reader(io.StringIO(_csv_lines(out), newline="")))
    assert read[0][:3] == ["Sensor", "Date", "00:00"]
    assert [r for r in read if r[0] != "Sensor"] == [[s, str(d), *(v or "" for v in values)] for s, d, values in rows]


def test_exports_write_their_files_and_replace_them_on_request(spark, scratch_dir):
    from sensorcast.plans import profiles as jobs
    from sensorcast.plans import readings

    d, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), os.path.join(scratch_dir, "out")
    for run in (jobs.training_set_export, jobs.label_one_sensor):
        rows = run(spark, d, out=out, mode="overwrite").orderBy(F.desc("date")).collect()
        text = _csv_lines(out).splitlines()
        assert [x.split(",")[0] for x in text[1:]] == [str(r["date"]) for r in rows] and text[0].endswith(",Average")
    with pytest.raises(Exception, match="already exists"):
        jobs.training_set_export(spark, d, out=out)
    readings.readings_to_profiles(spark, d, out=f"{out}-readings")
    assert spark.read.parquet(f"{out}-readings/quarantine").count() == readings.validate_readings(spark, d).count()
    assert _csv_lines(f"{out}-readings/profiles").startswith("Sensor,Date,00:00,")
