"""Jobs over raw reading lines: checks, deduplication and day profiles.

Each function takes a SparkSession and a data folder holding ``readings.parquet``
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.functions.values import plain_number
from sensorcast.operators import clusters, coverage, dedup, profiles, quantiles, validation
from sensorcast.functions.times import SLOTS_PER_DAY, minute_fields, parsed_once
from sensorcast.session import work_dir
from sensorcast.sources import files
from sensorcast.sources.tables import read_readings, spread

LINE_COLUMNS = ("reading_id", "source_file", "sensor", "ts_text", "value")


def _lines(spark: SparkSession, data_dir: str, columns=LINE_COLUMNS) -> DataFrame:
    return spread(read_readings(spark, data_dir).select(*columns))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.valid_readings(_lines(spark, data_dir, ("reading_id", "sensor", "ts_text", "value")))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.latest_per_minute(_valid(spark, data_dir))


def _latest_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.latest_per_minute(_valid(spark, data_dir), by_day=True)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line the load refuses: ``reading_id, source_file, reason``."""
    return validation.invalid_readings(_lines(spark, data_dir))


def parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds, day and ``HH:mm`` of each line with a real minute."""
    lines = parsed_once(_lines(spark, data_dir, ("reading_id", "ts_text")), "ts_text", "_local")
    f = minute_fields("_local")
    return lines.where(F.col("_local").isNotNull()).select(
        "reading_id", f["epoch"].alias("epoch_seconds"), f["date"].alias("date"), f["hhmm"].alias("hhmm")
    )


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per sensor and minute, from its latest delivery."""
    return _latest(spark, data_dir).select("sensor", "ts", "reading_id", "ts_text", "value", "deliveries")


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once with differing values, and the winner."""
    return dedup.duplicate_conflicts(_valid(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that arrived a day or more behind a later minute of the same sensor."""
    return dedup.late_readings(_valid(spark, data_dir))


def daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric 144-slot profile per sensor and day from deduplicated readings."""
    return profiles.numeric_day_profiles(_latest_by_day(spark, data_dir))


def daily_mean_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor-day's mean (gaps as zero) and the next available day's mean."""
    days = profiles.numeric_day_profiles(_latest_by_day(spark, data_dir)).select(
        "sensor", "date", "n_slots", profiles.day_mean(F.col("values")).alias("day_mean")
    )
    return profiles.with_next_day_mean(days)


def _text_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text profile per sensor and day from deduplicated readings."""
    return profiles.text_day_profiles(_latest_by_day(spark, data_dir))


def readings_to_profiles(spark: SparkSession, data_dir: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Raw lines straight to one text profile per sensor and day, and to files.

    Below ``out`` (default: a new folder under the checkpoint root) it writes the
    invalid lines to ``quarantine`` and the wide CSV ``Sensor,Date,00:00,...,23:50``
    to ``profiles``, over existing ones only with ``mode="overwrite"``.
    """
    root = work_dir(spark, "reading-profiles")
    out = out or root
    result = files.written(_text_profiles(spark, data_dir), f"{root}/days")
    validate_readings(spark, data_dir).write.mode(mode).parquet(f"{out}/quarantine")
    files.write_profiles_csv(result, f"{out}/profiles", mode)
    return result


def closed_day_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional day segments of deduplicated readings, cut at each 23:50 reading."""
    rows = _latest_by_day(spark, data_dir).withColumn(
        "is_close", F.col("minute_of_day") == profiles.CLOSE_MINUTE_OF_DAY
    )
    seg = profiles.closed_segments(rows)
    return seg.select("sensor", "date", "values", F.col("n").cast("int").alias("n"))


def hot_sensor_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, day and 10-minute slot: mean of the latest numeric readings in it."""
    return profiles.slot_means(_latest_by_day(spark, data_dir))


def total_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load of all meters together in each 10-minute interval, each meter counting with its mean reading there."""
    loads = profiles.slot_means(_latest_by_day(spark, data_dir))
    start = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400 + F.col("slot") * 600)
    return loads.groupBy("date", "slot").agg(F.count("*").alias("meters"), F.sum("slot_mean").alias("total")).select(
        start.alias("slot_start"), "meters", "total")


def training_days_gap_filled(spark: SparkSession, data_dir: str, longest: int = 6) -> DataFrame:
    """Day profiles with gaps of up to ``longest`` slots filled in, labelled with the next available day's mean reading."""
    days = profiles.gap_filled_profiles(_latest(spark, data_dir), longest)
    numbers = F.filter("values", lambda v: v.isNotNull())
    mean = F.aggregate(numbers, F.lit(0.0), lambda total, v: total + v) / F.size(numbers)
    return profiles.with_next_day_mean(days.withColumn("mean", mean), "mean").select(
        "sensor", "date", "values", "n_interpolated", F.col("next_day_mean").alias("average"))


def refresh_training_days(spark: SparkSession, lines: DataFrame, out: str | None = None) -> DataFrame:
    """The days whose mean or label the new lines among ``lines`` (``is_new``) change, with their new values.

    They are written by month below ``out`` (default: a new folder under the
    checkpoint root), to be put over the same days of a stored training set.
    """
    out = out or f"{work_dir(spark, 'changed-days')}/days"
    changed = profiles.changed_days(validation.valid_readings(lines.select("reading_id", "sensor", "ts_text", "value", "is_new")))
    changed.withColumn("month", F.date_format("date", "yyyy-MM")).write.partitionBy("month").parquet(out)
    return spark.read.schema(changed.schema).parquet(out)


def day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: grid slots present, off-grid minutes, complete, closed."""
    return coverage.day_coverage(_valid(spark, data_dir))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: span of days, days with data, missing and complete days, lines."""
    return coverage.sensor_coverage(_valid(spark, data_dir))


def reading_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: lines, invalid lines, non-numeric values, off-grid minutes, repeats."""
    checked = validation.with_checks(_lines(spark, data_dir)).select(
        "reading_id", "source_file", "sensor", "value", "reason", "epoch", "on_grid"
    )
    return coverage.quality_by_file(checked)


def approx_active_sensors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: estimated distinct reporting sensors and the exact count of valid lines."""
    return coverage.active_sensors_per_day(_valid(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: count, extremes and sketched quartiles of its latest numeric readings."""
    nums = _latest(spark, data_dir).select("sensor", plain_number("value").alias("x")).where(
        F.col("x").isNotNull()
    )
    return quantiles.approx_group_quantiles(nums, "sensor", "x")


def meter_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: the sum of its slot means, its peak reading and the share of slots filled."""
    slots = _latest_by_day(spark, data_dir).select(
        "sensor", "date", F.floor(F.col("minute_of_day") / 10).alias("slot"), plain_number("value").alias("x")
    ).where(F.col("x").isNotNull()).groupBy("sensor", "date", "slot").agg(F.avg("x").alias("mean"), F.max("x").alias("peak"))
    return slots.groupBy("sensor", "date").agg(
        F.sum("mean").alias("total"), F.max("peak").alias("peak"), (F.count("*") / SLOTS_PER_DAY).alias("filled_share")
    )


def spike_readings(spark: SparkSession, data_dir: str, factor: float = 10) -> DataFrame:
    """Per sensor and day: the lines above ``factor`` times the sensor's median positive value.

    Every delivery counts, so leaving out the listed ids cannot bring back an
    older spike.  The median is taken over counts of equal values, which keeps
    a busy meter's share of the work small.  They are written before the join,
    and the spikes are shuffled after it, so that Spark can split the lines of a
    busy meter over several tasks.
    """
    lines = _valid(spark, data_dir).select("sensor", "date", "reading_id", plain_number("value").alias("x")).where(F.col("x") > 0)
    typical = files.written(lines.groupBy("sensor", "x").agg(F.count("*").alias("n")).groupBy("sensor").agg(
        F.percentile("x", F.lit(0.5), F.col("n")).alias("typical")), work_dir(spark, "typical-readings"))
    spikes = lines.join(typical, "sensor").where(F.col("x") > factor * F.col("typical"))
    return spikes.repartition("sensor", "date").groupBy("sensor", "date").agg(
        F.first("typical").alias("typical"), F.count("*").alias("spikes"), F.max("x").alias("highest"),
        F.sort_array(F.collect_list("reading_id")).alias("reading_ids"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of empty 10-minute slots between two filled slots of a sensor."""
    filled = _valid(spark, data_dir).select("sensor", F.floor(F.col("epoch") / 600).alias("slot")).distinct()
    following = F.lead("slot").over(Window.partitionBy("sensor").orderBy("slot"))
    return filled.withColumn("next", following).where(F.col("next") > F.col("slot") + 1).select(
        "sensor", F.timestamp_seconds((F.col("slot") + 1) * 600).alias("gap_start"),
        F.timestamp_seconds(F.col("next") * 600).alias("gap_end"), (F.col("next") - F.col("slot") - 1).alias("missing_slots"))


def group_meters_by_shape(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Per sensor, the shape of its typical day, whatever its level, and its group among ``k`` of like shape."""
    shapes = clusters.typical_shapes(_latest_by_day(spark, data_dir))
    return clusters.group_by_shape(files.written(shapes, work_dir(spark, "day-shapes")), k, seed)
