"""The keyed reading store: a plain Parquet table with a partition for each delivery and replica.

Layout below the table's folder::

    readings/delivery=<name>/replica=<r>/part-*.parquet
    refused/delivery=<name>/part-*.parquet       invalid lines with their reason
    deliveries/delivery=<name>/part-*.parquet    line counts, written last

A delivery is written by dynamic partition overwrite, so loading it again, after
a failure or by mistake, replaces its own rows and nothing else.  A delivery
listed in ``deliveries`` is complete.  Reading the table keeps, per row key, the
row of the latest delivery (largest ``reading_id``): the last write wins
whatever the order of loading.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.operators import dedup, replicate, validation
from sensorcast.session import checkpoint_root, work_dir
from sensorcast.sources.tables import read_if_written, spread

# Lines of a delivery that are written by one task when several are merged together.
LINES_PER_FILE = 1 << 18
# Lines merged in one step by load_files: what an interrupted load may have to do again.
LINES_PER_MERGE = 1 << 25


@dataclass(frozen=True)
class ReadingTable:
    """The latest reading per sensor and minute as ``copies`` row copies with ``measures`` value copies.

    Minutes are wall-clock times in ``zone``, which decides the instant and
    with it the row key.  Rows also keep the columns ``kept`` of their lines.
    """

    spark: SparkSession
    root: str
    copies: int = 3
    measures: int = 2
    zone: str = "UTC"
    kept: tuple[str, ...] = ()

    def __post_init__(self):
        replicate.check_copies(self.copies, self.measures)

    def replace(self, lines: DataFrame, delivery: str = "all") -> None:
        """Let the table hold ``lines`` only.  All of them are checked before the first old row goes."""
        self._load(lines.withColumn("delivery", F.lit(delivery)), "static", delivery)

    def merge(self, lines: DataFrame, delivery: str) -> None:
        """Add one delivery, or replace it by itself.  Its name must always stand for the same lines."""
        self._load(lines.withColumn("delivery", F.lit(delivery)), "dynamic", delivery)

    def merge_files(self, lines: DataFrame) -> None:
        """Add several deliveries in one go, each named by its lines' ``source_file``, as :meth:`merge` does for one."""
        self._load(lines.withColumn("delivery", F.col("source_file")), "dynamic")

    def _load(self, lines: DataFrame, overwrite: str, delivery: str | None = None) -> None:
        """Load ``lines`` with their ``delivery``, which is given if it is the same for all.

        Each step reads the lines again: parsing them costs less than keeping them all.
        """
        def write(df: DataFrame, table: str, *partitions: str) -> None:
            df.write.mode("overwrite").option("partitionOverwriteMode", overwrite).option("compression", "zstd").partitionBy(
                "delivery", *partitions).parquet(f"{self.root}/{table}")

        checked = validation.with_checks(lines, self.zone)
        write(checked.where("reason is not null").select(*lines.columns, "reason"), "refused")
        counts = [F.count("*").alias("lines"), F.count("reason").alias("refused")]
        if overwrite == "static":
            # Until the new rows are complete, no delivery counts as loaded.
            write(checked.limit(0).select(F.lit(0).alias("lines"), F.lit(0).alias("refused"), "delivery"), "deliveries")
        valid = checked.where("reason is null").drop("reason")
        if delivery is None:
            latest = dedup.latest_per_minute(_few_tasks_each(valid, lines), self.kept, keys=("delivery", "_block"))
            rows = replicate.store_rows(latest, self.copies, self.measures, (*self.kept, "delivery"))
            loaded = checked.groupBy("delivery").agg(*counts)
        else:
            # Days of the instants: where clocks skip a day, its minutes are those of the next.
            days = valid.withColumn("date", dedup.minute_columns()["date"])
            # Dealt out by day, lines are sorted only after the shuffle, in small tasks, and stored in order of time.
            rows = replicate.store_rows(dedup.latest_per_minute(days, self.kept, by_day=True), self.copies, self.measures, self.kept)
            rows = rows.withColumn("delivery", F.lit(delivery))
            loaded = checked.agg(*counts).withColumn("delivery", F.lit(delivery))
        with _files_open_together(rows.sparkSession, 4 * self.copies):
            write(rows, "readings", "replica")
        write(loaded, "deliveries")

    def deliveries(self) -> list[str]:
        """Names of the deliveries loaded completely."""
        loaded = read_if_written(self.spark, f"{self.root}/deliveries", "lines long, refused long, delivery string")
        return sorted(r.delivery for r in loaded.select("delivery").collect())

    def rows(self) -> DataFrame:
        """The current store: per row key, the row of the latest delivery."""
        measures = [f"measure_{i}" for i in range(self.measures)]
        columns = ["row_key", "replica", "tagged_sensor", "ts_text", "ts", *measures, *self.kept]
        schema = ["row_key string", "tagged_sensor string", "ts_text string", "ts timestamp", *(f"{m} string" for m in (*measures, *self.kept)),
                  "reading_id long", "delivery string", "replica int"]
        data = read_if_written(self.spark, f"{self.root}/readings", ", ".join(schema))
        if len(self.deliveries()) == 1:
            return data.select(*columns)
        # The grouping keys come straight from the aggregate, so a filter on
        # ``replica`` still reaches the scan as a partition filter.
        keys = ("replica", "row_key")
        latest = data.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in columns if c not in keys]), "reading_id").alias("w"))
        return latest.select(*[F.col(c) if c in keys else F.col("w")[c].alias(c) for c in columns])

    def refused(self) -> DataFrame:
        """Every invalid line with the ``reason`` it was refused for."""
        return self.spark.read.parquet(f"{self.root}/refused").drop("delivery")


@contextmanager
def _files_open_together(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task write up to ``most`` partitions side by side.

    Otherwise Spark first sorts a task's rows by partition, and all row copies
    of a large load don't fit into memory for that.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _few_tasks_each(valid: DataFrame, lines: DataFrame) -> DataFrame:
    """Deal ``valid`` out by delivery, a large one in blocks of minutes, so that each delivery gets few files."""
    blocks = lines.groupBy("delivery").agg((F.floor(F.count("*") / LINES_PER_FILE) + 1).alias("_blocks"))
    tasks = blocks.agg(F.sum("_blocks")).first()[0] or 1
    block = F.pmod(F.xxhash64("sensor", "epoch"), "_blocks").alias("_block")
    return valid.join(F.broadcast(blocks), "delivery").select(*valid.columns, block).repartition(tasks, "delivery", "_block")


def load_whole(table: ReadingTable, lines: DataFrame) -> DataFrame:
    """Replace the table by the deliveries (``source_file``) of ``lines`` that have no invalid line.

    Returns ``source_file, reading_id, reason`` for each refused delivery: its
    first invalid line.  Nothing is stored before all deliveries are checked.
    """
    checkpoint_root(table.spark)
    refused = validation.invalid_readings(lines).groupBy("source_file").agg(
        F.min("reading_id").alias("reading_id"), F.min_by("reason", "reading_id").alias("reason")).checkpoint()
    same = lines["source_file"].eqNullSafe(refused["source_file"])
    path = work_dir(table.spark, "whole-deliveries")
    lines.join(refused, same, "left_anti").write.option("compression", "zstd").parquet(path)
    table.replace(table.spark.read.schema(lines.schema).parquet(path), "whole-deliveries")
    return refused


def files_in_arrival_order(lines: DataFrame) -> dict[str, int]:
    """Delivery files with their line counts, ordered by their first reading_id (one row per file)."""
    firsts = lines.groupBy("source_file").agg(F.min("reading_id").alias("first"), F.count("*").alias("lines")).orderBy("first")
    return {r.source_file: r.lines for r in firsts.collect()}


def load_files(table: ReadingTable, lines: DataFrame, stop_after: int | None = None) -> list[str]:
    """Merge delivery files in order of arrival, going on after the last one that was loaded.

    Small files are merged together, up to ``LINES_PER_MERGE`` lines in one step.
    ``stop_after`` ends the run after that many new files, which is how an
    interrupted load looks from the outside.  Returns the files loaded in this run.
    """
    done = set(table.deliveries())
    sizes = files_in_arrival_order(lines)
    new = [name for name in sizes if name not in done][:stop_after]
    if not new:
        return []
    steps, lines = _steps(new, sizes), lines.where(F.col("source_file").isin(new))
    for part in [lines] if len(steps) == 1 else _split(lines, steps):
        table.merge_files(part)
    return new


def _steps(names: list[str], sizes: dict[str, int], most: int = LINES_PER_MERGE) -> list[list[str]]:
    """``names`` cut, in order, into groups of at most ``most`` lines; a larger file is a group of its own."""
    steps, held = [], 0
    for name in names:
        if not steps or held + sizes[name] > most:
            steps.append([])
            held = 0
        steps[-1].append(name)
        held += sizes[name]
    return steps


def _split(lines: DataFrame, steps: list[list[str]]) -> list[DataFrame]:
    """The lines of each step's delivery files, written once so that each merge reads only its own."""
    path = work_dir(lines.sparkSession, "deliveries")
    step = F.coalesce(*[F.when(F.col("source_file").isin(names), F.lit(i)) for i, names in enumerate(steps)])
    with _files_open_together(lines.sparkSession, 16):
        lines.withColumn("_step", step).write.option("compression", "zstd").partitionBy("_step").parquet(path)
    return [spread(lines.sparkSession.read.schema(lines.schema).parquet(f"{path}/_step={i}")) for i in range(len(steps))]


def first_bad_line(lines: DataFrame):
    """The invalid line with the smallest reading_id, or None."""
    bad = validation.invalid_readings(lines)
    first = bad.orderBy("reading_id").limit(1).collect()
    return first[0] if first else None


def position_by(df: DataFrame, order: str | list) -> DataFrame:
    """Add ``position`` (0-based) in ascending ``order`` without a global window.

    Rows are range-partitioned and sorted on ``order`` (a column name or a list
    of columns); each partition's row count gives its offset, and
    ``monotonically_increasing_id`` numbers rows inside a partition.  The
    sorted rows are checkpointed first so both uses see the same partitioning;
    only one count per partition reaches a broadcast.  Partitions follow
    ``spark.sql.shuffle.partitions``, merged where the data is small.
    """
    checkpoint_root(df.sparkSession)
    cols = [order] if isinstance(order, str) else list(order)
    sorted_rows = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = sorted_rows.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    out = tagged.join(F.broadcast(offsets), on="_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return out.withColumn("position", (F.col("_off") + local).cast("long")).drop("_pid", "_mid", "_off")
