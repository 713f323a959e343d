"""CSV files at the edges of the jobs.

* reading files: headerless ``sensor,time,value[,extra...]`` lines;
* wide profile files: ``Sensor,Date,00:00,...,23:50`` with CRLF line ends;
* training files: ``Date,V1,...,Vn,Average``, newest day first.

Writers refuse an existing path unless the caller passes ``mode="overwrite"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.functions.times import slot_labels


# Two separators outside quotes: the line has a third field, even if it is empty.
THIRD_FIELD = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+),){2}'
# Row numbers of monotonically_increasing_id within a task stay below this.
LINES_PER_TASK = 1 << 33
DELIVERY_FIELDS = "sensor string, ts_text string, value string, extra string, _line string"


def _file_name(partition: str) -> Column:
    """The name in a ``<partition>=<name>`` folder of the file's path, else the path itself."""
    path = F.col("_metadata.file_path")
    folder = F.regexp_extract(path, f"/{partition}=([^/]+)/", 1)
    # The folder escapes its name once and the path, being a URI, once more.
    plain = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    return F.when(folder == "", path).otherwise(plain(plain(folder)))


def _numbered(lines: DataFrame, file: str, out: str) -> DataFrame:
    """Add ``out``: ids that follow the file name, then the position in the file.

    Spark reads large files first, so lines are sorted before they are numbered.
    """
    ordered = lines.withColumn("_row", F.monotonically_increasing_id()).orderBy(file, "_block", "_row")
    return ordered.withColumn(out, F.monotonically_increasing_id()).drop("_block", "_row")


def read_reading_files(spark: SparkSession, path: str) -> DataFrame:
    """Reading lines of headerless CSV files: ``reading_id, source_file, sensor, ts_text, value, extra``.

    Ids follow the file name, then the line's position in the file.  A field
    may be quoted and may then hold commas and line breaks, so each file is
    read by one task.  White space is kept; an empty third field is an empty
    value, a missing one null.  ``extra`` is the fourth field.  A delivery is
    named by its ``source_file=<name>`` folder if it lies in one, else by its path.
    """
    lines = spark.read.schema(DELIVERY_FIELDS).options(
        multiLine=True, escape='"', recursiveFileLookup=True, columnNameOfCorruptRecord="_line"
    ).csv(path)
    # Lines with other than four fields come with their text, which tells an empty value from a missing one.
    has_value = F.col("_line").isNull() | F.col("_line").rlike(THIRD_FIELD)
    read = lines.select(
        F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().bitwiseAND(LINES_PER_TASK - 1).alias("_row"),
        "sensor", "ts_text", F.coalesce("value", F.when(has_value, F.lit(""))).alias("value"), "extra",
    )
    # Only the names of the files are read here.
    names = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select(
        F.col("_metadata.file_path").alias("_path"), _file_name("source_file").alias("source_file"))
    numbered = names.withColumn("_file", F.row_number().over(Window.orderBy("source_file", "_path")) - 1)
    return read.join(F.broadcast(numbered), "_path").select(
        (F.col("_file") * LINES_PER_TASK + F.col("_row")).alias("reading_id"), "source_file", "sensor", "ts_text", "value", "extra")


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of wide profile files as ``line_id, file_name, line``; each file's first line is its header.

    Ids follow the file name, then the line's position in the file.
    """
    # A separator no line holds keeps each line whole while the CSV reader skips the headers.
    lines = spark.read.schema("line string").options(
        header=True, sep="\u0001", quote="", recursiveFileLookup=True).csv(path)
    read = lines.select(_file_name("file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"), "line")
    return _numbered(read, "file_name", "line_id").select("line_id", "file_name", "line")


def write_profiles_csv(profiles: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write text profiles as ``Sensor,Date,00:00,...,23:50``, CRLF lines, ordered by sensor and date.

    A field is quoted only if it holds a comma, a quote or a line break.  The
    lines are put together here, since Spark's own writer changes line breaks
    inside fields when lines end in CRLF.  Each file starts with the header.
    """
    def field(text: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[",\\r\\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))

    labels = slot_labels()
    slots = F.transform(F.sequence(F.lit(1), F.lit(len(labels))), lambda i: F.try_element_at("values", i))
    fields = F.concat(F.array(F.col("sensor"), F.date_format("date", "yyyy-MM-dd")), slots)
    line = F.array_join(F.transform(fields, field), ",")
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    header = ",".join(["Sensor", "Date", *labels]) + "\r\n"
    ordered = profiles.select("sensor", "date", line.alias("line")).orderBy("sensor", "date")
    ordered.select(F.when(first, F.concat(F.lit(header), "line")).otherwise(F.col("line")).alias("value")).write.mode(mode).option(
        "lineSep", "\r\n").text(path)


def write_training_csv(days: DataFrame, path: str, width: int, mode: str = "errorifexists") -> None:
    """Write labelled days as ``Date,V1..Vn,Average``, newest day first.

    ``days`` has ``date, values array<double>, average``; shorter days are
    padded with empty fields.  Doubles print in Java's shortest round-trip form
    with a fraction (``36`` prints as ``36.0``).
    """
    wide = days.select(*_training_fields(width), F.col("date").alias("_d")).orderBy(F.desc("_d")).drop("_d")
    wide.write.mode(mode).option("header", True).option("nullValue", "").option("emptyValue", "").csv(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``, for a result that also goes into files and should be computed once."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _training_fields(width: int) -> list[Column]:
    return [
        F.date_format("date", "yyyy-MM-dd").alias("Date"),
        *[F.try_element_at("values", F.lit(i)).cast("string").alias(f"V{i}") for i in range(1, width + 1)],
        F.col("average").cast("string").alias("Average"),
    ]


def write_training_csv_per_sensor(days: DataFrame, path: str, width: int, mode: str = "errorifexists") -> None:
    """As :func:`write_training_csv`, one file per sensor in ``path/sensor=<id>``."""
    wide = days.select("sensor", *_training_fields(width), F.col("date").alias("_d"))
    wide.repartition("sensor").sortWithinPartitions("sensor", F.desc("_d")).drop("_d").write.mode(mode).partitionBy(
        "sensor").option("header", True).option("nullValue", "").csv(path)


def training_schema(spark: SparkSession, path: str) -> str:
    """The schema of the per-sensor training files in ``path``, as wide as their header."""
    names = [c for c in spark.read.option("header", True).csv(path).columns if c not in ("Date", "sensor")]
    return ", ".join(["Date date", *(f"{c} double" for c in names), "sensor string"])


def read_training_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a training CSV with its header; types inferred unless ``schema`` is given."""
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema else reader.option("inferSchema", True).csv(path)
