"""Landed topic messages and log files.

Topic messages carry Spark's Kafka envelope (key, value, topic, partition,
offset, timestamp, timestampType).  The same transforms run over a batch
table, a file stream of landed envelopes, or a live Kafka subscription.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LOG_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RECHARGE_TABLE = "recharge_msgs"
PAYMENT_TABLE = "payment_msgs"
RECHARGE_FILES_TABLE = "recharge_files"
PROVINCE_LINES_TABLE = "province_lines"
OFFSET_LEDGER_TABLE = "offset_ledger"


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def landed_topic_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed envelope files (Parquet) as they appear under ``path``.

    Each file is taken once; the checkpoint of the consuming query records which.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def landed_table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType = ENVELOPE_SCHEMA,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table of ``data_dir`` streamed where it lies, be it one file or a growing folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(data_dir, name))
    # A file stream watches folders, so a table of one file is picked by its name.
    return reader.option("pathGlobFilter", path.getName()).parquet(data_dir)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                       starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None,
                       assign: str | None = None) -> DataFrame:
    """A live Kafka subscription with the same envelope columns.

    ``assign`` (a JSON partition map) replaces ``subscribe`` when reading only
    listed partitions from saved offsets; ``starting_offsets`` then takes the
    JSON offsets.  Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    reader = reader.option("assign", assign) if assign else reader.option("subscribe", topics)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load()


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def log_lines_from_text(spark: SparkSession, path: str, streaming: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read JSON-lines log files under ``path`` as ``(file_name, line_no, line)``.

    Each file (a daily log of one gateway) is read as its exact bytes and split
    into numbered lines, so line numbers come from the file itself and a
    leading byte-order mark or a carriage return before ``\n`` stays in the
    line, as the decoders expect.  With ``streaming`` files are taken as they
    land, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("binaryFile").option("recursiveFileLookup", "true")
    if streaming:
        reader = reader.schema(BINARY_FILE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return lines_of_files(reader.load(path))


def lines_of_files(files: DataFrame) -> DataFrame:
    """Numbered lines of whole files given as ``(path, content)`` rows."""
    whole = files.select(F.col("path").alias("file_name"),
                         F.split(F.make_valid_utf8(F.col("content").cast("string")), "\n", -1).alias("parts"))
    lines = whole.select("file_name", F.size("parts").alias("n"),
                         F.posexplode("parts").alias("pos", "line"))
    # A file ending in a newline has an empty piece after it, which is not a line.
    lines = lines.where(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == "")))
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def write_log_files(lines: DataFrame, path: str) -> str:
    """Write ``(file_name, line_no, line)`` rows back as text log files under ``path``.

    Each source file becomes one text file in a ``file_name=<escaped name>``
    folder, lines in ``line_no`` order, each ended by ``\n``.
    """
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode("append").partitionBy("file_name").text(path))
    return path


def source_name(landed_path: F.Column) -> F.Column:
    """The original file name of a log file written by :func:`write_log_files`."""
    return F.url_decode(F.regexp_extract(landed_path, r"file_name=([^/]*)/[^/]*$", 1))


def rate_cap_per_trigger(records_per_second_per_partition: int, trigger_seconds: int,
                         partitions: int) -> int:
    """Total ``maxOffsetsPerTrigger`` equal to a per-partition rate over one trigger.

    Kafka's option caps the whole trigger, so the per-partition rate is
    multiplied out by the interval and the partition count.
    """
    return records_per_second_per_partition * trigger_seconds * partitions
