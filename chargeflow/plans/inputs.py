"""The typed inputs every report is built from, defined once per data folder."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators.enrich import attach_province
from chargeflow.operators.events import (
    decode_log_lines, decode_payment, decode_recharge, distinct_messages, payment_events,
    recharge_events, valid_notifications, valid_payments, valid_recharges, valid_requests,
)
from chargeflow.sources import landed
from chargeflow.sources.provinces import province_dimension


# Columns of the typed views, the same whether decoded here or read from typed tables.
_IDS = ["topic", "partition", "offset", "timestamp"]
NOTIFICATION_COLUMNS = _IDS + ["amount", "result_code", "success", "start_ts", "end_ts", "request_id",
                                "hour", "province_code", "duration_ms"]
REQUEST_COLUMNS = _IDS + ["amount", "result_code", "success", "request_id", "minute", "hour",
                          "province_code"]
RECHARGE_COLUMNS = _IDS + ["kind", "amount", "result_code", "success", "start_ts", "end_ts",
                           "request_id", "hour", "minute", "province_code", "duration_ms"]
PAYMENT_COLUMNS = _IDS + ["openid", "phone", "amount", "day", "month", "date_text", "lat", "log"]


def _file_version(spark: SparkSession, path: str) -> tuple:
    """Qualified location, modification time and total size of a file or folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(p)
    return (str(fs.makeQualified(p).toString()), int(status.getModificationTime()),
            int(fs.getContentSummary(p).getLength()))


def source_version(spark: SparkSession, data_dir: str) -> str:
    """What changes whenever a table behind the typed tables does."""
    tables = landed.RECHARGE_TABLE, landed.PAYMENT_TABLE, landed.PROVINCE_LINES_TABLE
    return str([_file_version(spark, landed.table_path(data_dir, t))[1:] for t in tables])


def _typed_dir_for(spark: SparkSession, data_dir: str) -> str | None:
    """The session's typed-table folder, if it holds all that is in ``data_dir`` now."""
    typed = spark.conf.get("spark.chargeflow.typedDir", None)
    if not typed:
        return None
    marker = spark.read.json(os.path.join(typed, "_source")).first()
    # Tables that grew or changed since are decoded again, so no message is missed.
    current = marker is not None and marker["source"] == data_dir and marker["version"] == source_version(spark, data_dir)
    return typed if current else None


class Inputs:
    """Lazily built DataFrames over the landed tables in ``data_dir``.

    Nothing is computed until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, typed_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.typed_dir = typed_dir or _typed_dir_for(spark, data_dir)
        # Compact start times and message timestamps are UTC; day and hour buckets need a UTC session.
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return landed.read_table(self.spark, self.data_dir, name)

    def spread(self, df: DataFrame) -> DataFrame:
        """Spread a scan that yields fewer splits than the cluster has cores.

        A landed table written as one unsplittable file would otherwise decode
        every payload in a single task.  Large inputs already have many
        splits and pass through unchanged, without a shuffle.
        """
        cores = self.spark.sparkContext.defaultParallelism
        return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df

    @property
    def recharge_msgs(self) -> DataFrame:
        return self.spread(self.table(landed.RECHARGE_TABLE))

    @property
    def payment_msgs(self) -> DataFrame:
        return self.spread(self.table(landed.PAYMENT_TABLE))

    @property
    def recharge_files(self) -> DataFrame:
        return self.spread(self.table(landed.RECHARGE_FILES_TABLE))

    @property
    def province_lines(self) -> DataFrame:
        return self.table(landed.PROVINCE_LINES_TABLE)

    @property
    def offset_ledger(self) -> DataFrame:
        return self.table(landed.OFFSET_LEDGER_TABLE)

    @cached_property
    def provinces(self) -> DataFrame:
        """Province dimension: one current name per code."""
        return province_dimension(self.province_lines)

    def recharge_events(self) -> DataFrame:
        """Every recharge message decoded and checked (copies not removed)."""
        return recharge_events(decode_recharge(self.recharge_msgs))

    def _typed(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.typed_dir, name))

    def _typed_recharges(self, kind: str | None, columns: list[str], with_province: bool) -> DataFrame:
        rows = self._typed("recharges")
        if kind:
            rows = rows.where(F.col("kind") == kind)  # partition pruning
        cols = columns + (["province"] if with_province else [])
        return rows.select(*cols)

    def notifications(self, with_province: bool = True, strict: bool = False) -> DataFrame:
        """Valid notifications, one row per message, optionally with province."""
        if self.typed_dir and not strict:
            return self._typed_recharges("notification", NOTIFICATION_COLUMNS, with_province)
        rows = distinct_messages(valid_notifications(self.recharge_events()))
        return attach_province(rows, self.provinces, strict=strict) if with_province else rows

    def requests(self, with_province: bool = True, strict: bool = False) -> DataFrame:
        """Valid requests, one row per message, optionally with province."""
        if self.typed_dir and not strict:
            return self._typed_recharges("request", REQUEST_COLUMNS, with_province)
        rows = distinct_messages(valid_requests(self.recharge_events()))
        return attach_province(rows, self.provinces, strict=strict) if with_province else rows

    def recharges(self, with_province: bool = True) -> DataFrame:
        """Valid notifications and requests together (column ``kind``), one row per message."""
        if self.typed_dir:
            return self._typed_recharges(None, RECHARGE_COLUMNS, with_province)
        rows = distinct_messages(valid_recharges(self.recharge_events()))
        return attach_province(rows, self.provinces) if with_province else rows

    def payment_events(self) -> DataFrame:
        return payment_events(decode_payment(self.payment_msgs))

    def payments(self) -> DataFrame:
        """Valid payments, one row per message."""
        if self.typed_dir:
            return self._typed("payments").select(*PAYMENT_COLUMNS)
        return distinct_messages(valid_payments(self.payment_events()))

    def log_events(self) -> DataFrame:
        """Archived log lines decoded and checked; one row per (file_name, line_no)."""
        return recharge_events(decode_log_lines(self.recharge_files))
