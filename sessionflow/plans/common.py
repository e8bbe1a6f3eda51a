"""Table locations and default clocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.status import batch_of
from sessionflow.settings import BATCH_MS
from sessionflow.sources.archive import (
    read_activity_snapshot,
    read_archive,
    read_session_snapshot,
    read_timeline_state,
)
from sessionflow.sources.messages import read_message_log


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_log(spark, table_path(data_dir, "event_messages"))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, table_path(data_dir, "event_archive"))


def session_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_session_snapshot(spark, table_path(data_dir, "session_snapshot"))


def activity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_activity_snapshot(spark, table_path(data_dir, "activity_snapshot"))


def timeline_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_timeline_state(spark, table_path(data_dir, "timeline_state"))


def _scalar(df: DataFrame) -> int:
    value = df.first()[0]
    return int(value) if value is not None else 0


def log_clock(msgs: DataFrame, batch_ms: int = BATCH_MS) -> int:
    """Clock at the end of a replay of the log: end of its last micro-batch.

    One aggregate over the ``ingest_ts`` column; only the scalar reaches the
    driver.
    """
    last = msgs.agg(F.max(batch_of(F.col("ingest_ts"), batch_ms)))
    return (_scalar(last) + 1) * batch_ms


def archive_clock(arch: DataFrame, batch_ms: int = BATCH_MS) -> int:
    """Clock at the end of the archive's last delivering micro-batch."""
    return (_scalar(arch.agg(F.max("batchId"))) + 1) * batch_ms


def snapshot_clock(table: DataFrame) -> int:
    """Latest time a published table records (its own 'now')."""
    return _scalar(table.agg(F.max(F.greatest("startTime", "endTime"))))
